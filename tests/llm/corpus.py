"""Small synthetic corpora with exact duplicates, near-duplicates and edge cases."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "size",
    "hash",
    "count",
    "kept",
    "key",
    "score",
    "copies",
    "fingerprint",
    "_lane",
    "_word",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "naïve 😀 字\u00a0字 İß",
    "x" * 70_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng, count, vocabulary=3000):
    stopwords = ["the", "of", "and", "to", "in"]
    return " ".join(
        rng.choice(stopwords) if rng.random() < 0.3 else f"w{rng.randrange(vocabulary)}"
        for _ in range(count)
    )


def apply_random_edits(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{rng.randrange(50)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def generate_texts_with_duplicates(seed, originals=40, edits=6):
    """Return a shuffled mix of multiline originals, duplicates with up to `edits` edits, and edge cases."""
    rng = random.Random(seed)
    passage = prose(rng, 60)
    texts = [
        "\n".join(prose(rng, rng.randrange(1, 120)) for _ in range(rng.randrange(1, 5)))
        for _ in range(originals)
    ]
    texts += [
        apply_random_edits(rng, rng.choice(texts[:10]), rng.randrange(edits + 1))
        for _ in range(2 * originals)
    ]
    texts += [
        f"{prose(rng, rng.randrange(9))} {passage}\t{prose(rng, rng.randrange(40))}"
        for _ in range(15)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 20_000)] * 2
    rng.shuffle(texts)
    return texts


def assign_doc_ids(texts):
    """Key the texts by ascending, non-contiguous IDs, some negative and some exceeding 32 bits."""
    return {(i - 3) * 2**29: text for i, text in enumerate(texts)}


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source), adding `CONFLICTING_COLUMNS`."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

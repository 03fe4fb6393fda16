import random
import re
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spillgate.llm.scratch import store
from spillgate.llm.spot_signatures import (
    ANCHORS,
    duplicate_classes,
    find_duplicates,
    fingerprint_documents,
    jaccard_similarity,
    spot_signatures,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    assign_doc_ids,
    get_physical_plan,
    generate_texts_with_duplicates,
)
from tests.support import collect_tuples


def reference_signatures(text, chain_length=3, distance=1):
    words = re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower())
    content_words, spots = [], []
    for word in words:
        if word in ANCHORS:
            spots.append((word, len(content_words)))
        else:
            content_words.append(word)
    runs = [
        range(*bounds)
        for bounds in pairwise([0, *(pos for _, pos in spots), len(content_words)])
    ]
    spots += [
        ("", pos)
        for pos in range(min(1, len(content_words)) if spots else len(content_words))
    ]
    spots += [("", pos) for run in runs if len(run) >= 12 for pos in run]
    return {
        (
            anchor,
            *content_words[
                pos + distance - 1 : pos + distance * chain_length : distance
            ],
        )
        for anchor, pos in spots
    }


def jaccard(a, b):
    return len(a & b) / len(a | b) if a or b else 1.0


def equivalence_classes(signatures):
    classes = {}
    for a in sorted(signatures):
        merged_labels = {a} | {
            classes[b] for b in classes if jaccard(signatures[a], signatures[b]) >= 0.8
        }
        classes = {
            b: min(merged_labels) if label in merged_labels else label
            for b, label in {**classes, a: a}.items()
        }
    return classes


def test_signature_jaccard_similarity_matches_reference(spark):
    texts = sorted(generate_texts_with_duplicates(seed=3), key=str)
    pairs_df = spark.createDataFrame(
        list(zip(range(len(texts)), texts, texts[1:])), "n long, a string, b string"
    )
    a, b = (spot_signatures(col(name), chain=2, distance=2) for name in "ab")
    signatures_df = pairs_df.select("n", a.alias("a"), b.alias("b"))
    a, b = col("a"), col("b")
    for n, size, exact, pruned in collect_tuples(
        signatures_df,
        "n",
        F.size(a),
        jaccard_similarity(a, b),
        jaccard_similarity(a, b, at_least=0.8),
    ):
        expected_a, expected_b = (
            reference_signatures(text, 2, 2) for text in texts[n : n + 2]
        )
        assert (size, exact, pruned) == (
            len(expected_a),
            jaccard(expected_a, expected_b),
            exact if exact >= 0.8 else 0.0,
        )


def test_isolated_anchor_does_not_suppress_signatures_of_surrounding_words(spark):
    # Synthetic texts whose only anchor word is a single "and".
    words, other_words = ([f"{prefix}{i}" for i in range(200)] for prefix in "wx")
    with_anchor = [*words[:100], "and", *words[100:]]
    dissimilar = [*words[:3], *other_words, "and", *words[100:103]]
    texts_df = spark.createDataFrame(
        [tuple(map(" ".join, (with_anchor, words, dissimilar)))],
        "a string, b string, c string",
    )
    signatures_df = texts_df.select(
        *(spot_signatures(col(name)).alias(name) for name in "abc")
    )
    [(size, similarity_ab, similarity_ac)] = collect_tuples(
        signatures_df,
        F.size("a"),
        jaccard_similarity(signatures_df.a, signatures_df.b),
        jaccard_similarity(signatures_df.a, signatures_df.c),
    )
    assert (size, similarity_ab) == (201, 200 / 201) and similarity_ac < 0.02


def test_search_finds_exactly_the_documents_with_an_earlier_match(spark):
    texts = assign_doc_ids(generate_texts_with_duplicates(seed=4))
    rows = [*texts.items(), *list(texts.items())[:20], (None, texts[0])]
    duplicates = collect_by_id(
        find_duplicates(store(fingerprint_documents(make_documents_df(spark, rows))))
    )
    signatures = {doc_id: reference_signatures(text) for doc_id, text in texts.items()}
    matches = {
        a: {
            b
            for b in signatures
            if b < a and jaccard(signatures[a], signatures[b]) >= 0.8
        }
        for a in signatures
    }
    assert set(duplicates) == {
        doc_id for doc_id, earlier_ids in matches.items() if earlier_ids
    }
    assert all(
        row.duplicate_of in matches[doc_id] for doc_id, row in duplicates.items()
    )
    assert any(
        signatures[doc_id] != signatures[row.duplicate_of]
        for doc_id, row in duplicates.items()
    )


def test_duplicate_classes_merge_transitively(spark):
    def make_text(prefix, start):
        return " ".join(f"{prefix}{i}" for i in range(start, start + 42))

    # Synthetic texts. The third matches the first two, which do not match each other. The rest are a chain of matches,
    # plus enough near-duplicates of one text that their posting lists take several iterations to process.
    rng = random.Random(5)
    other_texts = [make_text("b", 2 * step) for step in range(12)]
    other_texts += [
        apply_random_edits(rng, make_text("c", rng.randrange(12)), rng.randrange(3))
        for _ in range(900)
    ]
    texts = dict(
        enumerate(
            [
                make_text("a", 0),
                make_text("a", 4),
                make_text("a", 2),
                *rng.sample(other_texts, len(other_texts)),
            ]
        )
    )
    actual = collect_by_id(
        duplicate_classes(
            store(fingerprint_documents(make_documents_df(spark, texts.items())))
        )
    )
    assert [tuple(actual[doc_id]) for doc_id in range(3)] == [
        (0, None, 0),
        (1, None, 0),
        (2, 0, 0),
    ]

    signatures = {doc_id: reference_signatures(text) for doc_id, text in texts.items()}
    assert {
        a: actual[a].class_id if a in actual else a for a in signatures
    } == equivalence_classes(signatures)
    for a, row in actual.items():
        assert row.duplicate_of in (
            [b for b in range(a) if jaccard(signatures[a], signatures[b]) >= 0.8]
            or [None]
        )


def test_fingerprints_ignore_case_and_punctuation_and_use_no_python_udfs(spark):
    texts = [
        "The red fox, of old!",
        "the RED fox of old",
        "The red cat of old",
        "red fox",
        "red cat",
        None,
        "?!",
    ]
    fingerprints_df = fingerprint_documents(make_documents_df(spark, enumerate(texts)))
    digests = [
        digest for _, digest in collect_tuples(fingerprints_df, "doc_id", "fingerprint")
    ]
    assert [digests.index(digest) for digest in digests] == [0, 0, 2, 3, 4, 5, 5]
    assert not re.search("Python|MapIn", get_physical_plan(fingerprints_df))


def test_empty_table_has_no_duplicates(spark):
    assert find_duplicates(
        store(fingerprint_documents(make_documents_df(spark, [])))
    ).isEmpty()

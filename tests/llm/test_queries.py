"""The queries on the sample tables, against the plain loops of the operators' own tests."""

import hashlib
import html
import re
from array import array
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import numpy as np
import pytest

from spillgate.llm import queries
from tests.llm import test_bpe, test_line_dedup, test_simhash, test_substring_dedup
from tests.llm.corpus import split_words
from tests.support import read_rows, collect_tuples

QUERIES = [
    queries.line_dedup,
    queries.embedding_neighbours,
    queries.bpe_round_trip,
    queries.page_texts,
    queries.substring_dedup,
    queries.simhash_groups,
    queries.warc_round_trip,
    queries.source_mix,
]


@pytest.fixture(scope="module")
def result(spark, small_data):
    def run(query):
        return collect_tuples(query(spark, small_data))

    with ThreadPoolExecutor(4) as pool:
        runs = {query.__name__: pool.submit(run, query) for query in QUERIES}
    return lambda name: runs[name].result()


@pytest.fixture(scope="module")
def texts(small_data):
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")
        )
    )


@pytest.fixture(scope="module")
def pages(small_data):
    return sorted(tuple(row.values()) for row in read_rows(small_data, "pages"))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_lines_left(result, texts):
    assert result("line_dedup") == list(
        test_line_dedup.brute_force(texts, Fraction(4, 5)).values()
    )


def test_words_left(result, texts):
    expected = test_substring_dedup.brute_force(texts, 13).values()
    assert result("substring_dedup") == [
        (*counts, sha256(kept.encode())) for *counts, kept in expected
    ]


def test_simhash_groups(result, texts):
    expected = [
        (doc_id, f"{test_simhash.simhash(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]
    assert [row[:2] for row in result("simhash_groups")] == expected


def test_bpe_round_trip(result, texts):
    _, library = test_bpe.load(queries.VOCABULARY)
    encoded = {
        doc_id: test_bpe.reference_token_ids(library, text)
        for doc_id, text in texts.items()
    }
    assert result("bpe_round_trip") == [
        (
            doc_id,
            len(ids),
            sha256(array("I", ids)),
            sha256(library.decode(ids, False).encode()),
        )
        for doc_id, ids in encoded.items()
    ]


def test_page_texts(result, pages):
    def article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (page_id, url, article(page), len(article(page)))
        for page_id, url, page in pages
    ]
    assert [row[:4] for row in result("page_texts")] == expected


def test_warc_round_trip(result, pages):
    expected = [
        (page_id, len(page.encode()), hashlib.sha1(page.encode()).hexdigest())
        for page_id, _, page in pages
    ]
    assert [row[:3] for row in result("warc_round_trip")] == expected


def test_embedding_neighbours(result, small_data):
    rows = read_rows(small_data, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = {
        (ids[row], other)
        for row in np.flatnonzero(ids % 20 == 0)
        for other in ids[np.argsort(-scores[row])[:20]]
    }
    found = {(query, other) for query, _, other, _ in result("embedding_neighbours")}
    assert len(found) == len(best) and len(found & best) >= 0.95 * len(best)


def test_source_mix(result, texts):
    sizes = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    taken, targets = Counter(), {}
    for doc_id, size, _, target, words, source, _ in result("source_mix"):
        assert size == sizes[doc_id] and words in (0, size, 2 * size)
        taken[source] += words
        targets[source] = target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert dict(taken) == pytest.approx(targets, abs=max(sizes.values()) / 2)

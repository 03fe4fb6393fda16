import random

import pytest

from spillgate.llm.substring_dedup import difference_cover, remove_duplicate_substrings
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    prose,
    generate_texts_with_duplicates,
    split_words,
)
from tests.support import collect_tuples


def brute_force(texts, window):
    seen_ngrams, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        results[doc_id] = (
            doc_id,
            len(words),
            len(removed_indices),
            " ".join(w for n, w in enumerate(words) if n not in removed_indices),
        )
        seen_ngrams.update(ngrams)
    return results


def test_difference_cover_generates_all_residues():
    assert difference_cover(7) == (0, 1, 3)
    for period in [*range(1, 22), *range(31, 140)]:
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(("window", "period"), [(13, 7), (50, 31), (3, 3)])
def test_matches_brute_force(spark, window, period):
    rng = random.Random(9)
    texts = generate_texts_with_duplicates(seed=9)
    for first_offset in range(7):
        for second_offset in range(7):
            for length in (window - 1, window):
                passage = prose(rng, length)
                texts += [
                    f"{prose(rng, offset)} {passage} {prose(rng, rng.randrange(2))}"
                    for offset in (first_offset, second_offset)
                ]
    texts = assign_doc_ids(texts)
    deduped_df = remove_duplicate_substrings(
        make_documents_df(spark, texts.items()), window, period
    )
    assert collect_by_id(deduped_df.drop("removed")) == brute_force(texts, window)


def test_reports_removed_spans_and_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (2, "a b c x b c a"),
        (3, "c a b y"),
        (None, "a  b c"),
    ]
    assert collect_tuples(
        remove_duplicate_substrings(make_documents_df(spark, rows), window=3, period=2),
        "doc_id",
        "text",
        "removed",
    ) == [
        (None, "a b c", []),
        *[(1, "a b c a b c", [])] * 2,
        (2, "x", [{"start": 0, "end": 3}, {"start": 4, "end": 7}]),
        (3, "y", [{"start": 0, "end": 3}]),
    ]

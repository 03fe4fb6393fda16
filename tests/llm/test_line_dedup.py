import random
from fractions import Fraction

import pytest

from spillgate.llm import line_dedup, prefix_screen, set_join
from spillgate.llm.line_dedup import dedup_lines, remove_similar_lines
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    assign_doc_ids,
    prose,
    generate_texts_with_duplicates,
    split_words,
)
from tests.support import collect_tuples


def brute_force(texts, threshold):
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n") if text else []
        retained_lines = []
        for line in lines:
            words = set(split_words(line))
            if not words or all(
                len(words & other) < threshold * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        results[doc_id] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return results


def test_matches_brute_force_comparison(spark):
    texts = assign_doc_ids(generate_texts_with_duplicates(seed=1, edits=20))
    assert collect_by_id(
        remove_similar_lines(make_documents_df(spark, texts.items())).drop("row")
    ) == brute_force(texts, Fraction(4, 5))


def test_stays_exact_with_split_posting_lists_and_counter_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_screen, "MAX_LIST_ROWS", 30)
    monkeypatch.setattr(prefix_screen, "BUCKET_ROWS", 500)
    monkeypatch.setattr(set_join, "PARTNERS_PER_TASK", 8)
    monkeypatch.setattr(line_dedup, "LINES_AT_ONCE", 100)
    rng = random.Random(2)
    base_line = prose(rng, 110)
    lines = [prose(rng, rng.randrange(3, 12), vocabulary=12) for _ in range(300)]
    texts = assign_doc_ids(
        lines
        + [apply_random_edits(rng, base_line, rng.randrange(40)) for _ in range(150)]
    )
    result_df = remove_similar_lines(
        make_documents_df(spark, texts.items()), threshold=0.7, counter_bits=6
    )
    assert collect_by_id(result_df.drop("row")) == brute_force(texts, Fraction(7, 10))


def test_finds_match_that_is_not_top_bitmap_candidate_in_any_lane(spark, monkeypatch):
    # Lines this long saturate their bitmaps, making them a poor indicator of the closest candidate.
    monkeypatch.setattr(prefix_screen, "LANE_MEMBERS", 10_000)
    rng = random.Random(3)
    lines = []
    for i in range(40):
        replaced_positions = set(rng.sample(range(2000), rng.randrange(90, 160)))
        lines.append(
            " ".join(
                f"w{pos}-{i}" if pos in replaced_positions else f"w{pos}"
                for pos in range(2000)
            )
        )
    texts = assign_doc_ids(lines)
    expected = brute_force(texts, Fraction(4, 5))
    assert 5 < sum(num_removed for *_, num_removed in expected.values()) < 35
    assert (
        collect_by_id(
            remove_similar_lines(make_documents_df(spark, texts.items())).drop("row")
        )
        == expected
    )


def test_handles_boundaries_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, "a b c d\n\nd c b a a"),
        (2, "a b c d e\n \np q r"),
        (3, "a b c d e f\r\np q r s"),
        (3, "a b c d e f\r\np q r s"),
        (None, "a b c d"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = dedup_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_tuples(deduped_df, "doc_id", "text", "row", "`a.b`") == [
        (doc_id, text, "row", "a.b")
        for doc_id, text in [
            (None, "a b c d"),
            (1, "a b c d\n"),
            (2, " \np q r"),
            (3, "p q r s"),
            (3, "p q r s"),
        ]
    ]


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(make_documents_df(spark, []), threshold)

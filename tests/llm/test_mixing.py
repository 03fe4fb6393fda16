import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from spillgate.llm.mixing import HASH_BITS, mix, plan_mix
from spillgate.operators import joins
from tests.llm.corpus import make_documents_df
from tests.support import collect_tuples


def make_corpus_df(spark, docs_per_source):
    rng = random.Random(16)
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    return make_documents_df(
        spark,
        [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)],
    )


def test_assigns_weights_in_code_point_order_and_redistributes_excess_from_capped_sources(
    spark,
):
    sizes = {"Z": 10, "a": 60, "\uffff": 100, "😀": 0, None: 130}
    docs_df = make_documents_df(
        spark,
        [
            (n, "w\n" * size or None, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    plan_df = plan_mix(docs_df, (5, 2, 1), total_share=1.5, max_passes=2)
    assert [
        row[1:] for row in collect_tuples(plan_df, "doc_id", "source_size", "target")
    ] == [
        (10, 20),
        (60, 120),
        (100, pytest.approx(310 / 3)),
        (0, 0),
        (130, pytest.approx(620 / 3)),
    ]


def test_histogram_sampling_matches_hash_sort_and_is_monotonic_in_target_size(
    spark, monkeypatch
):
    docs_df = make_corpus_df(spark, {"hot": 9000, "mid": 400, None: 300})
    sampling_hash = shiftrightunsigned(
        xxhash64("doc_id", "size", lit(0)), 64 - HASH_BITS
    )
    larger_plan_rows = (
        plan_mix(docs_df, (5, 2, 1), 1.5, 2).orderBy(sampling_hash).collect()
    )
    remaining_budget = {
        row.source: row.target % row.source_size for row in larger_plan_rows
    }
    for row in larger_plan_rows:
        has_extra_copy = (
            remaining_budget[row.source] > 0
            and 2 * remaining_budget[row.source] >= row.size
        )
        assert (
            row.copies == row.target // row.source_size + has_extra_copy
            and row.taken == row.copies * row.size
        )
        remaining_budget[row.source] -= row.size

    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 0)
    smaller_plan_copies = dict(
        plan_mix(docs_df, (5, 2, 1), 1.2, 2).select("doc_id", "copies").collect()
    )
    assert all(
        smaller_plan_copies[row.doc_id] <= row.copies for row in larger_plan_rows
    )
    assert sum(
        smaller_plan_copies[row.doc_id] * row.size for row in larger_plan_rows
    ) == pytest.approx(1.2 * sum(row.size for row in larger_plan_rows), abs=60)


def test_mix_upsamples_full_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "a b", "kept"),
        (1, "a b", "kept"),
        (None, "c", None),
        (2, "d e f g h", "unlisted"),
    ]
    weights_df = spark.createDataFrame(
        [("kept", 1.0), (None, 1.0)], "source string, weight double"
    )
    mixed_df = mix(
        make_documents_df(spark, rows), weights_df, total_share=1, max_passes=2
    )
    assert Counter(collect_tuples(mixed_df)) == Counter(
        collect_tuples(make_documents_df(spark, rows[:3] * 2))
    )

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spillgate.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import collect_tuples

QUERIES = [
    queries.line_dedup,
    queries.embedding_neighbours,
    queries.bpe_round_trip,
    queries.page_texts,
    queries.substring_dedup,
    queries.quality_scores,
    queries.simhash_groups,
    queries.warc_round_trip,
    queries.source_mix,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory, small_data):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for table in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{small_data}/{table}.parquet").empty_table(),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_pipeline_applies_each_stage_and_reuses_output_on_rerun(spark, tmp_path):
    rng = random.Random(17)
    clean_texts = {doc_id: prose(rng, 200) for doc_id in range(40)}
    corrupted_texts = {
        doc_id: prose(rng, 200).replace(" ", "#%! ") for doc_id in range(40, 60)
    }
    duplicate_texts = {
        60: f"{clean_texts[0]}\n{prose(rng, 100)}",
        61: clean_texts[1].replace(" of ", "\nof "),
        62: clean_texts[2],
    }
    rows = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in (clean_texts | corrupted_texts | duplicate_texts).items()
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            rows[3],
            *((70 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id in clean_texts)) for doc_id in range(60)],
        "doc_id long, quality int",
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    quality_filtered, line_deduped, near_deduped, mixed = (
        collect_tuples(stage_df.filter("doc_id < 70"), "doc_id", "text", "n_chars")
        for stage_df in stage_dfs
    )
    assert {row[0] for row in quality_filtered} == {*clean_texts, *duplicate_texts}
    assert {
        (60, unique_line := duplicate_texts[60].split("\n")[1], len(unique_line)),
        (62, "", 0),
    } <= set(line_deduped)
    assert [row[0] for row in near_deduped] == [*clean_texts, 60, 62]
    assert len(mixed) == pytest.approx(1.5 * len(near_deduped), abs=4)
    assert collect_tuples(tokens_df, "doc_id") == collect_tuples(
        stage_dfs[-1], "doc_id"
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).inputFiles()
        == tokens_df.inputFiles()
    )

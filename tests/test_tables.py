"""Test the input readers and the output and state tables that jobs maintain."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit, xxhash64

from spillgate import jobs
from spillgate.sinks.folders import get_shared_folder
from spillgate.sinks.tables import VersionedTable
from spillgate.sources import tables
from spillgate.streaming.tables import DayIndex, KeyedTable
from tests.support import START, booking, make_records_df, collect_tuples


@pytest.mark.parametrize(
    "job", [jobs.deliveries_routed_backfill, jobs.deliveries_routed_stream]
)
def test_input_with_missing_column_is_rejected(spark, tmp_path, job):
    make_records_df(spark, [booking()]).drop("msg_value").write.parquet(
        tables.BOOKING_RECORDS.path(tmp_path)
    )
    with pytest.raises(ValueError, match="lacks the columns msg_value"):
        job(spark, str(tmp_path))


def test_reads_log_with_hive_style_partitioning(spark, tmp_path):
    records_df = make_records_df(spark, [booking()]).withColumns(
        {"src_partition": lit(3), "copied_on": lit("monday")}
    )
    records_df.write.partitionBy("copied_on", "src_partition").parquet(
        tables.BOOKING_RECORDS.path(tmp_path)
    )
    for job in (jobs.decode_records, jobs.deliveries_routed_stream):
        assert collect_tuples(
            job(spark, str(tmp_path)), "src_partition", "src_offset"
        ) == [(3, 0)]


def test_stream_starts_with_empty_input_directory(spark, tmp_path):
    (tmp_path / "booking_records.parquet").mkdir()
    assert jobs.deliveries_fail_fast_stream(spark, str(tmp_path)).isEmpty()
    assert jobs.stream_hourly_outcomes(spark, str(tmp_path)).isEmpty()


def test_settings_table_over_row_limit_is_rejected(spark, small_data, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SETTINGS_ROWS", 3)
    with pytest.raises(ValueError, match="too many"):
        tables.ROUTING_RULES.rows(spark, small_data)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=context
    )
    assert get_shared_folder(configured_session).path == "hdfs:///work/spillgate"


def test_failed_write_or_validation_preserves_previous_version(spark, folder):
    def fail_validation(written_df):
        raise RuntimeError(f"{written_df.count()} rows")

    table = VersionedTable(folder)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up crash"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "made-up crash").isNull())
        )
    with pytest.raises(RuntimeError, match="5 rows"):
        table.replace(spark.range(5), fail_validation)
    assert collect_tuples(table.read()) == [(0,), (1,)]


def test_only_versions_from_current_run_are_deleted(spark, folder):
    VersionedTable(folder).replace(spark.range(1))
    table = VersionedTable(folder)
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    assert table.drop_superseded() == [f"{folder.path}/version=1"]
    assert folder.numbers("version") == [1, 3]


def test_keyed_table_applies_inserts_updates_and_deletes(spark, folder):
    table, expected = (
        KeyedTable(folder, "key string, n int", ["key"], max_changes=1),
        {},
    )
    changes = [
        ({"a": 0, None: 0}, ""),
        ({None: 1, "b": 1}, "ab"),
        ({"a": 2}, ""),
        ({}, [None]),
        ({"c": 4}, "b"),
    ]
    for batch_id, (rows, replaced_keys) in enumerate(changes):
        previous_state = dict(expected)
        expected = {
            key: n for key, n in expected.items() if key not in list(replaced_keys)
        } | rows
        keys_df = spark.createDataFrame(
            [(key,) for key in replaced_keys], "key string"
        ).coalesce(1)
        table.upsert(
            batch_id,
            spark.createDataFrame(rows.items(), table.schema).coalesce(1),
            replacing=keys_df,
        )
        table.upsert(
            batch_id, spark.createDataFrame([("repeated batch", 9)], table.schema)
        )
        assert dict(collect_tuples(table.read())) == expected
        assert dict(collect_tuples(table.read(before=batch_id))) == previous_state
    assert folder.names() == ["changes=3", "whole=2", "whole=4"]


def test_small_deltas_are_compacted_without_rewriting_large_table(spark, folder):
    table = KeyedTable(folder, "id bigint, n bigint", ["id"], max_changes=2)
    table.upsert(0, spark.range(50_000).withColumn("n", xxhash64("id")))
    for batch_id in range(1, 7):
        table.upsert(
            batch_id,
            spark.sql(f"select {batch_id % 3}L as id, {batch_id}L as n"),
            spark.sql(f"select {batch_id + 2}L as id"),
        )
    assert folder.numbers("whole") == [0] and folder.numbers("merged") == [3, 5]
    assert collect_tuples(table.read().filter("id < 9")) == [(0, 6), (1, 4), (2, 5)]
    assert collect_tuples(table.read(before=5).filter("id < 7")) == [
        (0, 3),
        (1, 4),
        (2, 2),
    ]


def test_day_index_reads_only_requested_day_partitions(spark, folder):
    def make_days_df(*days):
        return spark.createDataFrame(
            [(START + timedelta(days=day),) for day in days], "ts timestamp"
        )

    index = DayIndex(folder, "ts timestamp", "ts")
    first_day, later_day = index.add(0, make_days_df(0, 30))
    for _ in range(2):
        index.add(1, make_days_df(0))
    assert index.days_shared_with(make_days_df(30, 31)) == [later_day]
    assert collect_tuples(index.read([first_day]), "batch") == [(0,), (1,)]
    assert collect_tuples(index.read([first_day], before=1), "batch") == [(0,)]
    assert all(
        f"day={first_day}/" in file for file in index.read([first_day]).inputFiles()
    )


def test_day_index_compacts_files_and_deletes_only_those_from_current_run(
    spark, folder
):
    df = spark.range(1).select(lit(START).alias("ts"))
    for batch_ids in ([0, 1], [1, 2, 3, 3, 4, 5, 6]):
        index = DayIndex(folder, "ts timestamp", "ts", max_parts=3)
        for batch_id in batch_ids:
            [day] = index.add(batch_id, df)

    assert collect_tuples(index.read([day]), "batch") == [
        (batch_id,) for batch_id in range(7)
    ]
    assert collect_tuples(index.read([day], before=2), "batch") == [(0,), (1,)]
    assert len(index.read([day]).inputFiles()) == 3
    assert (folder / f"day={day}").names() == [
        "batch=0",
        "batch=1",
        "batch=5",
        "batch=6",
        "merged=4",
    ]

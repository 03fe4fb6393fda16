"""Test how applications handle sinks that reject writes."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error

from spillgate import ApplicationStopped, Client, jobs
from spillgate.jobs.applications.wiring import (
    build_application,
    run_on_log,
    read_application_output,
)
from spillgate.operators import positions
from spillgate.plans.deliveries import DEFAULT_DLQ, OUTPUT_TOPIC
from spillgate.sinks.folders import Folder
from spillgate.sinks.restrictions import RestrictedTopics
from spillgate.sources.tables import BOOKING_RECORDS
from spillgate.streaming.runner import SharedTables
from tests.support import (
    COLUMNS,
    START,
    assert_matches_sql,
    booking,
    make_record,
    collect_tuples,
    write_tables,
)


def make_restriction(
    restriction_id, topic, application_id, reason, max_records, start_minute, end_minute
):
    period = (
        None if minute is None else START + timedelta(minutes=minute)
        for minute in (start_minute, end_minute)
    )
    return dict(
        zip(
            COLUMNS["write_restrictions"],
            (restriction_id, topic, application_id, reason, max_records, *period),
        )
    )


def test_rejected_write_is_routed_published_or_stops_application(spark, tmp_path):
    restrictions = [
        make_restriction(
            1, OUTPUT_TOPIC, "Dispatch-Routed", "access_denied", None, 0, None
        ),
        make_restriction(2, OUTPUT_TOPIC, None, "sink_timeout", None, 2, 3),
        make_restriction(3, OUTPUT_TOPIC, None, "access_denied", None, 2, 3),
        make_restriction(
            4, DEFAULT_DLQ, "dispatch-fixed", "quota_exceeded", 1, 0, None
        ),
    ]
    records = [
        make_record(1, booking()),
        make_record(2, booking()),
        make_record(3, booking()),
        make_record(4, booking(2)),
        make_record(5, b"?"),
    ]
    data_dir = write_tables(
        tmp_path, booking_records=records * 2, write_restrictions=restrictions
    )
    result_df = jobs.deliveries_refusal_policy_stream(spark, data_dir)

    written_outcome = ("written", None, "DV-1TK-1", None)
    pinned_partition_rows = [
        (1, *written_outcome),
        (2, "dead_letter", 0, "DV-1", "sink_timeout"),
        (3, *written_outcome),
    ]
    pinned_partition_rows.append((5, "dead_letter", 0, "DV-1", "malformed_payload"))
    expected = {
        "dispatch-fixed": [
            (1, *written_outcome),
            (2, "dead_letter", None, "DV-1", "sink_timeout"),
            (3, *written_outcome),
            (5, "stopped", None, None, "quota_exceeded"),
        ],
        "dispatch-publisher": pinned_partition_rows,
        "dispatch-routed": pinned_partition_rows,
        "dispatch-strict": [
            (1, *written_outcome),
            (2, "stopped", None, None, "sink_timeout"),
        ],
    }
    assert collect_tuples(
        result_df,
        "application_id",
        "src_offset",
        "outcome",
        "out_partition",
        "out_key",
        "error_type",
    ) == [
        (application_id, *row)
        for application_id, rows in expected.items()
        for row in rows
    ]


def test_quota_persists_across_restarts_and_failed_record_is_retried(
    spark, folder, tmp_path
):
    def run(*offsets):
        data_dir = write_tables(
            tmp_path,
            booking_records=[make_record(offset, booking()) for offset in offsets],
        )
        return jobs.deliveries_refusal_policy_stream(
            spark, data_dir, folder.path, ["app=stop"], raise_on_stop=True
        )

    write_tables(
        tmp_path,
        write_restrictions=[
            make_restriction(1, OUTPUT_TOPIC, None, "quota_exceeded", 3, 0, None)
        ],
    )
    run(1, 2)
    with pytest.raises(
        ApplicationStopped, match="offset 4: quota_exceeded in production"
    ):
        run(2, 3, 4, 5)

    next((tmp_path / "write_restrictions.parquet").iterdir()).unlink()
    write_tables(
        tmp_path,
        write_restrictions=[
            make_restriction(1, OUTPUT_TOPIC, None, "quota_exceeded", 6, 0, None)
        ],
    )
    assert collect_tuples(run(5, 6), "src_offset", "outcome") == [
        (offset, "written") for offset in range(1, 7)
    ]


def test_client_send_error_is_handled_by_production_policy(folder, tmp_path):
    @contextmanager
    def connect():
        def send(address, message):
            if address == "locked":
                raise PermissionError()

        yield send

    application = replace(
        build_application(folder, "app", "publisher", "dlq"),
        gate=Client(col("payload.destination"), connect),
    )
    records = [make_record(1, booking(destination="locked")), make_record(2, booking())]
    run_on_log(application, write_tables(tmp_path, booking_records=records))
    assert collect_tuples(
        read_application_output(application), "out_topic", "error_type"
    ) == [("dlq", "access_denied"), (OUTPUT_TOPIC, None)]


def test_only_rejected_records_are_staged_twice_before_final_write(
    spark, tmp_path, monkeypatch
):
    written_offsets = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_offsets(writer, path):
        original_write(writer, path)
        table = pq.read_table(path.removeprefix("file:"))
        if {"msg_value", "out_value"} & set(table.column_names):
            written_offsets.extend(table["src_offset"].to_pylist())

    records = [
        make_record(1, booking()),
        make_record(2, booking()),
        make_record(3, booking(2)),
        make_record(4, b"?"),
    ]
    outage = make_restriction(1, OUTPUT_TOPIC, None, "sink_timeout", None, 2, 3)
    data_dir = write_tables(
        tmp_path, booking_records=records, write_restrictions=[outage]
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_offsets)
    jobs.deliveries_refusal_policy_stream(
        spark, data_dir, applications=["app=publisher"]
    )
    assert sorted(written_offsets) == [1, 1, 2, 2, 2, 4, 4]


def test_position_filter_is_selective_and_loses_no_records_when_saturated(
    spark, monkeypatch
):
    records_df = spark.range(1000).selectExpr(
        "int(id % 2) as src_partition", "id div 2 - 100 as src_offset"
    )
    duplicates_df = records_df.filter("src_partition = 1 and src_offset % 90 = 0")
    assert collect_tuples(
        positions.split_by_position_filter(records_df, duplicates_df)[0]
    ) == collect_tuples(duplicates_df)
    monkeypatch.setattr(positions, "FILTER_WORDS", 1)
    assert collect_tuples(
        positions.deduplicate_records(
            records_df.union(duplicates_df).union(duplicates_df)
        )
    ) == collect_tuples(records_df)


def test_batch_interrupted_between_sends_resumes_without_duplicates_or_gaps(
    spark, folder, tmp_path
):
    attempted_offsets = []

    class FlakyGate:
        def refusals(self, records_df, step):
            attempted_offsets.append(collect_tuples(records_df, "src_offset"))
            if len(attempted_offsets) == 2:
                raise ConnectionError("made-up crash")
            return records_df.selectExpr(
                "src_partition", "src_offset", "error as refusal"
            ).limit(0)

        def settle(self, handled, step):
            pass

    def append_and_read(*records):
        return BOOKING_RECORDS.read(
            spark, write_tables(tmp_path, booking_records=records)
        )

    application = replace(
        build_application(folder, "app", "fixed", "dlq"), gate=FlakyGate()
    )
    with pytest.raises(ConnectionError):
        application.catch_up(
            append_and_read(make_record(1, booking()), make_record(2, b"?"))
        )
    for log_df in [append_and_read(make_record(3, booking()))] * 2:
        application.catch_up(log_df)
    assert attempted_offsets == [[(1,)], [(2,)], [(2,)], [(3,)], []]
    assert collect_tuples(read_application_output(application), "src_offset") == [
        (1,),
        (2,),
        (3,),
    ]


def test_applications_decode_shared_batch_once_and_read_dead_letters_separately(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet
    original_settle = RestrictedTopics.settle
    barrier = Barrier(4, timeout=300)

    def explain_and_write(writer, path):
        plans.append(
            (
                path,
                writer._df._jdf.queryExecution().optimizedPlan().toString(),
                writer._df.inputFiles(),
            )
        )
        original_write(writer, path)

    def settle_after_barrier(gate, handled, step):
        barrier.wait()
        original_settle(gate, handled, step)

    data_dir = write_tables(
        tmp_path,
        booking_records=[make_record(1, booking()), make_record(2, b"?")],
        write_restrictions=[],
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(RestrictedTopics, "settle", settle_after_barrier)
    assert jobs.deliveries_refusal_policy_stream(spark, data_dir).count() == 8
    assert sum("from_json(" in plan for _, plan, _ in plans) == 1
    [(plan, files)] = [
        (plan, files) for path, plan, files in plans if "/published/" in path
    ]
    assert any("/status=dead/" in file for file in files) and "NOT (status" not in plan


@pytest.mark.parametrize(
    "values",
    [[booking(), None, b"", booking(None), booking(), booking(2)], [booking(2)]],
)
def test_shared_batch_handles_null_empty_and_duplicate_records(spark, tmp_path, values):
    records = [
        make_record(offset, value, partition=partition, key=key)
        for partition, key in enumerate([None, ""])
        for offset, value in enumerate(values)
    ]
    restrictions = [
        make_restriction(1, OUTPUT_TOPIC, None, "quota_exceeded", 1, 0, None),
        make_restriction(
            2, DEFAULT_DLQ, "dispatch-fixed", "quota_exceeded", 2, 0, None
        ),
    ]
    data_dir = write_tables(
        tmp_path, booking_records=records * 2, write_restrictions=restrictions
    )
    result_df = jobs.deliveries_refusal_policy_stream(spark, data_dir)
    assert_matches_sql(result_df, "deliveries_refusal_policy_stream", data_dir)


def test_applications_do_not_share_batch_when_input_files_or_offsets_differ(
    spark, folder, tmp_path
):
    def run(offsets, *applications):
        data_dir = write_tables(
            tmp_path,
            booking_records=[make_record(offset, booking()) for offset in offsets],
        )
        return jobs.deliveries_refusal_policy_stream(
            spark, data_dir, folder.path, applications
        )

    outages = [
        make_restriction(n, OUTPUT_TOPIC, name, "sink_timeout", None, n, n + 1)
        for n, name in [(2, "a"), (3, "b")]
    ]
    write_tables(tmp_path, write_restrictions=outages)
    run([1, 2, 3], "a=stop", "b=stop")
    result_df = run([4], "a=fixed", "b=fixed", "c=fixed")
    assert collect_tuples(result_df, "application_id", "src_offset") == [
        (name, n) for name in "abc" for n in (1, 2, 3, 4)
    ]
    assert collect_tuples(
        result_df.filter("outcome != 'written'"), "application_id", "src_offset"
    ) == [("a", 2), ("b", 3)]


def test_shared_table_recovers_from_failed_write_and_is_deleted_on_last_release(spark):
    shared_tables = SharedTables(spark)
    df = spark.range(2).selectExpr("id", "id % 2 as kind")
    failing_df = df.filter(raise_error("made-up crash").isNull())
    with pytest.raises(Exception, match="made-up crash"), shared_tables.stored(
        "key", failing_df, "kind"
    ):
        pass
    with shared_tables.stored("key", df, "kind") as first_df:
        with shared_tables.stored("key", df, "kind") as second_df:
            assert sorted(second_df.inputFiles()) == sorted(first_df.inputFiles())
        assert collect_tuples(first_df) == [(0, 0), (1, 1)]
    assert not any(Folder(spark, file).exists() for file in first_df.inputFiles())

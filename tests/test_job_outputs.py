"""Tests for the persisted outputs and rerun behavior of batch jobs."""

import errno
import json
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import array_size, col, lit, when, year

from spillgate import jobs
from spillgate.functions import headers
from spillgate.jobs.letters.hand_over import export_dead_letters, import_dead_letters
from spillgate.operators.positions import DLQ_POSITION_COLUMNS
from spillgate.plans.deliveries import DELIVERY_FLOW, OUTPUT_TOPIC
from spillgate.plans.flow import Flow
from spillgate.sinks.clients import deliver
from spillgate.sinks.tables import VersionedTable
from spillgate.sources.tables import BOOKING_OUTBOX, BOOKING_RECORDS, DEAD_LETTERS
from tests.support import (
    START,
    assert_matches_sql,
    booking,
    make_dead_letter,
    make_records_df,
    make_record,
    collect_tuples,
    write_tables,
)


def stored(folder, table_name):
    return VersionedTable(folder / table_name).read()


def make_attempt_headers(count):
    return [{"key": "dlt-original-topic", "value": "in"}] * count


@pytest.mark.parametrize(
    "job, table",
    [("deliveries_routed_backfill", "topics"), ("split_default_dlq", "letters")],
)
def test_rerun_overwrites_previous_output(spark, folder, awkward_data, job, table):
    getattr(jobs, job)(spark, awkward_data, folder.path)
    first_run_rows = collect_tuples(stored(folder, table))
    assert_matches_sql(
        getattr(jobs, job)(spark, awkward_data, folder.path), job, awkward_data
    )
    assert collect_tuples(stored(folder, table)) == first_run_rows


def test_backfill_with_missing_records_is_not_published(
    spark, folder, tmp_path, monkeypatch
):
    original_encode = Flow.encode
    monkeypatch.setattr(
        Flow, "encode", lambda *args: original_encode(*args).filter("error is null")
    )
    data_dir = write_tables(
        tmp_path, booking_records=[make_record(n, booking(n * 9)) for n in (-1, 1, 2)]
    )
    with pytest.raises(RuntimeError, match="read 3 records, but .* add up to 2"):
        jobs.deliveries_routed_backfill(spark, data_dir, folder.path)
    assert not VersionedTable(folder / "topics").exists()


def test_upsert_is_idempotent(spark, folder, awkward_data):
    first_run_df = jobs.upsert_delivery_snapshot(spark, awkward_data, folder.path)
    rerun_df = jobs.upsert_delivery_snapshot(spark, awkward_data, folder.path)
    assert collect_tuples(rerun_df) == collect_tuples(
        first_run_df.withColumn("change", lit("unchanged"))
    )
    dead_letters_df = jobs.dead_letter_routes(spark, awkward_data).distinct()
    assert (folder / "dead_letters").read().count() == dead_letters_df.count()


def test_upsert_from_another_log_preserves_existing_rows_and_dead_letters(
    spark, folder, tmp_path
):
    for day in (1, 2):
        records = [
            make_record(10 * day, booking(delivery=f"DV-{day}")),
            make_record(10 * day + 1, b"?"),
        ]
        data_dir = write_tables(
            tmp_path / f"day{day}", booking_records=records, delivery_snapshot=[]
        )
        merged_df = jobs.upsert_delivery_snapshot(spark, data_dir, folder.path)
    assert collect_tuples(merged_df, "delivery_id", "change") == [
        ("DV-1", "unchanged"),
        ("DV-2", "inserted"),
    ]
    assert collect_tuples((folder / "dead_letters").read(), "src_offset") == [
        (11,),
        (21,),
    ]


def test_purge_stores_only_retained_dead_letters_and_is_idempotent(
    spark, folder, awkward_data
):
    retained_count = sum(
        row.kept
        for row in jobs.dead_letter_retention_purge(
            spark, awkward_data, folder.path
        ).collect()
    )
    stored_df = (folder / "letters").read().drop("version")
    assert (
        stored_df.count()
        == stored_df.intersect(DEAD_LETTERS.read(spark, awkward_data)).count()
        == retained_count
    )
    rerun_rows = jobs.dead_letter_retention_purge(
        spark, awkward_data, folder.path
    ).collect()
    assert (
        sum(row.kept for row in rerun_rows),
        sum(row.purged for row in rerun_rows),
    ) == (retained_count, 0)
    assert (folder / "letters").read().count() == retained_count and stored(
        folder, "superseded"
    ).isEmpty()

    jobs.dead_letter_retention_purge(
        spark, awkward_data, folder.path, as_of=START + timedelta(days=99)
    )
    assert collect_tuples(stored(folder, "superseded")) == [
        (f"{folder.path}/letters/version=2",)
    ]


def test_replay_processes_each_dead_letter_once_and_appends_failure_headers(
    spark, folder, tmp_path
):
    dead_letters = [
        make_dead_letter(0, booking(), headers=make_attempt_headers(2)),
        make_dead_letter(1, booking(2)),
        make_dead_letter(2, b"?", headers=make_attempt_headers(1)),
    ]
    jobs.replay_dead_letters(
        spark, write_tables(tmp_path, dead_letters=dead_letters), folder.path
    )
    second_batch = [
        dead_letters[0],
        make_dead_letter(3, booking(), headers=make_attempt_headers(3)),
    ]
    jobs.replay_dead_letters(
        spark, write_tables(tmp_path, dead_letters=second_batch), folder.path
    )
    assert collect_tuples(
        (folder / "replays").read(),
        "src_offset",
        "run",
        "status",
        array_size("headers"),
    ) == [
        (0, 1, "accepted", 2),
        (1, 1, "filtered", None),
        (2, 1, "dead", 8),
        (3, 2, "parked", 3),
    ]


def test_collected_dead_letters_are_readable_by_downstream_jobs(
    spark, folder, tmp_path
):
    for batch in (
        [
            make_record(1, booking(-1)),
            make_record(2, booking()),
            make_record(7, b"?", partition=5),
        ],
        [make_record(1, booking(-1)), make_record(3, b"?")],
    ):
        jobs.collect_dead_letters(
            spark, write_tables(tmp_path, booking_records=batch), folder.path
        )
    collected_df = DEAD_LETTERS.read(spark, folder.path)
    assert collect_tuples(
        collected_df,
        *DLQ_POSITION_COLUMNS,
        headers.last(headers.APPLICATION),
        year("ts") > START.year,
    ) == [
        ("default-dlq-topic", 0, 0, "dispatch-routed", True),
        ("default-dlq-topic", 0, 1, "dispatch-routed", True),
        ("invalid-delivery-dlq-topic", 0, 0, "dispatch-routed", True),
    ]
    replayed_df = jobs.replay_dead_letters(spark, folder.path)
    assert collect_tuples(replayed_df, "dlq_offset", "attempts", "status") == [
        (0, 1, "dead"),
        (0, 1, "dead"),
        (1, 1, "dead"),
    ]
    assert collect_tuples(
        jobs.stream_letter_registry_upsert(spark, folder.path), "origin_offset"
    ) == [("1",), ("3",), ("7",)]


def test_failed_repair_preserves_original_bytes(spark, folder, tmp_path):
    dead_letters = [make_dead_letter(0, booking(None)), make_dead_letter(1, b"?")]
    repair = {"decided_at": START, "verdict": "repair", "fix_number_of_tires": 11}
    decisions = [
        {**row, **repair, "decision_id": row["dlq_offset"]} for row in dead_letters
    ]
    jobs.repair_and_replay(
        spark,
        write_tables(tmp_path, dead_letters=dead_letters, triage_decisions=decisions),
        folder.path,
    )
    assert collect_tuples(
        stored(folder, "repairs"), "out_topic", "out_key", "out_value"
    ) == [
        (OUTPUT_TOPIC, b"DV-1TK-1", booking(11)),
        ("repair-quarantine-topic", b"DV-1", b"?"),
    ]


def test_quarantine_tables_store_complete_rows(spark, folder, awkward_data):
    records_df = BOOKING_RECORDS.read(spark, awkward_data)
    outbox_df = BOOKING_OUTBOX.read(spark, awkward_data)
    jobs.compact_booking_log(spark, awkward_data, folder.path)
    assert collect_tuples(stored(folder, "quarantine")) == collect_tuples(
        records_df.filter("msg_key is null").distinct()
    )
    assert stored(folder, "compacted").drop("versions").exceptAll(records_df).isEmpty()

    jobs.validate_typed_bookings(spark, awkward_data, folder.path)
    assert collect_tuples(
        stored(folder, "bookings"), *outbox_df.columns
    ) == collect_tuples(outbox_df)

    undeliverable_df = jobs.dlq_fallback_delivery(
        spark, awkward_data, folder.path
    ).filter("final_topic is null")
    assert collect_tuples(stored(folder, "quarantine"), "failure_id") == collect_tuples(
        undeliverable_df, "failure_id"
    )


def test_export_import_round_trip_preserves_bytes_and_quarantines_corrupt_lines(
    spark, folder, awkward_data
):
    invalid_utf8_key = lit(b"\xff\x00").cast("string")
    dead_letters_df = DEAD_LETTERS.read(spark, awkward_data).withColumn(
        "msg_key",
        when(col("msg_key") == "a", invalid_utf8_key).otherwise(col("msg_key")),
    )
    export_dead_letters(dead_letters_df, folder / "files")
    # Add synthetic corrupt lines to the export.
    json_prefix = '{"dlq_topic":"t","dlq_partition":0,"dlq_offset":0,"epoch_micros":0'
    corrupt_lines = [
        json_prefix,
        json_prefix + "}{}",
        json_prefix + ',"value":{"hex":"xyz"}}',
        "{}",
    ]
    Path(folder.path, "files/dlq_topic=default-dlq-topic/edited.txt").write_text(
        "\n".join(corrupt_lines)
    )

    imported_df = import_dead_letters(folder / "files", folder / "loaded")
    comparison_columns = [
        *DLQ_POSITION_COLUMNS,
        "ts",
        col("msg_key").cast("binary"),
        "msg_value",
        "headers",
    ]
    assert collect_tuples(imported_df, *comparison_columns) == collect_tuples(
        dead_letters_df, *comparison_columns
    )
    assert collect_tuples(
        stored(folder, "loaded").filter("kind = 'unreadable'"), "source.line"
    ) == sorted(zip(corrupt_lines))


def test_output_partitions_depend_only_on_key_and_are_balanced(spark, tmp_path):
    values = [booking(delivery=f"DV-{number // 2}") for number in range(4_000)] + [
        b"?",
        booking(-1),
        booking(None),
    ]
    partition_counts = {
        OUTPUT_TOPIC: 4,
        "default-dlq-topic": 4,
        "invalid-delivery-dlq-topic": 0,
    }
    data_dir = write_tables(
        tmp_path,
        booking_records=[
            make_record(offset, value, partition=offset % 3)
            for offset, value in enumerate(values)
        ]
        * 2,
        topic_settings=[
            {"topic": topic, "partition_count": count}
            for topic, count in partition_counts.items()
        ],
    )
    assignments = collect_tuples(
        jobs.assign_output_partitions(spark, data_dir),
        "out_topic",
        "out_key",
        "out_partition",
    )
    assert len(assignments) == len(values)
    assert {
        partition for topic, _, partition in assignments if topic != OUTPUT_TOPIC
    } == {0}
    keys_per_partition = Counter(
        partition for topic, _, partition in set(assignments) if topic == OUTPUT_TOPIC
    )
    assert keys_per_partition.total() == 2_000
    assert all(375 <= keys_per_partition[partition] <= 625 for partition in range(4))


def test_sink_errors_fail_only_affected_records(spark):
    errors_by_address = {
        "locked": PermissionError(),
        "slow": TimeoutError(),
        "full": OSError(errno.EDQUOT, "quota"),
    }

    @contextmanager
    def connect():
        def send(address, message):
            if address in errors_by_address:
                raise errors_by_address[address]

        yield send

    values = [
        *(booking(destination=name) for name in [*errors_by_address, "open"]),
        booking(1, destination="locked"),
    ]
    delivered_df = deliver(
        DELIVERY_FLOW.outcomes(make_records_df(spark, values)),
        col("payload.destination"),
        connect,
    )
    assert collect_tuples(
        delivered_df, "src_offset", "status", "error.phase", "error.type"
    ) == [
        (0, "dead", "production", "access_denied"),
        (1, "dead", "production", "sink_timeout"),
        (2, "dead", "production", "quota_exceeded"),
        (3, "accepted", None, None),
        (4, "filtered", None, None),
    ]


def test_bookings_rejected_by_storage_become_dead_letters(spark, tmp_path):
    inboxes_dir = tmp_path / "inboxes"
    inboxes_dir.mkdir()
    (inboxes_dir / "to-Blocked").write_text("a file where a folder should be")
    destinations = ["a/b", None, "Blocked", "x" * 300]
    data_dir = write_tables(
        tmp_path,
        booking_records=[
            make_record(n, booking(destination=dest))
            for n, dest in enumerate(destinations)
        ],
    )
    jobs.sink_refusal_capture(
        spark, data_dir, str(tmp_path / "out"), inboxes_dir.as_uri()
    )
    write_tables(
        tmp_path, booking_records=[make_record(4, booking(destination="a/b"))] * 2
    )
    receipts_df = jobs.sink_refusal_capture(
        spark, data_dir, str(tmp_path / "out"), inboxes_dir.as_uri()
    )
    assert collect_tuples(
        receipts_df, "src_offset", "outcome", "out_topic", "phase"
    ) == [
        (0, "written", OUTPUT_TOPIC, None),
        (1, "written", OUTPUT_TOPIC, None),
        (2, "dead_letter", "default-dlq-topic", "production"),
        (3, "dead_letter", "default-dlq-topic", "production"),
        (4, "written", OUTPUT_TOPIC, None),
    ]
    files = inboxes_dir.glob("*/*.jsonl")
    records = [
        (file.parent.name, json.loads(line))
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert sorted(
        (record["src_offset"], inbox, record["key"], record["value"]["destination"])
        for inbox, record in records
    ) == [
        (0, "to-a%2Fb", "DV-1TK-1", "a/b"),
        (1, "unaddressed", "DV-1TK-1", None),
        (4, "to-a%2Fb", "DV-1TK-1", "a/b"),
    ]


def test_outbox_relay_appends_only_new_bookings_and_traces_each_outcome(
    spark, folder, tmp_path
):
    def make_outbox_row(booking_id, tire_count, delivery_id="DV-1"):
        fields = {
            "delivery_id": delivery_id,
            "truck_id": "TK-1",
            "number_of_tires": tire_count,
            "destination": "Norhaven",
        }
        return {"booking_id": booking_id, "booked_at": START, **fields}

    for batch in (
        [make_outbox_row(9, 18), make_outbox_row(5, 18), make_outbox_row(7, 2)],
        [make_outbox_row(1, -1), make_outbox_row(2, 18, None)],
    ):
        outcomes_df = jobs.outbox_relay_end_to_end(
            spark,
            write_tables(tmp_path, booking_outbox=batch),
            folder.path,
            partition_count=1,
        )
    assert collect_tuples(
        outcomes_df, "booking_id", "src_offset", "status", "out_topic", "out_key"
    ) == [
        (1, 3, "dead", "invalid-delivery-dlq-topic", "DV-1"),
        (2, 4, "dead", "select-key-processor-dlq-topic", None),
        (5, 0, "accepted", OUTPUT_TOPIC, "DV-1TK-1"),
        (7, 1, "filtered", None, None),
        (9, 2, "accepted", OUTPUT_TOPIC, "DV-1TK-1"),
    ]
    assert collect_tuples(outcomes_df.filter("booking_id = 5"), "value_hex") == [
        (booking().hex().upper(),)
    ]


def test_outbox_relay_partitions_by_key_with_contiguous_offsets(
    spark, medium_data, empty_data
):
    rows = collect_tuples(
        jobs.outbox_relay_end_to_end(spark, medium_data),
        "src_partition",
        "booking_id",
        "src_offset",
        "msg_key",
    )
    assert [row[2] for row in rows] == [
        n for p in range(12) for n in range(sum(row[0] == p for row in rows) or 1)
    ]
    key_partition_pairs = {
        (key, partition) for partition, _, _, key in rows if key is not None
    }
    assert len(key_partition_pairs) == len(dict(key_partition_pairs))
    assert jobs.outbox_relay_end_to_end(spark, empty_data).isEmpty()

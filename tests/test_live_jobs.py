"""Live jobs give the same tables whatever the batch boundaries, restarts and repeated batches."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from spillgate import jobs
from spillgate.operators.positions import DLQ_POSITION_COLUMNS, POSITION_COLUMNS
from spillgate.sinks.folders import Folder
from spillgate.sinks.topics import TopicTables
from spillgate.sources.tables import BOOKING_RECORDS
from spillgate.streaming.tables import KeyedTable
from tests import awkward
from tests.support import (
    START,
    assert_matches_sql,
    booking,
    make_dead_letter,
    make_record,
    collect_tuples,
    write_tables,
)

OFFSET_ORDERED_JOBS = [
    "stream_drop_resends",
    "stream_late_record_quarantine",
    "stream_circuit_breaker",
]
STREAMING_JOBS = [name for name in jobs.__all__ if name.startswith("stream_")]
NUM_BATCHES = 3


def make_input_batches(in_offset_order):
    """Yield the edge-case tables in batches, either shuffled or in offset order per partition."""
    tables = awkward.generate_tables(seed=1)
    for batch_id in range(NUM_BATCHES):
        batch_tables = {name: tables[name][batch_id::NUM_BATCHES] for name in tables}
        if in_offset_order:
            batch_tables["booking_records"] = []
            for partition in awkward.FIRST_OFFSETS:
                partition_rows = [
                    row
                    for row in tables["booking_records"]
                    if row["src_partition"] == partition
                ]
                partition_rows.sort(key=itemgetter("src_offset"))
                start, end = (
                    len(partition_rows) * i // NUM_BATCHES
                    for i in (batch_id, batch_id + 1)
                )
                batch_tables["booking_records"] += reversed(
                    partition_rows[max(start - 1, 0) : end]
                )
        yield batch_tables


def remove_checkpoint_commit(output_dir, batch_id):
    """Simulate a crash just before Spark commits the batch to the checkpoint."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        for commit in Path(output_dir).glob(f"*checkpoint/commits/{name}"):
            commit.unlink()


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Each job's data folder, output and result after a restart for every piece and one repeated batch."""

    def run(job, base_dir):
        output_dir = str(base_dir / "out")
        for batch_id, batch_tables in enumerate(
            make_input_batches(job in OFFSET_ORDERED_JOBS)
        ):
            data_dir = write_tables(base_dir / "in", **batch_tables)
            result_df = getattr(jobs, job)(spark, data_dir, output_dir)
            if batch_id == 1:
                remove_checkpoint_commit(output_dir, batch_id)
        return data_dir, Folder(spark, output_dir), result_df

    with ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job))
            for job in STREAMING_JOBS
        }


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_restarts_and_batch_replay_do_not_change_result(runs, job):
    data_dir, _, result_df = runs[job].result()
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, job, data_dir)


def test_only_deduplicated_messages_are_written(runs):
    _, output, deduped_df = runs["stream_drop_resends"].result()
    written_df = TopicTables(output / "topics").read()
    assert collect_tuples(written_df, *POSITION_COLUMNS) == collect_tuples(
        deduped_df.filter("status != 'filtered'"), *POSITION_COLUMNS
    )


def test_late_and_on_time_records_are_forwarded_with_original_bytes(spark, runs):
    data_dir, output, late_df = runs["stream_late_record_quarantine"].result()
    records_df = BOOKING_RECORDS.read(spark, data_dir).distinct()
    written_df = TopicTables(output / "topics").read()
    assert collect_tuples(written_df, *POSITION_COLUMNS, "out_value") == collect_tuples(
        records_df, *POSITION_COLUMNS, "msg_value"
    )
    on_time_df = records_df.join(late_df, list(POSITION_COLUMNS), "left_anti")
    assert collect_tuples(
        written_df.filter("error is null"), *POSITION_COLUMNS, "headers"
    ) == collect_tuples(on_time_df, *POSITION_COLUMNS, "headers")


def test_circuit_breaker_writes_nothing_past_halt_offset(runs):
    _, output, breakers_df = runs["stream_circuit_breaker"].result()
    written_df = TopicTables(output / "topics").read()
    assert (
        written_df.join(breakers_df, "src_partition")
        .filter("src_offset > halt_offset")
        .isEmpty()
    )
    assert written_df.count() == sum(
        row.accepted + row.dead for row in breakers_df.collect()
    )


def test_every_dead_letter_is_registered_or_quarantined(spark, runs):
    data_dir, output, registry_df = runs["stream_letter_registry_upsert"].result()
    registered_count = sum(row.letters for row in registry_df.collect())
    assert (
        registered_count + (output / "quarantine").read().count()
        == jobs.read_dead_letters(spark, data_dir).count()
    )
    assert any(
        Path(output.path, "checkpoint/state").rglob("*.changelog")
    ), "the state is not kept on disk"


def test_escalation_table_contains_overdue_dead_letters(runs):
    _, output, triage_df = runs["stream_triage_deadline"].result()
    schema = "dlq_topic string, dlq_partition int, dlq_offset bigint"
    escalations_df = KeyedTable(
        output / "escalations", schema, DLQ_POSITION_COLUMNS
    ).read()
    assert collect_tuples(escalations_df) == collect_tuples(
        triage_df.filter("overdue"), *DLQ_POSITION_COLUMNS
    )


def test_consecutive_failure_count_carries_across_batches(spark, folder, tmp_path):
    for offsets in ([1, 2, 3], [70_000], [70_001, 200_000, 200_001]):
        records = [
            make_record(offset, booking() if offset == 1 else None, minute=0)
            for offset in offsets
        ]
        breakers_df = jobs.stream_circuit_breaker(
            spark, write_tables(tmp_path, booking_records=records), folder.path
        )
    assert collect_tuples(breakers_df) == [(0, 200_000, 1, 0, 5, 1)]


def test_late_report_merges_two_incidents(spark, folder, tmp_path):
    def run_batch(*minutes):
        source = {"application_id": "app", "src_partition": 0, "src_offset": 0}
        reports = [
            {**source, "failure_id": n, "failed_at": START + timedelta(minutes=n)}
            for n in minutes
        ]
        data_dir = write_tables(tmp_path, failure_reports=reports)
        return collect_tuples(
            jobs.stream_failure_incidents(spark, data_dir, folder.path), "failures"
        )

    assert run_batch(0, 20, 21) == [(1,), (2,)]
    assert run_batch(10) == [(4,)]


def test_out_of_order_record_is_quarantined_unless_duplicate(spark, folder, tmp_path):
    for offsets in ([5, 6], [1, 2, 2, 5, 7]):
        data_dir = write_tables(
            tmp_path,
            booking_records=[make_record(offset, booking()) for offset in offsets],
        )
        jobs.stream_late_record_quarantine(spark, data_dir, folder.path)
    assert collect_tuples(TopicTables(folder / "topics").read(), "src_offset") == [
        (5,),
        (6,),
        (7,),
    ]
    assert collect_tuples(
        (folder / "out_of_order").read(), "src_offset", "msg_value"
    ) == [(1, booking()), (2, booking())]


def test_dead_letter_is_escalated_only_after_deadline(spark, folder, tmp_path):
    def run_batch_at(hours, offset):
        data_dir = write_tables(
            tmp_path,
            dead_letters=[make_dead_letter(offset, None, minute=60 * hours)],
            triage_decisions=[],
        )
        jobs.stream_triage_deadline(
            spark, data_dir, folder.path, clock=lambda: START + timedelta(hours=hours)
        )
        return collect_tuples(
            KeyedTable(
                folder / "escalations", "dlq_offset bigint", ["dlq_offset"]
            ).read()
        )

    assert run_batch_at(0, offset=1) == []
    assert run_batch_at(25, offset=2) == [(1,)]


def test_batch_writes_only_newly_opened_or_resolved_failures(spark, folder, tmp_path):
    backlog = [
        make_record(offset, None, key="hot", minute=60 * offset)
        for offset in range(720)
    ]
    late_records = [
        make_record(1000, booking(), key="hot", minute=90),
        make_record(1001, b"?", key="hot", minute=99_999),
        backlog[400],
    ]
    for records in (backlog, late_records):
        unresolved_df = jobs.stream_unresolved_keys(
            spark, write_tables(tmp_path, booking_records=records), folder.path
        )
    assert collect_tuples(unresolved_df) == [
        ("hot", 719, START + timedelta(hours=2), "malformed_payload")
    ]
    changes_df = (folder / "open_failures/changes=1").read()
    assert collect_tuples(changes_df, "place.src_offset", "present") == [
        (0, False),
        (1, False),
        (1001, True),
    ]


def test_manifest_is_published_once_as_soon_as_all_stops_are_booked(
    spark, folder, tmp_path
):
    def make_manifest(offset, *delivery_ids):
        stops = [
            {"deliveryId": delivery_id, "numberOfTires": 10}
            for delivery_id in delivery_ids
        ]
        value = json.dumps(
            {"manifestId": f"M{offset}", "truck": {"truckId": "T"}, "stops": stops}
        ).encode()
        return make_record(offset, value) | {"topic": "manifests"}

    def run_batch(bookings, manifests):
        data_dir = write_tables(
            tmp_path, booking_records=bookings, manifest_records=manifests
        )
        return [
            row[2:]
            for row in collect_tuples(
                jobs.manifests_await_bookings_stream(spark, data_dir, folder.path)
            )
        ]

    bookings = [
        make_record(1, booking(2, delivery="a")),
        make_record(2, b"?", key="b"),
        make_record(3, booking(delivery="")),
    ]
    manifests = [
        make_manifest(1, "a", "a"),
        make_manifest(2, "a", "b", "c"),
        make_manifest(3, "", None, "c"),
        make_manifest(4),
    ]
    manifests.append(make_manifest(5) | {"msg_value": None})
    assert run_batch(bookings, manifests) == [
        ("M1T", "released", 2, 0, 0),
        ("M2T", "held", 1, 1, 1),
        ("M3T", "held", 0, 0, 3),
    ]

    remove_checkpoint_commit(folder.path, 0)
    new_bookings = [
        make_record(4, booking(-1, delivery="a")),
        make_record(5, booking(delivery="b")),
        make_record(6, booking(delivery="c")),
    ]
    assert run_batch(bookings + new_bookings, manifests) == [
        ("M1T", "released", 2, 0, 0),
        ("M2T", "released", 3, 0, 0),
        ("M3T", "held", 1, 0, 2),
    ]
    assert collect_tuples(
        TopicTables(folder / "topics").read(),
        "batch",
        "out_topic",
        "src_topic",
        "src_offset",
    ) == [
        (0, "accepted-manifest-topic", "manifests", 1),
        (0, "default-dlq-topic", "delivery-booked-topic", 2),
        (0, "default-dlq-topic", "manifests", 5),
        (1, "accepted-manifest-topic", "manifests", 2),
        (1, "invalid-delivery-dlq-topic", "delivery-booked-topic", 4),
    ]
    pending_table = KeyedTable(
        folder / "awaited",
        "src_offset bigint, delivery_id string",
        ["src_offset", "delivery_id"],
    )
    assert collect_tuples(pending_table.read()) == [(3, None), (3, "")]


def test_null_and_empty_messages_are_deduplicated_in_first_batch_and_after_restart(
    spark, folder, tmp_path
):
    messages = [(key, value) for key in (None, "") for value in (None, b"", booking())]
    for start_offset in (0, 100):
        records = [
            make_record(start_offset + n, value, key=key, minute=0)
            for n, (key, value) in enumerate(messages * 2)
        ]
        deduped_df = jobs.stream_drop_resends(
            spark, write_tables(tmp_path, booking_records=records * 2), folder.path
        )
        assert collect_tuples(deduped_df, "src_offset", "msg_key") == [
            (n, key) for n, (key, _) in enumerate(messages)
        ]
    assert TopicTables(folder / "topics").read().count() == len(messages)

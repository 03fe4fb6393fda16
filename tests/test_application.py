"""Tests for streaming applications across batches, stops, crashes and restarts."""

import json
import re
import threading
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array_join, json_object_keys, to_json

from spillgate import jobs
from spillgate.jobs.applications.wiring import (
    build_application,
    read_application_output,
)
from spillgate.operators.routing import Topic, destination_of
from spillgate.plans.deliveries import DELIVERY_FLOW, DELIVERY_RULES, OUTPUT_TOPIC
from spillgate.plans.manifests import MANIFEST_SCHEMA
from spillgate.plans.policies import Policies, Publisher
from spillgate.sinks.topics import Step, TopicTables, to_kafka
from spillgate.sources.logs import KafkaLog, StoredLog, from_kafka
from spillgate.sources.tables import BOOKING_RECORDS
from spillgate.streaming.application import ApplicationStopped
from tests import json_model
from tests.support import (
    START,
    assert_matches_sql,
    booking,
    read_rows,
    make_record,
    collect_tuples,
    write_tables,
)

SOUND = booking()
SMALL = booking(2)
NEGATIVE = booking(-1)
GARBLED = b"?"


class CrashingSink:
    """A sink that raises ConnectionError, after writing to the wrapped sink if one is given."""

    def __init__(self, sink=None):
        self.sink = sink

    def write(self, df, step):
        if self.sink:
            self.sink.write(df, step)
        raise ConnectionError("made-up crash")


@pytest.fixture
def arrive(tmp_path):
    """Return a function that appends a file of (partition, offset, value) records to a log read one file per batch."""

    def append_records(*records):
        rows = [
            make_record(offset, value, partition=partition)
            for partition, offset, value in records
        ]
        return StoredLog(
            BOOKING_RECORDS.path(write_tables(tmp_path, booking_records=rows)),
            batch_bytes=1,
        )

    return append_records


def collect_written_rows(application):
    return collect_tuples(
        read_application_output(application), "src_partition", "src_offset", "out_topic"
    )


def test_restart_processes_only_new_files(folder, arrive):
    build_application(folder, "app", "fixed", "dlq").run(
        arrive((0, 1, SOUND), (0, 2, GARBLED))
    )
    restarted_app = build_application(folder, "app", "fixed", "dlq")
    restarted_app.run(arrive((0, 2, GARBLED), (0, 3, SMALL), (1, 1, SOUND)))
    assert collect_written_rows(restarted_app) == [
        (0, 1, OUTPUT_TOPIC),
        (0, 2, "dlq"),
        (0, 2, "dlq"),
        (1, 1, OUTPUT_TOPIC),
    ]
    assert collect_tuples(
        restarted_app.progress.positions(), "src_partition", "next_offset"
    ) == [(0, 4), (1, 2)]


def test_stop_blocks_partition_until_error_policy_is_configured(folder, arrive):
    arrive((0, 3, SOUND), (0, 2, NEGATIVE), (0, 1, SOUND), (1, 1, SOUND))
    log = arrive((0, 4, GARBLED), (1, 2, SOUND), (2, 9, GARBLED))
    for _ in range(2):
        fail_fast_app = build_application(folder, "app", "stop")
        with pytest.raises(
            ApplicationStopped,
            match="partition 0, offset 2: invalid_delivery in processing",
        ) as exc_info:
            fail_fast_app.run(log)
        assert collect_tuples(exc_info.value.stops, "src_partition", "src_offset") == [
            (0, 2),
            (2, 9),
        ]
        assert collect_written_rows(fail_fast_app) == [
            (0, 1, OUTPUT_TOPIC),
            (1, 1, OUTPUT_TOPIC),
            (1, 2, OUTPUT_TOPIC),
        ]

    previous_rows = collect_written_rows(fail_fast_app)
    dlq_app = build_application(folder, "app", "fixed", "dlq")
    dlq_app.run(log)
    assert collect_written_rows(dlq_app) == sorted(
        [
            *previous_rows,
            (0, 2, "dlq"),
            (0, 3, OUTPUT_TOPIC),
            (0, 4, "dlq"),
            (2, 9, "dlq"),
        ]
    )


def test_source_duplicates_are_preserved_across_stop_and_restart(folder, arrive):
    fail_fast_app = build_application(folder, "app", "stop")
    for batch in (
        [(0, 1, SOUND), (0, 2, SOUND), (1, 1, GARBLED)],
        [(0, 2, SOUND), (0, 3, SOUND), (1, 1, GARBLED)],
    ):
        with pytest.raises(ApplicationStopped):
            fail_fast_app.run(log := arrive(*batch))
    assert [row[:2] for row in collect_written_rows(fail_fast_app)] == [
        (0, 1),
        (0, 2),
        (0, 2),
        (0, 3),
    ]

    dlq_app = build_application(folder, "app", "fixed", "dlq")
    with pytest.raises(ConnectionError):
        replace(dlq_app, sink=CrashingSink(dlq_app.sink)).run(log)
    dlq_app.run(arrive((0, 3, SOUND), (1, 2, SOUND)))
    assert [row[:2] for row in collect_written_rows(dlq_app)] == [
        (0, 1),
        (0, 2),
        (0, 2),
        (0, 3),
        (0, 3),
        (1, 1),
        (1, 1),
        (1, 2),
    ]


def test_partial_batch_write_is_detected(spark, folder, arrive):
    output_df = DELIVERY_FLOW.apply(
        spark.read.parquet(arrive((0, 1, SOUND), (0, 2, GARBLED)).path), DELIVERY_RULES
    )
    for _ in range(2):
        TopicTables(folder).write(output_df, Step(1, 0))
    next(Path(folder.path).rglob("*.parquet")).unlink()
    with pytest.raises(OSError, match="only part of a write"):
        TopicTables(folder).write(output_df, Step(1, 0))


def test_continuous_run_processes_new_records_until_stopped(folder, arrive):
    application = build_application(folder, "app", "stop")
    first_write = threading.Event()

    class LogAppendingSink:
        def write(self, df, step):
            application.sink.write(df, step)
            if not first_write.is_set():
                first_write.set()
                arrive((0, 2, SOUND), (0, 3, GARBLED))

    with pytest.raises(ApplicationStopped, match="offset 3"):
        replace(application, sink=LogAppendingSink()).run(
            arrive((0, 1, SOUND)), every="1 second"
        )
    assert collect_written_rows(application) == [
        (0, 1, OUTPUT_TOPIC),
        (0, 2, OUTPUT_TOPIC),
    ]


def test_crash_between_publisher_and_main_write_causes_no_loss_or_duplicates(
    folder, arrive
):
    log = arrive((0, 1, SOUND), (0, 2, NEGATIVE))
    application = build_application(folder, "app", "publisher", "dlq")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(application, sink=CrashingSink()).run(log)
    assert collect_written_rows(application) == [(0, 2, "dlq")]

    build_application(folder, "app", "publisher", "dlq").run(arrive((0, 3, SOUND)))
    assert collect_written_rows(application) == [
        (0, 1, OUTPUT_TOPIC),
        (0, 2, "dlq"),
        (0, 3, OUTPUT_TOPIC),
    ]
    assert application.sink.read().filter("error is not null").isEmpty()


def test_interrupted_batch_retries_same_records_after_log_grows(spark, folder, arrive):
    application = build_application(folder, "app", "rules")
    with pytest.raises(ConnectionError):
        replace(application, sink=CrashingSink(application.sink)).catch_up(
            spark.read.parquet(arrive((0, 1, SOUND)).path)
        )
    assert application.progress.positions().isEmpty()

    log = arrive((0, 2, SOUND), (5, 1, SOUND))
    with pytest.raises(RuntimeError, match="start it the same way"):
        application.run(log)
    application.catch_up(spark.read.parquet(log.path))
    application.run(replace(arrive((0, 3, SOUND)), batch_bytes=None))
    assert [row[:2] for row in collect_written_rows(application)] == [
        (0, 1),
        (0, 2),
        (0, 3),
        (5, 1),
    ]


def test_publisher_resolver_receives_record_and_error_without_stage(
    spark, folder, arrive
):
    def resolve_destination(source, error):
        return destination_of(
            array_join(json_object_keys(to_json(error)), "-"), source["src_partition"]
        )

    policies = Policies(
        Publisher(TopicTables(folder / "apart"), resolve_destination),
        Topic("dlq"),
        Topic("dlq"),
    )
    application = replace(build_application(folder, "app", "stop"), policies=policies)
    application.catch_up(
        spark.read.parquet(arrive((4, 1, GARBLED), (4, 2, NEGATIVE)).path)
    )
    assert collect_tuples(
        policies.deserialization.sink.read(), "out_topic", "out_partition"
    ) == [("type-message", 4)]
    assert collect_tuples(application.sink.read(), "out_topic", "out_partition") == [
        ("dlq", None)
    ]


def test_resuming_from_committed_offsets_is_idempotent(spark, folder, awkward_data):
    jobs.deliveries_resume_from_commits(spark, awkward_data, folder.path)
    rerun_df = jobs.deliveries_resume_from_commits(spark, awkward_data, folder.path)
    assert_matches_sql(rerun_df, "deliveries_resume_from_commits", awkward_data)


def test_manifests_match_python_reference_across_restart(
    spark, folder, tmp_path, small_data
):
    def compute_expected(row):
        state, manifest = json_model.decode_value(row["msg_value"], MANIFEST_SCHEMA)
        try:
            key = manifest["manifestId"] + manifest["truck"]["truckId"]
            tire_counts = [stop["numberOfTires"] for stop in manifest["stops"]]
            total = sum(tire_counts)
        except TypeError:
            return (
                "dead",
                row["msg_key"],
                None,
                "malformed_payload" if state == "malformed" else "null_field",
            )
        if min(tire_counts, default=0) < 0:
            return "dead", row["msg_key"], None, "invalid_delivery"
        return "accepted" if total >= 10 else "filtered", key, total, None

    def make_manifest(*stops):
        return json.dumps(
            {"manifestId": 1, "truck": {"truckId": "T"}, "stops": stops}
        ).encode()

    max_int_stop = {"numberOfTires": 2**31 - 1}
    negative_stop = {"numberOfTires": -1}
    edge_cases = [
        make_manifest(),
        make_manifest(max_int_stop, max_int_stop),
        make_manifest(negative_stop, None),
        make_manifest(max_int_stop, negative_stop),
        make_manifest(1),
        None,
    ]
    rows = [
        make_record(offset, value, partition=99)
        for offset, value in enumerate(edge_cases)
    ]
    for batch in (read_rows(small_data, "manifest_records"), rows):
        result_df = jobs.manifests_nested_stream(
            spark, write_tables(tmp_path, manifest_records=batch), folder.path
        )
    all_rows = read_rows(tmp_path, "manifest_records")
    assert collect_tuples(result_df) == sorted(
        (row["src_partition"], row["src_offset"], *compute_expected(row))
        for row in all_rows
    )


def test_kafka_dead_letters_preserve_original_bytes(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>"
    )
    consumed_df = spark.createDataFrame(
        [(b"\xff\x00", b"\xfe", "in", 3, 2**33, START, 0, [("h", b"\x80")])], schema
    )
    [produced_row] = to_kafka(
        DELIVERY_FLOW.apply(from_kafka(consumed_df), DELIVERY_RULES)
    ).collect()
    assert produced_row[:4] == ("default-dlq-topic", 0, b"\xff\x00", b"\xfe")
    assert [tuple(header) for header in produced_row.headers] == [
        ("h", b"\x80"),
        ("dlt-original-topic", b"in"),
        ("dlt-original-partition", b"3"),
        ("dlt-original-offset", b"8589934592"),
        ("dlt-original-timestamp", b"1740960000000"),
        ("dlt-exception-type", b"malformed_payload"),
        ("dlt-exception-stage", b"source"),
        (
            "dlt-exception-message",
            b"The value is not one JSON object of the expected shape",
        ),
    ]


def test_kafka_log_starts_from_saved_offsets(spark):
    start_offsets_df = spark.createDataFrame(
        [(1, 40)], "src_partition int, start_offset bigint"
    )
    options = KafkaLog("broker.invalid:9092", "in", partition_count=2).reader_options(
        start_offsets_df
    )
    assert json.loads(options["startingOffsets"]) == {"in": {"0": -2, "1": 40}}
    assert (
        KafkaLog("broker.invalid:9092", "in").reader_options(start_offsets_df)[
            "startingOffsets"
        ]
        == "earliest"
    )


def test_readme_example_runs(spark, folder, arrive):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    namespace = {}
    exec(
        re.search(r"## Writing your own flow.*?```python(.*?)```", readme, re.DOTALL)[
            1
        ],
        namespace,
    )
    values = [b'{"parcelId":"a","grams":%d}' % grams for grams in (900, 1, -1)] + [
        b"{}",
        GARBLED,
    ]
    log = arrive(*[(0, offset, value) for offset, value in enumerate(values)])
    topics = collect_tuples(
        namespace["run_parcels"](spark, log.path, folder.path),
        "src_offset",
        "out_topic",
    )
    assert topics == [
        (0, "heavy-parcels"),
        (2, "scales-dlq"),
        (3, "parcel-dlq"),
        (4, "unreadable-dlq"),
    ]

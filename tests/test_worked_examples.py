"""Test each job against hand-calculated expected results for a small shared dataset."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from inspect import signature
from pathlib import Path

import pytest

from spillgate import jobs
from spillgate.sinks.folders import Folder
from spillgate.sinks.tables import VersionedTable
from tests.support import (
    COLUMNS,
    START,
    booking,
    make_dead_letter,
    make_record,
    collect_tuples,
    write_tables,
)

OUTPUT = "filtered-delivery-booked-topic"
DEFAULT = "default-dlq-topic"
INVALID = "invalid-delivery-dlq-topic"
NO_KEY = "select-key-processor-dlq-topic"
KEY_STEP = "select-key-processor"
TIRES_STEP = "filter-tires-processor"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
SMALL = booking(2, destination="A")
NEGATIVE = booking(-1, destination="A")


def at_minute(minute):
    return START + timedelta(minutes=minute)


def headers(**values):
    return [
        {"key": name.replace("_", "-"), "value": value}
        for name, value in values.items()
    ]


def rows(table, *values):
    return [dict(zip(COLUMNS[table], row, strict=True)) for row in values]


def sent(offset, value, minute):
    return make_record(
        offset, value, key="k", minute=minute, headers=headers(producer="p")
    )


def make_failure_report(failure_id, retry_of, payload, *error_fields):
    return (
        failure_id,
        retry_of,
        at_minute(failure_id),
        "app",
        0,
        failure_id,
        "k",
        payload,
        10,
        *error_fields,
    )


FIRST_FAILURE_HEADERS = headers(
    dlt_application="dispatch-publisher",
    dlt_original_topic="in",
    dlt_original_partition="0",
    dlt_original_offset="7",
    dlt_exception_type="sink_timeout",
)
TABLES = {
    "booking_records": [
        sent(10, booking(18, "12", "3", "A"), 0),
        *[sent(11, NEGATIVE, 1)] * 2,
        sent(14, SMALL, 1),
        make_record(15, b"?", key=None, minute=2),
        sent(16, booking(10, "1", "23", "B"), 3),
        make_record(5, None, partition=1, key="", minute=1440),
    ],
    "booking_outbox": rows("booking_outbox", (1, START, 'é"/', None, -1, "\n\x1f")),
    "offset_commits": rows(
        "offset_commits",
        (1, at_minute(2), "a", 0, 12),
        (2, at_minute(2), "a", 0, 17),
        (3, at_minute(5), "a", 0, 11),
        (4, at_minute(0.5), "b", 0, 15),
    ),
    "app_settings": rows(
        "app_settings",
        ("x", "fixed", "rules", None, "d"),
        ("y", None, "publisher", "stop", "d"),
    ),
    "failure_reports": rows(
        "failure_reports",
        *[
            make_failure_report(
                1,
                None,
                {},
                "processing",
                KEY_STEP,
                "invalid_delivery",
                "no 'a' at 1\nmore",
            )
        ]
        * 2,
        make_failure_report(
            2,
            1,
            {"number_of_tires": -1},
            "processing",
            KEY_STEP,
            "invalid_delivery",
            "no 'b7' at 22",
        ),
        make_failure_report(3, 2, None, "processing", KEY_STEP, "null_field", "it's 5"),
        make_failure_report(
            4, 9, {"number_of_tires": 6}, None, None, "INVALID_DELIVERY", None
        ),
    ),
    "routing_rules": rows(
        "routing_rules",
        (2, "current", 1, None, KEY_STEP, None, None, "keys", -5),
        (1, "current", 1, None, None, "invalid_delivery", None, "invalid", 3),
        (3, "current", 2, None, None, None, "number_of_tires", "tires", None),
        (4, "proposed", 1, None, None, None, "unknown", "never", None),
    ),
    "dead_letters": [
        *[
            make_dead_letter(
                0,
                json.dumps(booking().decode()).encode(),
                key="k",
                headers=FIRST_FAILURE_HEADERS,
            )
        ]
        * 2,
        make_dead_letter(
            1,
            b"\xff",
            key="k",
            minute=3,
            headers=headers(dlt_exception_type="sink_timeout"),
        ),
    ],
}

OPTIONS = {
    "reprocess_from_timestamp": {"rewind_to": at_minute(2)},
    "daily_quality_gate": {"max_dead_percent": 40},
    "failure_rate_anomalies": {"min_dead": 1, "min_score": 0.9},
    "stream_failure_rate_alerts": {"min_dead": 1},
}

# Map each job name to the columns to compare, followed by the expected rows.
EXAMPLES = {
    "record_outcomes": (
        "src_offset status new_key phase stage error_type",
        (5, "dead", None, "processing", KEY_STEP, "null_field"),
        (10, "accepted", "123", None, None, None),
        *[(11, "dead", "DV-1TK-1", "processing", TIRES_STEP, "invalid_delivery")] * 2,
        (14, "filtered", "DV-1TK-1", None, None, None),
        (15, "dead", None, "deserialization", "source", "malformed_payload"),
        (16, "accepted", "123", None, None, None),
    ),
    "stage_funnel": (
        "step stage reached failed filtered passed",
        (1, "source", 6, 1, 0, 5),
        (2, KEY_STEP, 5, 1, 0, 4),
        (3, TIRES_STEP, 4, 1, 1, 2),
        (4, "sink", 2, 0, 0, 2),
    ),
    "encode_records": (
        "msg_key json_value",
        (
            'é"/',
            r'{"deliveryId":"é\"/","truckId":null,"numberOfTires":-1,"destination":"\n\u001F"}',
        ),
    ),
    "dead_letter_routes": (
        "src_offset dlq_topic dlq_partition",
        (5, NO_KEY, -1),
        *[(11, INVALID, -1)] * 2,
        (15, DEFAULT, 0),
    ),
    "deliveries_fixed_dlq_stream": (
        "src_offset out_topic out_key",
        *[
            (5, DEFAULT, ""),
            (10, OUTPUT, "123"),
            (11, DEFAULT, "k"),
            (11, DEFAULT, "k"),
        ],
        *[(15, DEFAULT, None), (16, OUTPUT, "123")],
    ),
    "deliveries_publisher_stream": (
        "src_offset out_partition",
        (5, 0),
        (10, None),
        (11, 0),
        (11, 0),
        (15, 0),
        (16, None),
    ),
    "deliveries_policy_per_phase_stream": (
        "src_offset outcome out_topic phase",
        (5, "dead_letter", NO_KEY, "processing"),
        (10, "written", OUTPUT, None),
        *[(11, "dead_letter", INVALID, "processing")] * 2,
        (15, "stopped", None, "deserialization"),
    ),
    "deliveries_restart_with_dlq": (
        "src_offset run_number",
        (5, 2),
        (10, 1),
        (11, 2),
        (11, 2),
        (15, 2),
        (16, 2),
    ),
    "deliveries_configured_apps": (
        "application_id status out_topic out_partition row_count",
        ("x", "accepted", OUTPUT, -1, 2),
        ("x", "dead", "d", -1, 1),
        ("x", "dead", INVALID, -1, 2),
        ("x", "dead", NO_KEY, -1, 1),
        ("x", "filtered", None, None, 1),
        ("y", "accepted", OUTPUT, -1, 1),
        ("y", "dead", "d", 0, 3),
        ("y", "filtered", None, None, 1),
        ("y", "unprocessed", None, None, 2),
    ),
    "reprocess_from_timestamp": ("*", (0, 15, 1, 0, 1, 0), (1, 5, 0, 0, 1, 0)),
    "daily_quality_gate": (
        "event_date records dead passed published held",
        (MONDAY, 5, 2, True, 2, 0),
        (TUESDAY, 1, 1, False, 0, 0),
    ),
    "partition_offset_audit": (
        "*",
        (0, 10, 16, 5, 1, 1, 2, 2),
        (1, 5, 5, 1, 0, 0, 0, 0),
    ),
    "consumer_lag": (
        "*",
        ("a", 0, 11, 4, 2, at_minute(1), 11),
        ("a", 1, None, 1, 1, at_minute(1440), 5),
        ("b", 0, 15, 2, 1, at_minute(2), 15),
        ("b", 1, None, 1, 1, at_minute(1440), 5),
    ),
    "commit_rewinds": ("*", (3, "a", 0, 17, 11, 4, 1, 2)),
    "commit_delay": (
        "*",
        ("a", MONDAY, 5, 0, 48.0, 120.0),
        ("a", TUESDAY, 0, 1, None, None),
        ("b", MONDAY, 3, 2, 10.0, 30.0),
        ("b", TUESDAY, 0, 1, None, None),
    ),
    "all_rule_violations": (
        "*",
        (0, 11, "negative_tires", 1, 1),
        (0, 15, "malformed", 1, 1),
        (1, 5, "tombstone", 1, 1),
    ),
    "rekey_collisions": (
        "*",
        ("123", "1", "23", 1, at_minute(3), 2),
        ("123", "12", "3", 1, at_minute(0), 2),
    ),
    "tire_threshold_impact": (
        "*",
        *[(min_tires, 3, 0, 3, 30) for min_tires in range(3)],
        *[(min_tires, 2, 1, 3, 28) for min_tires in range(3, 11)],
        *[(min_tires, 1, 2, 3, 18) for min_tires in range(11, 19)],
        *[(min_tires, 0, 3, 3, 0) for min_tires in range(19, 41)],
    ),
    "tires_by_destination": ("*", ("A", 18, 2, 0, 1), ("B", 10, 0, 0, 0)),
    "top_failing_trucks": ("*", (MONDAY, 1, "TK-1", 1, 2)),
    "producer_failure_scorecard": (
        "*",
        (None, None, 2, 2, 1.0, "malformed_payload"),
        ("p", None, 4, 1, 0.25, "invalid_delivery"),
    ),
    "failure_rate_anomalies": ("*", (None, START, 1, 1, 0.5, 1.0)),
    "time_to_recovery": (
        "*",
        (0, 11, "k", at_minute(1), "filtered", 0),
        (0, 15, None, None, None, None),
        (1, 5, "", None, None, None),
    ),
    "approx_value_size_quantiles": (
        "*",
        *[(None, permille, 1, 1) for permille in (500, 900, 990, 999)],
        ("p", 500, 5, len(SMALL)),
        *[("p", permille, 5, len(NEGATIVE)) for permille in (900, 990, 999)],
    ),
    "stream_failure_rate_alerts": (
        "*",
        *[
            (None, at_minute(day_start + window_offset), 1, 1)
            for day_start in (0, 1440)
            for window_offset in (-45, -30, -15, 0)
        ],
    ),
    "stream_hourly_outcomes": (
        "*",
        (START, "accepted", OUTPUT, 2),
        (START, "dead", DEFAULT, 1),
        (START, "dead", INVALID, 1),
        (START, "filtered", None, 1),
        (at_minute(1440), "dead", NO_KEY, 1),
    ),
    "route_reported_failures": (
        "*",
        (1, "value", "null-number-of-tires-dlq-topic", -1),
        (2, "error_type", INVALID, -1),
        (3, "stage", NO_KEY, -1),
        (4, "default", DEFAULT, 0),
    ),
    "custom_resolver": (
        "*",
        *[(failure_id, "app.processing.dlq", -1, False) for failure_id in (1, 2, 3)],
        (4, DEFAULT, 0, True),
    ),
    "route_by_rule_table": (
        "rule_set failure_id rule_id dlq_topic dlq_partition",
        ("current", 1, 1, "invalid", 3),
        ("current", 2, 1, "invalid", 3),
        ("current", 3, 2, "keys", -1),
        ("current", 4, None, DEFAULT, 0),
        *[("proposed", failure_id, None, DEFAULT, 0) for failure_id in (1, 2, 3, 4)],
    ),
    "rule_usage_audit": (
        "rule_id matched won finding",
        *[
            (1, 2, 2, "active"),
            (2, 3, 1, "active"),
            (3, 1, 0, "shadowed"),
            (4, 0, 0, "unused"),
        ],
    ),
    "rule_change_impact": (
        "*",
        (DEFAULT, DEFAULT, 1, 1, 10),
        ("invalid", DEFAULT, 2, 1, 20),
        ("keys", DEFAULT, 1, 1, 10),
    ),
    "failure_message_patterns": (
        "error_type pattern failures last_at example_id",
        ("INVALID_DELIVERY", None, 1, at_minute(4), 4),
        ("invalid_delivery", "no <text> at <n>", 2, at_minute(2), 1),
        ("null_field", "it's <n>", 1, at_minute(3), 3),
    ),
    "retry_chain_roots": ("*", (1, 1, 0, 3), (2, 1, 1, 3), (3, 1, 2, 3), (4, 4, 0, 1)),
    "retry_backoff_schedule": (
        "*",
        (DEFAULT, 0, 0, 1, at_minute(360), at_minute(360)),
        (DEFAULT, 0, 1, 0, at_minute(183), at_minute(360)),
    ),
    "superseded_dead_letters": ("*", (DEFAULT, 0, 0, "k", 1, at_minute(3), 0, 16)),
    "salvage_wrapped_letters": (
        "dlq_offset layers state number_of_tires",
        (0, 1, "decoded", 18),
    ),
    "lost_letter_audit": ("*", (0, 7, 0, 1, "unreported")),
    "dead_letter_export_import": (
        "dlq_offset ts msg_key header_count",
        (0, START, "k", 5),
        (1, at_minute(3), "k", 1),
    ),
}


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return Path(write_tables(tmp_path_factory.mktemp("examples"), **TABLES))


@pytest.fixture(scope="module")
def results(spark, home):
    def run_job(name):
        job = getattr(jobs, name)
        output_kwargs = (
            {"output": str(home / name)}
            if "output" in signature(job).parameters
            else {}
        )
        return collect_tuples(
            job(spark, str(home), **output_kwargs, **OPTIONS.get(name, {})),
            *EXAMPLES[name][0].split(),
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in EXAMPLES}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == list(EXAMPLES[job][1:])


@pytest.mark.usefixtures("results")
def test_stored_dead_letters_have_dlq_topic_and_original_payload(spark, home):
    def read_dead_letters(table):
        stored_df = VersionedTable(Folder(spark, home / table)).read()
        return collect_tuples(
            stored_df.filter("error is not null"),
            "src_offset",
            "out_topic",
            "out_value",
        )

    assert read_dead_letters("daily_quality_gate/bookings") == [
        (5, NO_KEY, None),
        (11, INVALID, NEGATIVE),
        (15, DEFAULT, b"?"),
    ]
    assert read_dead_letters("reprocess_from_timestamp/topics") == [
        (5, NO_KEY, None),
        (15, DEFAULT, b"?"),
    ]
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in home.glob("dead_letter_export_import/export=1/*/*.txt")
        )
        == 2
    )


def test_original_headers_precede_dead_letter_headers(spark, home):
    assert [
        row[3:]
        for row in collect_tuples(
            jobs.dead_letter_headers(spark, str(home)).filter("src_offset = 11")
        )
    ] == [
        ("producer", "p"),
        ("dlt-original-topic", "delivery-booked-topic"),
        ("dlt-original-partition", "0"),
        ("dlt-original-offset", "11"),
        ("dlt-original-timestamp", "1740960060000"),
        ("dlt-exception-type", "invalid_delivery"),
        ("dlt-exception-stage", TIRES_STEP),
    ]


def test_stage_funnel_includes_stages_with_no_records(spark, tmp_path):
    funnel_df = jobs.stage_funnel(
        spark, write_tables(tmp_path, booking_records=[make_record(0, b"?")])
    )
    assert collect_tuples(funnel_df, "step", "reached") == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
    ]

"""Tests for flow steps, routers and output records."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr

from spillgate import jobs
from spillgate.operators import steps
from spillgate.operators.guarded import guarded_keep, guarded_key
from spillgate.operators.outgoing import format_for_display
from spillgate.operators.routing import Resolver, Rule, Rules, Topic
from spillgate.plans.deliveries import (
    BOOKING_SCHEMA,
    DELIVERY_FLOW,
    DELIVERY_RULES,
    OUTPUT_TOPIC,
    route_bookings,
)
from spillgate.plans.flow import Flow
from spillgate.plans.policies import Policies
from tests.support import booking, make_records_df, read_rows, collect_tuples

KEY = "select-key-processor"
FILTER = "filter-tires-processor"


def collect_in_offset_order(df, *columns):
    return [row[1:] for row in collect_tuples(df, "src_offset", *columns)]


def test_large_bookings_are_rekeyed_and_invalid_ones_are_dead_lettered_unchanged(spark):
    values = [
        booking(18, "A", "1"),
        booking(-3, "B", "2"),
        booking(10, "C", "3"),
        booking(5, "D", "4"),
    ]
    output_df = format_for_display(
        DELIVERY_FLOW.apply(make_records_df(spark, values), DELIVERY_RULES)
    )
    assert collect_in_offset_order(
        output_df, "out_topic", "out_key", "out_value", "error.message"
    ) == [
        (OUTPUT_TOPIC, "A1", values[0], None),
        (
            "invalid-delivery-dlq-topic",
            "DV-1",
            values[1],
            "Number of tires cannot be negative",
        ),
        (OUTPUT_TOPIC, "C3", values[2], None),
    ]


def test_step_order_determines_error_and_rule_order_determines_topic(spark):
    longest_destination = "x" * (512 - len(booking(destination="")))
    cases = {
        booking(None): (FILTER, "null_field", "null-number-of-tires-dlq-topic", -1),
        booking(-1): (FILTER, "invalid_delivery", "invalid-delivery-dlq-topic", -1),
        booking(5, delivery=None): (
            KEY,
            "null_field",
            "select-key-processor-dlq-topic",
            -1,
        ),
        booking(-1, truck=None): (
            KEY,
            "null_field",
            "select-key-processor-dlq-topic",
            -1,
        ),
        b"{}": (KEY, "null_field", "null-number-of-tires-dlq-topic", -1),
        None: (KEY, "null_field", "select-key-processor-dlq-topic", -1),
        booking("many"): ("source", "malformed_payload", "default-dlq-topic", 0),
        booking(destination=longest_destination + "x"): (
            "sink",
            "record_too_large",
            "default-dlq-topic",
            0,
        ),
        booking(destination="\x01" * 74): (
            "sink",
            "record_too_large",
            "default-dlq-topic",
            0,
        ),
        booking(destination=longest_destination)
        + b" " * 99: (None, None, OUTPUT_TOPIC, -1),
        booking(10, "", "", None): (None, None, OUTPUT_TOPIC, -1),
        booking(9, destination=longest_destination * 2): (None, None, None, None),
    }
    routed_df = route_bookings(make_records_df(spark, cases))
    assert collect_in_offset_order(
        routed_df, "error.stage", "error.type", "route.*"
    ) == list(cases.values())


def test_filtered_and_failed_records_skip_later_steps(spark):
    tire_count = col("payload.numberOfTires")

    def process(df):
        nonzero_df = steps.keep(df, tire_count != 0, stage="nonzero")
        return steps.reject(
            nonzero_df,
            100 / tire_count > 10,
            stage="ratio",
            error_type="light",
            message=tire_count,
        )

    outcomes_df = Flow(BOOKING_SCHEMA, process, "out").outcomes(
        make_records_df(spark, map(booking, [0, None, 5, 50]))
    )
    assert collect_in_offset_order(
        outcomes_df, "status", "new_key", "error.stage", "error.type", "error.message"
    ) == [
        ("filtered", "DV-1", None, None, None),
        ("dead", "DV-1", "nonzero", "null_field", "The filter met a null"),
        ("dead", "DV-1", "ratio", "light", "5"),
        ("accepted", "DV-1", None, None, None),
    ]


def test_lenient_flow_publishes_coerced_count(spark):
    output_df = replace(DELIVERY_FLOW, lenient=True).apply(
        make_records_df(spark, [booking("12")]), DELIVERY_RULES
    )
    assert collect_tuples(output_df, "out_topic", "out_value") == [
        (OUTPUT_TOPIC, booking(12))
    ]


def test_python_steps_isolate_failures_and_run_once_per_active_record(spark):
    call_count = spark.sparkContext.accumulator(0)

    def mapper(key, payload):
        call_count.add(1)
        return {1: key + "!", 2: "dropped", 3: "asks", 4: None, 5: object()}[
            payload["numberOfTires"]
        ]

    def predicate(key, payload):
        if key == "asks":
            raise LookupError
        return key != "dropped"

    def process(df):
        return guarded_keep(
            guarded_key(df, mapper, stage="map"), predicate, stage="keep"
        )

    records_df = make_records_df(spark, [*map(booking, range(1, 7)), b"cut off"])
    output_df = format_for_display(
        Flow(BOOKING_SCHEMA, process, "out").apply(records_df, Topic("dlq"))
    )
    assert collect_in_offset_order(
        output_df, "out_key", "error.stage", "error_type"
    ) == [
        ("DV-1!", None, None),
        ("DV-1", "keep", "LookupError"),
        ("DV-1", "map", "null_field"),
        ("DV-1", "map", "ArrowTypeError"),
        ("DV-1", "map", "KeyError"),
        ("DV-1", "source", "malformed_payload"),
    ]
    assert call_count.value == 6


def test_invalid_utf8_key_fails_only_its_record(spark):
    raw_df = make_records_df(spark, [booking()] * 2).coalesce(1)
    records_df = raw_df.withColumn(
        "msg_key", expr("string(if(src_offset = 0, X'FF', X'61'))")
    )
    flow = Flow(
        BOOKING_SCHEMA,
        lambda df: guarded_key(df, lambda key, payload: key.upper(), stage="map"),
        "out",
    )
    assert collect_in_offset_order(
        flow.outcomes(records_df), "new_key", "error.type"
    ) == [(None, "UnicodeDecodeError"), ("A", None)]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_guarded_user_functions_match_python_reference(spark, request, data):
    def compute_expected(row):
        _, separator, truck_number = (row["truck_id"] or "").partition("-")
        if not separator or row["delivery_id"] is None:
            return "dead", None, "user-key"
        key = f"{truck_number}:{row['delivery_id']}"
        if not row["number_of_tires"]:
            return "dead", key, "user-filter"
        return "filtered" if 120 % row["number_of_tires"] else "accepted", key, None

    data_dir = request.getfixturevalue(data)
    actual = collect_tuples(jobs.guarded_user_functions(spark, data_dir))
    outbox_rows = read_rows(data_dir, "booking_outbox")
    assert [row[:4] for row in actual] == sorted(
        (row["booking_id"], *compute_expected(row)) for row in outbox_rows
    )
    assert all(bool(row[4]) == bool(row[5]) == (row[1] == "dead") for row in actual)


def test_each_phase_uses_its_own_router(spark):
    def resolve_destination(context, payload, error):
        routes_by_tire_count = {
            -1: (error["type"], context["src_offset"]),
            -2: ("open", None),
            -3: ("", 1),
            -4: ("wide", 2**40),
        }
        return routes_by_tire_count[payload["numberOfTires"]]

    size_rules = Rules(
        (Rule("long", Topic("long", 3), where="length(msg_value) > 3"),), Topic("short")
    )
    policies = Policies(
        deserialization=size_rules,
        processing=Resolver(resolve_destination, Topic("fallback", 0)),
    )
    values = [
        b"?",
        b"????",
        *map(booking, range(-1, -6, -1)),
        booking(destination="x" * 600),
    ]
    routed_df = DELIVERY_FLOW.route(
        DELIVERY_FLOW.outcomes(make_records_df(spark, values)), policies
    )
    assert collect_in_offset_order(routed_df, "route.*") == [
        ("short", -1),
        ("long", 3),
        ("invalid_delivery", 2),
        ("open", -1),
        *[("fallback", 0)] * 3,
        (None, None),
    ]


def test_failed_record_without_route_raises(spark):
    with pytest.raises(Exception, match="has no route"):
        DELIVERY_FLOW.apply(
            make_records_df(spark, [booking(), b"?"]),
            Policies(processing=DELIVERY_RULES),
        ).collect()

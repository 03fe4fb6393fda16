"""Diagnoses rule violations, malformed values and schema drift in the booking log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    isnull,
    max_by,
    octet_length,
    posexplode,
    sha2,
    when,
)
from pyspark.sql.types import StringType

from spillgate.functions import codec, headers, json_text
from spillgate.functions.columns import pushdown_barrier
from spillgate.operators.decoding import DECODED, MALFORMED, decode
from spillgate.operators.positions import POSITION_COLUMNS, count_distinct_records
from spillgate.plans.deliveries import BOOKING_SCHEMA, MAX_VALUE_BYTES
from spillgate.sources.tables import BOOKING_RECORDS


def all_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every check a record fails, not just the first, so its producer can fix them all at once."""
    checks = {
        "null_delivery_id": isnull("payload.deliveryId"),
        "null_truck_id": isnull("payload.truckId"),
        "null_tires": isnull("payload.numberOfTires"),
        "negative_tires": col("payload.numberOfTires") < 0,
        "too_large": codec.exceeds_encoded_size(
            col("payload"), BOOKING_SCHEMA, MAX_VALUE_BYTES
        ),
    }
    failed_checks = array_compact(
        array(*[when(is_violated, name) for name, is_violated in checks.items()])
    )
    violations = when(col("state") == DECODED, failed_checks).otherwise(array("state"))
    return (
        decode(BOOKING_RECORDS.read(spark, data_dir), BOOKING_SCHEMA)
        .select(*POSITION_COLUMNS, pushdown_barrier(violations=violations))
        .withColumn("violation_count", array_size("violations"))
        .filter("violation_count > 0")
        .distinct()
        .select("*", posexplode("violations").alias("index", "check_name"))
        .select(
            *POSITION_COLUMNS,
            "check_name",
            (col("index") + 1).alias("violation_rank"),
            "violation_count"
        )
    )


def malformed_value_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each malformed value could not be decoded."""
    text = col("text")
    tires = json_text.extract_fields(json_text.to_skeleton(text), ["numberOfTires"])[
        "numberOfTires"
    ]
    reason = (
        when(text == "", "empty")
        .when(text.isNull(), "bad_encoding")
        .when(~json_text.is_json(text), "bad_syntax")
        .when(~text.startswith("{"), "not_object")
        .when(json_text.is_integer(tires), "tires_out_of_range")
        .otherwise("tires_wrong_type")
    )
    return (
        decode(BOOKING_RECORDS.read(spark, data_dir), BOOKING_SCHEMA)
        .filter(col("state") == MALFORMED)
        .withColumn(
            "text", json_text.trim_whitespace(json_text.decode_utf8(col("msg_value")))
        )
        .select(
            *POSITION_COLUMNS,
            reason.alias("reason"),
            octet_length("msg_value").alias("value_bytes")
        )
        .distinct()
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types each producer sends, and when they were first and last seen.

    Records are first aggregated by JSON skeleton, so only the few distinct skeletons are parsed.
    """
    text = col("text")
    is_object = text.rlike(r"\A\s*+\{") & json_text.is_json(text)
    skeleton = when(
        codec.is_plain_json(text, BOOKING_SCHEMA),
        codec.build_plain_skeleton(BOOKING_SCHEMA),
    )
    skeleton_counts = count_distinct_records(
        BOOKING_RECORDS.read(spark, data_dir)
        .withColumns(
            {
                "text": json_text.decode_utf8(col("msg_value")),
                "producer": headers.last(headers.PRODUCER),
            }
        )
        .withColumn("outline", skeleton.when(is_object, json_text.to_skeleton(text))),
        "producer",
        "outline",
    )

    summary_columns = ["producer", "records", "first_ts", "last_ts"]
    members = posexplode(json_text.parse_members(col("flat"))).alias("index", "member")
    fields = (
        skeleton_counts.withColumns(
            {
                "digest": sha2("outline", 256),
                "flat": json_text.empty_nested_containers(col("outline")),
            }
        )
        .select(*summary_columns, "digest", members)
        .groupBy(*summary_columns, "digest", col("member.key").alias("field_name"))
        .agg(
            max_by(json_text.json_type(col("member.value")), "index").alias("json_type")
        )
    )

    field_name = col("field_name")
    json_type = col("json_type")
    string_fields = [
        field.name for field in BOOKING_SCHEMA if field.dataType == StringType()
    ]
    expected_type = when(field_name.isin(string_fields), "string").otherwise("integer")
    return (
        fields.groupBy("producer", field_name, json_type)
        .agg(
            F.sum("records").alias("records"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .withColumn(
            "in_schema",
            field_name.isin(BOOKING_SCHEMA.names)
            & json_type.isin("null", expected_type),
        )
    )

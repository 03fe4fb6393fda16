"""Batch jobs that read and report on dead-letter topics."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from spillgate.functions import headers, json_text
from spillgate.functions.columns import pushdown_barrier, value_bytes
from spillgate.functions.times import DAY, timestamp_literal, to_micros, micros_between
from spillgate.operators.decoding import decode
from spillgate.operators.joins import null_safe_join
from spillgate.operators.positions import DLQ_POSITION_COLUMNS, POSITION_COLUMNS
from spillgate.plans.deliveries import BOOKING_SCHEMA, booking_columns
from spillgate.sources.tables import DEAD_LETTERS, FAILURE_REPORTS, TRIAGE_DECISIONS

REPORT_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)


def read_dead_letters(
    spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Read some or all dead-letter topics as typed bookings, with the latest failure from their headers."""
    dead_letters = DEAD_LETTERS.read(spark, data_dir)
    if topics is not None:
        dead_letters = dead_letters.filter(col("dlq_topic").isin(list(topics)))
    decoded = decode(dead_letters, BOOKING_SCHEMA).select(
        *DLQ_POSITION_COLUMNS,
        "msg_key",
        "state",
        *booking_columns(),
        headers.last(headers.ORIGINAL_TOPIC).alias("src_topic"),
        *headers.source_position(),
        headers.last(headers.EXCEPTION_TYPE).alias("error_type"),
        headers.last(headers.EXCEPTION_STAGE).alias("stage"),
        headers.last(headers.EXCEPTION_MESSAGE).alias("error_message"),
        headers.attempt_count().alias("attempts"),
    )
    return decoded.distinct()


def salvage_wrapped_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover bookings that a producer re-serialized as a JSON string one or more times."""
    text = json_text.decode_utf8(col("msg_value"))
    unwrapped = (
        DEAD_LETTERS.read(spark, data_dir)
        .filter(json_text.starts_with_quote(text))
        .select(*DLQ_POSITION_COLUMNS, "msg_value")
        .distinct()
        .select(
            *DLQ_POSITION_COLUMNS, pushdown_barrier(core=json_text.unwrap_strings(text))
        )
        .select(
            *DLQ_POSITION_COLUMNS, "core.layers", col("core.text").alias("inner_text")
        )
        .filter("layers > 0")
    )
    return decode(unwrapped, BOOKING_SCHEMA, "inner_text").select(
        *unwrapped.columns, "state", *booking_columns()
    )


def dead_letter_examples(
    spark: SparkSession, data_dir: str, per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to `per_group` dead letters per topic and error type for manual review.

    Rows are ranked by a hash of the seed and DLQ position. Each task keeps only its local top N before the shuffle.
    """
    group_columns = ["dlq_topic", "error_type"]
    error_type = headers.last(headers.EXCEPTION_TYPE).alias("error_type")
    dead_letters = (
        DEAD_LETTERS.read(spark, data_dir)
        .select(*DLQ_POSITION_COLUMNS, "msg_key", error_type)
        .distinct()
    )
    sample_window = Window.partitionBy(*group_columns).orderBy(
        xxhash64(lit(seed), *DLQ_POSITION_COLUMNS), *DLQ_POSITION_COLUMNS
    )
    sampled = dead_letters.withColumn(
        "example_number", row_number().over(sample_window)
    ).filter(col("example_number") <= per_group)
    group_sizes = dead_letters.groupBy(*group_columns).agg(
        count("*").alias("group_letters")
    )
    return null_safe_join(sampled, group_sizes, group_columns, "inner").select(
        *group_columns,
        "example_number",
        "dlq_partition",
        "dlq_offset",
        "msg_key",
        "group_letters",
    )


def dead_letter_backlog_age(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Summarize the dead letters that had no triage verdict at `as_of`, by topic and age band."""
    as_of_ts = timestamp_literal(as_of)
    decisions = TRIAGE_DECISIONS.read(spark, data_dir).filter(
        isnotnull("verdict") & (col("decided_at") <= as_of_ts)
    )
    dead_letters = DEAD_LETTERS.read(spark, data_dir).filter(col("ts") <= as_of_ts)

    # A single aggregation both deduplicates the dead letters and matches them to their decisions.
    backlog = (
        dead_letters.select(*DLQ_POSITION_COLUMNS, "ts", value_bytes().alias("bytes"))
        .unionByName(
            decisions.select(*DLQ_POSITION_COLUMNS, "decided_at"),
            allowMissingColumns=True,
        )
        .groupBy(*DLQ_POSITION_COLUMNS)
        .agg(*[F.max(name).alias(name) for name in ("ts", "bytes", "decided_at")])
        .filter(isnull("decided_at"))
    )
    age_micros = micros_between("ts", as_of_ts)
    age_band = (
        when(age_micros < to_micros(DAY), "under_1_day")
        .when(age_micros < to_micros(7 * DAY), "under_7_days")
        .otherwise("older")
    )
    return backlog.groupBy("dlq_topic", age_band.alias("age_band")).agg(
        count("*").alias("open_letters"),
        F.sum("bytes").alias("open_bytes"),
        F.min("ts").alias("oldest_ts"),
    )


def lost_letter_audit(
    spark: SparkSession, data_dir: str, application_id: str = "dispatch-publisher"
) -> DataFrame:
    """Reconcile an application's failure reports with its dead letters to find losses and duplicates.

    A separate publisher writes outside the application's transaction, so the two can diverge.
    """
    reports = (
        FAILURE_REPORTS.read(spark, data_dir)
        .filter(col("application_id") == application_id)
        .select("failure_id", *POSITION_COLUMNS)
    )
    dead_letters = (
        DEAD_LETTERS.read(spark, data_dir)
        .filter(headers.last(headers.APPLICATION) == application_id)
        .select(*DLQ_POSITION_COLUMNS, *headers.source_position())
        .dropna(subset=POSITION_COLUMNS)
    )
    finding = (
        when(col("reports") == 0, "unreported")
        .when(col("letters") < col("reports"), "lost")
        .otherwise("duplicated")
    )
    return (
        reports.unionByName(dead_letters, allowMissingColumns=True)
        .distinct()
        .groupBy(*POSITION_COLUMNS)
        .agg(count("failure_id").alias("reports"), count("dlq_offset").alias("letters"))
        .filter("reports != letters")
        .withColumn("finding", finding)
    )

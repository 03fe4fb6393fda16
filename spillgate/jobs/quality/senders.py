"""Reports on booking failures by producer and truck, and on time to recovery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    min_by,
    row_number,
    sqrt,
    struct,
    when,
)

from spillgate.functions import headers
from spillgate.functions.columns import null_if_empty
from spillgate.functions.times import (
    HOUR,
    millis_between,
    period_start,
    period_index,
    utc_date,
)
from spillgate.operators.joins import lookup_table
from spillgate.operators.positions import (
    POSITION_COLUMNS,
    sum_by_status,
    count_distinct_records,
)
from spillgate.operators.running import MIN, over_following, with_running_aggregates
from spillgate.operators.steps import DEAD, has_status
from spillgate.plans.deliveries import DELIVERY_FLOW
from spillgate.sinks.folders import materialize
from spillgate.sources.tables import BOOKING_RECORDS


def producer_failure_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure rate and most frequent error type per producer and app version."""
    outcomes = DELIVERY_FLOW.outcomes(
        BOOKING_RECORDS.read(spark, data_dir)
    ).withColumns(
        {
            "producer": headers.last(headers.PRODUCER),
            "app_version": headers.last(headers.APP_VERSION),
            "error_type": col("error.type"),
        }
    )
    top_error_type = min_by(
        "error_type", when(has_status(DEAD), struct(-col("records"), "error_type"))
    )
    totals = (
        count_distinct_records(
            outcomes, "producer", "app_version", "status", "error_type"
        )
        .groupBy("producer", "app_version")
        .agg(
            F.sum("records").alias("records"),
            *sum_by_status(DEAD),
            top_error_type.alias("top_error_type"),
        )
    )
    failure_rate = (col(DEAD) / col("records")).alias("dead_share")
    return totals.select(
        "producer", "app_version", "records", DEAD, failure_rate, "top_error_type"
    )


def top_failing_trucks(
    spark: SparkSession, data_dir: str, per_day: int = 10
) -> DataFrame:
    """Rank the trucks with the most failed bookings on each UTC day."""
    outcomes = (
        DELIVERY_FLOW.outcomes(BOOKING_RECORDS.read(spark, data_dir))
        .withColumns({"event_date": utc_date("ts"), "truck_id": col("payload.truckId")})
        .filter(isnotnull("truck_id"))
    )
    rank = row_number().over(
        Window.partitionBy("event_date").orderBy(desc(DEAD), "truck_id")
    )
    return (
        _count_total_and_dead(outcomes, "event_date", "truck_id")
        .filter(col(DEAD) > 0)
        .select("event_date", rank.alias("truck_rank"), "truck_id", DEAD, "records")
        .filter(col("truck_rank") <= per_day)
    )


def failure_rate_anomalies(
    spark: SparkSession,
    data_dir: str,
    baseline_hours: int = 168,
    min_dead: int = 3,
    min_score: float = 4.0,
) -> DataFrame:
    """Flag hours in which a producer's failure rate far exceeds its rolling baseline (one week by default).

    The score is the binomial z-score of the dead-letter count. The baseline rate uses Laplace
    smoothing, so a producer with no history starts at 0.5.
    """
    outcomes = DELIVERY_FLOW.outcomes(
        BOOKING_RECORDS.read(spark, data_dir)
    ).withColumns(
        {
            "producer": headers.last(headers.PRODUCER),
            "hour_start": period_start("ts", HOUR),
        }
    )
    baseline_window = (
        Window.partitionBy("producer")
        .orderBy(period_index("hour_start", HOUR))
        .rangeBetween(-baseline_hours, -1)
    )
    baseline_failures, baseline_records = (
        coalesce(F.sum(name).over(baseline_window), lit(0))
        for name in (DEAD, "records")
    )
    baseline_rate = col("baseline_share")
    expected_failures = col("records") * col("baseline_share")
    return (
        _count_total_and_dead(outcomes, "producer", "hour_start")
        .withColumn("baseline_share", (baseline_failures + 1) / (baseline_records + 2))
        .withColumn(
            "score",
            (col(DEAD) - expected_failures)
            / sqrt(expected_failures * (1 - baseline_rate)),
        )
        .filter((col(DEAD) >= min_dead) & (col("score") > min_score))
    )


def time_to_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed record, measure the time until the next valid record with the same key.

    Most keys never fail, so only the records of keys with failures are sorted.
    """
    is_failed = has_status(DEAD)
    columns = ["msg_key", "ts", *POSITION_COLUMNS, "status"]
    outcomes = DELIVERY_FLOW.outcomes(BOOKING_RECORDS.read(spark, data_dir)).select(
        *columns
    )
    failed_records = materialize(outcomes.filter(is_failed))
    failed_keys = lookup_table(
        failed_records.select(null_if_empty("msg_key").alias("msg_key")).distinct()
    )
    timeline = (
        outcomes.filter(~is_failed)
        .join(failed_keys, "msg_key", "left_semi")
        .union(failed_records)
        .distinct()
    )
    next_valid = over_following(
        MIN, when(~is_failed, struct("ts", *POSITION_COLUMNS, "status"))
    )
    failures = with_running_aggregates(
        timeline, ["msg_key"], ["ts", *POSITION_COLUMNS], recovery=next_valid
    ).filter(is_failed)
    return failures.select(
        *POSITION_COLUMNS,
        "msg_key",
        col("recovery.ts").alias("recovered_ts"),
        col("recovery.status").alias("recovered_status"),
        millis_between("ts", "recovery.ts").alias("wait_ms"),
    )


def _count_total_and_dead(outcomes: DataFrame, *group_keys: str) -> DataFrame:
    counts = count_distinct_records(outcomes, *group_keys, "status")
    return counts.groupBy(*group_keys).agg(
        F.sum("records").alias("records"), *sum_by_status(DEAD)
    )

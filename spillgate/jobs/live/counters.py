"""Streaming counts of booking outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    lit,
    window,
)
from pyspark.sql.types import StructType

from spillgate.functions import headers
from spillgate.functions.times import HOUR, period_start
from spillgate.operators.positions import (
    POSITION_COLUMNS,
    sum_by_status,
    build_offset_bitmaps,
)
from spillgate.operators.steps import DEAD
from spillgate.plans.deliveries import DELIVERY_FLOW, route_bookings
from spillgate.sinks.folders import Folder, resolve_output_folder
from spillgate.sources.tables import BOOKING_RECORDS
from spillgate.streaming.runner import run_batches, stored
from spillgate.streaming.tables import DayIndex, KeyedTable

ALERT_WINDOW_MINUTES = 60
ALERT_SLIDE_MINUTES = 15


class SeenRecordTracker:
    """Counts new records in each batch, deduplicating across batches with one stored bit per record.

    `group_schema` is the DDL of the grouping columns. The first must be a timestamp that duplicates share.
    """

    def __init__(self, folder: Folder, group_schema: str):
        self.groups = StructType.fromDDL(group_schema).names
        self.index = DayIndex(
            folder,
            f"{group_schema}, src_partition int, word bigint, marks bigint",
            self.groups[0],
        )

    def count_new(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Index the batch and count the records in each group that no earlier batch contained."""
        join_keys = ["src_partition", "word"]
        days = self.index.add(batch_id, build_offset_bitmaps(records, self.groups))
        batch_bitmaps = self.index.read(days).filter(col("batch") == batch_id)
        previous_bitmaps = self.index.read(days, before=batch_id).join(
            batch_bitmaps, join_keys, "left_semi"
        )
        seen_bitmaps = previous_bitmaps.groupBy(*join_keys).agg(
            bit_or("marks").alias("seen")
        )
        new_bits = col("marks").bitwiseAND(bitwise_not(coalesce("seen", lit(0))))
        return (
            batch_bitmaps.join(seen_bitmaps, join_keys, "left")
            .groupBy(*self.groups)
            .agg(F.sum(bit_count(new_bits)).alias("records"))
        )


def stream_hourly_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of accepted, filtered and dead-lettered records by UTC hour and topic."""
    folder = resolve_output_folder(spark, output)
    group_schema = "hour_start timestamp, status string, out_topic string"
    tracker = SeenRecordTracker(folder / "seen", group_schema)
    counts = KeyedTable(
        folder / "counts", f"{group_schema}, records bigint", tracker.groups
    )

    def process_batch(records: DataFrame, batch_id: int) -> None:
        with stored(tracker.count_new(records, batch_id)) as increments:
            counts.upsert(batch_id, counts.plus(batch_id, increments))

    outcomes = route_bookings(BOOKING_RECORDS.stream(spark, data_dir)).select(
        *POSITION_COLUMNS,
        period_start("ts", HOUR).alias("hour_start"),
        "status",
        col("route.topic").alias("out_topic"),
    )
    run_batches(outcomes, folder / "checkpoint", process_batch, every)
    return counts.read()


def stream_failure_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_dead: int = 5,
    one_in: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Maintain alerts for one-hour sliding windows in which a producer's failure rate is at least 1/`one_in`.

    An alert requires `min_dead` failures and is retracted if late valid records bring the rate below the threshold.
    """
    folder = resolve_output_folder(spark, output)
    key_columns = ["producer", "window_start"]
    schema = "producer string, window_start timestamp, records bigint, dead bigint"
    tracker = SeenRecordTracker(
        folder / "seen", "slot timestamp, producer string, status string"
    )
    window_counts = KeyedTable(folder / "windows", schema, key_columns)
    alerts = KeyedTable(folder / "alerts", schema, key_columns)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        sliding_window = window(
            "slot", f"{ALERT_WINDOW_MINUTES} minutes", f"{ALERT_SLIDE_MINUTES} minutes"
        )
        increments = (
            tracker.count_new(records, batch_id)
            .withColumn("window_start", sliding_window["start"])
            .groupBy(*key_columns)
            .agg(F.sum("records").alias("records"), *sum_by_status(DEAD))
        )
        should_alert = (col(DEAD) >= min_dead) & (col(DEAD) * one_in >= col("records"))
        with stored(increments) as cached_increments, stored(
            window_counts.plus(batch_id, cached_increments)
        ) as updated_counts:
            window_counts.upsert(batch_id, updated_counts)
            alerts.upsert(
                batch_id, updated_counts.filter(should_alert), replacing=updated_counts
            )

    outcomes = DELIVERY_FLOW.outcomes(BOOKING_RECORDS.stream(spark, data_dir)).select(
        *POSITION_COLUMNS,
        period_start("ts", timedelta(minutes=ALERT_SLIDE_MINUTES)).alias("slot"),
        headers.last(headers.PRODUCER).alias("producer"),
        "status",
    )
    run_batches(outcomes, folder / "checkpoint", process_batch, every)
    return alerts.read()

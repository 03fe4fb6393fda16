"""Quarantines records that are late relative to their partition's event time.

Assumes each partition arrives in offset order across batches. Within a batch, records may be in any
order, and a partition is processed by multiple tasks. A record that arrives after higher offsets in its
partition is quarantined in the `out_of_order` table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from spillgate.functions.times import to_micros, micros_between, millis_between
from spillgate.operators import steps
from spillgate.operators.outgoing import OUTGOING_SCHEMA, to_passthrough_rows
from spillgate.operators.positions import POSITION_COLUMNS
from spillgate.operators.routing import destination_of
from spillgate.operators.running import (
    MAX,
    over_preceding,
    with_running_aggregates_by_offset,
)
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sinks.topics import Step, TopicTables
from spillgate.sources.tables import BOOKING_RECORDS
from spillgate.streaming.runner import run_batches
from spillgate.streaming.tables import PartitionState

LATE_TOPIC = "late-record-dlq-topic"
ON_TIME_TOPIC = "on-time-delivery-booked-topic"


def stream_late_record_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grace_minutes: int = 60,
    every: str | None = None,
) -> DataFrame:
    """Route records more than `grace_minutes` behind their partition time to a dead-letter topic.

    Partition time is the maximum timestamp of the partition's preceding records. All other records
    pass through unchanged. Returns the late records.
    """
    folder = resolve_output_folder(spark, output)
    topics = TopicTables(
        folder / "topics", f"{OUTGOING_SCHEMA}, partition_time timestamp"
    )
    partition_state = PartitionState(folder, "clocks", "clock timestamp")

    def process_batch(records: DataFrame, batch_id: int) -> None:
        new_records = partition_state.unseen(batch_id, records)
        running_aggregates = {
            "latest": over_preceding(MAX, col("ts")),
            "previous_offset": over_preceding(MAX, col("src_offset")),
        }
        with_running_max = with_running_aggregates_by_offset(
            new_records, ["src_partition"], "src_offset", **running_aggregates
        )
        partition_time = greatest("clock", "latest")
        is_late = micros_between("ts", partition_time) > to_micros(
            timedelta(minutes=grace_minutes)
        )
        error_message = (
            f"The record is over {grace_minutes} minutes behind its partition"
        )
        routed = with_running_max.filter(
            "not previous_offset <=> src_offset"
        ).withColumns(
            {
                "error": when(
                    is_late,
                    steps.error(
                        steps.PROCESSING, "lateness-check", "late_record", error_message
                    ),
                ),
                "route": destination_of(
                    when(is_late, LATE_TOPIC).otherwise(ON_TIME_TOPIC)
                ),
            }
        )
        topics.write(
            to_passthrough_rows(
                routed, when(is_late, partition_time).alias("partition_time")
            ),
            Step(1, batch_id),
        )
        state_aggregates = F.max("src_offset").alias("last_offset"), F.max(
            greatest("clock", "ts")
        ).alias("clock")
        partition_state.upsert(
            batch_id, new_records.groupBy("src_partition").agg(*state_aggregates)
        )

    run_batches(
        BOOKING_RECORDS.stream(spark, data_dir, order_matters=True),
        folder / "checkpoint",
        process_batch,
        every,
    )
    late_records = topics.read().filter(col("out_topic") == LATE_TOPIC)
    return late_records.select(
        *POSITION_COLUMNS,
        col("out_key").cast("string").alias("msg_key"),
        "ts",
        "partition_time",
        millis_between("ts", "partition_time").alias("late_ms"),
    )

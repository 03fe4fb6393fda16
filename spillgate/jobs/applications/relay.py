"""Relay outbox bookings to the input topic and process them with the delivery application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnull, lit, pmod, when, xxhash64

from spillgate.functions import codec
from spillgate.functions.headers import HEADERS_TYPE
from spillgate.jobs.applications.wiring import (
    RULES,
    build_application,
    run_on_log,
    read_application_output,
)
from spillgate.operators.positions import POSITION_COLUMNS
from spillgate.operators.steps import ACCEPTED, DEAD, FILTERED
from spillgate.plans.deliveries import INPUT_TOPIC, booking_payload
from spillgate.sinks.folders import Folder, resolve_output_folder
from spillgate.sinks.tables import append_to_log
from spillgate.sources.tables import BOOKING_OUTBOX, BOOKING_RECORDS


def outbox_relay_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic_dir: str | None = None,
    partition_count: int = 12,
    application_id: str = "dispatch-routed",
) -> DataFrame:
    """Publish pending bookings to the input topic, run the routed application, and return each booking's outcome.

    The topic is stored as `booking_records.parquet` in `topic_dir` (default: `output`), which any delivery
    application can then use as its data folder. Reruns publish and process only new bookings.
    """
    folder = resolve_output_folder(spark, output)
    topic_dir = topic_dir or folder.path
    topic_folder = Folder(spark, BOOKING_RECORDS.path(topic_dir))
    records_df = publish_bookings(
        BOOKING_OUTBOX.read(spark, data_dir), topic_folder, partition_count
    )

    application = build_application(folder, application_id, RULES)
    run_on_log(application, topic_dir)
    written_df = read_application_output(application).select(
        *POSITION_COLUMNS, "out_topic", "out_key", "value_hex", "error_type"
    )
    status = (
        when(isnull("out_topic"), FILTERED)
        .when(isnull("error_type"), ACCEPTED)
        .otherwise(DEAD)
    )
    return records_df.join(written_df, list(POSITION_COLUMNS), "left").select(
        "booking_id",
        *POSITION_COLUMNS,
        "ts",
        "msg_key",
        status.alias("status"),
        "out_topic",
        "out_key",
        "value_hex"
    )


def publish_bookings(
    bookings_df: DataFrame, topic_folder: Folder, partition_count: int
) -> DataFrame:
    """Append unpublished bookings to the topic in id order, and return its records with their `booking_id`.

    Bookings are hash-partitioned by key, or by booking id when the key is null.
    """
    partition_hash = when(isnull("delivery_id"), xxhash64("booking_id")).otherwise(
        xxhash64("delivery_id")
    )
    records_df = bookings_df.select(
        "booking_id",
        lit(INPUT_TOPIC).alias("topic"),
        pmod(partition_hash, lit(partition_count)).cast("int").alias("src_partition"),
        col("booked_at").alias("ts"),
        col("delivery_id").alias("msg_key"),
        codec.encode(booking_payload()).cast("binary").alias("msg_value"),
        array().cast(HEADERS_TYPE).alias("headers"),
    )
    return append_to_log(
        records_df, topic_folder, ["booking_id"], ["src_partition"], "src_offset"
    )

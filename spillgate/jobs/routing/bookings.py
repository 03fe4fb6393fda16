"""Jobs that route booking log records using the delivery rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, posexplode

from spillgate.functions import headers
from spillgate.functions.columns import value_bytes
from spillgate.operators.positions import POSITION_COLUMNS
from spillgate.operators.steps import DEAD, has_status
from spillgate.plans.deliveries import DELIVERY_FLOW, route_bookings
from spillgate.sources.tables import BOOKING_RECORDS


def dead_letter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed bookings with their error details and dead-letter topic; partition -1 means unpinned."""
    failed_df = route_bookings(BOOKING_RECORDS.read(spark, data_dir)).filter(
        has_status(DEAD)
    )
    return failed_df.select(
        *POSITION_COLUMNS,
        "msg_key",
        "error.phase",
        "error.stage",
        col("error.type").alias("error_type"),
        col("route.topic").alias("dlq_topic"),
        col("route.partition").alias("dlq_partition"),
    )


def dead_letter_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dead letter's original headers, followed by its source position and error headers.

    The last header, the error message, is free text and is excluded.
    """
    failed_df = DELIVERY_FLOW.outcomes(BOOKING_RECORDS.read(spark, data_dir)).filter(
        has_status(DEAD)
    )
    dead_letters_df = failed_df.select(
        *POSITION_COLUMNS, headers.with_failure().alias("headers")
    ).distinct()
    exploded = posexplode(F.slice("headers", 1, array_size("headers") - 1)).alias(
        "header_index", "header"
    )
    return dead_letters_df.select(*POSITION_COLUMNS, exploded).select(
        *POSITION_COLUMNS,
        "header_index",
        col("header.key").alias("header_key"),
        col("header.value").alias("header_value"),
    )


def destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and bytes by status and topic. The row counts sum to the log's total row count."""
    return (
        route_bookings(BOOKING_RECORDS.read(spark, data_dir))
        .groupBy("status", col("route.topic").alias("out_topic"))
        .agg(count("*").alias("row_count"), F.sum(value_bytes()).alias("source_bytes"))
    )

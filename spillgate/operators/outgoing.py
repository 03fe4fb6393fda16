"""Output rows for sinks. Accepted records and dead letters share a schema, so a single write handles both."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    when,
)

from spillgate.functions import headers
from spillgate.operators.steps import ERROR_SCHEMA

OUTGOING_SCHEMA = (
    "out_topic string, out_partition int, out_key binary, out_value binary, "
    f"headers {headers.HEADERS_TYPE}, ts timestamp, "
    f"src_topic string, src_partition int, src_offset bigint, error {ERROR_SCHEMA}"
)
SOURCE_POSITION_COLUMNS = ("src_topic", "src_partition", "src_offset")


def outgoing(
    routed_df: DataFrame, key: Column, value: Column, *extra_columns: Column | str
) -> DataFrame:
    """Project records with `route` and `error` columns to `OUTGOING_SCHEMA`, followed by `extra_columns`.

    Valid records use `key` and `value`. Failed records become dead letters: they retain their original
    key and value and get headers describing their source and failure. Valid records without a route
    have a null topic, key and value.
    """
    has_error = isnotnull("error")

    def select_bytes(source_column: str, new_value: Column) -> Column:
        return when(has_error, col(source_column).cast("binary")).when(
            isnotnull("route"), new_value.cast("binary")
        )

    return routed_df.select(
        col("route.topic").alias("out_topic"),
        when(col("route.partition") >= 0, col("route.partition")).alias(
            "out_partition"
        ),
        select_bytes("msg_key", key).alias("out_key"),
        select_bytes("msg_value", value).alias("out_value"),
        when(has_error, headers.with_failure())
        .otherwise(col("headers"))
        .alias("headers"),
        "ts",
        col("topic").alias("src_topic"),
        "src_partition",
        "src_offset",
        "error",
        *extra_columns,
    )


def to_passthrough_rows(
    routed_df: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Like `outgoing`, but forward the original key and value unchanged."""
    return outgoing(routed_df, col("msg_key"), col("msg_value"), *extra_columns)


def to_dead_letters(outgoing_df: DataFrame, application_id: str) -> DataFrame:
    """Convert an application's failed outgoing rows to dead-letter table rows with the current timestamp.

    Each row uses its explicit output partition, falling back to its source partition. Rows include their
    source position but have no DLQ offset yet.
    """
    application_header = struct(
        lit(headers.APPLICATION).alias("key"), lit(application_id).alias("value")
    )
    return outgoing_df.filter(isnotnull("error")).select(
        col("out_topic").alias("dlq_topic"),
        coalesce("out_partition", "src_partition").alias("dlq_partition"),
        current_timestamp().alias("ts"),
        col("out_key").cast("string").alias("msg_key"),
        col("out_value").alias("msg_value"),
        concat("headers", array(application_header)).alias("headers"),
        lit(application_id).alias("application_id"),
        *SOURCE_POSITION_COLUMNS,
    )


def format_for_display(outgoing_df: DataFrame) -> DataFrame:
    """Make outgoing rows readable by casting the key to a string and adding `value_hex` and `error_type`."""
    return outgoing_df.withColumns(
        {
            "out_key": col("out_key").cast("string"),
            "value_hex": F.hex("out_value"),
            "error_type": col("error.type"),
        }
    )

"""Group failure reports by error message pattern and by retry chain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    regexp_replace,
    substring_index,
    when,
)

from spillgate.operators.graphs import find_roots
from spillgate.operators.joins import lookup_table
from spillgate.sources.tables import FAILURE_REPORTS


def message_pattern(message: Column | str) -> Column:
    """Return the first line of a message, replacing quoted strings with `<text>` and numbers with `<n>`."""
    first_line = substring_index(message, "\n", 1)
    return regexp_replace(
        regexp_replace(first_line, "'[^']*+'", "<text>"), "[0-9]+", "<n>"
    )


def failure_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages that differ only in ids and numbers."""
    pattern = message_pattern("error_message").alias("pattern")
    return (
        FAILURE_REPORTS.read(spark, data_dir)
        .select("failure_id", "failed_at", "application_id", "error_type", pattern)
        .distinct()
        .groupBy("error_type", "pattern")
        .agg(
            count("*").alias("failures"),
            count_distinct("application_id").alias("applications"),
            F.min("failed_at").alias("first_at"),
            F.max("failed_at").alias("last_at"),
            F.min("failure_id").alias("example_id"),
        )
    )


def retry_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each failure to the root of its retry chain, to identify records that fail repeatedly.

    Only links to an existing report with a smaller id are followed, so chains cannot contain cycles.
    """
    parent = when(col("retry_of") < col("failure_id"), col("retry_of")).alias("parent")
    edges_df = (
        FAILURE_REPORTS.read(spark, data_dir)
        .select(col("failure_id").alias("node"), parent)
        .distinct()
    )
    roots_df = find_roots(edges_df)
    chain_sizes_df = lookup_table(
        roots_df.groupBy("root").agg(count("*").alias("chain_size"))
    )
    return roots_df.join(chain_sizes_df, "root").select(
        col("node").alias("failure_id"),
        col("root").alias("root_id"),
        "depth",
        "chain_size",
    )

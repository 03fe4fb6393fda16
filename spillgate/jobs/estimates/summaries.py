"""Estimates from compact, mergeable sketches and histograms that tasks build independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
)

from spillgate.functions import headers
from spillgate.functions.times import utc_date
from spillgate.operators.steps import DEAD, has_status
from spillgate.plans.deliveries import DELIVERY_FLOW, route_bookings
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sinks.tables import VersionedTable
from spillgate.sources.tables import BOOKING_RECORDS

# 2**14 registers have a standard error of 0.8%.
KEY_SKETCH_BITS = 14
# With this many counters, the frequent-items sketch's error is below 0.1% of the row count.
HOT_KEY_COUNTERS = 3_000
HOT_KEY_SHARE = 0.0075
MERGE_TASKS = 512
QUANTILES_PERMILLE = (500, 900, 990, 999)


def approx_affected_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct key count for each dead-letter topic, per UTC day and overall.

    The daily HyperLogLog sketches are stored, so `estimate_affected_keys` can query any date range from them alone.
    """
    failed_df = route_bookings(BOOKING_RECORDS.read(spark, data_dir)).filter(
        has_status(DEAD)
    )
    # Prefix every key because the sketch ignores empty strings.
    sketch = hll_sketch_agg(concat(lit("k"), "msg_key"), KEY_SKETCH_BITS).alias(
        "sketch"
    )
    by_topic_and_date = failed_df.groupBy(
        col("route.topic").alias("dlq_topic"), utc_date("ts").alias("event_date")
    )
    table = VersionedTable(resolve_output_folder(spark, output) / "daily_sketches")
    sketches_df = table.replace(
        by_topic_and_date.agg(count("*").alias("dead_rows"), sketch)
    )
    daily_df = sketches_df.withColumn(
        "approx_keys", hll_sketch_estimate("sketch")
    ).drop("sketch")
    return daily_df.unionByName(
        estimate_affected_keys(sketches_df), allowMissingColumns=True
    )


def estimate_affected_keys(
    sketches_df: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return each topic's `dead_rows` and `approx_keys` from `start_date` to `end_date`, inclusive."""
    if start_date is not None:
        sketches_df = sketches_df.filter(col("event_date") >= start_date)
    if end_date is not None:
        sketches_df = sketches_df.filter(col("event_date") <= end_date)
    return sketches_df.groupBy("dlq_topic").agg(
        F.sum("dead_rows").alias("dead_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_keys"),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least 1% of failed rows, using a fixed-size frequent-items sketch.

    The threshold is `HOT_KEY_SHARE`, which allows for the sketch's error. Per-task sketches are
    merged in two stages, since a large log produces too many for a single task.
    """
    keyed_df = BOOKING_RECORDS.read(spark, data_dir).filter(isnotnull("msg_key"))
    sketch = expr(f"approx_top_k_accumulate(msg_key, {HOT_KEY_COUNTERS})").alias(
        "sketch"
    )
    combine_sql = f"approx_top_k_combine(sketch, {HOT_KEY_COUNTERS})"
    top_keys = expr(
        f"approx_top_k_estimate({combine_sql}, {int(2 / HOT_KEY_SHARE)})"
    ).alias("top")
    return (
        DELIVERY_FLOW.outcomes(keyed_df)
        .filter(has_status(DEAD))
        .groupBy(pmod(spark_partition_id(), lit(MERGE_TASKS)))
        .agg(count("*").alias("rows"), sketch)
        .groupBy(lit("all"))
        .agg(F.sum("rows").alias("total"), top_keys)
        .select("total", inline("top").alias("msg_key", "approx_rows"))
        .filter(col("approx_rows") >= HOT_KEY_SHARE * col("total"))
        .drop("total")
    )


def approx_value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value size quantiles per producer, up to p99.9, to help set topic size limits.

    Quantiles come from a histogram whose row count is bounded by the largest message size in bytes,
    regardless of log length. Unlike a sketch, it is exact in the tail.
    """
    producer = headers.last(headers.PRODUCER).alias("producer")
    size = octet_length("msg_value").alias("size")
    records_df = BOOKING_RECORDS.read(spark, data_dir).filter(isnotnull("msg_value"))
    producer_window = Window.partitionBy("producer")
    return (
        records_df.groupBy(producer, size)
        .count()
        .withColumn("row_count", F.sum("count").over(producer_window))
        .withColumn("at_or_below", F.sum("count").over(producer_window.orderBy("size")))
        .withColumn("permille", explode(lit(list(QUANTILES_PERMILLE))))
        .filter(col("at_or_below") * 1000 >= col("row_count") * col("permille"))
        .groupBy("producer", "permille", "row_count")
        .agg(F.min("size").alias("size_bytes"))
    )

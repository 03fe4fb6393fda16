"""Measures how the flow's rekeying and minimum tire count affect bookings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    when,
)

from spillgate.operators.positions import count_distinct_records, sum_if
from spillgate.operators.steps import ACCEPTED, DEAD, FILTERED, PRODUCTION, has_status
from spillgate.plans.deliveries import (
    DELIVERY_FLOW,
    booking_columns,
    build_delivery_flow,
)
from spillgate.sources.tables import BOOKING_RECORDS


def rekey_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct deliveries whose keys collide because their IDs are concatenated without a separator."""
    accepted = DELIVERY_FLOW.outcomes(BOOKING_RECORDS.read(spark, data_dir)).filter(
        has_status(ACCEPTED)
    )
    id_pairs = count_distinct_records(
        accepted.select("*", *booking_columns()), "delivery_id", "truck_id"
    ).select(
        concat("delivery_id", "truck_id").alias("new_key"),
        "delivery_id",
        "truck_id",
        "records",
        "first_ts",
    )
    # A key of n characters can be split in only n + 1 ways, which bounds the window partition size.
    return id_pairs.withColumn(
        "pair_count", count("*").over(Window.partitionBy("new_key"))
    ).filter("pair_count > 1")


def tire_threshold_impact(
    spark: SparkSession, data_dir: str, max_threshold: int = 40
) -> DataFrame:
    """Count accepted, filtered and dead-lettered records for every minimum tire count up to `max_threshold`.

    The log is evaluated once, with no minimum, and aggregated into a histogram of the tire counts that reach
    the filter. Only that histogram is expanded across the thresholds.
    """
    outcomes = build_delivery_flow(min_tires=0).outcomes(
        BOOKING_RECORDS.read(spark, data_dir)
    )
    reaches_filter = has_status(ACCEPTED) | (col("error.phase") == PRODUCTION)
    loads = outcomes.withColumn(
        "load", when(reaches_filter, col("payload.numberOfTires"))
    )
    capped_load = (
        when(col("load") > max_threshold, max_threshold)
        .otherwise(col("load"))
        .alias("level")
    )
    histogram = (
        count_distinct_records(loads, "status", "load")
        .groupBy("status", capped_load)
        .agg(
            F.sum("records").alias("records"),
            F.sum(col("records") * col("load")).alias("tires"),
        )
    )

    is_filtered = (col("level") < col("min_tires")).eqNullSafe(True)
    is_accepted = has_status(ACCEPTED) & ~is_filtered
    # Add a placeholder row so every threshold appears in the output, even for an empty log.
    return (
        histogram.unionByName(spark.range(1).select(), allowMissingColumns=True)
        .withColumn("min_tires", explode(sequence(lit(0), lit(max_threshold))))
        .groupBy("min_tires")
        .agg(
            sum_if(is_accepted).alias(ACCEPTED),
            sum_if(is_filtered).alias(FILTERED),
            sum_if(has_status(DEAD) & ~is_filtered).alias(DEAD),
            sum_if(is_accepted, "tires").alias("accepted_tires"),
        )
    )


def tires_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted, filtered and dead-lettered tire totals per destination."""
    outcomes = DELIVERY_FLOW.outcomes(BOOKING_RECORDS.read(spark, data_dir))
    bookings = outcomes.filter(isnotnull("payload")).select("*", *booking_columns())
    total_tires = col("records") * greatest("number_of_tires", lit(0))
    return (
        count_distinct_records(bookings, "destination", "status", "number_of_tires")
        .groupBy("destination")
        .agg(
            *[
                sum_if(has_status(status), total_tires).alias(f"{status}_tires")
                for status in (ACCEPTED, FILTERED, DEAD)
            ],
            sum_if(has_status(DEAD)).alias("dead_records"),
        )
    )

"""Dry run of the delivery application on a sample of the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from spillgate.functions.columns import hash_fraction
from spillgate.plans.deliveries import DELIVERY_FLOW, DELIVERY_RULES, route_bookings
from spillgate.sources.tables import BOOKING_RECORDS

DROPPED = "dropped"


def sampled_dry_run(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the row count per destination from a random sample of the log, without writing output.

    Rows are sampled by hashing the seed, the source position and the row index within the file. Duplicates
    are therefore sampled independently, and the sample does not depend on how Spark splits the files.
    """
    sample_hash = hash_fraction(
        lit(seed), "src_partition", "src_offset", "_metadata.row_index"
    )
    sample_df = BOOKING_RECORDS.read(spark, data_dir).filter(sample_hash <= 1 / one_in)
    routed_df = route_bookings(sample_df).select(
        coalesce("route.topic", lit(DROPPED)).alias("to")
    )

    destinations = [DELIVERY_FLOW.output_topic, *DELIVERY_RULES.topics(), DROPPED]
    counts_df = routed_df.agg(
        *[count_if(col("to") == name).alias(name) for name in destinations]
    )
    unpivoted_df = counts_df.unpivot([], destinations, "destination", "sampled_rows")
    return unpivoted_df.withColumn("estimated_rows", col("sampled_rows") * one_in)

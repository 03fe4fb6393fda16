"""The manifest flow: apply the booking checks to a truck's full list of stops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_min, col, concat, exists, lit
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructType

from spillgate.operators.steps import NULL_FIELD, keep, reject, require, select_key
from spillgate.plans.deliveries import (
    FILTER_STAGE,
    INVALID_DELIVERY,
    KEY_STAGE,
    MIN_TIRES,
    NEGATIVE_TIRES_MESSAGE,
)
from spillgate.plans.flow import Flow

MANIFEST_SCHEMA = (
    StructType()
    .add("manifestId", StringType())
    .add(
        "truck",
        StructType().add("truckId", StringType()).add("capacity", IntegerType()),
    )
    .add(
        "stops",
        ArrayType(
            StructType()
            .add("deliveryId", StringType())
            .add("numberOfTires", IntegerType())
        ),
    )
    .add("tags", MapType(StringType(), StringType()))
)


def total_tires(manifest: Column) -> Column:
    """Sum the tire counts of all stops as a bigint, since the total may overflow 32 bits."""
    return aggregate(
        manifest["stops"]["numberOfTires"],
        lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )


def check_manifests(records: DataFrame) -> DataFrame:
    """Re-key manifests, fail those with a missing or negative tire count, and filter out small loads."""
    tire_counts = col("payload.stops.numberOfTires")
    has_null_count = exists(tire_counts, lambda count: count.isNull())
    has_negative_count = array_min(tire_counts) < 0
    return (
        records.transform(require, "manifestId", "truck.truckId", stage=KEY_STAGE)
        .transform(
            select_key,
            concat("payload.manifestId", "payload.truck.truckId"),
            stage=KEY_STAGE,
        )
        .transform(require, "stops", stage=FILTER_STAGE)
        .transform(
            reject,
            has_null_count,
            stage=FILTER_STAGE,
            error_type=NULL_FIELD,
            message="A stop has no tires",
        )
        .transform(
            reject,
            has_negative_count,
            stage=FILTER_STAGE,
            error_type=INVALID_DELIVERY,
            message=NEGATIVE_TIRES_MESSAGE,
        )
        .transform(keep, total_tires(col("payload")) >= MIN_TIRES, stage=FILTER_STAGE)
    )


MANIFEST_FLOW = Flow(
    MANIFEST_SCHEMA,
    check_manifests,
    output_topic="accepted-manifest-topic",
    filtered_topic="small-manifest-topic",
)

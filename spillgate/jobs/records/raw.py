"""Decoding results and flow outcomes for the raw records in the booking log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    explode,
    lit,
    sequence,
    when,
)

from spillgate.operators.decoding import decode, decode_leniently
from spillgate.operators.positions import (
    POSITION_COLUMNS,
    count_distinct_records,
    sum_if,
)
from spillgate.operators.steps import (
    ACCEPTED,
    DEAD,
    FILTERED,
    SINK_STAGE,
    SOURCE_STAGE,
    has_status,
)
from spillgate.plans.deliveries import (
    BOOKING_SCHEMA,
    DELIVERY_FLOW,
    FILTER_STAGE,
    KEY_STAGE,
    booking_columns,
)
from spillgate.sources.tables import BOOKING_RECORDS


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw records into typed bookings, distinguishing tombstones from malformed values."""
    decoded = decode(BOOKING_RECORDS.read(spark, data_dir), BOOKING_SCHEMA)
    return decoded.select(*POSITION_COLUMNS, "msg_key", "state", *booking_columns())


def decode_with_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode records, coercing string or fractional tire counts, and flag those that needed coercion."""
    decoded = decode_leniently(BOOKING_RECORDS.read(spark, data_dir), BOOKING_SCHEMA)
    return decoded.select(
        *POSITION_COLUMNS,
        "state",
        col("payload.numberOfTires").alias("number_of_tires"),
        "coerced",
    )


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's status, with the phase, stage and error type of its first failure."""
    return DELIVERY_FLOW.outcomes(BOOKING_RECORDS.read(spark, data_dir)).select(
        *POSITION_COLUMNS,
        "status",
        "new_key",
        "error.phase",
        "error.stage",
        col("error.type").alias("error_type"),
        col("error.message").alias("error_message"),
    )


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that reach each stage of the flow, and how many fail, are filtered out or pass."""
    stages = [SOURCE_STAGE, KEY_STAGE, FILTER_STAGE, SINK_STAGE]
    last_stage = when(has_status(FILTERED), FILTER_STAGE).when(
        has_status(ACCEPTED), SINK_STAGE
    )
    last_step = array_position(lit(stages), last_stage.otherwise(col("error.stage")))
    outcomes = DELIVERY_FLOW.outcomes(BOOKING_RECORDS.read(spark, data_dir)).withColumn(
        "last_step", last_step
    )
    placeholder_row = spark.sql(f"select {len(stages)} as last_step, 0 as records")
    is_last_step = col("step") == col("last_step")
    return (
        count_distinct_records(outcomes, "status", "last_step")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("step", explode(sequence(lit(1), col("last_step").cast("int"))))
        .groupBy("step", element_at(lit(stages), col("step")).alias("stage"))
        .agg(
            F.sum("records").alias("reached"),
            sum_if(is_last_step & has_status(DEAD)).alias("failed"),
            sum_if(is_last_step & has_status(FILTERED)).alias("filtered"),
        )
        .withColumn("passed", col("reached") - col("failed") - col("filtered"))
    )

"""Models typical loads to suggest a tire count for bookings that are missing one."""

import logging
import math
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    rint,
    xxhash64,
)

from spillgate.functions.times import timestamp_literal
from spillgate.operators.decoding import decode
from spillgate.operators.joins import lookup_table
from spillgate.operators.positions import POSITION_COLUMNS
from spillgate.plans.deliveries import BOOKING_SCHEMA
from spillgate.sinks.folders import materialize, resolve_output_folder
from spillgate.sinks.tables import VersionedTable
from spillgate.sources.tables import BOOKING_RECORDS

TRAINING_END = datetime(2025, 3, 14, tzinfo=timezone.utc)
MAX_USABLE_TIRES = 1000

_FITTING_ORDER = ("truck", "destination", "truck")

log = logging.getLogger(__name__)


def missing_tires_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = TRAINING_END,
) -> DataFrame:
    """Predict a tire count from truck and destination, for bookings without one and for holdout bookings.

    The prediction is the global median times a truck factor and a destination factor. Writes the
    predictions and their mean absolute error on the holdout set, alongside that of a median-only baseline.
    """
    output_dir = resolve_output_folder(spark, output)
    tires = col("actual_tires")
    bookings = materialize(
        decode(BOOKING_RECORDS.read(spark, data_dir), BOOKING_SCHEMA)
        .filter(isnotnull("payload"))
        .select(
            *POSITION_COLUMNS,
            xxhash64("payload.truckId").alias("truck"),
            xxhash64("payload.destination").alias("destination"),
            col("payload.numberOfTires").alias("actual_tires"),
            (col("ts") < timestamp_literal(train_before)).alias("old"),
        )
        .filter(tires.isNull() | tires.between(0, MAX_USABLE_TIRES))
        .distinct()
    )
    is_training = col("old") & tires.isNotNull()
    median, predictions = _fit_and_predict(
        bookings.filter(is_training), bookings.filter(~is_training)
    )
    suggestions = VersionedTable(output_dir / "suggestions").replace(
        predictions.select(*POSITION_COLUMNS, tires, "suggested_tires")
    )

    metrics = suggestions.agg(
        count(tires).alias("held_out"),
        avg(F.abs(tires - col("suggested_tires"))).alias("mean_error"),
        avg(F.abs(tires - lit(median).cast("double"))).alias("mean_error_of_median"),
    )
    log.info(
        "tire model: %s",
        VersionedTable(output_dir / "quality").replace(metrics).first(),
    )
    return suggestions


def _fit_and_predict(
    training_df: DataFrame, scoring_df: DataFrame
) -> tuple[float | None, DataFrame]:
    """Fit the factors by median polish on log tire counts; return the global median and the predictions."""
    median = training_df.agg(F.median("actual_tires")).first()[0]
    if median is None:
        return None, scoring_df.withColumn("suggested_tires", lit(None).cast("double"))

    def with_fitted_values(df: DataFrame) -> DataFrame:
        joined = reduce(
            lambda acc, factor: acc.join(effects[factor], factor, "left"), effects, df
        )
        terms = [coalesce(f"{factor}_effect", lit(0.0)) for factor in effects]
        return joined.withColumn("fitted", sum(terms, lit(math.log1p(median))))

    effects = {}
    for factor in _FITTING_ORDER:
        effects.pop(factor, None)
        # An exact median keeps a count per distinct value, so round to hundredths to bound the cardinality.
        scaled_residual = rint(100 * (log1p("actual_tires") - col("fitted")))
        # Shrink effects estimated from few bookings toward zero.
        shrinkage = count("*") / (count("*") + 1)
        effect = (F.median(scaled_residual) / 100 * shrinkage).alias(f"{factor}_effect")
        effects[factor] = lookup_table(
            with_fitted_values(training_df).groupBy(factor).agg(effect)
        )

    prediction = least(
        greatest(expm1("fitted"), lit(0.0)), lit(float(MAX_USABLE_TIRES))
    )
    return median, with_fitted_values(scoring_df).withColumn(
        "suggested_tires", prediction
    )

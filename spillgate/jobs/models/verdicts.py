"""Predicts triage verdicts for dead letters from past operator decisions."""

import logging
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    trim,
    when,
)

from spillgate.functions import headers, json_text
from spillgate.functions.times import timestamp_literal
from spillgate.jobs.letters.replay import MAX_ATTEMPTS, get_final_decisions
from spillgate.operators.decoding import DECODED, TOMBSTONE, decode
from spillgate.operators.positions import DLQ_POSITION_COLUMNS
from spillgate.plans.deliveries import BOOKING_SCHEMA
from spillgate.sinks.folders import materialize, resolve_output_folder
from spillgate.sinks.tables import VersionedTable
from spillgate.sources.tables import DEAD_LETTERS, TRIAGE_DECISIONS

TRAINING_END = datetime(2025, 2, 24, tzinfo=timezone.utc)

_FEATURE_COLUMNS = ["error_type", "value_kind", "error_and_value", "attempts"]

log = logging.getLogger(__name__)


def triage_verdict_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = TRAINING_END,
) -> DataFrame:
    """Predict replay, repair or discard for new dead letters, training on operator decisions for earlier ones.

    Writes the predictions and their accuracy on the holdout dead letters that have a verdict.
    """
    output_dir = resolve_output_folder(spark, output)
    decisions = TRIAGE_DECISIONS.read(spark, data_dir).select(
        *DLQ_POSITION_COLUMNS, "decided_at", "decision_id", "verdict"
    )
    verdicts = get_final_decisions(decisions).select(
        *DLQ_POSITION_COLUMNS, col("verdict").alias("actual_verdict")
    )
    dataset = materialize(
        _extract_features(DEAD_LETTERS.read(spark, data_dir)).join(
            verdicts, list(DLQ_POSITION_COLUMNS), "left"
        )
    )

    is_before_cutoff = col("ts") < timestamp_literal(train_before)
    predictions = _fit_and_predict(
        dataset.filter(is_before_cutoff & isnotnull("actual_verdict")),
        dataset.filter(~is_before_cutoff),
    )
    suggestions = VersionedTable(output_dir / "suggestions").replace(
        predictions.select(
            *DLQ_POSITION_COLUMNS, "actual_verdict", "predicted_verdict", "confidence"
        )
    )

    is_correct = (col("actual_verdict") == col("predicted_verdict")).cast("double")
    metrics = suggestions.agg(
        count("actual_verdict").alias("held_out"), avg(is_correct).alias("accuracy")
    )
    log.info(
        "verdict model: %s",
        VersionedTable(output_dir / "quality").replace(metrics).first(),
    )
    return suggestions


def _extract_features(dead_letters: DataFrame) -> DataFrame:
    """Return one deduplicated row per dead letter, with the features an operator would use for triage."""
    error_type = coalesce(
        lower(trim(headers.last(headers.EXCEPTION_TYPE))), lit("unknown")
    )
    features = decode(dead_letters, BOOKING_SCHEMA).select(
        *DLQ_POSITION_COLUMNS,
        "ts",
        error_type.alias("error_type"),
        _classify_value().alias("value_kind"),
        least(headers.attempt_count(), lit(MAX_ATTEMPTS))
        .cast("string")
        .alias("attempts"),
    )
    return features.distinct().withColumn(
        "error_and_value", concat_ws("/", "error_type", "value_kind")
    )


def _classify_value() -> Column:
    """Classify the value by how much of the booking is intact, which determines whether it can be repaired."""
    text = json_text.trim_whitespace(json_text.decode_utf8(col("msg_value")))
    null_checks = [
        when(isnull(f"payload.{name}"), name)
        for name in ("deliveryId", "truckId", "numberOfTires")
    ]
    negative_check = when(col("payload.numberOfTires") < 0, "negative")
    return (
        when(
            col("state") == DECODED,
            concat_ws(" ", lit("booking"), *null_checks, negative_check),
        )
        .when(col("state") == TOMBSTONE, TOMBSTONE)
        .when(
            json_text.starts_with_quote(text),
            when(text.contains("{"), "wrapped").otherwise("string"),
        )
        .when(json_text.is_json(text), json_text.json_type(text))
        .otherwise("garbled")
    )


def _fit_and_predict(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit and apply a logistic regression. Identical training examples are aggregated into one weighted row."""
    examples = materialize(
        training_df.groupBy(*_FEATURE_COLUMNS, "actual_verdict").agg(
            count("*").alias("weight")
        )
    )
    indexer = StringIndexer(
        inputCol="actual_verdict", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    labels = indexer.labels
    if len(labels) < 2:
        constant_label = lit(labels[0] if labels else None).cast("string")
        return scoring_df.withColumns(
            {
                "predicted_verdict": constant_label,
                "confidence": when(constant_label.isNotNull(), 1.0),
            }
        )

    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=2**12
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=0.01, maxIter=15
    )
    model = estimator.fit(hasher.transform(indexer.transform(examples)))
    return model.transform(hasher.transform(scoring_df)).withColumns(
        {
            "predicted_verdict": get(lit(labels), col("prediction").cast("int")),
            "confidence": array_max(vector_to_array("probability")),
        }
    )

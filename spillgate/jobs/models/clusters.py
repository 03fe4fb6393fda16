"""Clusters failure reports into likely root causes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    to_json,
    trim,
    when,
)

from spillgate.functions.columns import null_if_empty
from spillgate.functions.times import HOUR, period_index
from spillgate.jobs.failures.causes import message_pattern
from spillgate.operators.joins import lookup_table, null_safe_join, salted_join
from spillgate.operators.positions import sum_if
from spillgate.sinks.folders import materialize
from spillgate.sources.tables import FAILURE_REPORTS

# An hour is a burst if its failure count reaches this multiple of the symptom's hourly mean.
BURST_FACTOR = 4

_LABELS = ["phase", "stage", "error_type"]
_FAILURE_SIGNATURE = [*_LABELS, "pattern", "shape"]
_REQUIRED_FIELDS = ("delivery_id", "truck_id", "number_of_tires")


def failure_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports by message, stack trace, payload shape and timing, and suggest a rule for each cluster.

    A report's symptom is a fingerprint of its message tokens, full stack trace and payload defect.
    Numbers, quoted text, and tokens or traces unique to one report are excluded because they describe the
    record rather than the cause. A report without a message gets the most frequent symptom for its stage,
    error type and payload shape. Each symptom forms a cluster, but bursty symptoms that share a stage, error
    type, trace and peak hour are merged into one outage. The number of clusters is unbounded.

    A cluster's ID is its lowest failure ID. It includes an example of its most frequent signature, whose phase,
    stage and error type form the suggested routing rule. `rule_recall` is the fraction of the cluster that the
    rule matches, and `rule_precision` is the fraction of the rule's matches that belong to the cluster.
    """
    hourly_counts = materialize(
        _count_hourly_failures(FAILURE_REPORTS.read(spark, data_dir))
    )
    signatures = materialize(
        hourly_counts.groupBy("kind", *_FAILURE_SIGNATURE, "trace").agg(
            *_failure_aggregates(), F.min("example").alias("example")
        )
    )
    signatures = materialize(_with_symptom(signatures))
    clustered = salted_join(
        signatures, _cluster_by_timing(hourly_counts, signatures), ["symptom"], ["kind"]
    )
    symptom_fraction = col("failures") / col("symptom_failures")
    return _describe(
        materialize(
            clustered.withColumn("in_bursts", col("in_bursts") * symptom_fraction)
        )
    )


def _count_hourly_failures(reports: DataFrame) -> DataFrame:
    null_checks = [
        when(isnull(f"payload.{name}"), f"no_{name}") for name in _REQUIRED_FIELDS
    ]
    negative_check = when(col("payload.number_of_tires") < 0, "negative_tires")
    stack_frames = regexp_replace(
        lower("error_message"), r"\A[^\n]*+|'[^'\n]*+'|\b[0-9]++|\s++", ""
    )
    features = reports.select(
        *_LABELS,
        lower(trim(message_pattern("error_message"))).alias("pattern"),
        coalesce(
            when(isnull("payload"), "no_payload"),
            *null_checks,
            negative_check,
            lit("booking"),
        ).alias("shape"),
        md5(null_if_empty(stack_frames)).alias("trace"),
        "failed_at",
        struct(
            "failure_id", substring_index("error_message", "\n", 1).alias("message")
        ).alias("example"),
    ).distinct()
    signature_hash = md5(to_json(struct(*_FAILURE_SIGNATURE, "trace"))).alias("kind")
    return features.groupBy(
        signature_hash,
        *_FAILURE_SIGNATURE,
        "trace",
        period_index("failed_at", HOUR).alias("hour"),
    ).agg(
        count("*").alias("failures"),
        F.min("failed_at").alias("first_at"),
        F.max("failed_at").alias("last_at"),
        F.min("example").alias("example"),
    )


def _with_symptom(signatures: DataFrame) -> DataFrame:
    """Add the `symptom` column and set `trace` to null where it occurs in only one report."""
    words = regexp_extract_all("pattern", lit(r"[\p{L}_]++(?!>)"), 0)
    tokens = array_compact(array_union(coalesce(words, array()), array("trace")))
    exploded = signatures.select(
        "kind", "trace", "failures", explode(tokens).alias("trait")
    )
    recurring = (
        exploded.groupBy("trait")
        .agg(F.sum("failures").alias("reports"))
        .filter("reports > 1")
    )
    features = (
        salted_join(exploded, recurring, ["trait"], ["kind"])
        .groupBy("kind")
        .agg(
            array_join(sort_array(collect_list("trait")), " ").alias("traits"),
            F.max(when(col("trait") == col("trace"), col("trace"))).alias("trace"),
        )
    )
    context_key = to_json(
        array(*(lower(trim(name)) for name in ("stage", "error_type", "shape")))
    )
    enriched = signatures.drop("trace").join(features, "kind", "left")
    enriched = materialize(
        enriched.withColumns(
            {
                "setting": context_key,
                "symptom": md5(concat("shape", lit(" "), "traits")),
            }
        )
    )

    counts = (
        enriched.filter(isnotnull("symptom"))
        .groupBy("setting", "symptom")
        .agg(F.sum("failures").alias("failures"))
    )
    top_symptoms = counts.groupBy("setting").agg(
        F.max(struct("failures", "symptom"))["symptom"].alias("usual")
    )
    with_fallback = salted_join(enriched, top_symptoms, ["setting"], ["kind"], "left")
    return with_fallback.select(
        *signatures.columns, coalesce("symptom", "usual", "setting").alias("symptom")
    )


def _cluster_by_timing(hourly_counts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return each symptom's failure count, `in_bursts` count and `cluster`. Each window holds one row per hour."""
    with_symptoms = hourly_counts.join(signatures.select("kind", "symptom"), "kind")
    symptom_counts = with_symptoms.groupBy("symptom", "hour").agg(
        F.sum("failures").alias("failures")
    )
    symptom_window = Window.partitionBy("symptom")
    span_hours = (
        F.max("hour").over(symptom_window) - F.min("hour").over(symptom_window) + 1
    )
    is_burst = col("failures") >= BURST_FACTOR * greatest(
        F.sum("failures").over(symptom_window) / span_hours, lit(1)
    )
    burst_stats = (
        symptom_counts.withColumn("burst", is_burst)
        .groupBy("symptom")
        .agg(
            F.sum("failures").alias("symptom_failures"),
            sum_if(col("burst"), "failures").alias("in_bursts"),
            F.max(struct("failures", "hour"))["hour"].alias("peak"),
        )
    )
    top_signatures = signatures.groupBy("symptom").agg(
        _most_frequent("stage", "error_type", "trace").alias("typical")
    )
    outage_key = when(
        2 * col("in_bursts") > col("symptom_failures"),
        to_json(struct("typical", "peak")),
    )
    return (
        burst_stats.join(top_signatures, "symptom")
        .withColumn("cluster", coalesce(outage_key, "symptom"))
        .drop("typical", "peak")
    )


def _most_frequent(*columns: str) -> Column:
    return max_by(
        struct(*columns), struct("failures", bitwise_not("example.failure_id"))
    )


def _failure_aggregates() -> list[Column]:
    return [
        F.sum("failures").alias("failures"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]


def _describe(signatures: DataFrame) -> DataFrame:
    top_signature = _most_frequent(*_FAILURE_SIGNATURE, "example").alias("typical")
    cluster_id = F.min("example.failure_id").alias("cluster_id")
    clusters = (
        signatures.groupBy("cluster")
        .agg(
            *_failure_aggregates(),
            F.sum("in_bursts").alias("in_bursts"),
            top_signature,
            cluster_id,
        )
        .select("*", "typical.*")
    )
    total_matches = lookup_table(
        signatures.groupBy(*_LABELS).agg(F.sum("failures").alias("caught"))
    )
    cluster_matches = signatures.groupBy("cluster", *_LABELS).agg(
        F.sum("failures").alias("caught_here")
    )
    rule_matches = null_safe_join(cluster_matches, total_matches, _LABELS, "inner")
    return null_safe_join(
        clusters, rule_matches, ["cluster", *_LABELS], "inner"
    ).select(
        "cluster_id",
        "failures",
        "first_at",
        "last_at",
        (col("in_bursts") / col("failures")).alias("burst_share"),
        col("pattern").alias("typical_pattern"),
        col("shape").alias("typical_payload"),
        col("example.failure_id").alias("example_id"),
        col("example.message").alias("example_message"),
        *[col(name).alias(f"on_{name}") for name in _LABELS],
        (col("caught_here") / col("failures")).alias("rule_recall"),
        (col("caught_here") / col("caught")).alias("rule_precision"),
    )

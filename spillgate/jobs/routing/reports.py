"""Jobs that route failures reported by other jobs. Failures are used as reported, without revalidation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from spillgate.operators import steps
from spillgate.operators.routing import UNPINNED, Resolver, Rules, destination_of
from spillgate.plans.deliveries import BOOKING_SCHEMA, DELIVERY_RULES
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sinks.tables import VersionedTable
from spillgate.sources.tables import FAILURE_REPORTS, TOPIC_SETTINGS

PHASE_TOPIC_PARTITIONS = 4

_ERROR_COLUMNS = ("phase", "stage", "error_type", "error_message")


def read_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the failure reports, nesting the error fields in the `error` struct that routers expect."""
    error = steps.error(*map(col, _ERROR_COLUMNS))
    return (
        FAILURE_REPORTS.read(spark, data_dir)
        .withColumn("error", error)
        .drop(*_ERROR_COLUMNS)
    )


def dlq_columns(destination: Column) -> list[Column]:
    """Flatten a destination struct into `dlq_topic` and `dlq_partition` columns."""
    return [
        destination["topic"].alias("dlq_topic"),
        destination["partition"].alias("dlq_partition"),
    ]


def route_reported_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivery rules to each report and return the matched rule and destination."""
    failures_df = _with_wire_names(read_failures(spark, data_dir))
    rule = coalesce(DELIVERY_RULES.winner(failures_df), lit("default")).alias(
        "matched_rule"
    )
    return failures_df.select(
        "failure_id", rule, *dlq_columns(DELIVERY_RULES.destination(failures_df))
    ).distinct()


def topic_per_phase(
    context: dict, payload: dict | None, error: dict
) -> tuple[str, int]:
    """Route to one topic per application and phase, partitioned by tire count. Raises if the phase is missing."""
    tire_count = payload and payload["number_of_tires"]
    partition = (
        UNPINNED
        if tire_count is None or tire_count < 0
        else tire_count % PHASE_TOPIC_PARTITIONS
    )
    return ".".join([context["application_id"], error["phase"], "dlq"]), partition


def custom_resolver(
    spark: SparkSession, data_dir: str, resolve: Callable = topic_per_phase
) -> DataFrame:
    """Resolve each report's destination with a Python function, falling back to the default if it raises."""
    failures_df = read_failures(spark, data_dir).distinct()
    resolver = Resolver(resolve, fallback=DELIVERY_RULES.default)
    destination = coalesce("answer", destination_of(*resolver.fallback))
    return failures_df.withColumn("answer", resolver.answer(failures_df)).select(
        "failure_id",
        *dlq_columns(destination),
        isnull("answer").alias("resolver_failed")
    )


def dlq_fallback_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each dead letter, following the fallback chain when it exceeds a topic's size limit.

    Reports that no topic accepts are written to a quarantine table.
    """
    failures_df = _with_wire_names(read_failures(spark, data_dir))
    routed_df = resolve_fallback_topics(
        failures_df, DELIVERY_RULES, TOPIC_SETTINGS.rows(spark, data_dir)
    )
    quarantine = VersionedTable(resolve_output_folder(spark, output) / "quarantine")
    quarantine.replace(routed_df.filter(isnull("final_topic")).distinct())
    return routed_df.select(
        "failure_id", "first_topic", "final_topic", "refusals"
    ).distinct()


def resolve_fallback_topics(
    failures_df: DataFrame, rules: Rules, topic_settings: list[Row]
) -> DataFrame:
    """Add `first_topic` (from the rules), `final_topic` (accepts `value_bytes`) and `refusals` (rejection count).

    A fallback chain depends only on the topic settings, so it compiles to a single expression and needs no join.
    """
    settings = {row.topic: row for row in topic_settings}
    cases = [
        when(col("first_topic") == topic, _resolve_final_topic(topic, settings))
        for topic in rules.topics()
    ]
    routed_df = failures_df.withColumn(
        "first_topic", rules.destination(failures_df)["topic"]
    )
    return routed_df.withColumn("ending", coalesce(*cases)).select(
        *routed_df.columns, "ending.*"
    )


def _resolve_final_topic(topic: str | None, settings: dict[str, Row]) -> Column:
    def build_result(final_topic: str | None) -> Column:
        return struct(lit(final_topic), lit(len(visited))).cast(
            "struct<final_topic: string, refusals: int>"
        )

    size = coalesce("value_bytes", lit(0))
    visited = set()
    candidates = []
    while topic in settings and topic not in visited:
        limit = settings[topic].max_value_bytes
        candidates.append(
            build_result(topic)
            if limit is None
            else when(size <= limit, build_result(topic))
        )
        visited.add(topic)
        topic = settings[topic].fallback_topic
    if topic is not None:
        visited.add(topic)
    return coalesce(*candidates, build_result(None))


def _with_wire_names(failures_df: DataFrame) -> DataFrame:
    """Rename the payload fields to the JSON field names used by the delivery rules."""
    return failures_df.withColumn("payload", col("payload").cast(BOOKING_SCHEMA))

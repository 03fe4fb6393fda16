"""Sessionizes failure reports into incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from spillgate.functions.times import period_index, shift_timestamp
from spillgate.operators.joins import null_safe_join
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sources.tables import FAILURE_REPORTS
from spillgate.streaming.runner import run_batches, stored
from spillgate.streaming.tables import DayIndex, KeyedTable

_INCIDENT_KEY = ["application_id", "src_partition", "error_type"]
_INCIDENT_KEY_SCHEMA = "application_id string, src_partition int, error_type string"
_REPORTS_SCHEMA = f"{_INCIDENT_KEY_SCHEMA}, failure_id bigint, failed_at timestamp"
_INCIDENTS_SCHEMA = (
    f"{_INCIDENT_KEY_SCHEMA}, started_at timestamp, ended_at timestamp, failures bigint"
)


def stream_failure_incidents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap_minutes: int = 10,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of incidents: bursts of failures with the same application, partition and error type.

    An inactivity gap longer than `gap_minutes` ends an incident. A late report can merge two incidents.
    """
    folder = resolve_output_folder(spark, output)
    gap = timedelta(minutes=gap_minutes)
    report_index = DayIndex(folder / "seen", _REPORTS_SCHEMA, "failed_at")
    incidents = KeyedTable(
        folder / "incidents", _INCIDENTS_SCHEMA, [*_INCIDENT_KEY, "started_at"]
    )

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        days = report_index.add(batch_id, reports.distinct())
        batch_reports = report_index.read(days).filter(col("batch") == batch_id)
        new_reports = batch_reports.join(
            report_index.read(days, before=batch_id), "failure_id", "left_anti"
        )
        with stored(_aggregate_bursts(new_reports, gap)) as bursts:
            merge_candidates = _find_mergeable_incidents(
                incidents.read(batch_id), bursts, gap
            )
            incidents.upsert(
                batch_id,
                _merge_bursts(bursts.unionByName(merge_candidates), gap),
                replacing=merge_candidates,
            )

    reports = FAILURE_REPORTS.stream(spark, data_dir).select(
        "failure_id", "failed_at", *_INCIDENT_KEY
    )
    run_batches(reports, folder / "checkpoint", process_batch, every)
    return incidents.read()


def _aggregate_bursts(reports: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate reports by key into time buckets of length `gap`, each of which belongs to a single incident."""
    buckets = reports.groupBy(
        *_INCIDENT_KEY, period_index("failed_at", gap).alias("slot")
    )
    return buckets.agg(
        F.min("failed_at").alias("started_at"),
        F.max("failed_at").alias("ended_at"),
        count("*").alias("failures"),
    ).drop("slot")


def _find_mergeable_incidents(
    incidents: DataFrame, bursts: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored incidents that new bursts might extend or merge."""
    time_bounds = bursts.groupBy(*_INCIDENT_KEY).agg(
        shift_timestamp(F.min("started_at"), -gap).alias("earliest"),
        shift_timestamp(F.max("ended_at"), gap).alias("latest"),
    )
    joined = null_safe_join(incidents, time_bounds, _INCIDENT_KEY, "inner")
    return joined.filter("ended_at >= earliest and started_at <= latest").select(
        *incidents.columns
    )


def _merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge bursts that are at most `gap` apart. A window partition holds at most two rows per time bucket."""
    window = Window.partitionBy(*_INCIDENT_KEY).orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "begins", col("started_at") > shift_timestamp(previous_end, gap)
        )
        .withColumn("incident", count_if("begins").over(window))
        .groupBy(*_INCIDENT_KEY, "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
        )
    )

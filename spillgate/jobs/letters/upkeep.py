"""Maintenance jobs that reroute stored dead letters and enforce retention."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from spillgate.functions import headers
from spillgate.functions.columns import value_bytes
from spillgate.functions.times import HOUR, timestamp_literal, to_micros, micros_between
from spillgate.operators.decoding import decode
from spillgate.operators.joins import broadcast_if_small
from spillgate.operators.positions import DLQ_POSITION_COLUMNS, sum_if
from spillgate.plans.deliveries import BOOKING_SCHEMA, DEFAULT_DLQ, DELIVERY_RULES
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sinks.tables import VersionedTable
from spillgate.sources.tables import DEAD_LETTERS, TOPIC_SETTINGS

PURGE_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)

log = logging.getLogger(__name__)


def split_default_dlq(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dlq_topic: str = DEFAULT_DLQ,
) -> DataFrame:
    """Split a catch-all DLQ into topics by applying the routing rules to the failure in each record's headers.

    Dead letters are stored unchanged, partitioned by their new topic. A rerun replaces the previous result.
    """
    dead_letters = (
        DEAD_LETTERS.read(spark, data_dir)
        .filter(col("dlq_topic") == dlq_topic)
        .distinct()
    )
    header_error = struct(
        headers.last(headers.EXCEPTION_TYPE).alias("type"),
        headers.last(headers.EXCEPTION_STAGE).alias("stage"),
    )
    failures = decode(dead_letters, BOOKING_SCHEMA).withColumn("error", header_error)
    rerouted = failures.withColumn("to", DELIVERY_RULES.destination(failures)).select(
        *dead_letters.columns,
        col("to.topic").alias("new_topic"),
        col("to.partition").alias("new_partition")
    )
    written = VersionedTable(
        resolve_output_folder(spark, output) / "letters", ["new_topic"]
    ).replace(rerouted)
    return written.select(
        *DLQ_POSITION_COLUMNS, "msg_key", "new_topic", "new_partition"
    )


def dead_letter_retention_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = PURGE_TIME,
) -> DataFrame:
    """Purge dead letters older than their topic's retention period from the job's own copy of the table.

    If any have expired, the retained rows are written as a new table version, so an interrupted run loses none.
    Versions from earlier runs are listed in the `superseded` table for their owner to delete. Returns
    a per-topic summary of the rows this run retained and purged.
    """
    folder = resolve_output_folder(spark, output)
    table = VersionedTable(folder / "letters")
    dead_letters = table.read_or_start(DEAD_LETTERS.read(spark, data_dir).distinct())

    retention = TOPIC_SETTINGS.read(spark, data_dir).select(
        col("topic").alias("dlq_topic"), "retention_hours"
    )
    with_retention = dead_letters.join(
        broadcast_if_small(retention), "dlq_topic", "left"
    )
    is_expired = (
        micros_between("ts", timestamp_literal(as_of))
        > col("retention_hours") * to_micros(HOUR)
    ).eqNullSafe(True)
    report = with_retention.groupBy("dlq_topic").agg(
        count_if(~is_expired).alias("kept"),
        count_if(is_expired).alias("purged"),
        sum_if(is_expired, value_bytes()).alias("purged_bytes"),
        F.min(when(~is_expired, col("ts"))).alias("oldest_kept_ts"),
    )

    stored_report = VersionedTable(folder / "report").replace(report)
    if not stored_report.filter("purged > 0").isEmpty():
        table.replace(with_retention.filter(~is_expired).select(*dead_letters.columns))
    superseded_paths = table.drop_superseded()
    paths_df = spark.tvf.explode(lit(superseded_paths).cast("array<string>")).toDF(
        "path"
    )
    VersionedTable(folder / "superseded").replace(paths_df)
    for path in superseded_paths:
        log.warning(
            "%s is from an earlier run and may still hold expired letters; remove it when unused",
            path,
        )
    return stored_report

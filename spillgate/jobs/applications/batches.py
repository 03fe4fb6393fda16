"""Batch jobs that run the delivery application over the stored log: catch-up, backfill and reprocessing."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from spillgate.functions.times import timestamp_literal, utc_date
from spillgate.jobs.applications.wiring import (
    RULES,
    build_application,
    logging_stops,
    union_application_tables,
    run_concurrently,
    concurrent_topic_writers,
    read_application_output,
)
from spillgate.jobs.offsets.commits import get_latest_commits
from spillgate.operators.joins import broadcast_if_small, lookup_table
from spillgate.operators.outgoing import format_for_display
from spillgate.operators.positions import (
    POSITION_COLUMNS,
    count_distinct_records,
    deduplicate_and_repartition,
)
from spillgate.operators.routing import UNPINNED
from spillgate.operators.steps import ACCEPTED, DEAD, FILTERED, has_status
from spillgate.plans.deliveries import DELIVERY_FLOW, route_bookings
from spillgate.sinks.folders import (
    materialize,
    no_rows,
    resolve_output_folder,
    write_scratch_partitioned,
)
from spillgate.sinks.tables import VersionedTable
from spillgate.sources.tables import APP_SETTINGS, BOOKING_RECORDS, OFFSET_COMMITS
from spillgate.streaming.application import Application

REWIND_TIME = datetime(2025, 3, 10, 9, tzinfo=timezone.utc)

_COUNTS_SCHEMA = "application_id string, status string, out_topic string, out_partition int, row_count bigint"


def deliveries_resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    application_id: str = "dispatch-routed",
) -> DataFrame:
    """Resume from an application's committed offsets and process only the remaining records.

    The commits initialize the offsets stored under `output` once. After that the stored offsets take
    precedence, and they advance only after the output is written.
    """
    commits = OFFSET_COMMITS.read(spark, data_dir).filter(
        col("application_id") == application_id
    )
    application = build_application(
        resolve_output_folder(spark, output), application_id, RULES
    )
    application.start_at(get_latest_commits(commits))
    application.catch_up(BOOKING_RECORDS.read(spark, data_dir))
    return read_application_output(application).select(
        *POSITION_COLUMNS, "out_topic", "out_partition", "out_key", "value_hex"
    )


def deliveries_configured_apps(
    spark: SparkSession, data_dir: str, output: str | None = None, at_once: int = 4
) -> DataFrame:
    """Run every configured application over the log and count its records by status and destination.

    The log is decoded and validated once, and one shared summary determines where each application stops. Each
    has its own output and progress, so one that stops or fails does not block the others. The outcomes are
    partitioned by status, so no sink reads the filtered records, and a publisher reads only the dead letters.
    """
    output_folder = resolve_output_folder(spark, output)
    applications = []
    for row in APP_SETTINGS.rows(spark, data_dir):
        policies = row.on_deserialization, row.on_processing, row.on_production
        applications.append(
            build_application(
                output_folder, row.application_id, policies, row.dlq_topic
            )
        )
    if not applications:
        return no_rows(spark, _COUNTS_SCHEMA)
    classified = DELIVERY_FLOW.outcomes(BOOKING_RECORDS.read(spark, data_dir))
    pruned = classified.withColumn(
        "msg_value", when(has_status(DEAD), col("msg_value"))
    )
    outcomes = write_scratch_partitioned(pruned, "status").read(pruned.schema)
    bounds = explode(array("first_offset", "last_offset")).alias("src_offset")
    summary = materialize(
        _aggregate_segments(outcomes, _read_positions(applications)).select(
            "src_partition", bounds, "error"
        )
    )

    def catch_up(application: Application) -> None:
        with logging_stops():
            application.catch_up(outcomes.filter(~has_status(FILTERED)), summary)

    with concurrent_topic_writers(spark):
        run_concurrently(applications, catch_up, at_once)
    return _count_outcomes(applications, outcomes)


def deliveries_routed_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill deduplicated tables from the full log, partitioned by topic and UTC date; a rerun overwrites them.

    The new tables are only published if the input count equals the sum of accepted, filtered and dead records.
    """
    records = BOOKING_RECORDS.read(spark, data_dir)

    def reconcile_counts(written: DataFrame) -> None:
        read_count = count_distinct_records(records).select("records").first()[0] or 0
        written_count = written.count()
        if read_count != written_count:
            raise RuntimeError(
                f"read {read_count} records, but accepted, filtered and dead add up to {written_count}"
            )

    processed = _process_all_records(records).withColumn("event_date", utc_date("ts"))
    partition_cols = ["status", "out_topic", "event_date"]
    table = VersionedTable(
        resolve_output_folder(spark, output) / "topics", partition_cols
    )
    written = table.replace(
        deduplicate_and_repartition(processed, *partition_cols), reconcile_counts
    ).filter(~has_status(FILTERED))
    return format_for_display(written).select(
        *POSITION_COLUMNS,
        "out_topic",
        "event_date",
        "out_key",
        "value_hex",
        "error_type",
    )


def reprocess_from_timestamp(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rewind_to: datetime = REWIND_TIME,
) -> DataFrame:
    """Reprocess each partition from its first record at or after a timestamp, for example after a bad release.

    Late-arriving records at higher offsets are also reprocessed, and are counted as `earlier_records`.
    """
    records = BOOKING_RECORDS.read(spark, data_dir)
    is_before_cutoff = col("ts") < timestamp_literal(rewind_to)
    start_offset = F.min(when(~is_before_cutoff, col("src_offset"))).alias(
        "start_offset"
    )
    start_offsets = materialize(records.groupBy("src_partition").agg(start_offset))
    to_reprocess = records.join(
        broadcast_if_small(start_offsets), "src_partition"
    ).filter("src_offset >= start_offset")

    table = VersionedTable(
        resolve_output_folder(spark, output) / "topics", ["status", "out_topic"]
    )
    written = table.replace(
        deduplicate_and_repartition(
            _process_all_records(to_reprocess), *table.partition_by
        )
    )
    return (
        written.unionByName(start_offsets, allowMissingColumns=True)
        .groupBy("src_partition")
        .agg(
            F.min("start_offset").alias("start_offset"),
            *[
                count_if(has_status(status)).alias(status)
                for status in (ACCEPTED, FILTERED, DEAD)
            ],
            count_if(is_before_cutoff).alias("earlier_records"),
        )
    )


def _process_all_records(records: DataFrame) -> DataFrame:
    """Return output rows with their `status`. Filtered records are kept as stubs so counts can be reconciled."""
    encoded = DELIVERY_FLOW.encode(route_bookings(records), "status")
    return encoded.withColumn("headers", when(~has_status(FILTERED), col("headers")))


def _read_positions(applications: list[Application]) -> DataFrame:
    return union_application_tables(
        applications, lambda app: app.progress.positions().drop("failure")
    )


def _aggregate_segments(outcomes: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate row counts and offset ranges by outcome and segment, splitting at each application's offsets."""
    offsets = positions.withColumn("cut", explode(array("start_offset", "next_offset")))
    boundaries = lookup_table(
        offsets.groupBy("src_partition").agg(collect_set("cut").alias("cuts"))
    )
    segment = array_size(
        F.filter("cuts", lambda boundary: boundary <= col("src_offset"))
    ).alias("segment")
    return (
        outcomes.join(boundaries, "src_partition", "left")
        .groupBy("src_partition", segment, "status", "error")
        .agg(
            count("*").alias("rows"),
            count("src_offset").alias("rows_with_offset"),
            F.min("src_offset").alias("first_offset"),
            F.max("src_offset").alias("last_offset"),
        )
    )


def _read_dead_letters_and_prior_bookings(application: Application) -> DataFrame:
    """Read all output except the last run's bookings. Two filters let Spark skip their files; one would not."""
    written = read_application_output(application)
    is_dead_letter = isnotnull("error_type")
    last_run = application.progress.last_run()
    dead_letters = written.filter(is_dead_letter)
    return (
        dead_letters.union(written.filter(~is_dead_letter & (col("run") < last_run)))
        if last_run > 1
        else dead_letters
    )


def _count_outcomes(applications: list[Application], outcomes: DataFrame) -> DataFrame:
    """Count dead letters and prior runs' bookings from the outputs, and all other rows from the log segments."""
    written = union_application_tables(
        applications, _read_dead_letters_and_prior_bookings
    ).select(
        "application_id",
        when(isnull("error_type"), ACCEPTED).otherwise(DEAD).alias("status"),
        "out_topic",
        coalesce("out_partition", lit(UNPINNED)).alias("out_partition"),
    )
    positions = _read_positions(applications)
    is_unprocessed = col("first_offset") >= col("next_offset")
    in_last_run = ~is_unprocessed & (
        isnull("start_offset") | (col("first_offset") >= col("start_offset"))
    )
    is_published = has_status(ACCEPTED) & in_last_run
    segment_counts = (
        _aggregate_segments(outcomes, positions)
        .join(positions, "src_partition")
        .filter(is_unprocessed | is_published | has_status(FILTERED))
        .select(
            "application_id",
            when(is_unprocessed, "unprocessed")
            .otherwise(col("status"))
            .alias("status"),
            when(is_published, DELIVERY_FLOW.output_topic).alias("out_topic"),
            when(is_published, UNPINNED).alias("out_partition"),
            when(is_published, col("rows_with_offset"))
            .otherwise(col("rows"))
            .alias("rows"),
        )
    )
    partial_counts = written.withColumn("rows", lit(1)).unionByName(
        segment_counts, allowMissingColumns=True
    )
    return partial_counts.groupBy(*written.columns).agg(
        F.sum("rows").alias("row_count")
    )

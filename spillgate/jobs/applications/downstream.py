"""Downstream jobs for accepted bookings: partition assignment, quality gating, upserts and inbox delivery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spillgate.functions.times import utc_date
from spillgate.operators.joins import broadcast_if_small
from spillgate.operators.outgoing import SOURCE_POSITION_COLUMNS, format_for_display
from spillgate.operators.positions import (
    POSITION_COLUMNS,
    sum_by_status,
    count_distinct_records,
    deduplicate_and_repartition,
)
from spillgate.operators.steps import ACCEPTED, DEAD, FILTERED, has_status
from spillgate.plans.deliveries import (
    BOOKING_COLUMNS,
    DELIVERY_FLOW,
    DELIVERY_RULES,
    booking_columns,
    route_bookings,
)
from spillgate.sinks.clients import deliver, inboxes
from spillgate.sinks.folders import materialize, resolve_output_folder
from spillgate.sinks.tables import VersionedTable, append_new
from spillgate.sinks.topics import Step, TopicTables
from spillgate.sources.tables import BOOKING_RECORDS, DELIVERY_SNAPSHOT, TOPIC_SETTINGS


def assign_output_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write outgoing records by topic and partition, hashing the key unless a partition is already set.

    Equal keys map to the same partition in every run. Records with a null key are hashed by source position.
    """
    outgoing_df = DELIVERY_FLOW.apply(
        BOOKING_RECORDS.read(spark, data_dir), DELIVERY_RULES
    )
    partition_counts_df = TOPIC_SETTINGS.read(spark, data_dir).select(
        col("topic").alias("out_topic"), "partition_count"
    )
    partition_hash = when(isnull("out_key"), xxhash64(*POSITION_COLUMNS)).otherwise(
        xxhash64("out_key")
    )
    default_partition = pmod(partition_hash, greatest("partition_count", lit(1))).cast(
        "int"
    )
    assigned_df = (
        outgoing_df.join(broadcast_if_small(partition_counts_df), "out_topic", "left")
        .withColumn("out_partition", coalesce("out_partition", default_partition))
        .drop("partition_count")
    )
    partition_columns = ["out_topic", "out_partition"]
    table = VersionedTable(
        resolve_output_folder(spark, output) / "topics", partition_columns
    )
    written_df = table.replace(
        deduplicate_and_repartition(assigned_df, *partition_columns)
    )
    return format_for_display(written_df).select(
        *POSITION_COLUMNS, "out_topic", "out_key", "out_partition"
    )


def daily_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_dead_percent: int = 10,
) -> DataFrame:
    """Publish each day's accepted bookings, or hold them if its failure rate exceeds `max_dead_percent`.

    `published`, `held` and `dead_letters` are partitions of one table and are replaced atomically, so
    a day is never partially published.
    """
    records_df = BOOKING_RECORDS.read(spark, data_dir)
    outcomes_df = DELIVERY_FLOW.outcomes(records_df).withColumn(
        "event_date", utc_date("ts")
    )
    daily_stats_df = materialize(
        count_distinct_records(outcomes_df, "event_date", "status")
        .groupBy("event_date")
        .agg(F.sum("records").alias("records"), *sum_by_status(ACCEPTED, DEAD))
        .withColumn("passed", col(DEAD) * 100 <= col("records") * max_dead_percent)
    )

    area = (
        when(isnotnull("error"), "dead_letters")
        .when(col("passed"), "published")
        .otherwise("held")
    )
    classified_df = (
        DELIVERY_FLOW.apply(records_df, DELIVERY_RULES)
        .withColumn("event_date", utc_date("ts"))
        .join(
            broadcast_if_small(daily_stats_df.select("event_date", "passed")),
            "event_date",
        )
        .withColumn("area", area)
        .drop("passed")
    )
    partition_columns = ["area", "event_date"]
    table = VersionedTable(
        resolve_output_folder(spark, output) / "bookings", partition_columns
    )
    written_df = table.replace(
        deduplicate_and_repartition(classified_df, *partition_columns)
    )

    written_counts_df = written_df.groupBy("event_date").agg(
        *[count_if(col("area") == name).alias(name) for name in ("published", "held")]
    )
    return daily_stats_df.join(written_counts_df, "event_date", "left").fillna(
        0, ["published", "held"]
    )


def upsert_delivery_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert accepted bookings into the job's copy of the delivery snapshot, ignoring stale updates.

    `change` records how the last merge affected each row. Failed records are appended to a dead-letter table.
    """
    folder = resolve_output_folder(spark, output)
    routed_df = route_bookings(BOOKING_RECORDS.read(spark, data_dir))
    dead_letters_df = DELIVERY_FLOW.encode(routed_df.filter(has_status(DEAD)))
    append_new(
        dead_letters_df, folder / "dead_letters", SOURCE_POSITION_COLUMNS, ["out_topic"]
    )

    table = VersionedTable(folder / "deliveries")
    merged_df = table.replace(
        merge_bookings(
            table.read_or_start(DELIVERY_SNAPSHOT.read(spark, data_dir)), routed_df
        )
    )
    table.drop_superseded()
    return merged_df


def merge_bookings(snapshot_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Upsert each key's latest accepted booking into the snapshot, updating a row only if the booking is newer."""
    latest_df = (
        outcomes_df.filter(has_status(ACCEPTED))
        .groupBy(col("new_key").alias("delivery_key"))
        .agg(
            F.max(
                struct(
                    col("ts").alias("updated_at"), *POSITION_COLUMNS, *booking_columns()
                )
            ).alias("booking")
        )
    )
    is_insert = isnull("updated_at")
    is_update = col("booking.updated_at") > col("updated_at")
    merged_columns = [
        when(is_insert | is_update, col("booking")[name])
        .otherwise(col(name))
        .alias(name)
        for name in (*BOOKING_COLUMNS, "updated_at")
    ]
    change = (
        when(is_insert, "inserted").when(is_update, "updated").otherwise("unchanged")
    )
    return snapshot_df.join(latest_df, "delivery_key", "full").select(
        "delivery_key", *merged_columns, change.alias("change")
    )


def sink_refusal_capture(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    inbox_root: str | None = None,
) -> DataFrame:
    """Write accepted bookings to their destination's inbox folder and dead-letter rejected writes.

    Storage may reject a write because of permissions, a timeout, a quota or an invalid name. The
    booking is then routed like any other production failure while the rest are delivered. Returns
    the stored receipt for every accepted or failed record. Reruns skip records that have a receipt.
    """
    folder = resolve_output_folder(spark, output)
    receipts = TopicTables(folder / "receipts")
    processed_df = receipts.read().select(*POSITION_COLUMNS)
    pending_df = BOOKING_RECORDS.read(spark, data_dir).join(
        broadcast_if_small(processed_df), list(POSITION_COLUMNS), "left_anti"
    )
    outcomes_df = DELIVERY_FLOW.outcomes(pending_df).filter(~has_status(FILTERED))
    connect = partial(inboxes, inbox_root or (folder / "inboxes").uri())
    delivery_results_df = deliver(outcomes_df, col("payload.destination"), connect)
    run_number = max(receipts.folder.numbers("run"), default=0) + 1
    receipts.write(
        DELIVERY_FLOW.outgoing(delivery_results_df, DELIVERY_RULES), Step(run_number, 0)
    )
    return format_for_display(receipts.read()).select(
        *POSITION_COLUMNS,
        when(isnull("error"), "written").otherwise("dead_letter").alias("outcome"),
        "out_topic",
        "out_key",
        "error.phase",
        "error_type",
    )

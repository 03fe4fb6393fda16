"""Per-application reports derived from the offset commit history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_set,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    shiftright,
    size,
    struct,
    try_divide,
    when,
)

from spillgate.functions.times import micros_between, utc_date
from spillgate.operators.joins import cross_join_distinct
from spillgate.operators.positions import sum_if, totals_from_offsets
from spillgate.operators.running import (
    MAX,
    MIN,
    over_preceding,
    over_following,
    with_running_aggregates,
    with_running_aggregates_by_offset,
)
from spillgate.plans.deliveries import DELIVERY_FLOW
from spillgate.sinks.folders import materialize
from spillgate.sources.tables import BOOKING_RECORDS, OFFSET_COMMITS

# A record is compared only with the commits in its own bucket of 256 offsets.
OFFSET_BUCKET_BITS = 8

_CONSUMER_KEY = ["application_id", "src_partition"]
_SEGMENT_KEY = ["src_partition", "last_offset", "event_date"]
_COMMIT_ORDER = ["committed_at", "commit_id"]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest `next_offset` per application and partition, even if an earlier commit was higher."""
    return commits.groupBy(*_CONSUMER_KEY).agg(
        max_by("next_offset", struct(*_COMMIT_ORDER)).alias("next_offset")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag and the offset of the next poison record per application and partition."""
    records = BOOKING_RECORDS.read(spark, data_dir)
    commits = OFFSET_COMMITS.read(spark, data_dir)
    partitions = records.groupBy("src_partition").agg(
        F.min("src_offset").alias("first_offset")
    )
    consumers = materialize(
        cross_join_distinct(partitions, commits, "application_id")
        .join(get_latest_commits(commits), _CONSUMER_KEY, "left")
        .select(
            *_CONSUMER_KEY,
            "next_offset",
            coalesce("next_offset", "first_offset").alias("start"),
        )
    )
    return consumers.join(
        totals_from_offsets(DELIVERY_FLOW.outcomes(records), consumers),
        ["src_partition", "start"],
    ).select(
        *_CONSUMER_KEY,
        "next_offset",
        col("records").alias("pending_records"),
        col("dead").alias("pending_dead"),
        col("oldest_ts").alias("oldest_pending_ts"),
        "next_dead_offset",
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer offset, and count the records that would be redelivered."""
    previous_commit = over_preceding(MAX, struct(*_COMMIT_ORDER, "next_offset"))
    rewinds = materialize(
        with_running_aggregates(
            OFFSET_COMMITS.read(spark, data_dir),
            _CONSUMER_KEY,
            _COMMIT_ORDER,
            previous=previous_commit,
        )
        .select(
            "commit_id",
            *_CONSUMER_KEY,
            col("previous.next_offset").alias("from_offset"),
            col("next_offset").alias("to_offset"),
        )
        .filter("to_offset < from_offset")
    )

    # The total for a range is the suffix sum at its lower offset minus the suffix sum at its upper offset.
    bounds = rewinds.selectExpr(
        "*", "stack(2, to_offset, 1, from_offset, -1) as (start, sign)"
    )
    totals = totals_from_offsets(
        DELIVERY_FLOW.outcomes(BOOKING_RECORDS.read(spark, data_dir)), bounds
    )
    return (
        bounds.join(totals, ["src_partition", "start"])
        .groupBy(*rewinds.columns)
        .agg(
            *[
                F.sum(col("sign") * col(name)).alias(name)
                for name in ("records", "accepted", "dead")
            ]
        )
    )


def commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay from each record to the first commit covering it, per application and UTC day.

    Commits split the log into segments whose records are committed together, so applications are joined only
    to segment totals. Per-record timestamps are needed only where a producer's clock ran ahead of the commit.
    """
    commits = OFFSET_COMMITS.read(spark, data_dir).withColumn(
        "last_offset", col("next_offset") - 1
    )
    segments = materialize(
        _aggregate_segments(BOOKING_RECORDS.read(spark, data_dir), commits)
    )

    # Segments have a null `committed_at`, so a commit sorts after the segments ending at the same offset.
    boundaries = cross_join_distinct(
        segments.drop("times"), commits, "application_id"
    ).unionByName(
        commits.select(*_CONSUMER_KEY, "last_offset", "committed_at"),
        allowMissingColumns=True,
    )
    segment_commits = with_running_aggregates_by_offset(
        boundaries,
        _CONSUMER_KEY,
        "last_offset",
        ["committed_at"],
        done_at=over_following(MIN, col("committed_at")),
    )
    segment_commits = materialize(segment_commits.filter(isnull("committed_at")))

    is_committed = isnotnull("done_at")
    max_delay = micros_between("first_ts", "done_at")
    spans_commit = ((max_delay > 0) & (col("done_at") < col("last_ts"))).eqNullSafe(
        True
    )
    delay_from_totals = greatest(
        col("records") * max_delay.cast("double") - col("since_first"), lit(0)
    )
    delay_from_timestamps = aggregate(
        "times",
        lit(0.0),
        lambda acc, ts: acc + greatest(micros_between(ts, "done_at"), lit(0)),
    )
    with_timestamps = segment_commits.filter(spans_commit).join(
        segments.select(*_SEGMENT_KEY, "times"), _SEGMENT_KEY
    )
    return (
        segment_commits.filter(~spans_commit)
        .withColumn("waited", delay_from_totals)
        .unionByName(
            with_timestamps.withColumn("waited", delay_from_timestamps).drop("times")
        )
        .groupBy("application_id", "event_date")
        .agg(
            sum_if(is_committed).alias("done_records"),
            sum_if(~is_committed).alias("pending_records"),
            (try_divide(F.sum("waited"), sum_if(is_committed)) / 1e6).alias(
                "mean_delay_seconds"
            ),
            (F.max(when(is_committed, greatest(max_delay, lit(0)))) / 1e6).alias(
                "max_delay_seconds"
            ),
        )
    )


def _aggregate_segments(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate records per day into segments that end at any application's next commit or at the bucket end."""
    commits_by_bucket = commits.groupBy(
        "src_partition", shiftright("last_offset", OFFSET_BUCKET_BITS).alias("stretch")
    )
    bucketed = records.withColumn(
        "stretch", shiftright("src_offset", OFFSET_BUCKET_BITS)
    ).join(
        commits_by_bucket.agg(collect_set("last_offset").alias("cuts")),
        ["src_partition", "stretch"],
        "left",
    )
    next_boundary = array_min(
        F.filter("cuts", lambda offset: offset >= col("src_offset"))
    )
    end_offset = coalesce(
        next_boundary, col("src_offset").bitwiseOR(2**OFFSET_BUCKET_BITS - 1)
    )
    total_elapsed_micros = aggregate(
        "times", lit(0.0), lambda acc, ts: acc + micros_between("first_ts", ts)
    )
    return (
        bucketed.groupBy(
            "src_partition",
            "stretch",
            end_offset.alias("last_offset"),
            utc_date("ts").alias("event_date"),
        )
        .agg(
            collect_set(struct("src_offset", "ts"))["ts"].alias("times"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumns({"records": size("times"), "since_first": total_elapsed_micros})
        .drop("stretch")
    )

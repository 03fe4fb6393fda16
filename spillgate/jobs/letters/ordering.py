"""Replay eligibility, scheduling and ordering for dead letters. Keys may be arbitrarily skewed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from spillgate.functions import headers
from spillgate.functions.columns import null_if_empty
from spillgate.functions.times import HOUR, shift_timestamp
from spillgate.jobs.letters.replay import MAX_ATTEMPTS
from spillgate.operators.graphs import connected_components
from spillgate.operators.joins import lookup_table
from spillgate.operators.positions import DLQ_POSITION_COLUMNS, POSITION_COLUMNS
from spillgate.operators.running import (
    MAX,
    MIN,
    SUM,
    over_preceding,
    over_following,
    over_group,
    with_running_aggregates,
)
from spillgate.operators.steps import ACCEPTED, has_status
from spillgate.plans.deliveries import DELIVERY_FLOW
from spillgate.sinks.folders import materialize
from spillgate.sources.tables import BOOKING_RECORDS, DEAD_LETTERS

OUTAGE_ERRORS = ["sink_timeout", "lookup_unavailable"]
INITIAL_BACKOFF = 3 * HOUR

_DEAD_LETTER_ORDER = ["ts", *DLQ_POSITION_COLUMNS]


def retry_backoff_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule the next retry for dead letters caused by an outage, using exponential backoff.

    A dead letter is never released before earlier ones with the same key. Those that have reached
    `MAX_ATTEMPTS` get a null `due_at` and `release_at`.
    """
    attempts = headers.attempt_count()
    due_at = when(
        attempts < MAX_ATTEMPTS,
        shift_timestamp("ts", INITIAL_BACKOFF, F.pow(2, attempts).cast("int")),
    )
    dead_letters_df = (
        DEAD_LETTERS.read(spark, data_dir)
        .filter(headers.last(headers.EXCEPTION_TYPE).isin(OUTAGE_ERRORS))
        .select(
            *_DEAD_LETTER_ORDER,
            "msg_key",
            attempts.alias("attempts"),
            due_at.alias("due_at"),
        )
        .distinct()
    )
    queued_df = with_running_aggregates(
        dead_letters_df,
        ["msg_key"],
        _DEAD_LETTER_ORDER,
        blocked_until=over_preceding(MAX, col("due_at")),
    )
    requires_key_ordering = isnotnull("msg_key") & isnotnull("due_at")
    release_at = greatest("due_at", when(requires_key_ordering, col("blocked_until")))
    return queued_df.select(
        *DLQ_POSITION_COLUMNS, "attempts", "due_at", release_at.alias("release_at")
    )


def superseded_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dead letters that must not be replayed because a newer booking with the same key was accepted.

    Dead letters and their keys' bookings are unioned into one timeline per key to avoid a many-to-many join.
    """
    has_key = col("msg_key") != ""
    dead_letters_df = (
        DEAD_LETTERS.read(spark, data_dir)
        .filter(has_key)
        .select("msg_key", *_DEAD_LETTER_ORDER)
    )
    accepted_df = DELIVERY_FLOW.outcomes(
        BOOKING_RECORDS.read(spark, data_dir).filter(has_key)
    ).filter(has_status(ACCEPTED))
    dead_letter_keys_df = lookup_table(dead_letters_df.select("msg_key").distinct())
    bookings_df = accepted_df.select("msg_key", "ts", *POSITION_COLUMNS).join(
        dead_letter_keys_df, "msg_key", "left_semi"
    )
    timeline_df = dead_letters_df.unionByName(
        bookings_df, allowMissingColumns=True
    ).distinct()

    # Bookings have a null DLQ position, so they sort before dead letters with the same timestamp.
    is_booking = isnull("dlq_topic")
    aggregated_df = with_running_aggregates(
        timeline_df,
        ["msg_key"],
        [*_DEAD_LETTER_ORDER, *POSITION_COLUMNS],
        newer_records=over_following(SUM, is_booking.cast("int")),
        first=over_following(
            MIN,
            when(is_booking, struct(col("ts").alias("first_ts"), *POSITION_COLUMNS)),
        ),
    )
    superseded_df = aggregated_df.filter(~is_booking & (col("newer_records") > 0))
    return superseded_df.select(
        *DLQ_POSITION_COLUMNS, "msg_key", "newer_records", "first.*"
    )


def replay_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split dead letters into groups that can be replayed independently, and rank them within each group.

    Dead letters that share a key or trace id belong to the same connected component. Keys and trace ids
    are the nodes and each dead letter is one edge, which avoids a pairwise self-join on hot keys.
    """
    key_node = concat(lit("k"), null_if_empty("msg_key")).alias("a")
    trace_node = concat(lit("t"), null_if_empty(headers.last(headers.TRACE_ID))).alias(
        "b"
    )
    dead_letters_df = materialize(
        DEAD_LETTERS.read(spark, data_dir)
        .select(*_DEAD_LETTER_ORDER, key_node, trace_node)
        .distinct()
    )
    components_df = lookup_table(
        connected_components(dead_letters_df.select("a", "b").dropna())
    )

    singleton_node = concat_ws("/", lit("l"), *DLQ_POSITION_COLUMNS)
    grouped_df = (
        dead_letters_df.withColumn("node", coalesce("a", "b", singleton_node))
        .join(components_df, "node", "left")
        .select(*_DEAD_LETTER_ORDER, coalesce("component", "node").alias("component"))
    )
    ranked_df = with_running_aggregates(
        grouped_df,
        ["component"],
        _DEAD_LETTER_ORDER,
        ahead=over_preceding(SUM, lit(1)),
        group_size=over_group(SUM, lit(1)),
        head=over_group(MIN, struct(*_DEAD_LETTER_ORDER)),
    )
    return ranked_df.select(
        *DLQ_POSITION_COLUMNS,
        col("head.dlq_topic").alias("head_topic"),
        col("head.dlq_partition").alias("head_partition"),
        col("head.dlq_offset").alias("head_offset"),
        (col("ahead") + 1).alias("replay_rank"),
        "group_size",
    )

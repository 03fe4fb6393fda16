"""Tracks whether operators triage dead letters by their deadline."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit

from spillgate.functions.times import DAY, timestamp_literal, shift_timestamp
from spillgate.operators.positions import DLQ_POSITION_COLUMNS
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sources.tables import DEAD_LETTERS, TRIAGE_DECISIONS
from spillgate.streaming.runner import run_batches, stored
from spillgate.streaming.tables import DayIndex, KeyedTable, semi_join

_POSITION_SCHEMA = "dlq_topic string, dlq_partition int, dlq_offset bigint"


def stream_triage_deadline(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
) -> DataFrame:
    """Join dead letters to triage decisions and flag those without a verdict within 24 hours.

    A dead letter without such a verdict stays in the `waiting` table until its `deadline`, and the next batch moves
    it to `escalations`. An on-time verdict removes it from either table, however late the streams deliver it.
    """
    folder = resolve_output_folder(spark, output)
    event_index = DayIndex(
        folder / "events", f"{_POSITION_SCHEMA}, at timestamp, is_letter boolean", "at"
    )
    triage = KeyedTable(
        folder / "triage",
        f"{_POSITION_SCHEMA}, first_decided_at timestamp",
        DLQ_POSITION_COLUMNS,
    )
    waiting, escalations = (
        KeyedTable(
            folder / name,
            f"{_POSITION_SCHEMA}, deadline timestamp",
            DLQ_POSITION_COLUMNS,
        )
        for name in ("waiting", "escalations")
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        with stored(events.distinct()) as batch_events:
            candidate_events = event_index.read(
                day + day_offset
                for day in event_index.add(batch_id, batch_events)
                for day_offset in (-1, 0, 1)
            )
            with stored(
                _changes(
                    semi_join(candidate_events, batch_events, DLQ_POSITION_COLUMNS),
                    batch_id,
                )
            ) as updates:
                undecided = updates.filter(isnull("first_decided_at")).drop(
                    "first_decided_at"
                )
                is_overdue = col("deadline") < timestamp_literal(clock())
                newly_overdue = (
                    waiting.read(batch_id)
                    .filter(is_overdue)
                    .join(updates, list(DLQ_POSITION_COLUMNS), "left_anti")
                )
                triage.upsert(batch_id, updates)
                # Upsert in this order so that a batch retried later loses no dead letters between the two tables.
                waiting.upsert(
                    batch_id,
                    undecided.filter(~is_overdue),
                    replacing=newly_overdue.unionByName(updates, True),
                )
                escalations.upsert(
                    batch_id,
                    undecided.filter(is_overdue).unionByName(newly_overdue),
                    replacing=updates,
                )

    dead_letters = DEAD_LETTERS.stream(spark, data_dir).selectExpr(
        *DLQ_POSITION_COLUMNS, "ts as at", "true as is_letter"
    )
    verdicts = TRIAGE_DECISIONS.stream(spark, data_dir).filter(isnotnull("verdict"))
    event_stream = dead_letters.union(
        verdicts.select(*DLQ_POSITION_COLUMNS, "decided_at", lit(False))
    )
    run_batches(event_stream, folder / "checkpoint", process_batch, every)
    return triage.read().withColumn("overdue", isnull("first_decided_at"))


def _changes(events: DataFrame, batch_id: int) -> DataFrame:
    """Return the `deadline` and `first_decided_at` of each dead letter affected by the batch."""
    dead_letters = events.filter("is_letter").withColumn(
        "deadline", shift_timestamp("at", DAY)
    )
    verdicts = events.filter("not is_letter").selectExpr(
        *DLQ_POSITION_COLUMNS, "at as decided_at", "batch as decided_in"
    )
    on_time_verdicts = dead_letters.join(verdicts, list(DLQ_POSITION_COLUMNS)).filter(
        "decided_at between at and deadline"
    )
    return (
        dead_letters.unionByName(on_time_verdicts, allowMissingColumns=True)
        .groupBy(*DLQ_POSITION_COLUMNS, "deadline")
        .agg(
            F.min("decided_at").alias("first_decided_at"),
            F.max(greatest("batch", "decided_in")).alias("batch"),
        )
        .filter(col("batch") == batch_id)
        .drop("batch")
    )

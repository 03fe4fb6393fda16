"""Batch jobs that repair and replay dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, max_by, struct, when

from spillgate.functions import codec, headers
from spillgate.operators.decoding import decode
from spillgate.operators.outgoing import (
    SOURCE_POSITION_COLUMNS,
    format_for_display,
    outgoing,
)
from spillgate.operators.positions import DLQ_POSITION_COLUMNS, POSITION_COLUMNS
from spillgate.operators.routing import Topic, destination_of
from spillgate.plans.deliveries import (
    BOOKING_SCHEMA,
    BOOKING_COLUMNS,
    DELIVERY_FLOW,
    booking_columns,
    route_bookings,
)
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sinks.tables import VersionedTable, append_new
from spillgate.sources.tables import DEAD_LETTERS, TRIAGE_DECISIONS

MAX_ATTEMPTS = 3
PARKING_TOPIC = "parking-lot-topic"
FAILED_REPAIRS_TOPIC = "repair-quarantine-topic"

_BY_STATUS_AND_TOPIC = ["status", "out_topic"]


def get_final_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision with a non-null verdict for each dead letter."""
    value_columns = [
        name for name in decisions.columns if name not in DLQ_POSITION_COLUMNS
    ]
    latest_decision = max_by(
        struct(*value_columns), struct("decided_at", "decision_id")
    ).alias("last")
    verdicts = decisions.filter(isnotnull("verdict"))
    return (
        verdicts.groupBy(*DLQ_POSITION_COLUMNS)
        .agg(latest_decision)
        .select(*DLQ_POSITION_COLUMNS, "last.*")
    )


def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Replay dead letters through the current delivery flow, parking those that have reached `max_attempts`.

    Each run appends atomically to one table, partitioned by status and topic. That table also
    tracks what has been replayed, so a rerun processes only new dead letters.
    """
    replayed = replay(DEAD_LETTERS.read(spark, data_dir), max_attempts)
    written = append_new(
        replayed,
        resolve_output_folder(spark, output) / "replays",
        SOURCE_POSITION_COLUMNS,
        _BY_STATUS_AND_TOPIC,
    )
    return _to_dead_letters(format_for_display(written)).select(
        *DLQ_POSITION_COLUMNS, "attempts", "status", "out_topic", "out_key", "value_hex"
    )


def replay(dead_letters: DataFrame, max_attempts: int) -> DataFrame:
    """Reprocess dead letters into outgoing rows with `attempts` and `status`, appending headers for new failures."""
    routed = route_bookings(
        _to_source_records(dead_letters).withColumn("attempts", headers.attempt_count())
    )
    should_park = col("attempts") >= max_attempts
    rerouted = routed.withColumns(
        {
            "status": when(should_park, "parked").otherwise(col("status")),
            "route": when(should_park, destination_of(PARKING_TOPIC)).otherwise(
                col("route")
            ),
            "error": when(~should_park, col("error")),
        }
    )
    key = when(should_park, col("msg_key")).otherwise(col("new_key"))
    value = when(should_park, col("msg_value").cast("string")).otherwise(
        codec.encode(col("payload"))
    )
    return outgoing(rerouted, key, value, "attempts", "status")


def repair_and_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply operator corrections to dead letters and revalidate the repaired bookings.

    Accepted repairs go to the output topic. Failed ones are quarantined with their original bytes.
    """
    repairs = get_final_decisions(TRIAGE_DECISIONS.read(spark, data_dir)).filter(
        col("verdict") == "repair"
    )
    dead_letters = (
        DEAD_LETTERS.read(spark, data_dir)
        .dropDuplicates(DLQ_POSITION_COLUMNS)
        .join(repairs, list(DLQ_POSITION_COLUMNS))
    )
    corrected_fields = [
        coalesce(f"fix_{column}", f"payload.{field}").alias(field)
        for field, column in zip(BOOKING_SCHEMA.names, BOOKING_COLUMNS)
    ]
    repaired = decode(_to_source_records(dead_letters), BOOKING_SCHEMA).withColumn(
        "payload", struct(*corrected_fields)
    )
    routed = DELIVERY_FLOW.route(
        DELIVERY_FLOW.typed_outcomes(repaired), Topic(FAILED_REPAIRS_TOPIC)
    )

    table = VersionedTable(
        resolve_output_folder(spark, output) / "repairs", _BY_STATUS_AND_TOPIC
    )
    written = table.replace(
        DELIVERY_FLOW.encode(routed, "decision_id", *booking_columns(), "status")
    )
    return _to_dead_letters(format_for_display(written)).select(
        *DLQ_POSITION_COLUMNS, "decision_id", *BOOKING_COLUMNS, "status", "error_type"
    )


def _to_source_records(dead_letters: DataFrame) -> DataFrame:
    """Rename the DLQ position columns so the flow can process dead letters as ordinary source records."""
    return dead_letters.withColumnsRenamed(
        dict(zip(DLQ_POSITION_COLUMNS, ("topic", *POSITION_COLUMNS)))
    )


def _to_dead_letters(outgoing_rows: DataFrame) -> DataFrame:
    return outgoing_rows.withColumnsRenamed(
        dict(zip(SOURCE_POSITION_COLUMNS, DLQ_POSITION_COLUMNS))
    )

"""Tracks the keys whose latest booking failed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from spillgate.operators.joins import salted_join
from spillgate.operators.positions import POSITION_COLUMNS
from spillgate.plans.deliveries import DELIVERY_FLOW
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sources.tables import BOOKING_RECORDS
from spillgate.streaming.runner import run_batches, storing
from spillgate.streaming.tables import KeyedTable

# Sort key that orders the records of a message key.
_POSITION_TYPE = "struct<ts: timestamp, src_partition: int, src_offset: bigint>"
_UNRESOLVED_SCHEMA = f"msg_key string, open_failures bigint, open_since timestamp, last_error_type string, last_place {_POSITION_TYPE}"


def stream_unresolved_keys(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of keys whose latest booking failed, removing each once a later valid record arrives.

    The state is each key's latest valid record and the failures after it. Failures are stored as table rows,
    because a late-arriving valid record may resolve any number of them and one key may have millions. Each
    micro-batch looks up only its own keys and writes only the failures it opens or resolves.
    """
    output_dir = resolve_output_folder(spark, output)
    last_valid = KeyedTable(
        output_dir / "last_sound",
        f"msg_key string, sound_place {_POSITION_TYPE}",
        ["msg_key"],
    )
    open_failures = KeyedTable(
        output_dir / "open_failures",
        f"msg_key string, place {_POSITION_TYPE}, error_type string",
        ["msg_key", "place"],
    )
    unresolved = KeyedTable(output_dir / "unresolved", _UNRESOLVED_SCHEMA, ["msg_key"])
    is_failed = isnotnull("error_type")
    is_open = isnull("sound_place") | (col("place") > col("sound_place"))

    def process_batch(outcomes: DataFrame, batch_id: int) -> None:
        with storing() as store:
            # Keep every failure, but only the latest valid record per key.
            grouped = outcomes.groupBy(
                "msg_key", "error_type", when(is_failed, col("place"))
            )
            incoming = store(
                grouped.agg(F.max("place").alias("place")).select(*outcomes.columns)
            )
            incoming_valid = incoming.filter(~is_failed).select(
                "msg_key", col("place").alias("sound_place")
            )
            all_valid = incoming_valid.union(last_valid.lookup(incoming, batch_id))
            latest = store(
                all_valid.groupBy("msg_key").agg(
                    F.max("sound_place").alias("sound_place")
                )
            )

            new_failures = incoming.filter(is_failed).join(
                open_failures.lookup(incoming, batch_id),
                ["msg_key", "place"],
                "left_anti",
            )
            prior_state = unresolved.lookup(incoming, batch_id).join(
                latest, "msg_key", "left"
            )
            prior_state = store(
                prior_state.withColumn(
                    "may_close", expr("(sound_place.ts >= open_since) <=> true")
                )
            )
            to_recheck = open_failures.lookup(
                prior_state.filter("may_close"), batch_id, by=["msg_key"]
            )
            candidates = store(
                new_failures.withColumn("is_new", lit(True)).unionByName(
                    to_recheck, allowMissingColumns=True
                )
            )
            candidates = store(
                salted_join(candidates, latest, ["msg_key"], ["place"], "left")
            )

            updated_state = _aggregate_open_failures(
                candidates.filter(is_open), prior_state.filter("not may_close")
            )
            last_valid.upsert(
                batch_id,
                latest.join(incoming_valid, ["msg_key", "sound_place"], "left_semi"),
            )
            open_failures.upsert(
                batch_id,
                candidates.filter(is_open & col("is_new")),
                candidates.filter(~is_open & isnull("is_new")),
            )
            unresolved.upsert(
                batch_id, updated_state, replacing=prior_state.filter("may_close")
            )

    keyed_records = BOOKING_RECORDS.stream(spark, data_dir).filter(col("msg_key") != "")
    position = struct("ts", *POSITION_COLUMNS).alias("place")
    outcomes = DELIVERY_FLOW.outcomes(keyed_records).select(
        "msg_key", position, col("error.type").alias("error_type")
    )
    run_batches(outcomes, output_dir / "checkpoint", process_batch, every)
    return unresolved.read().drop("last_place")


def _aggregate_open_failures(
    failures: DataFrame, existing_totals: DataFrame
) -> DataFrame:
    """Merge individual open failures with the existing totals that still apply, returning one row per key."""
    increments = failures.selectExpr(
        "msg_key",
        "1 as open_failures",
        "place.ts as open_since",
        "error_type as last_error_type",
        "place as last_place",
    )
    return (
        increments.union(existing_totals.select(*increments.columns))
        .groupBy("msg_key")
        .agg(
            F.sum("open_failures").alias("open_failures"),
            F.min("open_since").alias("open_since"),
            max_by("last_error_type", "last_place").alias("last_error_type"),
            F.max("last_place").alias("last_place"),
        )
    )

"""Maintains a registry of the source records that dead letters originate from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, isnotnull, isnull, struct

from spillgate.functions import headers
from spillgate.operators.positions import DLQ_POSITION_COLUMNS
from spillgate.sinks.folders import resolve_output_folder, publish
from spillgate.sources.tables import DEAD_LETTERS
from spillgate.streaming.runner import run_batches, state_on_disk, stored
from spillgate.streaming.tables import KeyedTable

_ORIGIN_HEADERS = {
    "origin_topic": headers.ORIGINAL_TOPIC,
    "origin_partition": headers.ORIGINAL_PARTITION,
    "origin_offset": headers.ORIGINAL_OFFSET,
}
_REGISTRY_SCHEMA = (
    "origin_topic string, origin_partition string, origin_offset string, letters bigint, first_ts timestamp, "
    "last_ts timestamp, last_dlq_topic string, last_error_type string, attempts int"
)


def stream_letter_registry_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert one registry row per original record, merging duplicate publishes and failed replays.

    A dead letter's origin comes from its first failure headers. Those without an origin go to a quarantine table.
    Dead letters with the same origin can be arbitrarily far apart in time, so the row is kept in Spark's state store.
    """
    folder = resolve_output_folder(spark, output)
    origin_key = list(_ORIGIN_HEADERS)
    registry = KeyedTable(folder / "registry", _REGISTRY_SCHEMA, origin_key)
    quarantine_folder = folder / "quarantine"

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with stored(updates) as cached_updates:
            registry.upsert(batch_id, cached_updates.filter(isnull("stray")))
            if not (quarantine_folder / f"batch={batch_id}").is_published():
                publish(
                    cached_updates.filter(isnotnull("stray")).select("stray.*"),
                    quarantine_folder,
                    f"batch={batch_id}",
                )

    with state_on_disk(spark):
        entries = _build_registry_entries(DEAD_LETTERS.stream(spark, data_dir))
        run_batches(
            entries, folder / "checkpoint", process_batch, every, output_mode="update"
        )
    return registry.read()


def _build_registry_entries(dead_letters: DataFrame) -> DataFrame:
    """Return one row per origin, plus a row with a `stray` struct for each dead letter that has no origin."""
    origin_columns = [
        headers.first(name).alias(column) for column, name in _ORIGIN_HEADERS.items()
    ]
    failure_columns = headers.last(headers.EXCEPTION_TYPE).alias(
        "error_type"
    ), headers.attempt_count().alias("attempts")
    is_missing_origin = concat(*origin_columns).isNull()
    latest_failure = F.max(
        struct("ts", *DLQ_POSITION_COLUMNS, "error_type", "attempts")
    )
    entries = (
        dead_letters.filter(~is_missing_origin)
        .select(*DLQ_POSITION_COLUMNS, "ts", *origin_columns, *failure_columns)
        .dropDuplicates(DLQ_POSITION_COLUMNS)
        .groupBy(*_ORIGIN_HEADERS)
        .agg(
            count("*").alias("letters"),
            F.min("ts").alias("first_ts"),
            latest_failure["ts"].alias("last_ts"),
            latest_failure["dlq_topic"].alias("last_dlq_topic"),
            latest_failure["error_type"].alias("last_error_type"),
            latest_failure["attempts"].alias("attempts"),
        )
    )
    # Dead letters without an origin bypass the aggregation, so the state store holds only their positions.
    quarantined = (
        dead_letters.filter(is_missing_origin)
        .dropDuplicates(DLQ_POSITION_COLUMNS)
        .select(struct(*dead_letters.columns).alias("stray"))
    )
    return entries.unionByName(quarantined, allowMissingColumns=True)

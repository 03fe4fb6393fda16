"""Deduplicates messages that were sent more than once.

Assumes each partition arrives in offset order across batches. Within a batch, records may be in any
order, and a partition is processed by multiple tasks.
"""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    unhex,
    unix_micros,
)

from spillgate.operators.positions import POSITION_COLUMNS
from spillgate.operators.steps import FILTERED, has_status
from spillgate.plans.deliveries import DELIVERY_FLOW, route_bookings
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sinks.topics import Step, TopicTables
from spillgate.sources.tables import BOOKING_RECORDS
from spillgate.streaming.runner import run_batches, stored
from spillgate.streaming.tables import DayIndex, semi_join

_MESSAGES_SCHEMA = "src_partition int, src_offset bigint, ts timestamp, msg_key string, status string, digest binary"


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run the delivery flow once per message, even if the producer sent it several times.

    Records with the same partition, timestamp, key and value are duplicates, and the lowest offset is
    kept. Deduplication uses only digests and offsets. Duplicates share a timestamp, so a batch looks up only
    its own digests, and only in the index days it covers.
    """
    folder = resolve_output_folder(spark, output)
    topics = TopicTables(folder / "topics")
    message_index = DayIndex(folder / "messages", _MESSAGES_SCHEMA, "ts")

    def process_batch(records: DataFrame, batch_id: int) -> None:
        digests = records.select(
            *POSITION_COLUMNS, "ts", _message_digest().alias("digest")
        )
        min_offsets = digests.groupBy("digest", "src_partition", "ts").agg(
            F.min("src_offset").alias("src_offset")
        )
        # Skip caching if the index is empty, as in an initial backfill: the lookup is pruned, leaving a single use.
        with (
            stored(min_offsets) if message_index.days() else nullcontext(min_offsets)
        ) as first_occurrences:
            seen_messages = semi_join(
                message_index.read(
                    message_index.days_shared_with(first_occurrences), before=batch_id
                ),
                first_occurrences,
                ["digest"],
            )
            new_positions = first_occurrences.join(
                seen_messages, "digest", "left_anti"
            ).select(*POSITION_COLUMNS, "digest")
            deduplicated = records.join(
                new_positions, list(POSITION_COLUMNS)
            ).dropDuplicates(POSITION_COLUMNS)
            with stored(
                DELIVERY_FLOW.encode(
                    route_bookings(deduplicated), "digest", "msg_key", "status"
                )
            ) as outgoing_rows:
                topics.write(
                    outgoing_rows.filter(~has_status(FILTERED)).drop(
                        "digest", "msg_key", "status"
                    ),
                    Step(1, batch_id),
                )
                message_index.add(batch_id, outgoing_rows)

    run_batches(
        BOOKING_RECORDS.stream(spark, data_dir, order_matters=True),
        folder / "checkpoint",
        process_batch,
        every,
    )
    return message_index.read(message_index.days()).select(
        *POSITION_COLUMNS, "ts", "msg_key", "status"
    )


def _message_digest() -> Column:
    """Return the SHA-256 of the deduplication key. Lengths disambiguate nulls, empty values and field boundaries."""
    lengths = [
        coalesce(octet_length(name), lit(-1)) for name in ("msg_key", "msg_value")
    ]
    parts = [
        col("src_partition"),
        unix_micros("ts"),
        *lengths,
        col("msg_key"),
        col("msg_value"),
    ]
    return unhex(sha2(concat_ws("|", *[part.cast("string") for part in parts]), 256))

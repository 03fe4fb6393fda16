"""Per-partition circuit breaker.

Assumes each partition arrives in offset order across batches. Within a batch, records may be in any
order, and a partition is processed by multiple tasks. A record that arrives after higher offsets in its
partition is quarantined in the `out_of_order` table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    when,
)

from spillgate.operators.joins import broadcast_if_small
from spillgate.operators.positions import (
    count_bits_below,
    deduplicate_and_repartition,
    build_offset_bitmaps,
    explode_bitmap_offsets,
    bitmap_if,
)
from spillgate.operators.running import (
    SUM,
    over_preceding,
    over_group,
    with_running_aggregates_by_offset,
)
from spillgate.operators.steps import ACCEPTED, DEAD, FILTERED, has_status
from spillgate.plans.deliveries import DELIVERY_FLOW, DELIVERY_RULES
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sinks.topics import Step, TopicTables
from spillgate.sources.tables import BOOKING_RECORDS
from spillgate.streaming.runner import run_batches, stored
from spillgate.streaming.tables import PartitionState

_STATE_COLUMNS = "dead_in_a_row bigint, halt_offset bigint, accepted bigint, filtered bigint, dead bigint, unprocessed bigint"
_STATUSES = (ACCEPTED, FILTERED, DEAD)
_COUNT_COLUMNS = (*_STATUSES, "unprocessed")


def stream_circuit_breaker(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_in_a_row: int = 5,
    every: str | None = None,
) -> DataFrame:
    """Dead-letter failed records and permanently halt a partition after `max_in_a_row` consecutive failures.

    Consecutive failures suggest a systemic fault rather than a bad record. Returns each partition's
    halt offset and record counts by outcome.
    """
    folder = resolve_output_folder(spark, output)
    topics = TopicTables(folder / "topics")
    breaker_state = PartitionState(folder, "breakers", _STATE_COLUMNS)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        previous_state = breaker_state.read(batch_id)
        new_records = breaker_state.unseen(batch_id, records).select(*records.columns)
        with stored(_words(new_records)) as bitmaps, stored(
            _find_halt_offsets(bitmaps, previous_state, max_in_a_row)
        ) as halt_offsets:
            halt_lookup = broadcast_if_small(halt_offsets)
            to_process = new_records.join(halt_lookup, "src_partition", "left").filter(
                "halt_offset is null or src_offset <= halt_offset"
            )
            topics.write(
                deduplicate_and_repartition(
                    DELIVERY_FLOW.apply(to_process, DELIVERY_RULES), "out_topic"
                ),
                Step(1, batch_id),
            )
            breaker_state.upsert(
                batch_id,
                _update_state(
                    previous_state, bitmaps.join(halt_lookup, "src_partition", "left")
                ),
            )

    run_batches(
        BOOKING_RECORDS.stream(spark, data_dir, order_matters=True),
        folder / "checkpoint",
        process_batch,
        every,
    )
    return breaker_state.read().select("src_partition", "halt_offset", *_COUNT_COLUMNS)


def _words(records: DataFrame) -> DataFrame:
    """Encode record outcomes as one bitmap per status for each block of 64 offsets."""
    status_bitmaps = [
        bitmap_if(has_status(status)).alias(status) for status in _STATUSES
    ]
    return build_offset_bitmaps(
        DELIVERY_FLOW.outcomes(records),
        [],
        F.max("src_offset").alias("last_offset"),
        *status_bitmaps,
    )


def _find_halt_offsets(
    bitmaps: DataFrame, previous_state: DataFrame, max_in_a_row: int
) -> DataFrame:
    """Return each partition's existing or new `halt_offset` and its `dead_in_a_row` at the end of this batch.

    Failures preceded by the same number of successful records form one run. Run 0 continues from the previous batch.
    """
    success_bitmap = col(ACCEPTED).bitwiseOR(col(FILTERED))
    with_success_counts = with_running_aggregates_by_offset(
        bitmaps,
        ["src_partition"],
        "last_offset",
        sound_before=over_preceding(SUM, bit_count(success_bitmap)),
        last_run=over_group(SUM, bit_count(success_bitmap)),
    )
    run_length = col("place") + coalesce(
        when(col("run") == 0, col("dead_in_a_row")), lit(0)
    )
    return (
        explode_bitmap_offsets(with_success_counts, DEAD)
        .withColumn(
            "run",
            col("sound_before") + count_bits_below(success_bitmap, col("src_offset")),
        )
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("src_partition", "run").orderBy("src_offset")
            ),
        )
        .filter(col("place") <= max_in_a_row)
        .join(broadcast_if_small(previous_state), "src_partition", "left")
        .select(
            "src_partition",
            when(run_length >= max_in_a_row, col("src_offset")).alias("halt_offset"),
            when(col("run") == col("last_run"), run_length).alias("dead_in_a_row"),
        )
        .unionByName(
            previous_state.select("src_partition", "halt_offset"),
            allowMissingColumns=True,
        )
        .groupBy("src_partition")
        .agg(
            F.min("halt_offset").alias("halt_offset"),
            F.max("dead_in_a_row").alias("dead_in_a_row"),
        )
    )


def _update_state(previous_state: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the state of each partition in this batch, with updated cumulative counts."""
    end_offset = col("halt_offset") + 1
    count_exprs = {
        status: count_bits_below(col(status), end_offset) for status in _STATUSES
    }
    count_exprs["unprocessed"] = bit_count("marks") - count_bits_below(
        col("marks"), end_offset
    )
    batch_counts = bitmaps.groupBy("src_partition", "halt_offset", "dead_in_a_row").agg(
        F.max("last_offset").alias("last_offset"),
        *[F.sum(count).alias(name) for name, count in count_exprs.items()],
    )
    joined = batch_counts.join(
        previous_state.select("src_partition", struct(*_COUNT_COLUMNS).alias("before")),
        "src_partition",
        "left",
    )
    return joined.withColumns(
        {
            name: col(name) + coalesce(f"before.{name}", lit(0))
            for name in _COUNT_COLUMNS
        }
    )

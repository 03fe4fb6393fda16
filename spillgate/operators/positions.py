"""Distinct counts and deduplication for logs in which a position (partition, offset) may appear more than once.

Deduplicating before counting would shuffle every row. Instead, each record sets one bit in a bitmap word
covering 64 consecutive offsets. Duplicates set the same bit, and words are merged before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from spillgate.operators.joins import broadcast_if_small
from spillgate.operators.running import (
    MIN,
    SUM,
    over_following,
    with_running_aggregates_by_offset,
)
from spillgate.operators.steps import ACCEPTED, DEAD, has_status
from spillgate.sinks.folders import materialize

POSITION_COLUMNS = ("src_partition", "src_offset")
DLQ_POSITION_COLUMNS = ("dlq_topic", "dlq_partition", "dlq_offset")

WORD_BITS = 6
SEGMENT_BITS = 10

# A log range spans 16 partitions and up to 2**18 offsets in each.
RANGE_OFFSET_BITS = 18
RANGE_PARTITION_BITS = 4

# Cap the number of words in a position filter so it can always be broadcast.
FILTER_WORDS = 2**20


def deduplicate_and_repartition(
    records: DataFrame, *partition_columns: str
) -> DataFrame:
    """Deduplicate by position and repartition by `partition_columns` in a single shuffle.

    Intended for jobs that write out full records. Each group is further split by log range, so even
    a very large group reaches tasks in chunks of at most a few million records.
    """
    range_keys = shiftright("src_partition", RANGE_PARTITION_BITS), shiftright(
        "src_offset", RANGE_OFFSET_BITS
    )
    window = Window.partitionBy(*partition_columns, *range_keys).orderBy(
        *POSITION_COLUMNS
    )
    same_partition, same_offset = (
        col(name).eqNullSafe(lag(name).over(window)) for name in POSITION_COLUMNS
    )
    return (
        records.withColumn("_is_copy", same_partition & same_offset)
        .filter("not _is_copy")
        .drop("_is_copy")
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by position. Positions are counted first so that only candidate duplicates are shuffled in full."""
    duplicate_positions_df = (
        records.groupBy(*POSITION_COLUMNS).count().filter("count > 1")
    )
    candidates_df, unique_df = split_by_position_filter(records, duplicate_positions_df)
    return unique_df.unionByName(deduplicate_and_repartition(candidates_df))


def split_by_position_filter(
    records: DataFrame, positions_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into possible matches for `positions_df` and definite non-matches, without shuffling them.

    The positions' bitmap words are hashed into a filter of bounded size. As with a Bloom filter, the
    false positive rate rises as it fills up.
    """
    slot = pmod(
        xxhash64("src_partition", shiftright("src_offset", WORD_BITS)),
        lit(FILTER_WORDS),
    )
    cast_positions_df = positions_df.select(
        *[col(name).cast(records.schema[name].dataType) for name in POSITION_COLUMNS]
    )
    filter_df = cast_positions_df.groupBy(slot.alias("_slot")).agg(
        bitmap_if(lit(True)).alias("_marks")
    )
    joined_df = records.join(broadcast(filter_df), slot == col("_slot"), "left")
    is_candidate = expr("getbit(coalesce(_marks, 0L), int(src_offset & 63)) <=> 1")
    return joined_df.filter(is_candidate).drop(*filter_df.columns), joined_df.filter(
        ~is_candidate
    ).drop(*filter_df.columns)


def build_offset_bitmaps(
    records: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per `by` group, source partition and `word`, with its offset bitmap in `marks`."""
    group_columns = dict.fromkeys([*by, "src_partition"])
    word_index = shiftright("src_offset", WORD_BITS).alias("word")
    return records.groupBy(*group_columns, word_index).agg(
        bitmap_if(lit(True)).alias("marks"), *aggregates
    )


def bitmap_if(condition: Column) -> Column:
    """Aggregate the offsets of records matching `condition` into a bitmap, for use with `build_offset_bitmaps`."""
    return bit_or(
        when(condition, expr("shiftleft(1L, int(src_offset & 63))")).otherwise(0)
    )


def explode_bitmap_offsets(bitmaps_df: DataFrame, bitmap_column: str) -> DataFrame:
    """Return one row per set bit in `bitmap_column`, with the corresponding `src_offset`."""
    bits_df = bitmaps_df.filter(col(bitmap_column) != 0).withColumn(
        "_bit", explode(sequence(lit(0), lit(63)))
    )
    offset = shiftleft("word", WORD_BITS) + col("_bit")
    return bits_df.filter(getbit(bitmap_column, "_bit") == 1).select(
        *bitmaps_df.columns, offset.alias("src_offset")
    )


def count_bits_below(bitmap: Column, offset: Column) -> Column:
    """Count the set bits of a bitmap word below `offset`, or all set bits if `offset` is null."""
    bit_index = offset - shiftleft("word", WORD_BITS)
    lower_bits = call_function("shiftleft", bitmap, (64 - bit_index).try_cast("int"))
    return (
        when(bit_index <= 0, 0)
        .when(bit_index < 64, bit_count(lower_bits))
        .otherwise(bit_count(bitmap))
    )


def count_distinct_records(records: DataFrame, *by: str) -> DataFrame:
    """Return each group's distinct record count (`records`), `first_ts`, `last_ts` and `first_offset`."""
    bounds = {
        "first_ts": (F.min, "ts"),
        "last_ts": (F.max, "ts"),
        "first_offset": (F.min, "src_offset"),
    }
    bitmaps_df = build_offset_bitmaps(
        records,
        by,
        *[agg_fn(source).alias(name) for name, (agg_fn, source) in bounds.items()],
    )
    return bitmaps_df.groupBy(*by).agg(
        F.sum(bit_count("marks")).alias("records"),
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in bounds.items()],
    )


def sum_if(condition: Column, value: Column | str = "records") -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return coalesce(
        F.sum(when(condition, col(value) if isinstance(value, str) else value)), lit(0)
    )


def sum_by_status(*statuses: str) -> list[Column]:
    """Return one sum of `records` per status, aliased to the status name."""
    return [sum_if(has_status(status)).alias(status) for status in statuses]


def totals_from_offsets(
    outcomes_df: DataFrame, start_offsets_df: DataFrame
) -> DataFrame:
    """Aggregate the records at or after each (`src_partition`, `start`) in `start_offsets_df`.

    Returns `records`, `accepted`, `dead`, `oldest_ts` and `next_dead_offset`. The start offsets split the
    log into segments, each record is counted in exactly one segment, and segment totals are accumulated
    in reverse order. The cost therefore scales with records + start offsets rather than their product.
    The result also includes rows for segment starts that were not requested.
    """
    block_window = Window.partitionBy("src_partition", "_block").orderBy("start")
    segments_df = materialize(
        start_offsets_df.select(
            "src_partition", "start", shiftright("start", SEGMENT_BITS).alias("_block")
        )
        .distinct()
        .withColumn("_end", lead("start").over(block_window))
        .withColumnRenamed("src_partition", "_partition")
    )

    offset = col("src_offset")
    block = shiftright("src_offset", SEGMENT_BITS)
    in_segment = (offset >= col("start")) & (isnull("_end") | (offset < col("_end")))
    same_block = (col("src_partition") == col("_partition")) & (block == col("_block"))
    segmented_df = (
        outcomes_df.select(*POSITION_COLUMNS, "ts", "status")
        .join(broadcast_if_small(segments_df), same_block & in_segment, "left")
        .withColumn("start", coalesce("start", shiftleft(block, SEGMENT_BITS)))
    )

    segment_totals_df = (
        count_distinct_records(segmented_df, "src_partition", "start", "status")
        .unionByName(
            segments_df.select(col("_partition").alias("src_partition"), "start"), True
        )
        .groupBy("src_partition", "start")
        .agg(
            F.sum("records").alias("records"),
            *sum_by_status(ACCEPTED, DEAD),
            F.min("first_ts").alias("oldest_ts"),
            F.min(when(has_status(DEAD), col("first_offset"))).alias(
                "next_dead_offset"
            ),
        )
    )
    aggregators = {
        "records": SUM,
        ACCEPTED: SUM,
        DEAD: SUM,
        "oldest_ts": MIN,
        "next_dead_offset": MIN,
    }
    following_measures = {
        f"_later_{name}": over_following(agg, col(name))
        for name, agg in aggregators.items()
    }
    totals = [
        agg.combine(col(name), col(f"_later_{name}")).alias(name)
        for name, agg in aggregators.items()
    ]
    return with_running_aggregates_by_offset(
        segment_totals_df, ["src_partition"], "start", **following_measures
    ).select("src_partition", "start", *totals)

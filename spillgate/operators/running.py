"""Running sums, minima and maxima over ordered groups of any size.

A plain window sends an entire group to one task, which fails on heavily skewed keys or partitions.
Instead, each group is split into blocks of consecutive rows. A window runs within each block, and
the contribution of the other blocks is computed from one summary row per block.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    when,
)

from spillgate.functions.columns import pushdown_barrier, hash_fraction
from spillgate.operators.joins import is_small, lookup_table, null_safe_join
from spillgate.sinks.folders import materialize

OFFSET_BLOCK_BITS = 16

# Blocks vary in size and are hash partitioned, so each task needs many of them to balance the load.
BLOCKS_PER_TASK = 32
MIN_BLOCK_ROWS = 16
MAX_BLOCKS = 2**15


class Aggregator(NamedTuple):
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)))
MIN = Aggregator(F.min, least)
MAX = Aggregator(F.max, greatest)


class Measure(NamedTuple):
    span: str
    fold: Aggregator
    value: Column


def over_preceding(aggregator: Aggregator, value: Column) -> Measure:
    """Define a measure over the group's rows strictly before the current row."""
    return Measure("earlier", aggregator, value)


def over_following(aggregator: Aggregator, value: Column) -> Measure:
    """Define a measure over the group's rows strictly after the current row."""
    return Measure("later", aggregator, value)


def over_group(aggregator: Aggregator, value: Column) -> Measure:
    """Define a measure over the entire group."""
    return Measure("overall", aggregator, value)


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add a column per measure, grouping by `keys` and sorting by `order_by`, which should have few ties.

    Block boundaries are a bounded, hash-based sample of the rows. A group's block count is therefore
    proportional to its size regardless of data distribution, and most small groups need no summaries.
    The input is materialized once and shuffled once.
    """
    materialized_df = materialize(df)
    # A small table has small summaries. For a large table, check their size first, since keys may be long.
    prepare_lookup = broadcast if is_small(materialized_df) else lookup_table
    with_blocks_df = _assign_blocks(materialized_df, keys, order_by, prepare_lookup)
    cross_block_df = prepare_lookup(
        _cross_block_aggregates(with_blocks_df.filter("_is_cut"), keys, measures)
    )
    joined_df = null_safe_join(
        with_blocks_df, cross_block_df, [*keys, "_block"], "left"
    )
    return joined_df.select(*df.columns, *_measure_columns(keys, order_by, measures))


def with_running_aggregates_by_offset(
    df: DataFrame,
    keys: Sequence[str],
    offset: str,
    tiebreakers: Sequence[str] = (),
    **measures: Measure,
) -> DataFrame:
    """Like `with_running_aggregates`, for non-null keys and an offset that is nearly unique within each group.

    `tiebreakers` orders rows with the same offset. Fixed offset ranges form blocks of bounded size,
    so no sampling or materialization is needed.
    """
    with_blocks_df = df.withColumn("_block", shiftright(offset, OFFSET_BLOCK_BITS))
    joined_df = with_blocks_df.join(
        _cross_block_aggregates(with_blocks_df, keys, measures),
        [*keys, "_block"],
        "left",
    )
    return joined_df.select(
        *df.columns, *_measure_columns(keys, [offset, *tiebreakers], measures)
    )


def _assign_blocks(
    materialized_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    prepare_lookup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add `_block` (the group's boundary count at or before the row) and `_is_cut` (whether the group is split)."""
    row_count = materialized_df.count()
    num_tasks = int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = min(
        BLOCKS_PER_TASK * num_tasks, MAX_BLOCKS, row_count // MIN_BLOCK_ROWS + 1
    )
    max_boundaries = 2 * num_blocks - 1
    sort_key = struct(*order_by)
    boundaries_df = (
        materialized_df.filter(hash_fraction(*keys, *order_by) * row_count < num_blocks)
        .orderBy(*keys, *order_by)
        .limit(max_boundaries)
        .groupBy(*keys)
        .agg(sort_array(collect_list(sort_key)).alias("_cuts"))
    )

    # Unroll the binary search so it stays in generated code and never copies the array.
    is_split = isnotnull("_cuts")
    search_df = null_safe_join(
        materialized_df, prepare_lookup(boundaries_df), keys, "left"
    )
    search_df = search_df.withColumns(
        {"_place": when(is_split, sort_key), "_below": lit(0)}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_index = col("_below").bitwiseOR(2**bit)
        boundary_reached = try_element_at("_cuts", probe_index) <= col("_place")
        search_df = search_df.withColumn(
            "_below", when(boundary_reached, probe_index).otherwise(col("_below"))
        )
    # Without the barrier, the optimizer would take exponential time tracing the join key through these projections.
    return search_df.select(
        *materialized_df.columns,
        pushdown_barrier(_block=col("_below"), _is_cut=is_split),
    )


def _cross_block_aggregates(
    with_blocks_df: DataFrame, keys: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    block_aggregates = [
        measure.fold.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]
    cross_block_columns = [
        _window_aggregate(measure._replace(value=col(name)), keys, ["_block"]).alias(
            f"_carried_{name}"
        )
        for name, measure in measures.items()
    ]
    return (
        with_blocks_df.groupBy(*keys, "_block")
        .agg(*block_aggregates)
        .select(*keys, "_block", *cross_block_columns)
    )


def _measure_columns(
    keys: Sequence[str], order_by: Sequence[str], measures: dict[str, Measure]
) -> list[Column]:
    columns = []
    for name, measure in measures.items():
        combine = coalesce if measure.span == "overall" else measure.fold.combine
        within_block = _window_aggregate(measure, [*keys, "_block"], order_by)
        columns.append(combine(col(f"_carried_{name}"), within_block).alias(name))
    return columns


def _window_aggregate(
    measure: Measure, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*keys)
    if measure.span != "overall":
        # Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time, so "later" reverses the sort instead.
        direction = asc if measure.span == "earlier" else desc
        window = window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )
    return measure.fold.aggregate(measure.value).over(window)

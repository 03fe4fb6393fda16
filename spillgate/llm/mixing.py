"""Samples sources to target mixture weights using hash thresholds, without sorting documents.

A source's target is split into a number of full passes and a remainder, which is filled with the documents
that have the lowest hashes. To find the cutoff hash, sizes are aggregated by source and hash prefix. Only
the boundary bucket, where the budget runs out, is refined using the next hash bits, and this repeats until it
contains one document. Sampling then compares each document's hash with its source's threshold.

Samples are nested: the sample for a larger target is a superset of the sample for a smaller one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from spillgate.llm.batches import WORD_PATTERN
from spillgate.llm.joins import pack_rows
from spillgate.llm.scratch import Workspace, store
from spillgate.operators import running
from spillgate.operators.joins import is_small, null_safe_join, salted_join

HASH_BITS = 60
BUCKET_BITS = 10


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    total_share: float = 1.0,
    max_passes: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `weights` is a DataFrame of `source` and `weight`, or a sequence assigned round-robin to the sources in
    code-point order, nulls last. Sources without a positive weight are not sampled. The others split a budget
    of `total_share` times the total word count by weight. Each target is capped at `max_passes` times its
    source's word count, and the excess is redistributed among the other sources.

    Returns, for each row, `doc_id`, `source`, its `size` in words, `source_size`, the source's `target`, its
    number of `copies`, and the number of words `taken`. Documents are never split, and each source ends up
    within half a document of its target. The sample depends only on the ids, the sizes and `seed`.

    A null source is treated like any other, and null text has size 0. Rows with the same id and size,
    including null ids, are sampled together.
    """
    sizes, thresholds = _compute_thresholds(
        docs, weights, total_share, max_passes, seed
    )
    planned = _join_by_source(sizes, thresholds).withColumn("copies", _copy_count())
    sampled_words = (col("copies") * col("size")).alias("taken")
    return planned.select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    total_share: float = 1.0,
    max_passes: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, with all its columns, repeated as many times as `plan_mix` specifies."""
    _, thresholds = _compute_thresholds(docs, weights, total_share, max_passes, seed)
    hashed_docs = _with_size_and_hash(
        pack_rows(docs, "doc_id", "source"), col("row.text"), seed
    )
    planned = _join_by_source(hashed_docs, thresholds)
    return planned.select(
        "row", explode(array_repeat(lit(0), _copy_count().cast("int")))
    ).select("row.*")


def _with_size_and_hash(df: DataFrame, text: Column, seed: int) -> DataFrame:
    word_count = coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")
    sample_hash = shiftrightunsigned(
        xxhash64("doc_id", "size", lit(seed)), 64 - HASH_BITS
    )
    return df.withColumn("size", word_count).withColumn("hash", sample_hash)


def _copy_count() -> Column:
    return col("passes") + (col("hash") < col("threshold")).cast("long")


def _join_by_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join a materialized table with one row per source. Broadcast it if small; otherwise salt the large sources."""
    if is_small(lookup):
        return null_safe_join(df, broadcast(lookup), ["source"], "inner")
    return salted_join(df, lookup, ["source"], ["hash"])


def _compute_thresholds(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    total_share: float,
    max_passes: float,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each document's size and hash, and each source's target, number of full passes and hash threshold."""
    if total_share < 0 or max_passes <= 0:
        raise ValueError(
            "total_share must not be negative, and max_passes must be positive"
        )
    sizes = store(
        _with_size_and_hash(
            docs.select("doc_id", "source", "text"), col("text"), seed
        ).drop("text")
    )
    with Workspace() as workspace:
        sources = workspace.store(
            _with_weights(
                sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
            )
        )
        passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = sources.withColumn(
            "target", _target_size(sources, total_share, max_passes)
        ).withColumn("passes", passes)

        remainder = col("target") - col("passes") * col("source_size")
        budgets = targets.select(
            "source", remainder.alias("budget"), lit(0).cast("long").alias("bucket")
        )
        thresholds = _refine_thresholds(
            sizes, workspace.store(budgets.filter("budget > 0")), workspace
        )
        source_plan = null_safe_join(targets, thresholds, ["source"], "left").fillna(
            0, ["threshold"]
        )
        return sizes, store(
            source_plan.select("source", "source_size", "target", "passes", "threshold")
        )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        weighted = null_safe_join(sources, source_weights, ["source"], "left")
    else:
        with_sort_keys = sources.withColumns(
            {"all": lit(0), "is_null": isnull("source")}
        )
        ranked = running.with_running_aggregates(
            with_sort_keys,
            ["all"],
            ["is_null", "source"],
            rank=running.over_preceding(running.SUM, lit(1)),
        )
        weight_idx = (col("rank") % len(weights)).cast("int")
        weighted = ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        )
    return weighted.select(
        "source",
        "source_size",
        greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
    )


def _target_size(sources: DataFrame, total_share: float, max_passes: float) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = col("weight")
    cap = col("source_size") * float(max_passes)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(weight * words_per_weight, cap)
        words_per_weight = (
            total_share * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_num_capped = num_capped


def _refine_thresholds(
    sizes: DataFrame, budgets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Find each source's `threshold` by repeatedly refining its boundary `bucket` against the remaining `budget`."""
    resolved = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        sizes = _join_by_source(sizes.select("source", "size", "hash"), budgets)
        sizes = sizes.filter(shiftright("hash", shift + BUCKET_BITS) == col("bucket"))
        sizes = workspace.store(sizes) if resolved else sizes
        histogram = sizes.groupBy(
            "source", "budget", shiftright("hash", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("least"),
            F.max("hash").alias("greatest"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("bucket")
        ) - col("words")
        remaining_budgets = histogram.withColumn(
            "budget", col("budget") - preceding_words
        )
        boundary = workspace.store(
            remaining_budgets.filter("0 < budget AND budget <= words")
        )

        include_boundary = (2 * col("budget") >= col("words")).cast("long")
        threshold = (col("least") + include_boundary).alias("threshold")
        resolved.append(boundary.filter("least = greatest").select("source", threshold))
        budgets = boundary.filter("least < greatest").select(
            "source", "budget", "bucket"
        )
        if budgets.isEmpty():
            break
    return reduce(DataFrame.union, resolved)

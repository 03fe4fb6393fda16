"""Join helpers that handle large inputs and skewed keys."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spillgate.sinks.folders import Folder, materialize

MAX_BROADCAST_FILE_BYTES = 8 * 2**20

# Only the most frequent keys are salted. Any remaining key has at most 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT_BUCKET = 256
MAX_SALT_BUCKETS = 4096


def is_small(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's files are small enough to broadcast."""
    file_sizes = (
        Folder(materialized_df.sparkSession, unquote(path)).size()
        for path in materialized_df.inputFiles()
    )
    return all(total <= MAX_BROADCAST_FILE_BYTES for total in accumulate(file_sizes))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its files are small; otherwise return it unchanged."""
    return broadcast(materialized_df) if is_small(materialized_df) else materialized_df


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize derived rows, such as per-key totals, for joining back to the source data.

    Materializing makes their size known. If they are too large to broadcast, the join gets a plain
    shuffle on both sides, which adaptive query execution (AQE) needs to split skewed partitions.
    """
    return broadcast_if_small(materialize(rows))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named columns using null-safe equality."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str | Column],
    how: str = "inner",
    lane_rows: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a null-safe inner or left join, salting hot keys with a hash of `salt_by` to spread them across tasks.

    A hot key's `lookup_df` rows are replicated once per salt bucket, and `lane_rows` is the target bucket
    size. `rows` is scanned twice, so it should be a materialized table or cheap to derive from one.
    """
    key_hash = xxhash64(*keys)
    key_counts_df = (
        rows.groupBy(key_hash.alias("_hot")).count().filter(col("count") > lane_rows)
    )
    top_keys_df = key_counts_df.orderBy(desc("count"), "_hot").limit(MAX_HOT_KEYS)
    hot_keys_df = top_keys_df.select(
        "_hot",
        least(ceil(col("count") / lane_rows), lit(MAX_SALT_BUCKETS)).alias("_lanes"),
    )
    num_buckets = coalesce("_lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(broadcast(hot_keys_df), key_hash == col("_hot"), "left").select(
            *df.columns, salt.alias("_lane")
        )

    salted_df = add_salt(rows, pmod(xxhash64(*salt_by), num_buckets))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
    return null_safe_join(salted_df, replicated_df, [*keys, "_lane"], how).drop("_lane")


def cross_join_distinct(
    rows: DataFrame, values_df: DataFrame, column_name: str
) -> DataFrame:
    """Cross join summary rows with a low-cardinality column's distinct values, so reports include empty cells."""
    with_values_df = rows.withColumn(
        column_name, values_df.select(collect_set(column_name)).scalar()
    )
    return with_values_df.withColumn(column_name, explode(column_name))

"""Approximate key counts for a whole table, in a fixed-size sketch of hashed counters small enough to broadcast."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from spillgate.llm import batches
from spillgate.llm.batches import Columns
from spillgate.llm.scratch import Workspace

SHARDS = 64


def build_count_sketch(
    df: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], bits: int
) -> Broadcast:
    """Count hashed keys in 2**`bits` counters and broadcast the counters' levels (see `count_to_level`).

    `extract_keys` returns the hashed keys for the single column of `df`. A key's low bits select its counter,
    so collisions can overestimate its level but never underestimate it.
    """
    shard_size, [column] = 2**bits // SHARDS, df.columns

    def count_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2**bits, np.uint32)
        for batch_slice in batches.slice_batches(record_batches, column):
            np.add.at(
                counts,
                _counter_index(extract_keys(batch_slice[column]), len(counts)),
                np.uint32(1),
            )
        for shard, shard_counts in enumerate(counts.reshape(SHARDS, shard_size)):
            nonzero_indices = np.flatnonzero(shard_counts)
            yield [shard], [nonzero_indices.astype(np.int32).tobytes()], [
                shard_counts[nonzero_indices].tobytes()
            ]

    def merge_counts(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(shard_size, np.int64))
        for row in (row for batch in record_batches for row in batch.to_pylist()):
            shard_counts = totals[row["shard"]]
            shard_counts[np.frombuffer(row["counters"], np.int32)] += np.frombuffer(
                row["counts"], np.uint32
            )
        for shard, shard_counts in totals.items():
            yield [shard], [count_to_level(shard_counts).tobytes()]

    partial_counts_df = batches.map_batches(
        df, count_partition, "shard int, counters binary, counts binary"
    )
    shards_df = batches.map_batches(
        partial_counts_df.repartition("shard"), merge_counts, "shard int, levels binary"
    )
    levels = np.zeros((SHARDS, shard_size), np.uint8)
    with Workspace() as workspace:
        for shard, shard_levels in workspace.store(shards_df).collect():
            levels[shard] = np.frombuffer(shard_levels, np.uint8)
    return df.sparkSession.sparkContext.broadcast(levels.ravel())


def count_to_level(count: np.ndarray | int) -> np.ndarray:
    """Quantize a count to a log-scale level that fits in one byte."""
    return np.minimum(6 * np.log2(count + 1), 255).astype(np.uint8)


def lookup_levels(levels: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key's counter."""
    return levels[_counter_index(keys, len(levels))]


def _counter_index(keys: np.ndarray, num_counters: int) -> np.ndarray:
    return keys.astype(np.int64) & (num_counters - 1)

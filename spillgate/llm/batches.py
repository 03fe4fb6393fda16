"""Word splitting and hashing utilities for Arrow batches, used by steps that run in Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2**20

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain lists of columns in `schema` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    piece_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to row-aligned batch slices that each hold about `piece_bytes` of data in `column`."""
    return map_batches(
        df,
        lambda batches: map(func, slice_batches(batches, column, piece_bytes)),
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    piece_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries, so a task's working memory scales with its largest row, not the batch size."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = run_starts(counts_to_offsets(sizes)[:-1] // piece_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return a flat array of words with each text's offsets into it."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = parts.offsets.to_numpy().astype(np.int64)
    if is_word.all():
        return words, offsets
    return words.filter(is_word), counts_to_offsets(is_word)[offsets]


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null strings, with each string's offsets into it."""
    _, offsets_buffer, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string, in 8-byte blocks."""
    data, offsets = raw_bytes(strings)
    starts, sizes = offsets[:-1], np.diff(offsets)
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    hashes = blocks[starts] & _BYTE_MASKS.take(sizes, mode="clip")
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes += sizes.view(np.uint64)

    multi_block_rows = np.flatnonzero(sizes > 8)
    row_indices, block_indices = expand_runs((sizes[multi_block_rows] - 1) // 8)
    row_indices = multi_block_rows[row_indices]
    block_offsets = 8 * block_indices + 8
    tail = (
        blocks[starts[row_indices] + block_offsets]
        & _BYTE_MASKS[np.minimum(sizes[row_indices] - block_offsets, 8)]
    )
    np.add.at(hashes, row_indices, mix64(tail ^ mix64(block_offsets.view(np.uint64))))
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers that mixes all bits."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def build_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by `row_indices`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def pack_runs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack each run of values into one binary value without copying."""
    buffers = [np.append(starts, len(values)) * values.itemsize, values.view(np.uint8)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )

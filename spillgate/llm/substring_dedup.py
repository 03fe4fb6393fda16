"""Cross-document substring deduplication using difference-cover sampling.

A difference cover is a set of residues whose pairwise differences give every residue modulo a period. For any
offset between two occurrences of a passage, there is a word within one period whose position is in the cover
in both. It is therefore enough to hash short word n-grams (anchors) at cover positions:

1. Find anchors that occur in more than one document. Every long match contains one.
2. Expand each such occurrence to the full windows that contain it, and compare only those windows.
3. Merge windows that also occur in an earlier document into spans and remove them.

Occurrences are grouped by hash and never compared pairwise, so the cost does not depend on how often a
passage repeats.
"""

from functools import partial
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from spillgate.llm import batches
from spillgate.llm.batches import Columns
from spillgate.llm.joins import bloom_join
from spillgate.llm.scratch import Workspace, store

# Occurrences are pre-aggregated over this many bytes of text before the shuffle.
COMBINED_BYTES = 4 * 2**20
LARGEST_SEARCHED_PERIOD = 31


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input by 128-bit hash. Passages that repeat only within one
    document are kept. Each output row has `doc_id`, `n_words`, `n_removed`, `text` (the remaining words joined
    by single spaces) and `removed` (spans of word positions from `start` inclusive to `end` exclusive).

    Null text is treated as empty. Rows with a null id are excluded from matching and keep all their words. Rows
    that share an id count as one document: a word position removed from any of them is removed from all.

    `period` does not affect the result. A longer period gives fewer but shorter anchors
    (`window` - `period` + 1 words), which are more likely to match by chance.
    """
    if not 1 <= period <= window:
        raise ValueError(
            f"the period must lie between 1 and the window of {window} words"
        )
    anchor_length = window - period + 1
    texts = docs.select(col("doc_id").cast("long"), "text")
    with Workspace() as workspace:
        anchor_fn = partial(
            _hash_anchors, anchor_length, period, difference_cover(period)
        )
        anchors = _find_hash_occurrences(texts.dropna(), anchor_fn, ["hash"])
        shared = workspace.store(
            _collect_positions(
                anchors.filter("repeats IS NOT NULL OR first_doc < last_doc")
            )
        )

        window_fn = partial(_hash_windows_around_anchors, window, anchor_length)
        windows = _find_hash_occurrences(
            bloom_join(texts, shared, "doc_id", "inner"),
            window_fn,
            ["hash", "second_hash"],
        )
        duplicates = store(
            _collect_positions(windows.filter("repeats OR first_doc < doc_id"))
        )

    schema = "doc_id long, n_words long, n_removed long, text string, removed array<struct<start long, end long>>"
    return batches.map_slices(
        bloom_join(texts, duplicates, "doc_id"),
        partial(_remove_duplicate_spans, window),
        schema,
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo `period`: minimal for short periods, else about 2 * sqrt(period) residues."""
    if period > LARGEST_SEARCHED_PERIOD:
        step = isqrt(period - 1) + 1
        return tuple(
            sorted({*range(step), *(step * i % period for i in range(1, step + 1))})
        )
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _find_hash_occurrences(
    texts: DataFrame, hash_fn: partial, key_cols: list[str]
) -> DataFrame:
    """Return the occurrences produced by `hash_fn`, adding the `first_doc` and `last_doc` of each hash."""
    schema = ", ".join(
        [
            *(f"{name} long" for name in key_cols),
            "doc_id long, place int, repeats boolean",
        ]
    )
    by_hash = Window.partitionBy(*key_cols)
    df = batches.map_slices(texts, hash_fn, schema, piece_bytes=COMBINED_BYTES)
    return df.withColumns(
        {
            "first_doc": F.min("doc_id").over(by_hash),
            "last_doc": F.max("doc_id").over(by_hash),
        }
    )


def _collect_positions(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("doc_id").agg(collect_set("place").alias("places"))


def _hash_anchors(
    length: int, period: int, cover: tuple[int, ...], piece: pa.RecordBatch
) -> Columns:
    words, offsets = batches.split_words(piece["text"])
    word_counts = np.diff(offsets)
    row_idx, positions = batches.expand_runs(word_counts)
    in_cover = np.isin(np.arange(period), cover)
    starts = np.flatnonzero(
        in_cover[positions % period] & (positions + length <= word_counts[row_idx])
    )
    hashes = _hash_ngrams(batches.hash_strings(words), starts, length, lanes=1)
    return _preaggregate_occurrences(
        hashes, piece["doc_id"].to_numpy()[row_idx[starts]], positions[starts]
    )


def _hash_windows_around_anchors(
    window: int, anchor: int, piece: pa.RecordBatch
) -> Columns:
    words, offsets = batches.split_words(piece["text"])
    anchor_rows, anchor_starts = _flatten_word_positions(piece["places"], offsets)
    min_starts = np.maximum(anchor_starts + anchor - window, offsets[anchor_rows])
    max_starts = np.minimum(anchor_starts, offsets[anchor_rows + 1] - window)
    starts = np.flatnonzero(_coverage_mask(min_starts, max_starts + 1, len(words)))
    window_rows = offsets.searchsorted(starts, "right") - 1
    hashes = _hash_ngrams(batches.hash_strings(words), starts, window, lanes=2)
    return _preaggregate_occurrences(
        hashes, piece["doc_id"].to_numpy()[window_rows], starts - offsets[window_rows]
    )


def _hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, lanes: int
) -> np.ndarray:
    """Hash the word n-grams that begin at `starts`, returning one row of independent hashes per lane."""
    multipliers = (
        batches.mix64(np.arange(1, lanes * length + 1, dtype=np.uint64)).reshape(
            length, lanes, 1
        )
        | 1
    )
    hashes = np.zeros((lanes, len(starts)), np.uint64)
    for offset, multiplier in enumerate(multipliers):
        hashes += multiplier * word_hashes[offset:][starts]
    return hashes


def _preaggregate_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> Columns:
    """Add `repeats`: whether an earlier document in the batch has the same hash, or null if no other one has it.

    Known duplicates need no further comparison, so they are rehashed by document and position to avoid skew.
    However common a passage is, its hash group receives occurrences from only one document per batch.
    """
    if not len(positions):
        return []
    order = np.argsort(hashes[0])
    hashes, doc_ids, positions = hashes[:, order], doc_ids[order], positions[order]
    group_starts = np.flatnonzero(
        np.concatenate([[True], (hashes[:, 1:] != hashes[:, :-1]).any(axis=0)])
    )
    group_sizes = np.diff(group_starts, append=len(order))
    first_doc, last_doc = (
        op.reduceat(doc_ids, group_starts).repeat(group_sizes)
        for op in (np.minimum, np.maximum)
    )

    is_duplicate = doc_ids > first_doc
    salt = batches.mix64(doc_ids[is_duplicate].view(np.uint64)) + positions[
        is_duplicate
    ].view(np.uint64)
    hashes[:, is_duplicate] = 0
    hashes[0, is_duplicate] = batches.mix64(salt)
    return (
        *hashes.view(np.int64),
        doc_ids,
        positions,
        pa.array(is_duplicate, mask=first_doc == last_doc),
    )


def _remove_duplicate_spans(window: int, piece: pa.RecordBatch) -> Columns:
    words, offsets = batches.split_words(piece["text"])
    word_counts = np.diff(offsets)
    window_rows, starts = _flatten_word_positions(piece["places"], offsets)
    is_removed = _coverage_mask(
        starts, np.minimum(starts + window, offsets[window_rows + 1]), len(words)
    )
    kept_offsets = batches.counts_to_offsets(~is_removed)[offsets]
    kept_words = pa.ListArray.from_arrays(
        kept_offsets.astype(np.int32), words.filter(~is_removed).cast(pa.string())
    )

    removed_idx = np.flatnonzero(is_removed)
    removed_rows = offsets.searchsorted(removed_idx, "right") - 1
    runs = batches.run_starts(removed_idx - np.arange(len(removed_idx)) + removed_rows)
    span_starts = removed_idx[runs] - offsets[removed_rows[runs]]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + np.diff(runs, append=len(removed_idx))],
        ["start", "end"],
    )
    spans = batches.build_list_array(spans, removed_rows[runs], len(piece))
    return (
        piece["doc_id"],
        word_counts,
        word_counts - np.diff(kept_offsets),
        pc.binary_join(kept_words, " "),
        spans,
    )


def _flatten_word_positions(
    positions: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-row word positions into row indices and batch-level word indices."""
    row_idx = np.repeat(
        np.arange(len(positions)), positions.value_lengths().fill_null(0).to_numpy()
    )
    return row_idx, offsets[row_idx] + positions.flatten().to_numpy()


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions inside any [start, end) range."""
    non_empty = starts < ends
    deltas = np.bincount(starts[non_empty], minlength=size + 1) - np.bincount(
        ends[non_empty], minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0

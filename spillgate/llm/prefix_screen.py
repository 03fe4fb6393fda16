"""Prunes prefix postings that do not pass the `set_join` filters with any other posting of the same key.

For the lines of a corpus, there are ten postings per line and nearly all are pruned. Instead of creating a
row for each, every task packs its postings by key bucket, and each bucket is screened as NumPy arrays.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spillgate.llm import batches, counters
from spillgate.llm.batches import Columns
from spillgate.llm.set_join import BITMAPS, ITEM_KEY

BUCKET_ROWS = 100_000
MAX_LIST_ROWS = 10_000
LANE_MEMBERS = 2**20

_CANDIDATE_SCHEMA = (
    "key int, doc_id long, part int, size int, remaining int, bits0 long, bits1 long, bits2 long, bits3 long,"
    " is_screened boolean, lanes int, distance long, other_doc_id long, other_part int"
)
# Layout of a packed posting. The extra bitmaps of wide postings are packed separately, in the same order.
_FIELDS = {
    "key": "<i4",
    "doc_id": "<i8",
    "part": "<i4",
    "size": "<i4",
    "remaining": "<i4",
    "bits0": "<i8",
}
_POSTING_DTYPE = np.dtype([*_FIELDS.items(), ("is_wide", "?")])
_EXTRA_BITMAPS = BITMAPS[1:]
_NO_PARTNER = 2**62


def find_candidate_postings(
    items: DataFrame, threshold: Fraction, counter_bits: int
) -> DataFrame:
    """Return the postings that may have a match.

    `items` is a materialized DataFrame with `size`, bitmaps and a `prefix` of packed 32-bit keys.

    Hot keys with over `MAX_LIST_ROWS` postings would skew a bucket, so their postings are spread across buckets
    and returned unfiltered, with `is_screened` false. Any other posting that passes the filters with earlier
    postings identifies the closest one's item in `other_doc_id` and `other_part`, with the Hamming `distance`
    between their bitmaps. `lanes` is the number of shards, of about `LANE_MEMBERS` members each, needed to
    hold the key's candidate sets.
    """
    lengths = counters.build_count_sketch(
        items.select("prefix"), lambda prefixes: _unpack_keys(prefixes)[0], counter_bits
    )
    estimated_postings = (
        items.agg(F.sum(col("size") * float(1 - threshold) + 1)).first()[0] or 1
    )
    pack = partial(
        _pack_postings,
        lengths,
        counters.count_to_level(MAX_LIST_ROWS),
        ceil(estimated_postings / BUCKET_ROWS),
    )
    buckets = batches.map_batches(
        items, pack, "bucket long, postings binary, further binary"
    ).groupBy("bucket")
    screen = partial(_screen_bucket, threshold, LANE_MEMBERS)
    return buckets.applyInArrow(lambda bucket: screen(bucket), _CANDIDATE_SCHEMA)


def _unpack_keys(prefixes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = batches.raw_bytes(prefixes)
    return data.view("<i4"), np.diff(offsets) // 4


def _pack_postings(
    lengths: Broadcast, max_level: int, buckets: int, items: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pack postings into buckets by key. Postings of hot keys are hashed by document into negative buckets."""
    for batch in items:
        item_records = np.zeros(len(batch), _POSTING_DTYPE)
        for name in (*ITEM_KEY, "size", "bits0"):
            item_records[name] = batch[name].to_numpy()
        item_records["is_wide"] = (
            batch[BITMAPS[-1]].is_valid().to_numpy(zero_copy_only=False)
        )
        extra_bitmaps = np.column_stack(
            [batch[name].fill_null(0).to_numpy() for name in _EXTRA_BITMAPS]
        )

        keys, counts = _unpack_keys(batch["prefix"])
        item_idx, positions = batches.expand_runs(counts)
        levels = counters.lookup_levels(lengths.value, keys)
        is_shared_key = levels > counters.count_to_level(1)
        keys, item_idx, positions, levels = (
            values[is_shared_key] for values in (keys, item_idx, positions, levels)
        )
        doc_buckets = (
            batches.mix64(item_records["doc_id"].astype(np.uint64)) % buckets
        ).astype(np.int64)
        bucket = np.where(
            levels > max_level, -1 - doc_buckets[item_idx], keys % buckets
        )

        order = np.argsort(bucket)
        postings = item_records.take(item_idx[order])
        postings["key"], postings["remaining"] = (
            keys[order],
            postings["size"] - positions[order],
        )
        starts = batches.run_starts(bucket[order])
        wide_bitmaps = extra_bitmaps.take(
            item_idx[order][postings["is_wide"]], axis=0
        ).ravel()
        wide_starts = batches.counts_to_offsets(postings["is_wide"])[starts] * len(
            _EXTRA_BITMAPS
        )
        yield bucket[order[starts]], batches.pack_runs(
            postings, starts
        ), batches.pack_runs(wide_bitmaps, wide_starts)


def _screen_bucket(
    threshold: Fraction, lane_members: int, bucket: pa.Table
) -> pa.Table:
    postings, extra_bitmaps = (
        batches.raw_bytes(bucket[name].combine_chunks())[0]
        for name in ("postings", "further")
    )
    postings = postings.view(_POSTING_DTYPE)
    bitmaps = np.zeros((len(postings), len(BITMAPS)), np.int64)
    bitmaps[:, 0], bitmaps[postings["is_wide"], 1:] = postings[
        "bits0"
    ], extra_bitmaps.view("<i8").reshape(-1, len(_EXTRA_BITMAPS))
    order = np.argsort(postings["key"].astype(np.int64) << 32 | postings["size"])
    postings, bitmaps = postings.take(order), bitmaps.take(order, axis=0)
    doc_id, part = (postings[name].copy() for name in ITEM_KEY)
    is_screened = bucket["bucket"][0].as_py() >= 0

    # The high 32 bits hold the distance to a posting's closest earlier candidate; the low 32 hold that one's index.
    closest = np.full(len(postings), _NO_PARTNER)
    keep_mask = np.full(len(postings), not is_screened)
    for a, b, distance in (
        _iter_candidate_pairs(postings, bitmaps, threshold) if is_screened else ()
    ):
        keep_mask[a] = keep_mask[b] = True
        earlier_idx = np.where(
            (doc_id[a] < doc_id[b]) | (doc_id[a] == doc_id[b]) & (part[a] < part[b]),
            a,
            b,
        )
        np.minimum.at(closest, a + b - earlier_idx, distance << 32 | earlier_idx)

    postings, closest = postings[keep_mask], closest[keep_mask]
    closest_idx = closest & (2**32 - 1)
    closest_cols = {
        "distance": closest >> 32,
        "other_doc_id": doc_id[closest_idx],
        "other_part": part[closest_idx],
    }
    columns = {name: postings[name].copy() for name in _FIELDS} | dict(
        zip(_EXTRA_BITMAPS, bitmaps[keep_mask, 1:].T.copy())
    )
    columns["is_screened"] = np.full(len(postings), is_screened)
    columns["lanes"] = _lanes(postings, lane_members)
    null_masks = dict.fromkeys(_EXTRA_BITMAPS, ~postings["is_wide"]) | dict.fromkeys(
        closest_cols, closest == _NO_PARTNER
    )
    return pa.table(
        {
            name: pa.array(values, mask=null_masks.get(name))
            for name, values in (columns | closest_cols).items()
        }
    )


def _lanes(postings: np.ndarray, lane_members: int) -> np.ndarray:
    _, key_idx = np.unique(postings["key"], return_inverse=True)
    return np.ceil(np.bincount(key_idx, postings["size"]) / lane_members).astype(
        np.int32
    )[key_idx]


def _iter_candidate_pairs(
    postings: np.ndarray, bitmaps: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indices and bitmap distances of candidate pairs, from postings sorted by key and size.

    Each posting is compared with subsequent ones, up to the bound set by the length and positional filters.
    """
    numer, denom = threshold.as_integer_ratio()
    key, size, remaining = (
        postings[name].astype(np.int64) for name in ("key", "size", "remaining")
    )
    bitmaps = bitmaps.view(np.uint64)
    folded_bitmaps = postings["bits0"].astype(np.uint64)
    max_match_size = np.minimum(remaining * (numer + denom) // numer - size, 2**31)
    ends = (key << 32 | size).searchsorted((key << 32) + max_match_size, "right")

    active, step = np.arange(len(postings)), 1
    while len(active := active[active + step < ends[active]]):
        max_distance = (
            (size[active] + size[active + step]) * (denom - numer) // (denom + numer)
        )
        is_close = (
            np.bitwise_count(folded_bitmaps[active] ^ folded_bitmaps[active + step])
            <= max_distance
        )
        if len(a := active[is_close]):
            b = a + step
            diff_bits = (bitmaps[a] ^ bitmaps[b]).T * (
                postings["is_wide"][a] & postings["is_wide"][b]
            )
            diff_bits[0] = np.bitwise_xor.reduce(diff_bits)
            distance = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int64)
            is_candidate = (distance <= max_distance[is_close]) & (
                remaining[b] * (numer + denom) >= (size[a] + size[b]) * numer
            )
            yield a[is_candidate], b[is_candidate], distance[is_candidate]
        step += 1

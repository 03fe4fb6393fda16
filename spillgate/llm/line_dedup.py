"""Removes lines that are exact or near duplicates of an earlier line in the corpus.

Implemented as an exact set-similarity join that shuffles very little text:

1. Count all words, so that each line's words can be sorted by ascending frequency.
2. Reduce each line to a digest, a bitmap and a prefix of its rarest words. Keep only the first occurrence
   of lines with the same words, so a line with a billion copies costs one row per task.
3. Apply the prefix, length and positional filters to get a small set of candidate lines (`prefix_screen`).
4. Fetch only the candidates and verify their Jaccard similarity on the full word sets, with each word
   represented as a 64-bit hash (`set_join`).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    isnull,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from spillgate.functions.columns import bind
from spillgate.llm import batches, counters, prefix_screen, set_join
from spillgate.llm.batches import WORD_PATTERN, Columns
from spillgate.llm.joins import bloom_join, pack_rows
from spillgate.llm.scratch import Workspace, store
from spillgate.llm.set_join import BITMAPS, ITEM_KEY

# One 64-bit bitmap distinguishes unrelated lines of up to this many words; longer lines use four.
SHORT_LINE_WORDS = 80
LINES_AT_ONCE = 2**12

_LINE_SCHEMA = (
    "doc_id long, part int, digest_high long, digest_low long, size int,"
    " bits0 long, bits1 long, bits2 long, bits3 long, prefix binary"
)


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 22
) -> DataFrame:
    """Deduplicate the lines in `text` with `remove_similar_lines`, preserving all other columns."""
    deduped = remove_similar_lines(docs, threshold, counter_bits)
    return deduped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 22
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `threshold` with an earlier line's.

    Lines are split on line feeds and ordered by `doc_id`, then by line number. They are compared against
    the input, so a line is removed even if its match is also removed. Returns, for each row, `doc_id`, the
    remaining `text`, `n_lines`, `n_removed`, and the input row as the `row` struct.

    Lines without words are kept. Null text stays null and, like empty text, has no lines. Rows with a
    null id are excluded from matching and keep their text. Rows with the same id are treated as one document,
    and each keeps the line numbers that are retained in any of them.

    Word frequencies are estimated with 2**`counter_bits` hashed counters, broadcast as one byte each. Hash
    collisions only overestimate frequencies, which can add candidates but never causes a missed match.
    """
    ratio = set_join.as_fraction(threshold)
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    rarity = counters.build_count_sketch(
        texts.select("text"), _hash_words, counter_bits
    )
    with Workspace() as workspace:
        lines = batches.map_batches(
            texts, partial(_extract_line_features, rarity, ratio), _LINE_SCHEMA
        )
        unique_lines = workspace.store(_get_first_occurrences(lines))
        postings = workspace.store(
            prefix_screen.find_candidate_postings(unique_lines, ratio, counter_bits)
        )
        matches = set_join.find_screened_matches(
            postings,
            workspace.store(_fetch_sets(texts, postings, workspace)),
            ratio,
            workspace,
        )
        line_ids = unique_lines.select(*ITEM_KEY).unionByName(
            matches.select("doc_id", col("part").alias("matched")), True
        )
        kept_line_nums = array_except(
            collect_list("part"), collect_list("matched")
        ).alias("kept")
        kept_by_doc = store(
            line_ids.repartition("doc_id").groupBy("doc_id").agg(kept_line_nums)
        )
    rarity.unpersist()
    # A shuffle hash join buffers only the line numbers, whereas a sort-merge join would sort the texts.
    return _rebuild_texts(
        pack_rows(docs, "doc_id").join(
            kept_by_doc.hint("shuffle_hash"), "doc_id", "left"
        )
    )


def _hash_words(texts: pa.Array) -> np.ndarray:
    return batches.hash_strings(batches.split_words(texts)[0])


def _extract_line_features(
    rarity: Broadcast, threshold: Fraction, rows: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for piece in batches.slice_batches(rows):
        lines = pc.split_pattern(piece["text"], "\n")
        doc_idx, line_nums = batches.expand_runs(np.diff(lines.offsets.to_numpy()))
        for offset in range(0, len(doc_idx), LINES_AT_ONCE):
            words, word_offsets = batches.split_words(
                lines.values.slice(offset, LINES_AT_ONCE)
            )
            if len(words):
                counts = np.diff(word_offsets)
                nonempty_idx = offset + np.flatnonzero(counts)
                signatures = _compute_line_signatures(
                    batches.hash_strings(words),
                    counts[counts > 0],
                    rarity.value,
                    threshold,
                )
                yield piece["doc_id"].take(doc_idx[nonempty_idx]), line_nums[
                    nonempty_idx
                ], *signatures


def _compute_line_signatures(
    hashes: np.ndarray, counts: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> Columns:
    """Compute each line's digests, set size, bitmaps and prefix from the word hashes and per-line word counts."""
    offsets = batches.counts_to_offsets(counts)[:-1]
    digests = [
        np.add.reduceat(values, offsets).view(np.int64)
        for values in (hashes, batches.mix64(hashes))
    ]
    line_idx, members = _members_by_rarity(hashes, counts, levels)
    starts = batches.run_starts(line_idx)
    sizes = np.diff(starts, append=len(members))

    bitmaps = np.zeros((len(counts), len(BITMAPS)), np.int64)
    np.bitwise_xor.at(
        bitmaps.reshape(-1), line_idx << 2 | members >> 30, 1 << (members >> 24 & 63)
    )
    extra_bitmaps = [
        pa.array(bitmap.copy(), mask=sizes <= SHORT_LINE_WORDS)
        for bitmap in bitmaps.T[1:]
    ]

    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_idx, positions = batches.expand_runs(sizes - min_overlap + 1)
    prefixes = batches.pack_runs(
        members[starts[prefix_idx] + positions].astype("<i4"),
        batches.run_starts(prefix_idx),
    )
    return (
        *digests,
        sizes,
        np.bitwise_xor.reduce(bitmaps, axis=1),
        *extra_bitmaps,
        prefixes,
    )


def _members_by_rarity(
    hashes: np.ndarray, counts: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index and a 32-bit key for each line's distinct words, sorted by line, then rarest first.

    The sort key packs the line index, the word's frequency level and as many hash bits as fit into one integer.
    """
    hash_bits = 55 - len(counts).bit_length()
    sort_keys = np.repeat(np.arange(len(counts)) << 8, counts) | counters.lookup_levels(
        levels, hashes
    )
    sort_keys = np.sort(
        sort_keys << hash_bits | (hashes >> (64 - hash_bits)).view(np.int64)
    )
    sort_keys = sort_keys[batches.run_starts(sort_keys)]
    return sort_keys >> (hash_bits + 8), sort_keys >> (hash_bits - 32) & (2**32 - 1)


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    first = F.min(struct(*ITEM_KEY, "size", *BITMAPS, "prefix")).alias("first")
    return lines.groupBy("digest_high", "digest_low").agg(first).select("first.*")


def _fetch_sets(
    texts: DataFrame, postings: DataFrame, workspace: Workspace
) -> DataFrame:
    candidate_lines = workspace.store(
        postings.groupBy("doc_id").agg(collect_set("part").alias("parts"))
    )
    candidate_docs = bloom_join(
        texts, candidate_lines, "doc_id", "inner"
    ).dropDuplicates(["doc_id"])
    return batches.map_slices(
        candidate_docs, _build_line_sets, "doc_id long, part int, members array<long>"
    )


def _build_line_sets(piece: pa.RecordBatch) -> Columns:
    lines = pc.split_pattern(piece["text"], "\n")
    offsets = lines.offsets.to_numpy()
    doc_idx = pc.list_parent_indices(piece["parts"]).to_numpy()
    line_nums = piece["parts"].flatten().to_numpy()
    in_bounds = offsets[doc_idx] + line_nums < offsets[doc_idx + 1]
    doc_idx = doc_idx[in_bounds]
    line_nums = line_nums[in_bounds]

    words, word_offsets = batches.split_words(
        lines.values.take(offsets[doc_idx] + line_nums)
    )
    encoded = words.dictionary_encode()
    sort_keys = np.sort(
        batches.expand_runs(np.diff(word_offsets))[0] << 32 | encoded.indices.to_numpy()
    )
    sort_keys = sort_keys[batches.run_starts(sort_keys)]
    members = batches.hash_strings(encoded.dictionary).view(np.int64)[
        sort_keys & (2**32 - 1)
    ]
    return (
        piece["doc_id"].take(doc_idx),
        line_nums,
        batches.build_list_array(members, sort_keys >> 32, len(doc_idx)),
    )


def _rebuild_texts(rows: DataFrame) -> DataFrame:
    def filter_lines(lines: Column) -> Column:
        exempt = transform(
            lines, lambda line, i: when(isnull("doc_id") | ~line.rlike(WORD_PATTERN), i)
        )
        line_nums = F.filter(
            array_union(exempt, coalesce("kept", array())), lambda i: i < size(lines)
        )
        return transform(sort_array(line_nums), lambda i: get(lines, i))

    text = col("row.text")
    num_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    with_counts = rows.withColumn(
        "n_lines", when(text != "", num_newlines + 1).otherwise(0).cast("long")
    )
    needs_filtering = col("n_lines") > coalesce(array_size("kept"), lit(0))
    filtered = with_counts.withColumn(
        "lines", when(needs_filtering, bind(split(text, "\n"), filter_lines))
    )
    return filtered.select(
        "doc_id",
        coalesce(array_join("lines", "\n"), text).alias("text"),
        "n_lines",
        coalesce(col("n_lines") - array_size("lines"), lit(0)).alias("n_removed"),
        "row",
    )

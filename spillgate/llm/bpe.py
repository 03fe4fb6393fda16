"""BPE encoding with chunk-level deduplication, so text shared across documents is encoded only once.

1. A rolling hash splits each text into content-defined chunks. A boundary depends only on the preceding
   bytes, so a shared passage produces the same chunks regardless of its position.
2. Spark groups the chunks by digest and encodes one copy of each chunk found in multiple documents.
3. Each document reuses the token ids of its shared chunks and encodes the rest.
4. A boundary usually falls inside a word, so the token ids around it are wrong. An expanding window around
   it is re-encoded until the new ids exactly match the old ones at both ends, and is then spliced in.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, collect_set, lit, struct
from xxhash import xxh3_128_digest

from spillgate.llm import batches
from spillgate.llm.batches import Columns
from spillgate.llm.joins import bloom_join
from spillgate.llm.scratch import Workspace, store
from spillgate.llm.tokenizer import ID_BYTES, Tokenizer
from spillgate.operators.joins import salted_join

# Encoding more text per call lowers the proportion of distinct words.
ENCODED_BYTES = 3 * 2**20

_GEAR_TABLE = batches.mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_WORD_END = re.compile(rb"\S(?=\s)")


def encode(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    chunk_bits: int = 9,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each text, producing exactly the same token ids as tokenizing it without chunking.

    Returns `doc_id`, `n_tokens` and `ids` (packed as little-endian uint32) for each row. `with_decoded` adds
    a `decoded` column with the result of `decode`, computed in the same pass. Chunks are about
    2**`chunk_bits` bytes long.

    Null text produces no tokens. Rows with a null or duplicate `doc_id` are encoded like any other.
    """
    if not 1 <= chunk_bits <= 16:
        raise ValueError("chunk_bits must lie between 1 and 16")
    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    tokenizer = tokenizer.for_tasks(docs_df.sparkSession.sparkContext)
    with Workspace() as workspace:
        hash_chunks = partial(_chunk_digests, chunk_bits)
        chunks_df = workspace.store(
            batches.map_slices(
                texts_df.dropna(), hash_chunks, "doc_id long, digest binary"
            )
        )
        id_ranges_df = chunks_df.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_doc")
        )
        shared_df = id_ranges_df.filter("doc_id < last_doc")
        requested_df = workspace.store(
            shared_df.groupBy("doc_id").agg(collect_list("digest").alias("wanted"))
        )

        encode_requested = partial(_encode_requested_chunks, tokenizer, chunk_bits)
        source_docs_df = bloom_join(
            texts_df, requested_df, "doc_id", "inner"
        ).dropDuplicates(["doc_id"])
        encoded_df = workspace.store(
            batches.map_slices(
                source_docs_df, encode_requested, "digest binary, ids binary"
            )
        )
        reused_df = salted_join(chunks_df, encoded_df, ["digest"], ["doc_id"])
        precomputed_df = store(
            reused_df.groupBy("doc_id").agg(
                collect_set(struct("digest", "ids")).alias("known")
            )
        )

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    assemble = partial(_assemble_documents, tokenizer, chunk_bits, with_decoded)
    return batches.map_slices(
        bloom_join(texts_df, precomputed_df, "doc_id"),
        assemble,
        schema,
        piece_bytes=ENCODED_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's packed `ids` and return `doc_id` and `text`. Null `ids` decode to an empty string."""

    def decode_slice(piece: pa.RecordBatch) -> Columns:
        return piece["doc_id"], tokenizer.decode(
            piece["ids"].fill_null(b"").to_pylist()
        )

    ids_df = encoded_df.select(col("doc_id").cast("long"), "ids")
    return batches.map_slices(
        ids_df, decode_slice, "doc_id long, text string", column="ids"
    )


def split_into_chunks(texts: pa.Array, chunk_bits: int) -> list[list[bytes]]:
    """Split each text where the Gear hash of the last 16 bytes has `chunk_bits` leading zero bits.

    Boundaries never split a UTF-8 character, and each word has at most one, which keeps re-encoding local.
    """
    data, offsets = batches.raw_bytes(texts)
    rolling_hash = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    splits = np.flatnonzero(rolling_hash[:-1] < 2 ** (16 - chunk_bits)) + 1
    positions_in_text = splits - offsets[offsets.searchsorted(splits, "right") - 1]
    splits = splits[(data[splits] & 0xC0 != 0x80) & (positions_in_text >= 16)]

    is_space = _IS_SPACE[data]
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    splits = splits[
        batches.run_starts(
            word_ends.searchsorted(splits) + offsets.searchsorted(splits)
        )
    ]

    buffer = data.tobytes()
    split_starts = splits.searchsorted(offsets).tolist()
    boundaries_by_text = (
        [start, *splits[a:b].tolist(), end]
        for (start, end), (a, b) in zip(
            pairwise(offsets.tolist()), pairwise(split_starts)
        )
    )
    return [
        [buffer[start:end] for start, end in pairwise(boundaries)]
        for boundaries in boundaries_by_text
    ]


def join_chunks(
    tokenizer: Tokenizer, texts: list[list[bytes]], ids_by_chunk: dict[bytes, bytes]
) -> Iterator[bytes]:
    """Yield each text's token ids by concatenating its chunks' ids and re-encoding around the boundaries."""
    window_iters = []
    for chunks in texts:
        text = b"".join(chunks)
        window_iters += [
            _expanding_windows(text, split, end)
            for split, end in pairwise(accumulate(map(len, chunks)))
        ]
    initial_ids = tokenizer.encode(
        [part for windows in window_iters for part in next(windows)]
    )
    splices = zip(window_iters, initial_ids[0::3], initial_ids[1::3], initial_ids[2::3])

    for first_chunk, *remaining_chunks in texts:
        ids = bytearray(ids_by_chunk[first_chunk])
        for chunk, (windows, left, right, merged) in zip(remaining_chunks, splices):
            while not _is_valid_splice(ids, ids_by_chunk[chunk], left, right, merged):
                left, right, merged = tokenizer.encode(next(windows))
            ids[len(ids) - len(left) :] = merged + ids_by_chunk[chunk][len(right) :]
        yield bytes(ids)


def _expanding_windows(
    text: bytes, split: int, limit: int
) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield the left, right and full text of word-aligned windows around `split`, growing up to `text[:limit]`."""
    start = end = split
    num_words = 2
    while start > 0 or end < limit:
        for _ in range(num_words):
            start = _word_end_before(text, start)
            end = (
                match.end() if (match := _WORD_END.search(text, end, limit)) else limit
            )
        yield text[start:split], text[split:end], text[start:end]
        num_words *= 2
    raise ValueError(
        "the tokenizer gave different ids for the same text; does it use dropout?"
    )


def _word_end_before(text: bytes, position: int) -> int:
    lookback = 32
    while True:
        start = max(0, position - lookback)
        window = text[start:position]
        prefix = (
            window.rstrip()
            if window[-1:].isspace()
            else b"".join(window.rsplit(None, 1)[:-1])
        )
        if prefix or not start:
            return start + len(prefix)
        lookback *= 8


def _is_valid_splice(
    ids: bytearray, next_ids: bytes, left: bytes, right: bytes, merged: bytes
) -> bool:
    """Return whether both window halves match the ids they would replace and the outer tokens are unchanged."""
    left_matches = (
        ids == left or ids.endswith(left) and merged[:ID_BYTES] == left[:ID_BYTES]
    )
    right_matches = (
        next_ids == right
        or next_ids.startswith(right)
        and merged[-ID_BYTES:] == right[-ID_BYTES:]
    )
    return left_matches and right_matches


def _chunk_digests(chunk_bits: int, piece: pa.RecordBatch) -> Columns:
    digests_by_doc = [
        set(map(xxh3_128_digest, chunks))
        for chunks in split_into_chunks(piece["text"], chunk_bits)
    ]
    doc_ids = (
        piece["doc_id"].to_numpy().repeat([len(digests) for digests in digests_by_doc])
    )
    return doc_ids, [digest for digests in digests_by_doc for digest in sorted(digests)]


def _encode_requested_chunks(
    tokenizer: Tokenizer, chunk_bits: int, piece: pa.RecordBatch
) -> Columns:
    requested_digests = set(piece["wanted"].flatten().to_pylist())
    by_digest = {
        xxh3_128_digest(chunk): chunk
        for doc in split_into_chunks(piece["text"], chunk_bits)
        for chunk in doc
    }
    digests = [digest for digest in by_digest if digest in requested_digests]
    return digests, tokenizer.encode([by_digest[digest] for digest in digests])


def _assemble_documents(
    tokenizer: Tokenizer, chunk_bits: int, with_decoded: bool, piece: pa.RecordBatch
) -> Columns:
    precomputed = piece["known"].flatten()
    ids_by_digest = dict(
        zip(
            precomputed.field("digest").to_pylist(),
            precomputed.field("ids").to_pylist(),
        )
    )
    chunked_docs = split_into_chunks(piece["text"], chunk_bits)
    ids_by_chunk = {
        chunk: ids_by_digest.get(xxh3_128_digest(chunk))
        for doc in chunked_docs
        for chunk in doc
    }
    unencoded_chunks = [chunk for chunk, ids in ids_by_chunk.items() if ids is None]
    ids_by_chunk.update(zip(unencoded_chunks, tokenizer.encode(unencoded_chunks)))

    ids = list(join_chunks(tokenizer, chunked_docs, ids_by_chunk))
    columns = [
        piece["doc_id"],
        [len(packed_ids) // ID_BYTES for packed_ids in ids],
        ids,
    ]
    return [*columns, tokenizer.decode(ids)] if with_decoded else columns

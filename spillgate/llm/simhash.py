"""Groups near-duplicate documents by SimHash (Charikar) and keeps one document per group.

Only the fingerprinting step reads text. Documents with equal fingerprints collapse into one node,
`hamming_trie` finds the edges between nodes, and each connected component is a group.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull
from xxhash import xxh64_intdigest

from spillgate.llm import batches
from spillgate.llm.batches import Columns
from spillgate.llm.hamming_trie import BITS, find_hamming_pairs
from spillgate.llm.joins import pack_rows
from spillgate.llm.scratch import Workspace, store
from spillgate.operators.graphs import connected_components
from spillgate.operators.joins import salted_join

SEED = 42


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, its 64-bit `fingerprint`, and the smallest id in its group as `component_id`.

    Each text is lower-cased (ASCII only) and split into shingles of `shingle_words` words, or one shingle if it
    is shorter. A fingerprint bit is 1 if it is set in more than half of the shingles' XXH64 hashes. Fingerprints
    are linked if their Hamming distance is at most `max_distance`, with no false negatives.

    A text that is null or has no words gets fingerprint 0 and is grouped like any other. Rows with null or
    duplicate ids are also grouped normally; a group with only null ids has a null `component_id`.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    with Workspace() as workspace:
        fingerprints = workspace.store(
            batches.map_slices(
                texts,
                partial(_fingerprint_slice, shingle_words),
                "doc_id long, fingerprint long",
            )
        )
        nodes = workspace.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
        )
        components = connected_components(find_hamming_pairs(nodes, max_distance)).toDF(
            "fingerprint", "component"
        )
        members = workspace.store(nodes.join(components, "fingerprint"))
        min_doc_ids = members.groupBy("component").agg(
            F.min("first_doc").alias("least_doc")
        )
        labelled_members = salted_join(
            members.drop("first_doc"), min_doc_ids, ["component"], ["fingerprint"]
        )
        label = coalesce("least_doc", "first_doc").alias("component_id")
        labels = workspace.store(
            nodes.join(labelled_members, "fingerprint", "left").select(
                "fingerprint", label
            )
        )
        return store(salted_join(fingerprints, labels, ["fingerprint"], ["doc_id"]))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each group from `near_duplicate_groups`, with all its columns.

    Rows sharing an id are deduplicated deterministically. Rows with a null id cannot be identified and are all kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    packed = pack_rows(docs, "doc_id")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        packed.join(canonical_ids.hint("merge"), "doc_id", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated.select("row.*").union(
        packed.filter(isnull("doc_id")).select("row.*")
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash of each text as an unsigned 64-bit integer."""
    words, word_offsets = batches.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    text_indices, positions = batches.expand_runs(shingle_counts)
    first_words = word_offsets[text_indices] + positions

    # Append a space to every word so that each shingle is a slice of one shared buffer.
    data, starts = batches.raw_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    buffer = data.tobytes()
    ends = (
        starts[np.minimum(first_words + shingle_words, word_offsets[text_indices + 1])]
        - 1
    )
    shingles = zip(starts[first_words].tolist(), ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], SEED) for start, end in shingles], np.uint64
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    has_words = shingle_counts > 0
    shingle_offsets = batches.run_starts(text_indices)
    for bit in range(BITS):
        set_bit_counts = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        fingerprints[has_words] |= (
            2 * set_bit_counts > shingle_counts[has_words]
        ).astype(np.uint64) << bit
    return fingerprints


def _fingerprint_slice(shingle_words: int, piece: pa.RecordBatch) -> Columns:
    return piece["doc_id"], compute_fingerprints(piece["text"], shingle_words).view(
        np.int64
    )

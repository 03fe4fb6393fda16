"""Trains a text quality classifier on labelled documents and uses it to score or filter a corpus.

The model is the convolutional network in `byte_network`. It is trained on a bounded sample and is only
a few hundred kilobytes, so scoring is a single pass over the texts with no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, row_number, xxhash64

from spillgate.llm import batches
from spillgate.llm.batches import Columns
from spillgate.llm.byte_network import CHUNK_BYTES, ByteNetwork, split_into_chunks


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 1000,
    chunks_per_doc: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on the binary `quality` of each `doc_id` in `labels`. Text is the only feature.

    The training sample is bounded: at most `docs_per_label` documents per label, sampled by hash, and at
    most `chunks_per_doc` evenly spaced chunks per document. That is 16 MB by default.

    Both classes are weighted equally. Null labels, documents with conflicting labels and documents missing
    from `docs` are ignored. If either class has no examples, the model always predicts the smoothed
    fraction of positive labels, which is 0.5 for an empty sample.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("label"), F.max("quality").alias("highest")
    )
    usable_labels = label_ranges.filter("label = highest").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    # Filtering on the row number lets Spark apply a window group limit in each task before the shuffle.
    sample_rank = row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
    )
    sample = (
        usable_labels.withColumn("drawn", sample_rank)
        .filter(col("drawn") <= docs_per_label)
        .drop("highest")
    )

    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    inputs = texts.select(col("label").cast("int"), "drawn", "text")
    examples = batches.map_slices(
        inputs,
        partial(_build_training_examples, chunks_per_doc),
        "label int, drawn int, symbols binary",
    )
    rows = sorted(
        examples.groupBy("label", "drawn")
        .agg(F.min("symbols").alias("symbols"))
        .collect()
    )

    targets = np.array([row.label for row in rows], np.int64)
    if len(set(targets)) < 2:
        return ByteNetwork.constant((targets.sum() + 1) / (len(targets) + 2))
    chunks = [
        np.frombuffer(row.symbols, np.uint16).reshape(-1, CHUNK_BYTES) for row in rows
    ]
    return ByteNetwork.fit(chunks, targets, steps, seed)


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Return the probability of quality 1, computed over the full text. Null is scored as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = batches.slice_batches([pa.record_batch([texts], ["text"])])
        return pa.array(
            np.concatenate(
                [
                    network.probabilities(split_into_chunks(piece["text"]))
                    for piece in slices
                ]
            )
        )

    return score(text)


def filter_by_quality_score(
    docs: DataFrame, network: ByteNetwork, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose `text` scores at least `min_score`, with all columns. Rows are scored independently."""
    return docs.filter(quality_score(network, col("text")) >= min_score)


def _build_training_examples(chunks_per_doc: int, piece: pa.RecordBatch) -> Columns:
    chunks = split_into_chunks(piece["text"])
    chunks_by_doc = np.split(chunks.symbols, batches.run_starts(chunks.owners)[1:])
    sampled_chunks = (
        doc[np.linspace(0, len(doc) - 1, min(len(doc), chunks_per_doc)).astype(int)]
        for doc in chunks_by_doc
    )
    return piece["label"], piece["drawn"], [doc.tobytes() for doc in sampled_chunks]

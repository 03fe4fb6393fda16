"""Queries that run the corpus operators with production settings on the tables in a data folder.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html), each as `<table>.parquet`.
When an operator's full output is as large as the corpus, the query returns digests instead.
"""

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2

from spillgate.llm import bpe, mixing, quality, simhash, warc
from spillgate.llm.byte_network import ByteNetwork
from spillgate.llm.line_dedup import remove_similar_lines
from spillgate.llm.neighbours import nearest_neighbours
from spillgate.llm.site_templates import extract_main_text
from spillgate.llm.substring_dedup import remove_duplicate_substrings
from spillgate.llm.tokenizer import Tokenizer
from spillgate.sinks.folders import resolve_output_folder

VOCABULARY = "word_bpe_49k.json"
MIX_CONFIG = {"weights": (5, 2, 1), "total_share": 1.5, "max_passes": 2}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the word-level BPE tokenizer from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Tokenizer.from_file(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def is_held_out() -> Column:
    """Return a predicate for the holdout set: a deterministic third of the ids, excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_network(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ByteNetwork:
    """Train the quality network on the labelled documents outside the holdout set."""
    return quality.fit_quality(
        docs, read(spark, data_dir, "labels").filter(~is_held_out())
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that have at least 80% word overlap with an earlier line."""
    return remove_similar_lines(read(spark, data_dir, "documents")).drop("row")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read(spark, data_dir, "documents"),
        load_tokenizer(tokenizer_dir),
        with_decoded=True,
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, and return word counts and a digest of the remaining text."""
    cleaned = remove_duplicate_substrings(read(spark, data_dir, "documents"), window=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read(spark, data_dir, "documents")
    score = quality.quality_score(
        train_quality_network(spark, docs, data_dir), col("text")
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives to `output` or a new shared folder, then read them back and index them."""
    folder = resolve_output_folder(spark, output)
    chunks = warc.pages_to_chunks(
        read(spark, data_dir, "pages"), datetime.now(timezone.utc)
    )
    warc.write_archives(chunks, folder.path, in_order=True)
    return warc.index_pages(warc.read_archives(spark, folder.path))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a mix of 150% of the corpus, in at most two passes per source."""
    plan = mixing.plan_mix(read(spark, data_dir, "documents"), **MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )

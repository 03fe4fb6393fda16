"""Turn raw documents into training tokens: filter by quality, deduplicate, mix sources and tokenize.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py hdfs:///data hdfs:///corpus

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the input tables. Its result is
written as Parquet and read back as the next stage's `docs`. All but the last stage keep the columns of `docs`.
The handling of nulls, duplicate rows and empty text is documented on the operator that each stage calls.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2

from spillgate.llm import bpe, line_dedup, mixing, quality, queries, simhash
from spillgate.session import build_session
from spillgate.sinks.folders import resolve_output_folder, publish


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in `sf_dir`."""
    return quality.filter_by_quality_score(
        docs, queries.train_quality_network(spark, docs, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier lines and recompute `n_chars`. Documents that become empty are kept."""
    return line_dedup.dedup_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Documents without words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampling produces duplicate rows."""
    return mixing.mix(docs, **queries.MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens` and packed token `ids`, with a SHA-256 hash of the decoded text."""
    encoded = bpe.encode(docs, queries.load_tokenizer(), with_decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's table is published under `output`, or in a new shared folder, only once it is fully written.
    Rerunning with the same `output` resumes after the last completed stage.
    """
    output_folder = resolve_output_folder(spark, output)
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_folder / name).is_published():
            publish(stage(spark, docs, sf_dir), output_folder, name)
        docs = (output_folder / name).read()
    return docs


if __name__ == "__main__":
    run(build_session("corpus pipeline"), *sys.argv[1:]).select(
        count("*"), F.sum("n_tokens")
    ).show()

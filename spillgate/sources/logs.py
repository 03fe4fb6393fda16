"""Partitioned message logs. Parquet copies and live Kafka topics are read with the same record schema."""

import json
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from spillgate.functions.headers import HEADERS_TYPE
from spillgate.sinks.folders import Folder
from spillgate.sources.parquet import read_stream

MESSAGE_SCHEMA = (
    f"ts timestamp, msg_key string, msg_value binary, headers {HEADERS_TYPE}"
)
RECORD_SCHEMA = f"topic string, src_partition int, src_offset bigint, {MESSAGE_SCHEMA}"


class Log(Protocol):
    """A single topic whose records arrive in offset order within each partition."""

    def stream(self, spark: SparkSession, start_offsets_df: DataFrame) -> DataFrame:
        """Stream records in `RECORD_SCHEMA`. File-based logs add each record's Parquet path as `file`.

        Records below their partition's `start_offset` may be skipped.
        """


@dataclass(frozen=True)
class StoredLog:
    """A topic that was copied to Parquet. For `batch_bytes`, see `read_stream`."""

    path: str
    batch_bytes: int | None = None

    def stream(self, spark: SparkSession, start_offsets_df: DataFrame) -> DataFrame:
        return skip_processed_offsets(
            read_stream(
                spark, self.path, RECORD_SCHEMA, self.batch_bytes, _file_path_column()
            ),
            start_offsets_df,
        )

    def reread(self, spark: SparkSession, files: list[str]) -> DataFrame:
        """Batch-read the given files, which a stream has already consumed."""
        reader = spark.read.schema(RECORD_SCHEMA)
        if not Folder(spark, self.path).is_file():
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(unquote, files)).withColumn(
            "file", _file_path_column()
        )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic source. Requires Spark's Kafka connector on the classpath.

    The connector only seeks if it has a starting offset for every partition. Set `partition_count` so
    that an application restarting after a stop does not reread records it has already processed.
    """

    bootstrap_servers: str
    topic: str
    partition_count: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, start_offsets_df: DataFrame) -> DataFrame:
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**self.reader_options(start_offsets_df))
            .load()
        )

    def reader_options(self, start_offsets_df: DataFrame) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "includeHeaders": "true",
            "startingOffsets": self._starting_offsets(start_offsets_df),
            **self.options,
        }

    def _starting_offsets(self, start_offsets_df: DataFrame) -> str:
        if self.partition_count is None:
            return "earliest"
        earliest = -2
        offsets = dict(
            start_offsets_df.select("src_partition", "start_offset")
            .dropna()
            .take(self.partition_count)
        )
        return json.dumps(
            {
                self.topic: {
                    partition: offsets.get(partition, earliest)
                    for partition in range(self.partition_count)
                }
            }
        )


def skip_processed_offsets(
    records_df: DataFrame, start_offsets_df: DataFrame
) -> DataFrame:
    """Add a pushdown filter so the scan skips row groups entirely below their partition's `start_offset`.

    This only reduces I/O; the caller applies the exact filter. The predicate is a binary search tree over
    all partitions, so each row needs a logarithmic number of comparisons.
    """

    def build_predicate(offsets: list[tuple[int, int]]) -> str:
        if len(offsets) == 1:
            return "(src_partition != {} or src_offset >= {})".format(*offsets[0])
        lower = offsets[: len(offsets) // 2]
        upper = offsets[len(offsets) // 2 :]
        pivot, _ = upper[0]
        return f"(src_partition < {pivot} and {build_predicate(lower)} or src_partition >= {pivot} and {build_predicate(upper)})"

    offsets = sorted(
        start_offsets_df.select("src_partition", "start_offset").dropna().collect()
    )
    return records_df.filter(build_predicate(offsets)) if offsets else records_df


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to `RECORD_SCHEMA`. Casting to string preserves the bytes, even invalid UTF-8."""
    return df.select(
        "topic",
        col("partition").alias("src_partition"),
        col("offset").alias("src_offset"),
        col("timestamp").alias("ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
        col("headers").cast(HEADERS_TYPE),
    )


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")

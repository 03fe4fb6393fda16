"""Sinks for outgoing records: Parquet tables partitioned by topic, or Kafka."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spillgate.operators.outgoing import OUTGOING_SCHEMA
from spillgate.sinks.folders import Folder, no_rows, publish


class Step(NamedTuple):
    """An application's unit of work: one batch of one run."""

    run: int
    batch: int

    def __str__(self) -> str:
        return f"run={self.run}/batch={self.batch}"


def iter_steps_latest_first(folder: Folder) -> Iterator[Step]:
    """Yield the steps that have a partition in the folder, latest first."""
    for run in reversed(folder.numbers("run")):
        for batch in reversed((folder / f"run={run}").numbers("batch")):
            yield Step(run, batch)


class Sink(Protocol):
    """A writer for rows in `OUTGOING_SCHEMA`. After a crash, it is called again with the same step."""

    def write(self, df: DataFrame, step: Step) -> None: ...


@dataclass(frozen=True)
class TopicTables:
    """An exactly-once sink that stores topics as Parquet partitions `run=R/batch=B/out_topic=T`.

    All topics of a step are written in one pass without a shuffle and are committed together.
    `options` are passed to Spark's Parquet writer.
    """

    folder: Folder
    schema: str = OUTGOING_SCHEMA
    options: dict[str, str] = field(default_factory=dict, compare=False)

    def write(self, df: DataFrame, step: Step) -> None:
        if not (self.folder / str(step)).is_published():
            publish(df, self.folder, str(step), ["out_topic"], **self.options)

    def read(self) -> DataFrame:
        """Read all rows written so far, with the `run` and `batch` that wrote them."""
        schema = f"{self.schema}, run int, batch bigint"
        if not self.folder.names():
            return no_rows(self.folder.spark, schema)
        # Spark reads an empty-string partition value back as null.
        return self.folder.read(schema).fillna("", ["out_topic"])


@dataclass(frozen=True)
class KafkaTopics:
    """An at-least-once Kafka sink. Requires Spark's Kafka connector on the classpath."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict, hash=False)

    def write(self, df: DataFrame, step: Step) -> None:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            **self.options,
        }
        to_kafka(df).write.format("kafka").options(**options).save()


def to_kafka(df: DataFrame) -> DataFrame:
    """Convert outgoing rows to Spark's Kafka sink schema. If the partition is null, the producer chooses one."""
    return df.select(
        col("out_topic").alias("topic"),
        col("out_partition").alias("partition"),
        col("out_key").alias("key"),
        col("out_value").alias("value"),
        col("headers").cast("array<struct<key: string, value: binary>>"),
    )

"""Runs a streaming query with a `foreachBatch` handler."""

from collections.abc import Callable, Hashable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from spillgate.sinks.folders import (
    Folder,
    OwnedFolder,
    write_scratch,
    write_scratch_partitioned,
)

POLL_SECONDS = 2

# Spark's default state store holds all state on the executors' heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_batches(
    stream_df: DataFrame,
    checkpoint: Folder,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    *,
    until: Callable[[], bool] = lambda: False,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its ID, resuming from the checkpoint.

    Without `trigger_interval`, return once all available input is processed. With an interval such
    as "30 seconds", keep running until `until()` is true. After a crash the last batch is replayed
    with the same ID, so `process_batch` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    query = writer.start(checkpointLocation=checkpoint.path)
    try:
        while not query.awaitTermination(POLL_SECONDS):
            if until():
                break
    finally:
        query.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Apply `ROCKSDB_STATE_CONFIG` to streams started in this block, without overriding session settings."""
    unset_keys = [
        key for key in ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in the shared scratch folder for reuse within a batch, and delete them on exit."""
    folder = write_scratch(rows)
    try:
        yield folder.read(rows.schema)
    finally:
        folder.remove()


@contextmanager
def storing() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames with `stored`, and delete all of them on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(stored(rows))


@dataclass
class _SharedTable:
    folder: OwnedFolder | None = None
    users: int = 0
    writing: Lock = field(default_factory=Lock)


class SharedTables:
    """Reference-counted `write_scratch_partitioned` tables for concurrent streams that may need the same rows."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: dict[Hashable, _SharedTable] = {}
        self._lock = Lock()

    @contextmanager
    def stored(
        self, key: Hashable, rows: DataFrame, by: str, **options: str
    ) -> Iterator[DataFrame]:
        """Materialize `rows` once per key. The next caller retries a failed write; the last to exit cleans up."""
        with self._lock:
            table = self._tables.setdefault(key, _SharedTable())
            table.users += 1
        try:
            with table.writing:
                table.folder = table.folder or write_scratch_partitioned(
                    rows, by, **options
                )
            yield Folder(self.spark, table.folder.path).read(rows.schema)
        finally:
            with self._lock:
                table.users -= 1
                if table.users == 0:
                    del self._tables[key]
                    if table.folder:
                        table.folder.remove()

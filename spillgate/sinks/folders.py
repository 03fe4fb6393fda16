"""Folders on shared storage, and the two ways jobs write to them.

`publish` commits a staged write with a single rename. On storage that implements rename as a copy, a crash
can leave a partial write, so each write includes a commit marker with its size, which `is_published` checks.
`materialize` truncates lineage by writing a table, which survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spillgate.session import session_settings

# A task that writes to fewer partition folders than this keeps one file open in each and avoids a sort.
# The open files share the memory budget of a single row group.
MAX_OPEN_FILES = 4
ROW_GROUP_BYTES = 128 * 2**20


class Folder:
    """A folder on any file system that Spark can access. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Folder) and self.path == other.path

    def __hash__(self) -> int:
        return hash(self.path)

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def uri(self) -> str:
        """Return the fully qualified URI, for clients other than Spark."""
        return self._storage.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._storage.exists(self._location)

    def is_file(self) -> bool:
        return self._storage.isFile(self._location)

    def create(self) -> None:
        self._storage.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._storage.listStatus(self._location)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def numbers(self, partition_col: str) -> list[int]:
        """Return the sorted partition values of the subfolders named `<partition_col>=<number>`."""
        return sorted(
            int(name.split("=")[1])
            for name in self.names()
            if name.startswith(f"{partition_col}=")
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._storage.getContentSummary(self._location).getLength()

    def is_published(self) -> bool:
        """Return whether `publish` has committed a write here. Raises `OSError` on a partial write."""
        if self.exists() and not self._seal().exists():
            raise OSError(
                f"{self.path} holds only part of a write; remove it and run again"
            )
        return self.exists()

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the folder as a Parquet table. Reading an empty table requires a schema."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def fresh(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder."""
        return OwnedFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    def _seal(self) -> Folder:
        return self / f"_bytes-{self.size()}"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _storage(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A folder created by this process. Only these folders are ever moved or deleted."""

    def __truediv__(self, name: str) -> OwnedFolder:
        return OwnedFolder(self.spark, f"{self.path}/{name}")

    def move_to(self, target: Folder) -> OwnedFolder:
        """Rename the folder to `target`, which must not exist."""
        self._storage.mkdirs(target._location.getParent())
        if target.exists() or not self._storage.rename(
            self._location, target._location
        ):
            raise FileExistsError(
                f"cannot publish {target.path}; is another run writing to it?"
            )
        return OwnedFolder(self.spark, target.path)

    def remove(self) -> None:
        self._storage.delete(self._location, True)
        self._storage.cancelDeleteOnExit(self._location)

    def remove_on_exit(self) -> None:
        self._storage.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The working folder that every executor can reach: the one named in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spillgate-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path) / "spillgate"


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at `path`, defaulting to a new subfolder of the shared folder."""
    return Folder(spark, path or get_shared_folder(spark).fresh("output").path)


def stage(
    df: DataFrame, table: Folder, partition_by: Sequence[str] = (), **options: str
) -> OwnedFolder:
    """Write `df` to a staging folder inside the table, hidden from its readers."""
    staging_folder = (table / "_staging").fresh("write")
    df.write.options(**options).partitionBy(*partition_by).parquet(staging_folder.path)
    return staging_folder


def publish(
    df: DataFrame,
    table: Folder,
    part: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> OwnedFolder:
    """Atomically add `df` to a table as the new subfolder `part`."""
    staging_folder = stage(df, table, partition_by, **options)
    staging_folder._seal().create()
    return staging_folder.move_to(table / part)


def write_scratch(df: DataFrame, **options: str) -> OwnedFolder:
    """Write an intermediate result to the shared folder. It is deleted when the process exits."""
    folder = get_shared_folder(df.sparkSession).fresh("scratch")
    df.write.options(**options).parquet(folder.path)
    folder.remove_on_exit()
    return folder


def write_scratch_partitioned(
    df: DataFrame, column: str, **options: str
) -> OwnedFolder:
    """Like `write_scratch`, but partitioned by a very low-cardinality column to allow partition pruning."""
    folder = get_shared_folder(df.sparkSession).fresh("scratch")
    writer = df.write.option(
        "parquet.block.size", ROW_GROUP_BYTES // MAX_OPEN_FILES
    ).options(**options)
    with session_settings(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
    ):
        writer.partitionBy(column).parquet(folder.path)
    folder.remove_on_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to the shared folder and reading it back."""
    return write_scratch(df).read(df.schema)


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` tells the optimizer it is empty, so it can prune joins and unions."""
    return spark.createDataFrame([], schema).limit(0)

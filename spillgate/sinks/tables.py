"""Parquet tables that batch jobs overwrite or append to atomically."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from spillgate.operators.joins import lookup_table
from spillgate.operators.running import SUM, over_preceding, with_running_aggregates
from spillgate.sinks.folders import Folder, OwnedFolder, no_rows, publish, stage


def append_new(
    df: DataFrame,
    table: Folder,
    key_cols: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the distinct rows whose key is not yet in the table as partition `run=N`. Return the full table."""
    runs = table.numbers("run")
    new_df = df.join(table.read(df.schema), list(key_cols), "left_anti") if runs else df
    publish(new_df.distinct(), table, f"run={max(runs, default=0) + 1}", partition_by)
    return table.read(df.schema).select(*df.columns)


def append_to_log(
    df: DataFrame,
    log: Folder,
    key_cols: Sequence[str],
    partition_cols: Sequence[str],
    offset_col: str,
) -> DataFrame:
    """Like `append_new`, but assign each new row its partition's next zero-based offset, in key order.

    Keys must be unique. Each run commits atomically, so no row gets a second offset and offsets have no gaps.
    """
    schema = df.withColumn(offset_col, lit(0).cast("bigint")).schema
    runs = log.numbers("run")
    existing_df = log.read(schema) if runs else no_rows(log.spark, schema)
    end_offsets_df = lookup_table(
        existing_df.groupBy(*partition_cols).agg((F.max(offset_col) + 1).alias("_end"))
    )
    numbered_df = with_running_aggregates(
        df.join(existing_df, list(key_cols), "left_anti"),
        partition_cols,
        key_cols,
        _ahead=over_preceding(SUM, lit(1)),
    )
    with_offsets_df = numbered_df.join(
        end_offsets_df, list(partition_cols), "left"
    ).withColumn(offset_col, coalesce("_end", lit(0)) + col("_ahead"))
    publish(
        with_offsets_df.select(*schema.names), log, f"run={max(runs, default=0) + 1}"
    )
    return log.read(schema).select(*schema.names)


class VersionedTable:
    """A Parquet table whose current content is its highest `version=N` folder.

    A version becomes visible only once it is complete, so a job that fails midway leaves the previous
    version intact, and a rerun replaces the earlier output instead of appending to it.
    """

    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()):
        self.folder = folder
        self.partition_by = partition_by
        self._written: list[OwnedFolder] = []

    def exists(self) -> bool:
        return bool(self.folder.numbers("version"))

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version."""
        versions = self.folder.numbers("version")
        if not versions:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return (self.folder / f"version={versions[-1]}").read(schema)

    def read_or_start(self, initial_df: DataFrame) -> DataFrame:
        """Read the current version, initializing the table from `initial_df` if it does not exist."""
        return (
            self.read(initial_df.schema) if self.exists() else self.replace(initial_df)
        )

    def replace(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Write `df` as the table's new version and return the stored rows.

        `validate` runs on the staged data before it becomes visible, and can raise to abort the commit.
        """
        version = max(self.folder.numbers("version"), default=0) + 1
        staging_folder = stage(df, self.folder, self.partition_by)
        if validate:
            validate(staging_folder.read(df.schema))
        self._written.append(staging_folder.move_to(self.folder / f"version={version}"))
        return self._written[-1].read(df.schema).select(*df.columns)

    def drop_superseded(self) -> list[str]:
        """Delete the old versions written by this instance and return the paths of the remaining old versions.

        Versions from earlier runs may still have readers, so deleting them is left to their owner.
        """
        while len(self._written) > 1:
            self._written.pop(0).remove()
        return [
            f"{self.folder.path}/version={version}"
            for version in self.folder.numbers("version")[:-1]
        ]

"""Parquet tables that a streaming job updates in each micro-batch. All updates are idempotent."""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    getbit,
    isnull,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from spillgate.functions.times import DAY, period_index
from spillgate.operators.joins import broadcast_if_small, is_small, null_safe_join
from spillgate.operators.positions import (
    POSITION_COLUMNS,
    WORD_BITS,
    build_offset_bitmaps,
)
from spillgate.sinks.folders import Folder, OwnedFolder, no_rows, publish, stage
from spillgate.streaming.runner import stored

log = logging.getLogger(__name__)


def semi_join(df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Null-safe semi join `df` with the materialized `keys_df`, which is broadcast if small to avoid a shuffle."""
    right_df = keys_df.select(*join_keys)
    return null_safe_join(
        df,
        broadcast(right_df.distinct()) if is_small(keys_df) else right_df,
        join_keys,
        "left_semi",
    )


def _list_current_parts(
    folder: Folder, label: str, after: float = -1, before: float = float("inf")
) -> dict[int, Folder]:
    """Return non-overlapping parts strictly between `after` and `before`, keyed by first batch ID, latest first.

    A single batch is stored as `<label>=N`, and `merged=N/since=M` supersedes all parts from M to N.
    """
    entries = [name.partition("=") for name in folder.names()]
    single_ids, merged_ids = (
        {int(value) for name, _, value in entries if name == kind}
        for kind in (label, "merged")
    )
    parts = {}
    for batch_id in sorted(single_ids | merged_ids, reverse=True):
        if after < batch_id < before and batch_id in merged_ids:
            [before] = (folder / f"merged={batch_id}").numbers("since")
            parts[before] = folder / f"merged={batch_id}/since={before}"
        elif after < batch_id < before:
            parts[batch_id] = folder / f"{label}={batch_id}"
    return parts


def _select_compaction_tier(parts: dict[int, Folder]) -> tuple[dict[int, Folder], int]:
    """Return parts to compact and their bytes: the latest two, then more until one exceeds twice the running total."""
    tier, tier_bytes = {}, 0
    for first_batch_id, part in parts.items():
        if len(tier) >= 2 and part.size() > 2 * tier_bytes:
            break
        tier[first_batch_id], tier_bytes = part, tier_bytes + part.size()
    return tier, tier_bytes


def _write_merged(
    df: DataFrame, folder: Folder, first_batch_id: int, last_batch_id: int
) -> OwnedFolder:
    staged = (folder / "_staging").fresh("merge")
    df.write.parquet(f"{staged.path}/since={first_batch_id}")
    return staged.move_to(folder / f"merged={last_batch_id}")


class KeyedTable:
    """A merge-on-read table with one row per key, supporting inserts, updates and deletes in each batch.

    A batch writes only a delta, as `changes=N`. Once `max_changes` deltas accumulate, size-tiered compaction
    merges the latest ones into `merged=N/since=M`, stopping at a part much larger than those selected so far.
    A new snapshot, `whole=N`, is written only if the tier includes every delta and is comparable in size to the
    current snapshot. As a result, readers open few parts and each row is rewritten a logarithmic number of times.
    """

    def __init__(
        self, folder: Folder, schema: str, key: Sequence[str], max_changes: int = 16
    ):
        self.folder = folder
        self.schema = schema
        self.key = key
        self.max_changes = max_changes
        self._columns = StructType.fromDDL(schema).names
        self._written: list[OwnedFolder] = []

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._read(before, lambda df: df)

    def lookup(
        self, keys_df: DataFrame, before: float, by: Sequence[str] | None = None
    ) -> DataFrame:
        """Like `read`, but return only rows matching the materialized `keys_df` on the key or its subset `by`."""
        return self._read(before, lambda df: semi_join(df, keys_df, by or self.key))

    def upsert(
        self, batch_id: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key, and delete keys that appear in `replacing` but not in `df`."""
        if any(
            batch_id in self.folder.numbers(kind)
            for kind in ("whole", "merged", "changes")
        ):
            return
        snapshot, deltas = self._parts(batch_id)
        if snapshot is None:
            self._written.append(
                publish(df.select(*self._columns), self.folder, f"whole={batch_id}")
            )
            return
        changes_df = df.select(*self._columns, lit(True).alias("present"))
        if replacing is not None:
            tombstones_df = replacing.select(
                *self.key, lit(False).alias("present")
            ).distinct()
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("batch", lit(batch_id).cast("bigint"))
        if len(deltas) < self.max_changes:
            self._written.append(
                publish(changes_df, self.folder, f"changes={batch_id}")
            )
        else:
            self._compact(batch_id, changes_df, snapshot, deltas)

    def plus(self, batch_id: int, increments_df: DataFrame) -> DataFrame:
        """Return the materialized `increments_df` summed with the table's values for those keys before the batch."""
        sums = [
            F.sum(name).alias(name) for name in self._columns if name not in self.key
        ]
        return (
            increments_df.unionByName(self.lookup(increments_df, batch_id))
            .groupBy(*self.key)
            .agg(*sums)
        )

    def _read(
        self, before: float, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        snapshot, deltas = self._parts(before)
        if snapshot is None:
            return no_rows(self.folder.spark, self.schema)
        snapshot_df = filter_rows(snapshot.read(self.schema))
        return (
            self._overlay(snapshot_df, filter_rows(self._changes(deltas.values())))
            if deltas
            else snapshot_df
        )

    def _parts(self, before: float) -> tuple[Folder | None, dict[int, Folder]]:
        """Return the latest snapshot and its deltas, keyed by first batch ID, latest first."""
        snapshot_id = max(
            (n for n in self.folder.numbers("whole") if n < before), default=None
        )
        if snapshot_id is None:
            return None, {}
        return self.folder / f"whole={snapshot_id}", _list_current_parts(
            self.folder, "changes", snapshot_id, before
        )

    def _compact(
        self,
        batch_id: int,
        changes_df: DataFrame,
        snapshot: Folder,
        deltas: dict[int, Folder],
    ) -> None:
        tier, tier_bytes = _select_compaction_tier(deltas)
        if tier:
            changes_df = changes_df.unionByName(self._changes(tier.values()))

        if tier == deltas and (not tier or snapshot.size() <= 2 * tier_bytes):
            compacted = publish(
                self._overlay(snapshot.read(self.schema), changes_df),
                self.folder,
                f"whole={batch_id}",
            )
        else:
            compacted = _write_merged(
                self._newest(changes_df), self.folder, min(tier), batch_id
            )
        # Retain the parts this batch read, since a retry would read them again.
        retained = [f"{part.path}/" for part in (snapshot, *deltas.values())]
        for stale in [
            part
            for part in self._written
            if not any(path.startswith(f"{part.path}/") for path in retained)
        ]:
            self._written.remove(stale)
            stale.remove()
        self._written.append(compacted)

    def _changes(self, parts: Iterable[Folder]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            f"{self.schema}, batch bigint, present boolean"
        )
        return reader.parquet(*[part.path for part in parts])

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_change = max_by(struct(*changes_df.columns), struct("batch", "present"))
        return (
            changes_df.groupBy(*self.key)
            .agg(latest_change.alias("row"))
            .select("row.*")
        )

    def _overlay(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = null_safe_join(snapshot_df, changes_df, self.key, "left_anti")
        return unchanged_df.unionByName(
            self._newest(changes_df).filter("present").select(*self._columns)
        )


class PartitionState(KeyedTable):
    """Tracks `last_offset` and additional state columns for each partition of a log that arrives in offset order.

    A bitmap of seen offsets distinguishes duplicates from out-of-order records. The latter arrive too late
    to be evaluated, so they are quarantined unchanged in the sibling `out_of_order` table.
    """

    def __init__(self, root: Folder, name: str, state_schema: str):
        super().__init__(
            root / name,
            f"src_partition int, last_offset bigint, {state_schema}",
            ["src_partition"],
            0,
        )
        self.out_of_order = root / "out_of_order"
        self._seen = root / "seen"

    def unseen(self, batch_id: int, records_df: DataFrame) -> DataFrame:
        """Return the batch's records past their partition's last offset, joined with the partition state."""
        joined_df = records_df.join(
            broadcast_if_small(self.read(batch_id)), "src_partition", "left"
        )
        is_new = isnull("last_offset") | (col("src_offset") > col("last_offset"))
        if not (self._seen / f"batch={batch_id}").is_published():
            if self._seen.numbers("batch"):
                self._set_aside(
                    batch_id, joined_df.filter(~is_new).select(*records_df.columns)
                )
            publish(
                build_offset_bitmaps(records_df, []), self._seen, f"batch={batch_id}"
            )
        return joined_df.filter(is_new)

    def _set_aside(self, batch_id: int, late_df: DataFrame) -> None:
        keys = ["src_partition", "word"]
        with stored(
            late_df.withColumn("word", shiftright("src_offset", WORD_BITS))
        ) as candidates_df:
            seen_df = semi_join(
                self._seen.read("src_partition int, word bigint, marks bigint"),
                candidates_df,
                keys,
            )
            joined_df = candidates_df.join(
                seen_df.groupBy(*keys).agg(bit_or("marks").alias("marks")), keys, "left"
            )
            is_duplicate = getbit(
                "marks", pmod("src_offset", 2**WORD_BITS).cast("int")
            ).eqNullSafe(1)
            out_of_order_df = (
                joined_df.filter(~is_duplicate)
                .dropDuplicates(POSITION_COLUMNS)
                .select(*late_df.columns)
            )
            if (
                not (self.out_of_order / f"batch={batch_id}").is_published()
                and not out_of_order_df.isEmpty()
            ):
                quarantine = publish(
                    out_of_order_df, self.out_of_order, f"batch={batch_id}"
                )
                log.warning(
                    "records came after higher offsets of their partition; they are in %s",
                    quarantine.path,
                )


class DayIndex:
    """A streaming job's state from earlier batches, partitioned by UTC day of event time.

    A batch reads only the days it touches, so its cost does not grow with the history. Unlike
    watermarked state, the index still accepts records that arrive months late. Days are numbered
    from the epoch.

    Once a day has `max_parts` parts, the next batch to touch it compacts the latest ones as `KeyedTable` does.
    Rows keep their `batch`, so compaction does not affect results. Consume results of `read` before calling `add`.
    """

    def __init__(
        self, folder: Folder, schema: str, time_column: str, max_parts: int = 16
    ):
        self.folder = folder
        self.schema = schema
        self.time_column = time_column
        self.max_parts = max_parts
        self._written: dict[Folder, OwnedFolder] = {}

    def days(self) -> list[int]:
        """Return the days that have rows."""
        return self.folder.numbers("day")

    def days_shared_with(self, df: DataFrame) -> list[int]:
        """Return the days present in both the index and `df`."""
        day_col = period_index(self.time_column, DAY)
        return [
            row[0]
            for row in df.filter(day_col.isin(self.days()))
            .select(day_col)
            .distinct()
            .collect()
        ]

    def add(self, batch_id: int, df: DataFrame) -> list[int]:
        """Append a batch's rows to the index, and return the days they fall on."""
        day_col = period_index(self.time_column, DAY).alias("day")
        partitioned_df = df.select(
            *StructType.fromDDL(self.schema).names, day_col
        ).hint("rebalance", "day")
        staged = stage(partitioned_df, self.folder, ["day"])
        days = staged.numbers("day")
        for day in days:
            target = self.folder / f"day={day}/batch={batch_id}"
            if not target.exists():
                self._merge(self.folder / f"day={day}", batch_id)
                self._written[target] = (staged / f"day={day}").move_to(target)
        staged.remove()
        return days

    def read(self, days: Iterable[int], before: int | None = None) -> DataFrame:
        """Read these days' rows with the `batch` that added them, optionally only those before a given batch."""
        day_folders = (
            self.folder / f"day={day}" for day in sorted(set(days) & set(self.days()))
        )
        parts = (
            part
            for day_folder in day_folders
            for part in _list_current_parts(day_folder, "batch").items()
        )
        df = self._rows(
            [
                part
                for first_batch_id, part in parts
                if before is None or first_batch_id < before
            ]
        )
        return df if before is None else df.filter(col("batch") < before)

    def _rows(self, parts: Sequence[Folder]) -> DataFrame:
        """Read and union parts. `batch` is a data column in compacted parts and a partition column in the rest."""
        spark = self.folder.spark
        schema = f"{self.schema}, batch bigint"
        dfs = []
        for prefix in ("batch=", "since="):
            if paths := [
                part.path
                for part in parts
                if part.path.rpartition("/")[2].startswith(prefix)
            ]:
                df = (
                    spark.read.schema(schema)
                    .option("basePath", self.folder.path)
                    .parquet(*paths)
                )
                dfs.append(df.drop("day", "merged", "since"))
        return reduce(DataFrame.unionByName, dfs) if dfs else no_rows(spark, schema)

    def _merge(self, folder: Folder, batch_id: int) -> None:
        """Compact a day's parts if needed. Only earlier batches are included, since they are never replayed."""
        if batch_id < self.max_parts or (folder / f"merged={batch_id - 1}").exists():
            return
        parts = _list_current_parts(folder, "batch", before=batch_id)
        if len(parts) >= self.max_parts:
            tier, _ = _select_compaction_tier(parts)
            merged = _write_merged(
                self._rows(list(tier.values())).hint("rebalance"),
                folder,
                min(tier),
                batch_id - 1,
            )
            self._written[merged / f"since={min(tier)}"] = merged
            for part in self._written.keys() & set(tier.values()):
                self._written.pop(part).remove()

"""Tracks an application's committed offsets for each input partition."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spillgate.operators.steps import ERROR_SCHEMA, no_error
from spillgate.sinks.folders import Folder, OwnedFolder, no_rows, publish
from spillgate.sinks.topics import Step, iter_steps_latest_first

# `start_offset` is where the current stream or batch started, or null if it read from the beginning of the log.
# `next_offset` is the first unprocessed offset, and `failure` is set if that record stopped the partition.
POSITIONS_SCHEMA = f"src_partition int, start_offset bigint, next_offset bigint, failure {ERROR_SCHEMA}"

RETAINED_STEPS = 8

# Batch ID used to process the backlog of stopped partitions before a run resumes its stream.
RESUME_BATCH = -1

_SAVED = "_saved"
_CONTINUES = "_continues"


class Progress:
    """A write-ahead log of the offsets after each step, with one row per partition.

    A step first records its target offsets, then writes its output, and only then commits the
    offsets. When retried after a crash, it reuses the recorded plan and processes exactly the
    same records, even if the input log has grown since.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._planned: list[OwnedFolder] = []
        self._answers: list[OwnedFolder] = []

    def positions(self) -> DataFrame:
        """Return the last committed offsets, in `POSITIONS_SCHEMA`."""
        last_commit = self._last_saved()
        return (
            self._read(last_commit)
            if last_commit
            else no_rows(self.folder.spark, POSITIONS_SCHEMA)
        )

    def positions_for(self, run_id: int) -> DataFrame:
        """Return a run's resume offsets. A new run clears failures; a new stream starts at the committed offsets."""
        last_commit = self._last_saved()
        if last_commit and last_commit.run == run_id:
            return self.positions()
        cleared_df = self.positions().withColumn("failure", no_error())
        return (
            cleared_df
            if self._continues(run_id)
            else cleared_df.withColumn("start_offset", col("next_offset"))
        )

    def stops(self) -> DataFrame:
        """Return the `src_partition`, `src_offset` and `error` of each record that stopped its partition."""
        stopped_df = self.positions().filter("failure is not null")
        return stopped_df.selectExpr(
            "src_partition", "next_offset as src_offset", "failure as error"
        )

    def last_run(self) -> int:
        """Return the ID of the most recently started run, or 0 if there is none."""
        return max(self.folder.numbers("run"), default=0)

    def checkpoint(self, run_id: int) -> Folder:
        """Return the Spark checkpoint location for a streaming run."""
        while self._continues(run_id):
            run_id -= 1
        return self.folder / f"run={run_id}/checkpoint"

    def continue_stream(self) -> int:
        """Start a run that resumes the previous run's stream, and return its ID."""
        run_id = self.last_run() + 1
        (self.folder / f"run={run_id}/{_CONTINUES}").create()
        return run_id

    def must_take_up(self, run_id: int) -> bool:
        """Return whether the run resumes a stream and has yet to process the backlog of stopped partitions."""
        return self._continues(run_id) and self._last_saved().run < run_id

    def note_files(self, step: Step, file_offsets_df: DataFrame) -> DataFrame:
        """Persist a step's `last_offset` per `file` and `src_partition`, and return the persisted rows."""
        files_folder = self.folder / "files"
        if not (files_folder / str(step)).is_published():
            publish(file_offsets_df, files_folder, str(step))
        return (files_folder / str(step)).read(file_offsets_df.schema)

    def files_behind_stops(self) -> list[str]:
        """Return the files containing records at or after the offset where their partition stopped."""
        if not (self.folder / "files").names():
            return []
        file_offsets_df = (self.folder / "files").read(
            "file string, src_partition int, last_offset bigint"
        )
        backlog_df = file_offsets_df.join(self.stops(), "src_partition").filter(
            "last_offset >= src_offset"
        )
        return sorted(
            row.file for row in backlog_df.select("file").distinct().collect()
        )

    def answers(
        self, step: Step, name: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a step's requests or responses, cached until it commits so that a retry does not resend requests."""
        cache_folder = self.folder / f"answers/{name}"
        if not (cache_folder / str(step)).is_published():
            self._answers.append(
                publish(compute(), cache_folder, str(step), compression="zstd")
            )
        return (cache_folder / str(step)).read()

    def unfinished(self) -> Step | None:
        """Return the planned but uncommitted step left by a crash, if any."""
        latest_step = next(iter_steps_latest_first(self.folder), None)
        return latest_step if latest_step and not self.is_saved(latest_step) else None

    def is_saved(self, step: Step) -> bool:
        return (self.folder / f"{step}/{_SAVED}").exists()

    def plan(self, step: Step, positions_df: DataFrame) -> DataFrame:
        """Record a step's target offsets unless it already has a plan, and return the recorded plan."""
        if not (self.folder / str(step)).is_published():
            self._planned.append(publish(positions_df, self.folder, str(step)))
        return self._read(step)

    def save(self, step: Step) -> None:
        """Commit the step, marking its output as written."""
        (self.folder / f"{step}/{_SAVED}").create()
        while len(self._planned) > RETAINED_STEPS:
            self._planned.pop(0).remove()
        while self._answers:
            self._answers.pop().remove()

    def _continues(self, run_id: int) -> bool:
        return (self.folder / f"run={run_id}/{_CONTINUES}").exists()

    def _read(self, step: Step) -> DataFrame:
        return (self.folder / str(step)).read(POSITIONS_SCHEMA)

    def _last_saved(self) -> Step | None:
        return next(filter(self.is_saved, iter_steps_latest_first(self.folder)), None)

"""An application combines a flow with failure policies, a sink and persisted progress."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, min_by, when

from spillgate.operators.joins import broadcast_if_small
from spillgate.operators.positions import deduplicate_records
from spillgate.operators.steps import no_error
from spillgate.plans.flow import Flow
from spillgate.plans.policies import Policies
from spillgate.plans.refusals import WriteValidator, validate_writes
from spillgate.sinks.topics import Sink, Step
from spillgate.sources.logs import Log, StoredLog, skip_processed_offsets
from spillgate.streaming.progress import RESUME_BATCH, Progress
from spillgate.streaming.runner import SharedTables, run_batches, stored

MAX_REPORTED_STOPS = 20


class ApplicationStopped(Exception):
    """Raised when a record fails in a phase that has no policy. `stops` lists all such records."""

    def __init__(self, application_id: str, stops: DataFrame):
        lines = [
            f"partition {stop.src_partition}, offset {stop.src_offset}: {stop.error.type} "
            f"in {stop.error.phase} at {stop.error.stage}: {stop.error.message}"
            for stop in stops.orderBy("src_partition").take(MAX_REPORTED_STOPS)
        ]
        super().__init__("\n  ".join([f"{application_id} stopped at:", *lines]))
        self.stops = stops


@dataclass(frozen=True)
class Application:
    """Processes a log from its committed offsets, in streaming or batch mode.

    A failure without a policy stops its partition just before the failed record, while other partitions
    continue to the end of the available input. The run then raises `ApplicationStopped`. The next run
    resumes at the failed records and stops again, unless a policy has been added to handle them.

    With a write validator (`gate`), all output is first submitted to a destination that may reject it. A
    rejected record is a production failure, and a rejected dead letter stops its partition. Each position is
    submitted only once. Such applications can use the same `shared` tables, so that files they stream
    concurrently from the same offsets are evaluated only once. Their policies must then route failures
    deterministically.
    """

    application_id: str
    flow: Flow
    policies: Policies
    sink: Sink
    progress: Progress
    gate: WriteValidator | None = None
    shared: SharedTables | None = None

    @property
    def may_stop(self) -> bool:
        return bool(self.policies.unbound_phases or self.gate)

    def run(self, log: Log, every: str | None = None) -> None:
        """Stream the available records or, with the trigger interval `every`, run until a partition stops."""
        run_id = self._resume(log)
        if every and not self._has_stopped():
            self._stream(log, run_id, every)
        self._stream(log, run_id)
        self._raise_if_stopped()

    def catch_up(
        self, records_df: DataFrame, summary_df: DataFrame | None = None
    ) -> None:
        """Process the records at or above the committed offsets in a single batch.

        Applications can share precomputed outcomes. If `summary_df` is given, the records must already have
        this flow's outcomes, and stop offsets are derived from the summary alone. For each partition and error,
        it must contain the first and last record at or above the committed offset. Each sink then scans the
        records separately, so they should be materialized.
        """
        evaluate = (
            self.flow.outcomes
            if summary_df is None
            else lambda outcomes_df: outcomes_df
        )
        if unfinished_step := self._unfinished(streamed=False):
            self._handle(records_df, unfinished_step, evaluate, summary_df)
        run_id = self.progress.last_run() + 1
        self._handle(
            skip_processed_offsets(records_df, self.progress.positions_for(run_id)),
            Step(run_id, 0),
            evaluate,
            summary_df,
        )
        self._raise_if_stopped()

    def start_at(self, offsets_df: DataFrame) -> None:
        """Set the initial `next_offset` for each `src_partition`, unless the application has already run."""
        if self.progress.last_run() == 0:
            positions_df = offsets_df.select(
                "src_partition", "next_offset", col("next_offset").alias("start_offset")
            )
            self.progress.plan(Step(0, 0), positions_df)
            self.progress.save(Step(0, 0))

    def _resume(self, log: Log) -> int:
        """Complete unfinished work from earlier runs and return the run id under which the stream continues.

        A stream's checkpoint is already past the records blocked by a stop. A file stream keeps its checkpoint and
        rereads only those records' files, so new files are processed as if it had never stopped. A Kafka stream
        does not replay checkpointed offsets, so a new stream starts from the application's committed offsets.
        """
        unfinished_step = self._unfinished(streamed=True)
        run_id = self.progress.last_run()
        if not self.progress.checkpoint(run_id).exists():
            return run_id + 1
        if not self.progress.must_take_up(run_id) and (
            unfinished_step or self._has_stopped()
        ):
            self._stream(log, run_id)
            if self._has_stopped():
                run_id = (
                    self.progress.continue_stream()
                    if isinstance(log, StoredLog)
                    else run_id + 1
                )
        if self.progress.must_take_up(run_id):
            stop_offsets_df = self.progress.stops().select(
                "src_partition", col("src_offset").alias("start_offset")
            )
            records_df = skip_processed_offsets(
                log.reread(
                    stop_offsets_df.sparkSession, self.progress.files_behind_stops()
                ),
                stop_offsets_df,
            )
            blocked_df = records_df.join(
                broadcast_if_small(stop_offsets_df), "src_partition", "left_semi"
            )
            self._handle(blocked_df, Step(run_id, RESUME_BATCH), self.flow.outcomes)
        return run_id

    def _stream(self, log: Log, run_id: int, every: str | None = None) -> None:
        records_df = log.stream(
            self.progress.folder.spark, self.progress.positions_for(run_id)
        )
        run_batches(
            records_df,
            self.progress.checkpoint(run_id),
            lambda batch_df, batch_id: self._handle(
                batch_df, Step(run_id, batch_id), self.flow.outcomes
            ),
            every,
            until=lambda: bool(every) and self.may_stop and self._has_stopped(),
        )

    def _handle(
        self,
        records_df: DataFrame,
        step: Step,
        evaluate: Callable[[DataFrame], DataFrame],
        summary_df: DataFrame | None = None,
    ) -> None:
        if self.progress.is_saved(step):
            return
        positions_df = self.progress.positions_for(step.run)
        unprocessed_df = _filter_unprocessed(
            records_df if summary_df is None else summary_df, positions_df
        ).withColumnRenamed("failure", "standing")
        if self.policies.unbound_phases and not self.gate:
            is_unhandled = col("error.phase").isin(self.policies.unbound_phases)
            ranges_df = _get_offset_ranges(
                evaluate(unprocessed_df).withColumn(
                    "failure", when(is_unhandled, col("error"))
                )
            )
        else:
            ranges_df = _get_offset_ranges(
                unprocessed_df.withColumn("failure", no_error())
            )
        if "file" in records_df.columns and (self.may_stop or self._has_stopped()):
            ranges_df = self.progress.note_files(step, ranges_df)
        ranges_df = ranges_df.filter(isnull("standing"))

        if self.gate:
            self._offer(records_df, positions_df, ranges_df, step, evaluate)
        else:
            plan_df = self.progress.plan(
                step, _advance_positions(positions_df, ranges_df)
            )
            outgoing_df = self.flow.outgoing(
                evaluate(_filter_planned_records(records_df, plan_df)), self.policies
            )
            if summary_df is None and self.policies.separate_sinks():
                # Materialize so all sinks see the same outcomes. Unlike cached blocks, files are read in bounded splits.
                with stored(outgoing_df) as materialized_df:
                    self._write(materialized_df, step)
            else:
                self._write(outgoing_df, step)
        self.progress.save(step)

    def _offer(
        self,
        records_df: DataFrame,
        positions_df: DataFrame,
        ranges_df: DataFrame,
        step: Step,
        evaluate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Plan the step's offsets from the write validator's results, then write the rows the plan covers."""
        persist_result = partial(self.progress.answers, step)
        # Persist the offset ranges first, so a retry on a log that has grown cannot advance past unvalidated records.
        saved_ranges_df = persist_result("reaches", lambda: ranges_df)
        unprocessed_df = _filter_unprocessed(records_df, positions_df)
        pending_df = unprocessed_df.filter(
            "failure is null and (next_offset is null or src_offset >= next_offset)"
        )
        outcomes_df = evaluate(
            deduplicate_records(pending_df.select(*records_df.columns))
        )
        with self._judged(
            outcomes_df, positions_df, saved_ranges_df, step
        ) as routed_df:
            candidates_df, failures_df = validate_writes(
                self.gate, routed_df, self.flow, self.policies, step, persist_result
            )
            plan_df = self.progress.plan(
                step,
                _advance_positions(
                    positions_df,
                    saved_ranges_df.unionByName(_get_offset_ranges(failures_df), True),
                ),
            )
            outgoing_df = _filter_planned_records(candidates_df, plan_df)
            self.gate.settle(outgoing_df, step)
            self._write(outgoing_df.drop("offered_to"), step)

    @contextmanager
    def _judged(
        self,
        outcomes_df: DataFrame,
        positions_df: DataFrame,
        ranges_df: DataFrame,
        step: Step,
    ) -> Iterator[DataFrame]:
        """Yield the materialized outcomes with their `route`, excluding valid records that have no route."""
        routed_df = self.flow.route(outcomes_df, self.policies).filter(
            "error is not null or route is not null"
        )
        if self.shared is None or "file" not in ranges_df.columns:
            yield self.progress.answers(step, "outcomes", lambda: routed_df)
            return
        # A stream replays a batch with the same files, so these outcomes need not survive a crash.
        files = frozenset(ranges_df.select("file").distinct().collect())
        cache_key = (
            self.flow,
            files,
            frozenset(positions_df.collect()),
            step.batch == RESUME_BATCH,
        )
        with self.shared.stored(
            cache_key, routed_df.drop("route"), by="status", compression="zstd"
        ) as materialized_df:
            yield self.flow.route(materialized_df, self.policies)

    def _write(self, df: DataFrame, step: Step) -> None:
        for sink, phases in self.policies.separate_sinks().items():
            matches_phase = col("error.phase").isin(phases)
            sink.write(df.filter(matches_phase), step)
            df = df.filter(~matches_phase.eqNullSafe(True))
        self.sink.write(df, step)

    def _unfinished(self, streamed: bool) -> Step | None:
        step = self.progress.unfinished()
        if step and self.progress.checkpoint(step.run).exists() != streamed:
            raise RuntimeError(
                f"{self.application_id} broke off in {step}; start it the same way again"
            )
        return step

    def _has_stopped(self) -> bool:
        return not self.progress.stops().isEmpty()

    def _raise_if_stopped(self) -> None:
        if self.may_stop and self._has_stopped():
            raise ApplicationStopped(self.application_id, self.progress.stops())


def _filter_unprocessed(records_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the records that no earlier stream or batch run has processed, joined to their partition's position."""
    joined_df = records_df.join(
        broadcast_if_small(positions_df), "src_partition", "left"
    )
    return joined_df.filter(
        isnull("start_offset") | (col("src_offset") >= col("start_offset"))
    )


def _filter_planned_records(records_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    return (
        _filter_unprocessed(records_df, plan_df)
        .filter("src_offset < next_offset")
        .select(*records_df.columns)
    )


def _get_offset_ranges(records_df: DataFrame) -> DataFrame:
    """Return the offset range per partition and `failure`, and per file and existing stop (`standing`) if present."""
    group_cols = [
        name
        for name in ("src_partition", "failure", "file", "standing")
        if name in records_df.columns
    ]
    return records_df.groupBy(*group_cols).agg(
        F.min("src_offset").alias("first_offset"),
        F.max("src_offset").alias("last_offset"),
    )


def _advance_positions(positions_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Advance each partition to its first pending record with a `failure`, or past its last record if none failed."""
    has_failure = isnotnull("failure")
    next_offset = when(has_failure, col("first_offset")).otherwise(
        col("last_offset") + 1
    )
    stop_offset = when(has_failure, col("next_offset"))
    return (
        ranges_df.select("src_partition", "failure", next_offset.alias("next_offset"))
        .unionByName(positions_df, allowMissingColumns=True)
        .groupBy("src_partition")
        .agg(
            F.max("start_offset").alias("start_offset"),
            coalesce(F.min(stop_offset), F.max("next_offset")).alias("next_offset"),
            min_by("failure", stop_offset).alias("failure"),
        )
    )

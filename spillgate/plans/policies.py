"""Per-phase policies for handling failed records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from spillgate.operators.routing import Router, Topic
from spillgate.operators.steps import PHASES
from spillgate.sinks.topics import Sink


@dataclass(frozen=True)
class Publisher:
    """Publishes dead letters to a dedicated sink, separately from the application's main write.

    `to` is a fixed topic or a function that maps the `record` and `error` columns to a destination. The
    publisher runs outside the flow, so its `error` has a type and a message but no stage.
    """

    sink: Sink
    to: Topic | Callable[[Column, Column], Column]

    def destination(self, failures_df: DataFrame) -> Column:
        if isinstance(self.to, Topic):
            return self.to.destination(failures_df)
        record = struct(
            "topic",
            "src_partition",
            "src_offset",
            "ts",
            "msg_key",
            "msg_value",
            "headers",
        )
        return self.to(record, struct("error.type", "error.message"))


@dataclass(frozen=True)
class Policies:
    """A router or publisher for each phase. A failure in a phase with no policy halts its source partition."""

    deserialization: Router | None = None
    processing: Router | None = None
    production: Router | None = None

    @classmethod
    def everywhere(cls, policy: Router) -> Policies:
        return cls(policy, policy, policy)

    @property
    def unbound_phases(self) -> list[str]:
        return [phase for phase in PHASES if getattr(self, phase) is None]

    def destination(self, failures_df: DataFrame) -> Column:
        """Return each failure's destination, or null if its phase has no policy."""
        destinations = [
            when(col("error.phase").isin(phases), policy.destination(failures_df))
            for policy, phases in self._phases_by_policy().items()
        ]
        return coalesce(
            *destinations, lit(None).cast("struct<topic: string, partition: int>")
        )

    def separate_sinks(self) -> dict[Sink, list[str]]:
        """Map each publisher's sink to the phases whose dead letters it receives."""
        phases_by_sink = {}
        for policy, phases in self._phases_by_policy().items():
            if isinstance(policy, Publisher):
                phases_by_sink.setdefault(policy.sink, []).extend(phases)
        return phases_by_sink

    def _phases_by_policy(self) -> dict[Router, list[str]]:
        phases_by_policy = {}
        for phase in PHASES:
            if (policy := getattr(self, phase)) is not None:
                phases_by_policy.setdefault(policy, []).append(phase)
        return phases_by_policy

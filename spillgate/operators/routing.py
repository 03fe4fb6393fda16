"""Routing strategies for failed records.

A router maps rows with `payload` and `error` columns to a `struct<topic, partition>` destination.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from spillgate.functions.columns import reuse_constants
from spillgate.operators.guarded import safe_call

UNPINNED = -1


class Router(Protocol):
    def destination(self, failures_df: DataFrame) -> Column:
        """Return the `struct<topic, partition>` destination for each row with an `error`."""


@reuse_constants
def destination_of(topic: Column | str, partition: Column | int = UNPINNED) -> Column:
    """Build a destination struct from columns or literals."""
    return struct(
        lit(topic).alias("topic"), lit(partition).cast("int").alias("partition")
    )


class Topic(NamedTuple):
    """A fixed destination. When used as a router, it receives all failures."""

    topic: str
    partition: int = UNPINNED

    def destination(self, failures_df: DataFrame) -> Column:
        return destination_of(self.topic, self.partition)


@dataclass(frozen=True)
class Rule:
    """Routes failures that match all of the given conditions to one topic.

    `null_field` matches non-null payloads in which that field is null; a field missing from the payload
    schema never matches. `where` is an additional SQL predicate.
    """

    name: str
    to: Topic
    phase: str | None = None
    stage: str | None = None
    error_type: str | None = None
    null_field: str | None = None
    where: str | None = None

    def matches(self, failures_df: DataFrame) -> Column:
        expected_values = {
            "error.phase": self.phase,
            "error.stage": self.stage,
            "error.type": self.error_type,
        }
        conditions = [
            col(name) == value
            for name, value in expected_values.items()
            if value is not None
        ]
        if self.null_field is not None:
            if self.null_field not in failures_df.schema["payload"].dataType.names:
                return lit(False)
            conditions.append(
                isnotnull("payload") & col("payload")[self.null_field].isNull()
            )
        if self.where is not None:
            conditions.append(expr(self.where))
        return reduce(operator.and_, conditions, lit(True))


@dataclass(frozen=True)
class Rules:
    """Ordered routing rules. The first match wins, and unmatched failures go to `default`."""

    rules: tuple[Rule, ...]
    default: Topic

    def destination(self, failures_df: DataFrame) -> Column:
        return self._first_match(
            failures_df,
            lambda rule: destination_of(*rule.to),
            destination_of(*self.default),
        )

    def topics(self) -> list[str]:
        """Return the distinct destination topics, including the default."""
        return list(
            dict.fromkeys([*(rule.to.topic for rule in self.rules), self.default.topic])
        )

    def winner(self, failures_df: DataFrame) -> Column:
        """Return the name of the first matching rule, or null if none matches."""
        return self._first_match(
            failures_df, lambda rule: lit(rule.name), lit(None).cast("string")
        )

    def _first_match(
        self,
        failures_df: DataFrame,
        result_fn: Callable[[Rule], Column],
        default: Column,
    ) -> Column:
        return coalesce(
            *[when(rule.matches(failures_df), result_fn(rule)) for rule in self.rules],
            default
        )


@dataclass(frozen=True)
class Resolver:
    """Routes failures with a Python callback: `resolve(context, payload, error)` returns a topic and partition.

    The arguments are dictionaries, and `context` holds the row's other columns. If the callback raises
    or returns no destination, only that record goes to `fallback`.
    """

    resolve: Callable[[dict, dict | None, dict], tuple[str, int]]
    fallback: Topic

    def destination(self, failures_df: DataFrame) -> Column:
        return coalesce(self.answer(failures_df), destination_of(*self.fallback))

    def answer(self, failures_df: DataFrame) -> Column:
        """Return the destination from the callback, or null if the callback failed."""
        resolve = self.resolve

        def resolve_row(row: dict) -> dict:
            payload = row.pop("payload")
            error = row.pop("error")
            topic, partition = resolve(row, payload, error)
            if not topic:
                raise ValueError("the resolver named no topic")
            return {
                "topic": topic,
                "partition": UNPINNED if partition is None else partition,
            }

        failed_row = when(isnotnull("error"), struct(*failures_df.columns))
        return safe_call(
            resolve_row, failed_row, "struct<topic: string, partition: int>"
        )["result"]

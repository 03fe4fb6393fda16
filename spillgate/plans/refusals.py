"""What becomes of records that their destination refuses."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, isnotnull, when

from spillgate.operators.positions import POSITION_COLUMNS, split_by_position_filter
from spillgate.operators.steps import DEAD, has_status, no_error
from spillgate.plans.flow import Flow
from spillgate.plans.policies import Policies
from spillgate.sinks.topics import Step

# `keep(name, compute)` gives the stored table of that name, and computes it only if there is none yet.
PersistFn = Callable[[str, Callable[[], DataFrame]], DataFrame]


class WriteValidator(Protocol):
    """A destination that answers each offer. Offers are outgoing rows with their `payload`, one for each position."""

    def refusals(self, offers: DataFrame, step: Step) -> DataFrame:
        """The `src_partition`, `src_offset` and `refusal`, an error, of the offers that it does not take."""

    def settle(self, handled: DataFrame, step: Step) -> None:
        """Learn which records the step has finished with, each with the topics that it was `offered_to`."""


def validate_writes(
    gate: WriteValidator,
    judged: DataFrame,
    flow: Flow,
    policies: Policies,
    step: Step,
    keep: PersistFn,
) -> tuple[DataFrame, DataFrame]:
    """Offer the sound records, and then the dead letters, those of the refused records among them.

    Returns outgoing rows with `offered_to`, and the positions with a `failure` at which their partition has to
    stop: a letter's refusal, or an error that has no policy. `judged` are stored outcomes with their `route`, and
    only those that may have been refused are shuffled to meet their refusal.
    """
    dead = has_status(DEAD)
    refused = isnotnull("refusal")
    has_route = isnotnull("route")

    def offer(routed: DataFrame) -> DataFrame:
        return gate.refusals(flow.encode(routed.filter(has_route), "payload"), step)

    # Without an error and a policy, sound records are read without the columns that only a letter needs.
    sound = flow.route(judged.filter(~dead).withColumn("error", no_error()), Policies())
    refusals = keep("refusals", lambda: offer(sound))
    suspects, others = split_by_position_filter(sound, refusals)
    # Refusals repeat a few texts, so their files are far smaller than a broadcast of them would be.
    answered = suspects.join(
        refusals.hint("merge"), list(POSITION_COLUMNS), "left"
    ).withColumns(
        {
            "first_topic": when(refused, col("route.topic")),
            "status": when(refused, DEAD).otherwise(col("status")),
            "error": coalesce("error", "refusal"),
        }
    )
    rerouted = keep("answered", lambda: flow.route(answered.drop("refusal"), policies))
    doubtful = judged.filter(dead).unionByName(rerouted, allowMissingColumns=True)
    letters = doubtful.filter(dead)
    refused_letters = keep("refused-letters", lambda: offer(letters))
    unbound = letters.filter(~has_route).select(
        *POSITION_COLUMNS, col("error").alias("failure")
    )
    routed = others.unionByName(doubtful, allowMissingColumns=True)
    offered_to = array_compact(array("first_topic", "route.topic")).alias("offered_to")
    return flow.encode(routed, offered_to), unbound.union(
        refused_letters.select(*POSITION_COLUMNS, "refusal")
    )

"""Topic write restrictions (permissions, outages and quotas) defined in a table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    min_by,
)

from spillgate.operators import steps
from spillgate.operators.joins import broadcast_if_small
from spillgate.operators.positions import POSITION_COLUMNS
from spillgate.operators.running import (
    SUM,
    over_preceding,
    with_running_aggregates_by_offset,
)
from spillgate.sinks.folders import Folder, no_rows, publish
from spillgate.sinks.topics import Step, iter_steps_latest_first

_QUOTA_KEYS = ["restriction_id", "src_partition"]
_QUOTA_USAGE_SCHEMA = "restriction_id bigint, src_partition int, used bigint"


@dataclass(frozen=True)
class RestrictedTopics:
    """A `WriteValidator` that enforces topic restrictions for one application.

    A restriction applies to a write attempt if the topic matches, its `application_id` matches or is null, and
    the record's `ts` is in [`starts_at`, `ends_at`). It rejects all matching attempts or, with `max_records`,
    those beyond that count in their source partition. Every attempt counts against a quota, even if rejected.
    If several restrictions reject a record, the lowest id supplies the reason. `folder` stores quota usage.
    """

    restrictions: DataFrame
    application_id: str
    folder: Folder

    def refusals(self, candidates_df: DataFrame, step: Step) -> DataFrame:
        matched_df = self._applying(
            candidates_df.select(*POSITION_COLUMNS, "ts", "out_topic")
        )
        quota_limited_df = matched_df.filter(isnotnull("max_records"))
        counted_df = with_running_aggregates_by_offset(
            quota_limited_df,
            _QUOTA_KEYS,
            "src_offset",
            ahead=over_preceding(SUM, lit(1)),
        )
        with_usage_df = counted_df.join(
            broadcast_if_small(self._used(step)), _QUOTA_KEYS, "left"
        ).fillna(0, ["used"])
        rejected_df = matched_df.filter(isnull("max_records")).unionByName(
            with_usage_df.filter("used + ahead >= max_records").select(
                *matched_df.columns
            )
        )
        message = format_string("Refused under restriction %d", F.min("restriction_id"))
        error = steps.error(
            steps.PRODUCTION,
            steps.SINK_STAGE,
            min_by("reason", "restriction_id"),
            message,
        )
        return rejected_df.groupBy(*POSITION_COLUMNS).agg(error.alias("refusal"))

    def settle(self, processed_df: DataFrame, step: Step) -> None:
        if not (self.folder / str(step)).is_published():
            attempts_df = processed_df.select(
                "src_partition", "ts", explode("offered_to").alias("out_topic")
            )
            new_usage_df = (
                self._applying(attempts_df)
                .filter(isnotnull("max_records"))
                .select(*_QUOTA_KEYS, lit(1).alias("used"))
            )
            total_usage_df = (
                new_usage_df.union(self._used(step))
                .groupBy(*_QUOTA_KEYS)
                .agg(F.sum("used").alias("used"))
            )
            publish(total_usage_df, self.folder, str(step))

    def _applying(self, attempts_df: DataFrame) -> DataFrame:
        app_restrictions_df = self.restrictions.filter(
            isnull("application_id") | (col("application_id") == self.application_id)
        )
        join_condition = expr(
            "out_topic = topic and ts >= starts_at and (ends_at is null or ts < ends_at)"
        )
        return attempts_df.join(broadcast_if_small(app_restrictions_df), join_condition)

    def _used(self, step: Step) -> DataFrame:
        previous_step = next(
            (
                saved_step
                for saved_step in iter_steps_latest_first(self.folder)
                if saved_step < step
            ),
            None,
        )
        return (
            (self.folder / str(previous_step)).read(_QUOTA_USAGE_SCHEMA)
            if previous_step
            else no_rows(self.folder.spark, _QUOTA_USAGE_SCHEMA)
        )

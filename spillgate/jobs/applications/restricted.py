"""Run the delivery applications against topics with write restrictions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spillgate.jobs.applications import wiring
from spillgate.operators.positions import POSITION_COLUMNS
from spillgate.plans.deliveries import DEFAULT_DLQ
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sinks.restrictions import RestrictedTopics
from spillgate.sources.tables import WRITE_RESTRICTIONS
from spillgate.streaming.application import Application
from spillgate.streaming.runner import SharedTables

APPLICATIONS = (
    "dispatch-routed=rules",
    "dispatch-fixed=fixed",
    "dispatch-publisher=publisher",
    "dispatch-strict=stop",
)


def deliveries_refusal_policy_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    applications: Sequence[str] | None = None,
    dlq_topic: str = DEFAULT_DLQ,
    raise_on_stop: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Run applications against topics with permissions, outages and quotas, each with its own failure policy.

    `applications` are given as `id=policy` and default to one per policy. Like any production failure, a
    rejected booking is routed, sent to the publisher or stops its partition. A rejected dead letter always causes
    a stop, and the next run retries its record. With `raise_on_stop` (set on the command line), the error is
    raised after the other applications finish. Returns the written records and those that caused a stop.

    Each application has its own stream. A batch shared by several is decoded and deduplicated only once.
    """
    folder = resolve_output_folder(spark, output)
    restrictions_df = WRITE_RESTRICTIONS.read(spark, data_dir)
    shared_tables = SharedTables(spark)

    def build_restricted_application(application_id: str, policy: str) -> Application:
        restricted_topics = RestrictedTopics(
            restrictions_df,
            application_id,
            wiring.get_application_folder(folder, application_id) / "quotas",
        )
        return replace(
            wiring.build_application(folder, application_id, policy, dlq_topic),
            gate=restricted_topics,
            shared=shared_tables,
        )

    def run_application(application: Application) -> None:
        with wiring.logging_stops(raise_on_stop):
            wiring.run_on_log(application, data_dir, every)

    apps = [
        build_restricted_application(*spec.rsplit("=", 1))
        for spec in applications or APPLICATIONS
    ]
    with wiring.concurrent_topic_writers(spark):
        wiring.run_concurrently(apps, run_application, len(apps))
    output_columns = [
        "outcome",
        "out_topic",
        "out_partition",
        "out_key",
        "value_hex",
        col("error.type").alias("error_type"),
    ]
    return wiring.union_application_tables(apps, wiring.written_and_stopped).select(
        "application_id", *POSITION_COLUMNS, *output_columns
    )

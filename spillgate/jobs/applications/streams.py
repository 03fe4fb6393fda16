"""Streaming jobs for the delivery application, one per failure-handling strategy.

Each job reads the log in `data_dir`, stores its topic tables and progress under `output`, and returns
the written records. A rerun with the same output and application id resumes from the saved
progress. With an `every` interval, such as "30 seconds", the job keeps consuming the log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, isnull, when

from spillgate.functions import headers
from spillgate.jobs.applications.wiring import (
    FIXED,
    PUBLISHER,
    RULES,
    STOP,
    build_application,
    get_application_folder,
    logging_stops,
    run_on_log,
    written_and_stopped,
    read_application_output,
)
from spillgate.operators.outgoing import SOURCE_POSITION_COLUMNS, to_dead_letters
from spillgate.operators.positions import (
    DLQ_POSITION_COLUMNS,
    deduplicate_and_repartition,
)
from spillgate.operators.steps import ACCEPTED, DEAD, FILTERED
from spillgate.plans.deliveries import DEFAULT_DLQ, INPUT_TOPIC, OUTPUT_TOPIC
from spillgate.plans.manifests import MANIFEST_SCHEMA, MANIFEST_FLOW, total_tires
from spillgate.sinks.folders import Folder, resolve_output_folder
from spillgate.sinks.tables import append_to_log
from spillgate.sinks.topics import KafkaTopics, TopicTables
from spillgate.sources.logs import KafkaLog
from spillgate.sources.tables import DEAD_LETTERS, MANIFEST_RECORDS


def deliveries_routed_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    application_id: str = "dispatch-routed",
    every: str | None = None,
) -> DataFrame:
    """Publish large bookings, and send each failed record to the topic selected by the routing rules."""
    application = build_application(
        resolve_output_folder(spark, output), application_id, RULES
    )
    run_on_log(application, data_dir, every)
    return read_application_output(application).select(
        "src_partition",
        "src_offset",
        "out_topic",
        "out_partition",
        "out_key",
        "value_hex",
    )


def deliveries_fixed_dlq_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    application_id: str = "dispatch-fixed",
    dlq_topic: str = DEFAULT_DLQ,
    every: str | None = None,
) -> DataFrame:
    """Publish large bookings, and send all failed records to one dead-letter topic."""
    application = build_application(
        resolve_output_folder(spark, output), application_id, FIXED, dlq_topic
    )
    run_on_log(application, data_dir, every)
    return read_application_output(application).select(
        "src_partition", "src_offset", "out_topic", "out_key", "value_hex", "error_type"
    )


def deliveries_publisher_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    application_id: str = "dispatch-publisher",
    dlq_topic: str = DEFAULT_DLQ,
    publisher_output: str | None = None,
    publisher_compression: str = "zstd",
    every: str | None = None,
) -> DataFrame:
    """Publish large bookings, and send failed records to a publisher with its own location and settings.

    Each batch writes its dead letters before its bookings. After a crash between the two writes,
    the batch is replayed and only the missing write is performed.
    """
    folder = resolve_output_folder(spark, output)
    publisher_folder = (
        Folder(spark, publisher_output)
        if publisher_output
        else get_application_folder(folder, application_id) / "published"
    )
    publisher = TopicTables(
        publisher_folder, options={"compression": publisher_compression}
    )
    application = build_application(
        folder, application_id, PUBLISHER, dlq_topic, publisher_sink=publisher
    )
    run_on_log(application, data_dir, every)
    return read_application_output(application).select(
        "src_partition",
        "src_offset",
        "out_topic",
        "out_partition",
        "out_key",
        "value_hex",
        "error_type",
    )


def deliveries_fail_fast_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    application_id: str = "dispatch-strict",
    raise_on_stop: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Publish each partition up to its first failure, then stop and report the failing records.

    The run's error is raised if `raise_on_stop` is set, as it is on the command line. Otherwise it is
    logged, and the result includes a row for each record that stopped a partition.
    """
    application = build_application(
        resolve_output_folder(spark, output), application_id, STOP
    )
    with logging_stops(raise_on_stop):
        run_on_log(application, data_dir, every)
    return written_and_stopped(application).select(
        "src_partition",
        "src_offset",
        "outcome",
        "out_key",
        col("out_value").cast("string"),
        col("error.type").alias("error_type"),
    )


def deliveries_policy_per_phase_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    application_id: str = "yard-preview",
    on_deserialization: str | None = None,
    on_processing: str | None = RULES,
    on_production: str | None = None,
    dlq_topic: str = DEFAULT_DLQ,
    raise_on_stop: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Run with a failure policy (`rules`, `fixed` or `publisher`) per phase; a phase without one fails fast."""
    policies = (on_deserialization, on_processing, on_production)
    application = build_application(
        resolve_output_folder(spark, output), application_id, policies, dlq_topic
    )
    with logging_stops(raise_on_stop):
        run_on_log(application, data_dir, every)
    return written_and_stopped(application).select(
        "src_partition", "src_offset", "outcome", "out_topic", "out_key", "error.phase"
    )


def deliveries_restart_with_dlq(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    application_id: str = "dispatch-strict",
    dlq_topic: str = DEFAULT_DLQ,
) -> DataFrame:
    """Run until poison records stop the application, then restart it with a dead-letter topic.

    The second run resumes from the first run's offsets, so nothing is published twice.
    """
    folder = resolve_output_folder(spark, output)
    with logging_stops():
        run_on_log(build_application(folder, application_id, STOP), data_dir)
    restarted_app = build_application(folder, application_id, FIXED, dlq_topic)
    run_on_log(restarted_app, data_dir)
    return read_application_output(restarted_app).select(
        "src_partition",
        "src_offset",
        col("run").alias("run_number"),
        "out_topic",
        "out_key",
    )


def collect_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    application_id: str = "dispatch-routed",
) -> DataFrame:
    """Process the routed application's backlog and append new dead letters to `<output>/dead_letters.parquet`.

    Jobs that read, replay and expire dead letters can then use `output` as their data folder, without a
    broker. Each dead letter is assigned the next offset in its partition and the collection timestamp.
    """
    folder = resolve_output_folder(spark, output)
    application = build_application(folder, application_id, RULES)
    run_on_log(application, data_dir)
    dead_letters_df = to_dead_letters(
        deduplicate_and_repartition(
            application.sink.read().filter(col("out_topic") != OUTPUT_TOPIC)
        ),
        application_id,
    )
    table_folder = Folder(spark, DEAD_LETTERS.path(folder.path))
    key_columns = ["application_id", *SOURCE_POSITION_COLUMNS]
    return append_to_log(
        dead_letters_df,
        table_folder,
        key_columns,
        ["dlq_topic", "dlq_partition"],
        "dlq_offset",
    ).select(
        *DLQ_POSITION_COLUMNS,
        "msg_key",
        F.hex("msg_value").alias("value_hex"),
        headers.last(headers.EXCEPTION_TYPE).alias("error_type"),
    )


def deliveries_on_live_broker(
    spark: SparkSession,
    bootstrap_servers: str,
    output: str,
    application_id: str = "dispatch-routed",
    policy: str = RULES,
    dlq_topic: str = DEFAULT_DLQ,
    input_topic: str = INPUT_TOPIC,
    partition_count: int | None = None,
    every: str | None = "10 seconds",
) -> None:
    """Read from and write to Kafka topics with at-least-once delivery; `output` stores only the progress."""
    kafka_sink = KafkaTopics(bootstrap_servers)
    publisher = KafkaTopics(
        bootstrap_servers, {"kafka.client.id": f"{application_id}-dead-letters"}
    )
    application = build_application(
        Folder(spark, output),
        application_id,
        policy,
        dlq_topic,
        sink=kafka_sink,
        publisher_sink=publisher,
    )
    application.run(KafkaLog(bootstrap_servers, input_topic, partition_count), every)


def manifests_nested_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    application_id: str = "manifest-check",
    every: str | None = None,
) -> DataFrame:
    """Run a streaming application on truck manifests, whose payloads contain nested structs, arrays and maps."""
    folder = resolve_output_folder(spark, output)
    application = build_application(
        folder, application_id, FIXED, DEFAULT_DLQ, flow=MANIFEST_FLOW
    )
    run_on_log(application, data_dir, every, MANIFEST_RECORDS)
    is_valid = isnull("error")
    is_output_topic = col("out_topic") == MANIFEST_FLOW.output_topic
    manifest = when(
        is_valid, from_json(col("out_value").cast("string"), MANIFEST_SCHEMA)
    )
    return read_application_output(application).select(
        "src_partition",
        "src_offset",
        when(~is_valid, DEAD)
        .when(is_output_topic, ACCEPTED)
        .otherwise(FILTERED)
        .alias("status"),
        "out_key",
        total_tires(manifest).alias("total_tires"),
        "error_type",
    )

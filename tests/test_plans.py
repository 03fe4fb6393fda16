"""Check the physical plan properties that job performance depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from spillgate import jobs
from spillgate.operators import joins
from spillgate.plans.deliveries import DELIVERY_FLOW, DELIVERY_RULES
from spillgate.session import session_settings
from spillgate.sources.logs import skip_processed_offsets
from spillgate.sources.tables import BOOKING_RECORDS
from tests.support import COLUMNS, booking, make_record, collect_tuples, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def write_plans(plan_of, monkeypatch):
    """Capture the physical plan of every Parquet write in the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def test_flow_parses_json_once_without_shuffles_or_python_udfs(
    spark, small_data, plan_of
):
    output_df = DELIVERY_FLOW.apply(
        BOOKING_RECORDS.read(spark, small_data), DELIVERY_RULES
    )
    plan = plan_of(
        output_df.filter("error.type = 'null_field' and out_topic like 'null%'")
    )
    assert plan.count("from_json(StructField(") == 1
    assert not re.search("Exchange|Python", plan)


def test_flow_codegen_stays_below_jit_method_size_limit(spark, small_data, plan_of):
    code = plan_of(
        DELIVERY_FLOW.apply(BOOKING_RECORDS.read(spark, small_data), DELIVERY_RULES),
        "codegen",
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8_000


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    assert "ReadSchema: struct<msg_value:binary>" in plan_of(
        jobs.destination_counts(spark, small_data)
    )
    topic_df = jobs.read_dead_letters(spark, small_data, topics=["yard-dlq-topic"])
    assert "EqualTo(dlq_topic,yard-dlq-topic)" in plan_of(topic_df)
    assert {row.dlq_topic for row in topic_df.collect()} == {"yard-dlq-topic"}


def test_restart_pushes_start_offsets_down_to_scan(spark, small_data, plan_of):
    start_offsets_df = spark.sql(
        "values (3, 40L), (4, null) as starts (src_partition, start_offset)"
    )
    plan = plan_of(
        skip_processed_offsets(
            BOOKING_RECORDS.read(spark, small_data), start_offsets_df
        )
    )
    assert (
        "PushedFilters: [Or(Not(EqualTo(src_partition,3)),GreaterThanOrEqual(src_offset,40))]"
        in plan
    )


@pytest.mark.parametrize("job", [jobs.dead_letter_examples, jobs.top_failing_trucks])
def test_window_group_limit_is_applied_before_shuffle(spark, small_data, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, small_data)))


def test_skew_join_is_used_when_lookup_table_is_too_large_to_broadcast(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 0)
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        greatest(col("id") - 55_000, lit(0)).alias("key"), F.hash("id")
    )
    low_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, low_thresholds):
        joined_df = skewed_df.join(
            joins.lookup_table(skewed_df.groupBy("key").count()), "key"
        )
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(spark):
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 2 == 0, col("id"))
    )
    lookup_df = spark.createDataFrame(
        [(None, "hot"), (2, "cold")], "key long, value string"
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        assert collect_tuples(joined_df.groupBy("value").count()) == [
            (None, 29_999),
            ("cold", 1),
            ("hot", 30_000),
        ]
        assert (
            max(
                count
                for _, count in collect_tuples(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            )
            < 12_000
        )


def test_offset_filter_is_pushed_down_for_each_of_many_partitions(
    spark, tmp_path, plan_of
):
    start_offsets_df = spark.range(200).selectExpr(
        "int(2 * id) as src_partition", "id % 5 as start_offset"
    )
    spark.range(2000).selectExpr(
        "int(id div 5) as src_partition", "id % 5 as src_offset"
    ).write.parquet(str(tmp_path / "log"))
    pending_df = skip_processed_offsets(
        spark.read.parquet(str(tmp_path / "log")), start_offsets_df
    )
    assert (
        re.search("PushedFilters: .*", plan_of(pending_df))[0].count(
            "Not(EqualTo(src_partition"
        )
        == 200
    )
    assert collect_tuples(pending_df) == [
        (p, offset)
        for p in range(400)
        for offset in range(0 if p % 2 else p // 2 % 5, 5)
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.deliveries_routed_backfill,
        jobs.assign_output_partitions,
        jobs.daily_quality_gate,
        jobs.sink_refusal_capture,
        jobs.stream_late_record_quarantine,
        jobs.stream_drop_resends,
    ],
)
def test_message_values_are_shuffled_once(spark, small_data, plan_of, monkeypatch, job):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job(spark, small_data)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert (
        sum(bool(re.search("(msg|out)_value", columns)) for columns in shuffle_inputs)
        == 1
    )


def test_configured_publishers_read_validated_records_without_caching(
    spark, tmp_path, write_plans
):
    settings = dict(
        zip(COLUMNS["app_settings"], ("app", "publisher", "fixed", "fixed", "dlq"))
    )
    records = [
        make_record(1, booking()),
        make_record(2, b"?"),
        make_record(3, booking(-1)),
    ]
    data_dir = write_tables(tmp_path, booking_records=records, app_settings=[settings])
    counts = collect_tuples(
        jobs.deliveries_configured_apps(spark, data_dir),
        "status",
        "out_partition",
        "row_count",
    )
    assert counts == [("accepted", -1, 1), ("dead", -1, 1), ("dead", 0, 1)]
    assert not any("InMemoryRelation" in plan for plan in write_plans)


def test_micro_batch_is_decoded_once_for_both_sinks_without_caching(
    spark, tmp_path, write_plans
):
    data_dir = write_tables(
        tmp_path, booking_records=[make_record(1, booking()), make_record(2, b"?")]
    )
    result_df = jobs.deliveries_publisher_stream(spark, data_dir)
    assert collect_tuples(result_df, "src_offset", "out_partition") == [
        (1, None),
        (2, 0),
    ]
    assert not any("InMemoryRelation" in plan for plan in write_plans)
    assert sum("from_json(" in plan for plan in write_plans) == 1


def test_configured_applications_use_predicate_pushdown_and_partition_pruning(
    spark, tmp_path, write_plans, plan_of
):
    settings = dict(
        zip(COLUMNS["app_settings"], ("app", "publisher", "fixed", "fixed", "dlq"))
    )
    records = [
        make_record(1, booking()),
        make_record(2, b"?"),
        make_record(3, booking(2)),
    ]
    data_dir = write_tables(tmp_path, booking_records=records, app_settings=[settings])
    counts_df = jobs.deliveries_configured_apps(spark, data_dir)
    publisher_plan, topics_plan = [plan for plan in write_plans if "out_value" in plan]
    assert re.search(
        r"PushedFilters: .*EqualTo\(error.phase,deserialization\)", publisher_plan
    )
    assert re.search(r"PartitionFilters: .*NOT \(status#\d+ = filtered\)", topics_plan)
    assert plan_of(counts_df).count("PushedFilters: [IsNotNull(error.type)]") == 2


def test_digests_are_materialized_only_when_earlier_messages_are_looked_up(
    spark, folder, tmp_path, write_plans
):
    def capture_hashing_plan(offset):
        write_plans.clear()
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            data_dir = write_tables(
                tmp_path, booking_records=[make_record(offset, booking())]
            )
            jobs.stream_drop_resends(spark, data_dir, folder.path)
        [plan] = [plan for plan in write_plans if "sha2(" in plan]
        return plan

    initial_plan = capture_hashing_plan(1)
    incremental_plan = capture_hashing_plan(2)
    assert "out_value" in initial_plan and "Broadcast" not in initial_plan
    assert "out_value" not in incremental_plan


@pytest.mark.parametrize(
    "job, arguments",
    [
        (jobs.deliveries_configured_apps, {}),
        (jobs.deliveries_refusal_policy_stream, {"applications": ["app=rules"]}),
    ],
)
def test_outcomes_partitioned_by_status_are_written_to_topics_without_sorting(
    spark, tmp_path, monkeypatch, job, arguments
):
    writer_limits = []
    original_write = DataFrameWriter.parquet
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"

    def capture_limit_and_write(writer, path):
        if "/topics/" in path:
            writer_limits.append(int(writer._df.sparkSession.conf.get(conf_key)))
        original_write(writer, path)

    settings = dict(
        zip(COLUMNS["app_settings"], ("app", "rules", "rules", "rules", None))
    )
    data_dir = write_tables(
        tmp_path,
        booking_records=[make_record(1, b"?")],
        app_settings=[settings],
        write_restrictions=[],
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_limit_and_write)
    with session_settings(spark, {conf_key: "0"}):
        job(spark, data_dir, **arguments)
        assert spark.conf.get(conf_key) == "0"
    assert min(writer_limits) > len(
        [DELIVERY_FLOW.output_topic, *DELIVERY_RULES.topics()]
    )

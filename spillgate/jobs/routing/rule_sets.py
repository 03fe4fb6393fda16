"""Table-driven routing. Each rule set compiles to one expression, so reports are never joined to rules."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    when,
)

from spillgate.jobs.routing.reports import dlq_columns, read_failures
from spillgate.operators.routing import UNPINNED, Rule, Rules, Topic
from spillgate.plans.deliveries import DELIVERY_RULES
from spillgate.sources.tables import ROUTING_RULES

EMPTY_RULES = Rules((), DELIVERY_RULES.default)


def read_rule_sets(spark: SparkSession, data_dir: str) -> dict[str, Rules]:
    """Load each rule set, with its rules sorted by rank and then id. Rule ids are used as rule names."""
    rules_by_set = {}
    for row in sorted(
        ROUTING_RULES.rows(spark, data_dir),
        key=lambda row: (row.rule_rank, row.rule_id),
    ):
        rules_by_set.setdefault(row.rule_set, []).append(_parse_rule(row))
    return {
        name: Rules(tuple(rules), EMPTY_RULES.default)
        for name, rules in rules_by_set.items()
    }


def route_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every report under every stored rule set, so routing can be updated without a code change."""
    failures_df = _prepare_for_routing(read_failures(spark, data_dir))
    routes = [
        F.struct(
            lit(name),
            rules.winner(failures_df),
            *dlq_columns(rules.destination(failures_df)),
        )
        for name, rules in read_rule_sets(spark, data_dir).items()
    ]
    return failures_df.select(
        "failure_id",
        _explode_structs(
            routes,
            "rule_set string, rule_id bigint, dlq_topic string, dlq_partition int",
        ),
    )


def rule_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches and how often it is selected, to find unused and shadowed rules."""
    failures_df = _prepare_for_routing(read_failures(spark, data_dir))
    rule_sets = read_rule_sets(spark, data_dir)
    winner_columns = {
        f"winner_{index}": rules.winner(failures_df)
        for index, rules in enumerate(rule_sets.values())
    }
    usage = [
        F.struct(
            lit(rule.name),
            lit(name),
            count_if(rule.matches(failures_df)),
            count_if(col(column) == rule.name),
        )
        for column, (name, rules) in zip(winner_columns, rule_sets.items())
        for rule in rules.rules
    ]
    finding = (
        when(col("matched") == 0, "unused")
        .when(col("won") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        failures_df.withColumns(winner_columns)
        .agg(
            _explode_structs(
                usage, "rule_id bigint, rule_set string, matched bigint, won bigint"
            )
        )
        .withColumn("finding", finding)
    )


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    old_set: str = "current",
    new_set: str = "proposed",
) -> DataFrame:
    """Show how past failures would move between topics if one rule set replaced another."""
    failures_df = read_failures(spark, data_dir)
    rule_sets = read_rule_sets(spark, data_dir)
    old, new = (
        rule_sets.get(name, EMPTY_RULES).destination(failures_df)["topic"]
        for name in (old_set, new_set)
    )
    return (
        failures_df.select(
            "failure_id",
            "msg_key",
            "value_bytes",
            old.alias("old_topic"),
            new.alias("new_topic"),
        )
        .distinct()
        .groupBy("old_topic", "new_topic")
        .agg(
            count("*").alias("failures"),
            count_distinct("msg_key").alias("distinct_keys"),
            coalesce(F.sum("value_bytes"), lit(0)).alias("total_bytes"),
        )
    )


def _parse_rule(row: Row) -> Rule:
    partition = (
        UNPINNED if row.dest_partition is None else max(row.dest_partition, UNPINNED)
    )
    destination = Topic(row.dest_topic, partition)
    return Rule(
        str(row.rule_id),
        destination,
        row.on_phase,
        row.on_stage,
        row.on_error_type,
        row.on_null_field,
    )


def _prepare_for_routing(failures_df: DataFrame) -> DataFrame:
    """Deduplicate the reports, keeping only the id and the fields that stored rules can reference."""
    return failures_df.select(
        "failure_id", "payload", col("error").dropFields("message").alias("error")
    ).distinct()


def _explode_structs(structs: list[Column], schema: str) -> Column:
    typed_structs = [struct.cast(f"struct<{schema}>") for struct in structs]
    return inline(array(*typed_structs).cast(f"array<struct<{schema}>>"))

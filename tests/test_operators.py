"""Check the skew-handling operators against plain Python reference implementations."""

import time
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from spillgate import jobs
from spillgate.operators import graphs, joins
from spillgate.operators.running import (
    MAX,
    MIN,
    SUM,
    over_preceding,
    over_following,
    over_group,
    with_running_aggregates,
    with_running_aggregates_by_offset,
)
from spillgate.session import session_settings
from spillgate.sinks.folders import materialize
from tests.support import read_rows, collect_tuples


@pytest.mark.parametrize("by_offset", [False, True])
def test_running_aggregates_match_reference(spark, by_offset):
    rng = Random(2)
    keys = ["hot"] * 30 + ["warm" if by_offset else None] * 10 + list("abcdefghij")
    rows = [
        (rng.choice(keys), i * 997, rng.choice([None, *range(-9, 9)]))
        for i in range(-300, 300)
    ]
    df = spark.createDataFrame(rows, "key string, at bigint, value int")
    value_col = col("value")
    aggregates = {
        "a": over_preceding(SUM, value_col),
        "b": over_following(MIN, value_col),
        "c": over_group(MAX, value_col),
        "d": over_group(SUM, value_col),
    }
    if by_offset:
        result_df = with_running_aggregates_by_offset(df, ["key"], "at", **aggregates)
    else:
        result_df = with_running_aggregates(df, ["key"], ["at"], **aggregates)

    def compute_expected(key, offset):
        group = {
            row_offset: value
            for row_key, row_offset, value in rows
            if row_key == key and value is not None
        }
        preceding = [v for pos, v in group.items() if pos < offset]
        following = [v for pos, v in group.items() if pos > offset]
        return (
            offset,
            sum(preceding),
            min(following, default=None),
            max(group.values()),
            sum(group.values()),
        )

    assert collect_tuples(result_df, "at", *aggregates) == [
        compute_expected(key, offset) for key, offset, _ in rows
    ]


def test_skewed_group_is_spread_across_partitions_even_with_equal_timestamps(spark):
    df = spark.range(20_000).select(lit("hot").alias("key"), lit(0).alias("ts"), "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_running_aggregates(
            df, ["key"], ["ts", "id"], rank=over_preceding(SUM, lit(1))
        )
        rows = collect_tuples(ranked_df, "id", "rank", spark_partition_id())
    assert all(row_id == rank for row_id, rank, _ in rows)
    assert (
        max(Counter(partition_id for _, _, partition_id in rows).values())
        < len(rows) / 3
    )


def test_planning_stays_fast_with_many_shuffle_partitions(spark):
    df = spark.range(600_000).select(lit(0).alias("key"), "id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        ranked_df = with_running_aggregates(
            df, ["key"], ["id"], rank=over_preceding(SUM, lit(1))
        )
        start_time = time.monotonic()
        ranked_df.explain()
    assert time.monotonic() - start_time < 30


def test_find_roots_handles_long_chains_high_fan_out_and_missing_parents(spark):
    rng = Random(3)
    parents = {node: node - 1 for node in range(700)} | {
        node: 5 for node in range(700, 1_000)
    }
    parents |= {
        node: rng.choice([None, -7, rng.randrange(node)])
        for node in range(1_000, 1_300)
    }
    expected = {}
    for node, parent in parents.items():
        expected[node] = (
            (expected[parent][0], expected[parent][1] + 1)
            if parent in expected
            else (node, 0)
        )
    edges_df = spark.createDataFrame(
        pa.table({"node": list(parents), "parent": list(parents.values())})
    )
    assert collect_tuples(graphs.find_roots(edges_df)) == [
        (node, *root_and_depth) for node, root_and_depth in expected.items()
    ]


def reference_components(edges):
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_with_edges_split_across_tasks(spark, monkeypatch):
    rng = Random(4)
    edges = [(n, n + 1) for n in range(120)] + [(500, n) for n in range(500, 700)]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(150)
    ]
    rng.shuffle(edges)
    monkeypatch.setattr(graphs, "ARROW_BATCHES_AT_ONCE", 2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        labelled_nodes = collect_tuples(
            graphs.connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
    nodes_by_component = defaultdict(set)
    for node, component in labelled_nodes:
        nodes_by_component[component].add(node)
    assert len(labelled_nodes) == len({node for edge in edges for node in edge})
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_replay_groups_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = []
    for row in read_rows(data_dir, "dead_letters"):
        trace_id = {
            header["key"]: header["value"] for header in row["headers"] or []
        }.get("trace-id")
        link_nodes = [
            (kind, value)
            for kind, value in [("key", row["msg_key"]), ("trace", trace_id)]
            if value
        ]
        edges.append(
            [
                (
                    "letter",
                    row["ts"],
                    row["dlq_topic"],
                    row["dlq_partition"],
                    row["dlq_offset"],
                ),
                *link_nodes,
            ]
        )
    expected = []
    for nodes in reference_components(edges):
        group = [
            node[2:] for node in sorted(node for node in nodes if node[0] == "letter")
        ]
        expected += [
            (*position, *group[0], rank, len(group))
            for rank, position in enumerate(group, 1)
        ]
    assert collect_tuples(jobs.replay_order_groups(spark, data_dir)) == sorted(expected)


def test_table_is_broadcast_only_below_size_limit(spark, monkeypatch):
    materialized_df = materialize(spark.range(1_000))
    assert joins.broadcast_if_small(materialized_df) is not materialized_df
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 1_000)
    assert joins.broadcast_if_small(materialized_df) is materialized_df

"""Find forest roots and connected components in a logarithmic number of iterations.

Each iteration is materialized, which truncates the query plan and tolerates executor loss. A node's
neighbours are never collected in one task: aggregates combine map-side, and all joins read
materialized tables, so adaptive query execution can split partitions skewed by high-degree nodes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from spillgate.sinks.folders import materialize

JUMPS_PER_PASS = 4
# Limits memory per task: about a million edges at Spark's default Arrow batch size.
ARROW_BATCHES_AT_ONCE = 100


def find_roots(links: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` by following `parent` links, which must be acyclic.

    `links` has one row per node. A node whose parent is null or unknown is a root. Each iteration applies
    pointer jumping to the previous result, so the distance covered grows geometrically.
    """
    initial = links.select(
        "node", col("node").alias("root"), lit(0).alias("depth"), "parent"
    )
    current = materialize(initial)
    resolved = []
    while not (unresolved := current.filter(isnotnull("parent"))).isEmpty():
        lookup = reduce(DataFrame.union, resolved, current).toDF(
            "_node", "_root", "_depth", "_parent"
        )
        resolved.append(current.filter(isnull("parent")))
        for _ in range(JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, lookup)
        current = materialize(unresolved)
    return reduce(DataFrame.union, resolved, current).drop("parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the materialized edges (`a`, `b`) with a `component`, identified by one of its nodes.

    In each iteration, tasks compute the local components of their partitions. Every node is then contracted
    into the lowest-hash node that any task connected it to, and the resulting self-loops are dropped.
    Ranking by hash makes even a chain of consecutive ids shrink geometrically.
    """
    a = col("a")
    b = col("b")
    mappings = []
    label_schema = edges.select(
        a.alias("node"), b.alias("component"), xxhash64(b).alias("rank")
    ).schema
    while not mappings or not edges.isEmpty():
        ranked = edges.select(
            a, b, xxhash64(a).alias("a_rank"), xxhash64(b).alias("b_rank")
        )
        local_labels = ranked.mapInArrow(_local_components, label_schema)
        mappings.append(
            materialize(
                local_labels.groupBy("node").agg(
                    min_by("component", "rank").alias("component")
                )
            )
        )
        relabeled = _relabel(
            _relabel(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter(a != b)
        edges = materialize(
            relabeled.select(
                least(a, b).alias("a"), greatest(a, b).alias("b")
            ).distinct()
        )
    return reduce(
        lambda acc, mapping: _relabel(mapping, "component", acc), reversed(mappings)
    )


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, ARROW_BATCHES_AT_ONCE)):
        endpoints = pa.concat_arrays(
            [batch[side] for side in "ab" for batch in chunk]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [batch[f"{side}_rank"].to_numpy() for side in "ab" for batch in chunk]
        )
        rank_order = np.argsort(ranks)
        labels = rank_order[
            _min_component_labels(
                *np.split(np.argsort(rank_order)[codes], 2), len(ranks)
            )
        ]
        columns = [
            endpoints.dictionary.take(rank_order),
            endpoints.dictionary.take(labels),
            pa.array(ranks[labels]),
        ]
        yield pa.record_batch(columns, ["node", "component", "rank"])


def _min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node from 0 to `num_nodes` - 1 with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _jump_pointers(nodes: DataFrame, lookup: DataFrame) -> DataFrame:
    # Resolved nodes join on their own id to avoid skew: null join keys would all go to one partition.
    joined = nodes.join(lookup, coalesce("parent", "node") == col("_node"), "left")
    parent_found = col("parent") == col("_node")
    return joined.select(
        "node",
        when(parent_found, col("_root")).otherwise(col("root")).alias("root"),
        when(parent_found, col("depth") + col("_depth") + 1)
        .otherwise(col("depth"))
        .alias("depth"),
        when(parent_found, col("_parent")).alias("parent"),
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF("_old", "_new"), col(column) == col("_old"), "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)

"""Find all pairs of 64-bit fingerprints within a Hamming distance, using a self-join of their binary trie.

Pairs of trie nodes are traversed together from the root. Each pair accumulates the bit mismatches between its
two paths and is pruned once they exceed the error budget. Spark traverses the top levels with joins until both
nodes of a pair are small enough for one task. That task traverses the remaining levels over sorted arrays.

Near the root almost every pair would fit the full budget, so the budget increases with depth. Split the bits
into `distance` + 1 blocks. By the pigeonhole principle, every matching pair has a starting block such that
the first n blocks from it, wrapping around, differ in fewer than n bits. One trie is therefore built per
rotation (the `turn` column). It allows no errors in its first block, one in its first two blocks, and so on.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from spillgate.llm import batches
from spillgate.llm.batches import Columns
from spillgate.llm.scratch import Workspace, store
from spillgate.operators.joins import salted_join

BITS = 64
LEVELS_PER_JOIN = 8
PAIRS_PER_BATCH = 2**17


def find_hamming_pairs(
    fingerprints_df: DataFrame, distance: int, task_rows: int = 20_000
) -> DataFrame:
    """Return all fingerprint pairs `a` < `b` that differ in at most `distance` bits.

    The input must be materialized, with distinct values in its `fingerprint` column. Nodes are split until
    they hold at most `task_rows` values, regardless of data skew.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must lie between 0 and {BITS - 1} bits")
    rotations = array(*(lit(start) for start in _part_starts(distance)))
    rotations_df = fingerprints_df.select(
        "fingerprint", explode(rotations).alias("turn")
    )
    paths_df = rotations_df.select(
        "turn", _rotate_left(col("fingerprint"), col("turn")).alias("path")
    )

    with Workspace() as workspace:
        root = lit(0).cast("long")
        pairs_df = paths_df.select(
            "turn", root.alias("a"), root.alias("b"), lit(0).alias("errors")
        ).distinct()
        match_dfs = []
        for depth in range(LEVELS_PER_JOIN, BITS + 1, LEVELS_PER_JOIN):
            members_df = paths_df.withColumn(
                "node", shiftrightunsigned("path", BITS - depth)
            )
            nodes_df = workspace.store(
                members_df.groupBy("turn", "node").agg(
                    (count("*") <= task_rows).alias("is_small")
                )
            )
            children_df = workspace.store(
                _expand_child_pairs(pairs_df, nodes_df, error_budget(distance)[depth])
            )
            match_dfs.append(
                _join_subtries_in_tasks(
                    children_df.filter("is_small"), members_df, depth, distance
                )
            )
            pairs_df = children_df.filter("NOT is_small").drop("is_small")
            if pairs_df.isEmpty():
                break
        a, b = (_rotate_left(col(side), (BITS - col("turn")) % BITS) for side in "ab")
        matches_df = reduce(DataFrame.union, match_dfs).select(
            least(a, b).alias("a"), greatest(a, b).alias("b")
        )
        return store(matches_df.distinct())


def error_budget(distance: int) -> list[int]:
    """Return the maximum number of bit mismatches allowed for a node pair at each depth from 0 to 64."""
    return [
        max(0, sum(start < depth for start in _part_starts(distance)) - 1)
        for depth in range(BITS + 1)
    ]


def join_subtries(
    a: np.ndarray, b: np.ndarray, depth: int, errors: int, budget: list[int]
) -> Iterator[np.ndarray]:
    """Yield two-row arrays of matching paths below two nodes at `depth`, each given as a sorted array of paths.

    A node is an index range into its array, and each column of `pairs` holds both ranges and the accumulated
    error count. Joining a node with itself yields each pair of distinct paths once.
    """
    is_self_join = a[0] == b[0]
    stack = [(depth, np.array([[0], [len(a)], [0], [len(b)], [errors]]))]
    while stack:
        depth, pairs = stack.pop()
        if depth == BITS:
            yield np.array([a[pairs[0]], b[pairs[2]]])
            continue
        a_ranges, b_ranges = _child_ranges(a, pairs[0], pairs[1], depth), _child_ranges(
            b, pairs[2], pairs[3], depth
        )
        pairs = np.hstack(
            [
                [*a_ranges[x], *b_ranges[y], pairs[4] + (x != y)]
                for x in (0, 1)
                for y in (0, 1)
            ]
        )
        a_start, a_end, b_start, b_end, errors = pairs
        is_candidate = (
            (a_start < a_end) & (b_start < b_end) & (errors <= budget[depth + 1])
        )
        pairs = pairs[
            :, is_candidate & (a_start + 1 < b_end) if is_self_join else is_candidate
        ]
        stack += [
            (depth + 1, pairs[:, i : i + PAIRS_PER_BATCH])
            for i in range(0, pairs.shape[1], PAIRS_PER_BATCH)
        ]


def _child_ranges(
    paths: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
) -> list[tuple]:
    shift = BITS - 1 - depth
    splits = paths.searchsorted((paths[starts] >> shift | 1) << shift)
    return [(starts, splits), (splits, ends)]


def _part_starts(distance: int) -> list[int]:
    return [BITS * block // (distance + 1) for block in range(distance + 1)]


def _rotate_left(value: Column, bits: Column) -> Column:
    wrapped = call_function("shiftrightunsigned", value, BITS - bits)
    return call_function("shiftleft", value, bits).bitwiseOR(wrapped)


def _expand_child_pairs(
    pairs_df: DataFrame, nodes_df: DataFrame, budget: int
) -> DataFrame:
    """Expand each node pair into the child pairs that stay within the error budget.

    Join keys for a child of `a` are generated by flipping its new bits, up to the remaining budget.
    """
    masks_by_budget = [
        lit([mask for mask in range(2**LEVELS_PER_JOIN) if mask.bit_count() <= limit])
        for limit in range(budget + 1)
    ]
    flip_masks = array(*masks_by_budget)[budget - col("errors")]
    parent = shiftrightunsigned("node", LEVELS_PER_JOIN)
    left_df = pairs_df.join(nodes_df.withColumn("a", parent), ["turn", "a"]).withColumn(
        "flip", explode(flip_masks)
    )
    new_bits = col("node").bitwiseAND(2**LEVELS_PER_JOIN - 1).bitwiseXOR(col("flip"))
    is_symmetric_duplicate = (col("a") == col("b")) & (
        col("node") > col("node").bitwiseXOR(col("flip"))
    )
    candidates_df = left_df.filter(~is_symmetric_duplicate).select(
        "turn",
        col("node").alias("a"),
        shiftleft("b", LEVELS_PER_JOIN).bitwiseOR(new_bits).alias("b"),
        (col("errors") + bit_count("flip")).alias("errors"),
        col("is_small").alias("a_is_small"),
    )
    joined_df = candidates_df.join(
        nodes_df.withColumnRenamed("node", "b"), ["turn", "b"]
    )
    return joined_df.select(
        "turn",
        "a",
        "b",
        "errors",
        (col("a_is_small") & col("is_small")).alias("is_small"),
    )


def _join_subtries_in_tasks(
    pairs_df: DataFrame, members_df: DataFrame, depth: int, distance: int
) -> DataFrame:
    required_nodes_df = pairs_df.select(
        "turn", explode(array("a", "b")).alias("node")
    ).distinct()
    paths_df = salted_join(members_df, required_nodes_df, ["turn", "node"], ["path"])
    subtries_df = paths_df.groupBy("turn", "node").agg(
        collect_list("path").alias("paths")
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            subtries_df.toDF("turn", side, f"{side}_paths").hint("merge"),
            ["turn", side],
        )
    input_df = pairs_df.select("turn", "errors", "a_paths", "b_paths")
    return batches.map_batches(
        input_df,
        partial(_walk_pairs, depth, error_budget(distance)),
        "turn int, a long, b long",
    )


def _walk_pairs(
    depth: int, budget: list[int], rows: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rows:
        for rotation, errors, *subtries in zip(*batch.columns):
            a, b = (
                np.sort(paths.values.to_numpy().view(np.uint64)) for paths in subtries
            )
            for matches in join_subtries(a, b, depth, errors.as_py(), budget):
                yield np.full(
                    matches.shape[1], rotation.as_py(), np.int32
                ), *matches.view(np.int64)

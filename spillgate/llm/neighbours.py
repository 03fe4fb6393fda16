"""Maximum inner product search by collision counting (Huang et al., "Query-Aware Locality-Sensitive Hashing").

Vectors are hash-partitioned into blocks of bounded size, and each (block, query group) pair is processed in
one task. The task projects the block onto random lines and builds one sorted array per line. Each query
defines a window around its own projection in every array, and vectors that fall into enough windows are
verified. If the top results are not within the search radius, the windows are widened over the same arrays
(virtual rehashing). Spark then merges the top results from all blocks.
"""

import math
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

INITIAL_RADIUS = 0.5
RADIUS_GROWTH = 2.0
# Window half-width, in radii. Roughly maximizes the collision probability gap between near and far vectors.
HALF_WINDOW = 1.4
# Maximum number of pages per sorted array, so that a vector's page index fits in one byte.
PAGES = 255
LINES_AT_ONCE = 32


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    lines: int = 128,
    miss_rate: float = 0.05,
    block_rows: int = 8192,
    group_queries: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find the top `k` vectors by inner product for each query, excluding the vector with the query's own id.

    Both inputs have `vec_id` and `embedding` columns. Returns `query_id`, a 1-based `rank`, `vec_id` and
    `score`, which is exact in double precision; ties go to the smaller id. The probability of missing a true
    neighbour is at most about `miss_rate`, regardless of the data. If a query has fewer than `k` candidates,
    all of them are returned.

    Rows are ignored if the id is null, or the vector is null, zero or has a null or non-finite component.
    Queries are only compared with vectors of the same dimension. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_blocks = max(1, math.ceil(vectors.count() / block_rows))
    num_groups = max(1, math.ceil(queries.count() / group_queries))
    cell_keys = ["block", "group", "length"]
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_cell(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        deduped = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        cells = deduped.withColumns(
            {bucket_col: _hash_bucket(num_buckets), "length": size("embedding")}
        )
        cells = cells.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return (
            cells.select(*cell_keys, "vec_id", "embedding")
            .repartition(num_partitions, *cell_keys)
            .groupBy(*cell_keys)
        )

    search = partial(_search_cell, k=k, lines=lines, miss_rate=miss_rate, seed=seed)
    candidates = (
        group_by_cell(vectors, "block", num_blocks, "group", num_groups)
        .cogroup(group_by_cell(queries, "group", num_groups, "block", num_blocks))
        .applyInArrow(
            lambda block, group: search(block, group),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class CollisionIndex:
    """LSH index over the sorted random projections of one block of vectors.

    Vectors are scaled into the unit ball and mapped onto the unit sphere by appending a coordinate, which is 0
    for queries. Maximizing the inner product is then equivalent to minimizing the Euclidean distance.
    """

    def __init__(self, vectors: np.ndarray, lines: int, miss_rate: float, seed: int):
        self._vectors = vectors
        norms = _stable_norms(vectors)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._rounded = augmented[:, :-1].astype(np.float32)
        self._lines = _random_projections(lines, augmented.shape[1], seed)

        projections = self._lines @ augmented.T
        order = np.argsort(projections, axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._page_rows = math.ceil(len(vectors) / PAGES)
        self._pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self._pages, order, np.arange(len(vectors))[None] // self._page_rows, axis=1
        )

        # Per-projection collision probability for a vector at the search radius; closer vectors collide more often.
        collision_prob = math.erf(HALF_WINDOW / math.sqrt(2))
        collision_dist = NormalDist(
            lines * collision_prob,
            math.sqrt(lines * collision_prob * (1 - collision_prob)),
        )
        self._least_collisions = max(1, math.floor(collision_dist.inv_cdf(miss_rate)))
        self.verified = 0

    def search(
        self, queries: np.ndarray, excluded_rows: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top `k` row indices and scores, skipping its entry in `excluded_rows` (-1 for none)."""
        norms = _stable_norms(queries)
        directions = queries / norms[:, None]
        centres = self._lines[:, :-1] @ directions.T
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        seen = excluded_rows[:, None] == np.arange(len(self._vectors))
        radii = dict.fromkeys(range(len(queries)), INITIAL_RADIUS)
        while radii:
            starts, widths = self._windows(
                centres[:, list(radii)], np.array(list(radii.values()))
            )
            active_radii, radii = radii, {}
            for (query_idx, radius), start, width in zip(
                active_radii.items(), starts, widths
            ):
                candidates = np.flatnonzero(
                    self._collides_enough(start, width) & ~seen[query_idx]
                )
                seen[query_idx, candidates] = True
                candidates = self._contenders(directions[query_idx], candidates, k)
                _, scores = top_k[query_idx] = self._verify(
                    queries[query_idx], candidates, top_k[query_idx], k
                )
                cosine = (
                    scores[-1] / norms[query_idx] / self._scale
                    if len(scores) == k
                    else -math.inf
                )
                distance = math.sqrt(max(0.0, 2 - 2 * cosine))
                if distance > radius and not seen[query_idx].all():
                    radii[query_idx] = min(radius * RADIUS_GROWTH, distance)
        return top_k

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first page and the number of pages that the window overlaps, for each query and projection."""
        half_width = HALF_WINDOW * radii
        starts = np.array(
            [
                proj.searchsorted(centre - half_width, "left")
                for proj, centre in zip(self._sorted, centres)
            ]
        )
        ends = np.array(
            [
                proj.searchsorted(centre + half_width, "right")
                for proj, centre in zip(self._sorted, centres)
            ]
        )
        starts = starts // self._page_rows
        ends = -(-ends // self._page_rows)
        return starts.T.astype(np.uint8), (ends - starts).T.astype(np.uint8)

    def _collides_enough(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        counts = np.zeros(self._pages.shape[1], np.uint16)
        for offset in range(0, len(starts), LINES_AT_ONCE):
            chunk = slice(offset, offset + LINES_AT_ONCE)
            # Page indices are unsigned, so a page before the window wraps around to a large number.
            in_window = self._pages[chunk] - starts[chunk, None] < widths[chunk, None]
            counts += in_window.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return counts >= self._least_collisions

    def _contenders(
        self, direction: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Prune candidates that cannot be in the top `k`, using float32 scores with a tolerance for rounding error."""
        self.verified += len(candidates)
        if len(candidates) <= k:
            return candidates
        cosines = self._rounded.take(candidates, axis=0) @ direction.astype(np.float32)
        tolerance = 2 * (len(direction) + 2) * np.finfo(np.float32).eps
        return candidates[cosines >= np.partition(cosines, -k)[-k] - tolerance]

    def _verify(
        self, query: np.ndarray, candidates: np.ndarray, top_k: tuple, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Unlike a matrix product, einsum gives identical rows exactly equal scores.
        scores = np.concatenate(
            [top_k[1], np.einsum("ij,j->i", self._vectors[candidates], query)]
        )
        candidates = np.concatenate([top_k[0], candidates])
        top_idx = np.lexsort((candidates, -scores))[:k]
        return candidates[top_idx], scores[top_idx]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _search_cell(
    block: pa.Table, group: pa.Table, k: int, lines: int, miss_rate: float, seed: int
) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not len(block) or not len(group):
        return pa.table(
            [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)], names
        )
    (ids, vectors), (query_ids, queries) = _to_matrix(
        block.sort_by("vec_id")
    ), _to_matrix(group)
    excluded_rows = np.where(np.isin(query_ids, ids), ids.searchsorted(query_ids), -1)
    rows, scores = zip(
        *CollisionIndex(vectors, lines, miss_rate, seed).search(
            queries, excluded_rows, k
        )
    )
    return pa.table(
        [
            query_ids.repeat(list(map(len, rows))),
            ids[np.concatenate(rows)],
            np.concatenate(scores),
        ],
        names,
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _stable_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling to avoid overflow and underflow when the components are squared."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _random_projections(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate random directions, scaled so that the projection of a unit vector has variance 1.

    Directions are drawn in orthogonal sets to reduce the variance of the collision counts.
    """
    rng = np.random.default_rng(seed)
    basis_size = min(count, dimensions)
    bases = [
        np.linalg.qr(rng.standard_normal((dimensions, basis_size)))[0].T
        for _ in range(0, count, basis_size)
    ]
    return np.concatenate(bases)[:count] * math.sqrt(dimensions)

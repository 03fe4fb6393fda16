import math

import numpy as np
import pytest

from spillgate.llm.neighbours import CollisionIndex, nearest_neighbours
from tests.support import collect_tuples


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, 0, 0) for row in rows],
        "vec_id long, embedding array<float>, block int, score int",
    )


def generate_vectors(kind, count, dimensions=32):
    rng = np.random.default_rng(5)
    noise = rng.standard_normal((count, dimensions))
    return {
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "clusters": rng.standard_normal((20, dimensions))[rng.integers(20, size=count)]
        + 0.1 * noise,
        "uneven lengths": noise * rng.lognormal(0, 1, (count, 1)),
    }[kind]


@pytest.mark.parametrize("kind", ["sphere", "clusters", "uneven lengths"])
def test_index_meets_target_recall(kind):
    vectors = generate_vectors(kind, 4000)
    index = CollisionIndex(vectors, lines=128, miss_rate=0.05, seed=0)
    results = index.search(vectors[:100], np.arange(100), 20)
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        np.mean(
            [
                np.isin(np.argsort(-query_scores)[:20], rows)
                for query_scores, (rows, _) in zip(scores, results)
            ]
        )
        >= 0.95
    )
    assert kind == "uneven lengths" or index.verified < 0.2 * scores.size


def test_merges_blocks_and_query_groups_into_top_k_with_exact_scores(spark):
    vectors = generate_vectors("sphere", 600).astype(np.float32).astype(float)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    results = collect_tuples(
        nearest_neighbours(
            embeddings_df,
            embeddings_df.filter("vec_id % 20 = 0"),
            k=10,
            block_rows=200,
            group_queries=8,
        )
    )
    assert [row[:2] for row in results] == [
        (query, rank) for query in range(0, 600, 20) for rank in range(1, 11)
    ]
    scores = vectors @ vectors.T
    assert all(
        score == pytest.approx(scores[query, neighbour], abs=1e-12)
        for query, _, neighbour, score in results
    )
    assert (
        np.mean(
            [
                neighbour in np.argsort(-scores[query])[1:11]
                for query, _, neighbour, _ in results
            ]
        )
        >= 0.95
    )


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert collect_tuples(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]

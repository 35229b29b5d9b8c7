import math

import numpy as np
import pytest

from innmart.llm.neighbours import find_nearest_neighbours
from innmart.llm.stable_hashing import LSHConfig, ShardIndex
from tests.llm.made_up import documents

SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def test_multi_shard_recall_against_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1_500, 24)) * rng.uniform(0.1, 50, (1_500, 1))
    exact_scores = cosine_similarity_matrix(vectors)
    vectors_df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 25 = 0"), shard_values=20_000
    ).collect()
    assert sorted(row[:2] for row in neighbours) == [
        (query_id, rank) for query_id in range(0, 1_500, 25) for rank in range(1, 6)
    ]
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id], abs=1e-12)
        for row in neighbours
    )
    assert (
        np.mean(
            [
                row.vec_id in np.argsort(-exact_scores[row.query_id])[:5]
                for row in neighbours
            ]
        )
        >= 0.95
    )


def test_reranks_few_candidates_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(0)
    rerank_counts = []
    original_rerank = ShardIndex._rerank
    vectors = np.repeat(rng.normal(size=(200, 32)), 10, axis=0) + rng.normal(
        0, 0.2, (2_000, 32)
    )
    monkeypatch.setattr(
        ShardIndex,
        "_rerank",
        lambda *args: rerank_counts.append(len(args[2])) or original_rerank(*args),
    )
    index = ShardIndex(np.arange(2_000), vectors, LSHConfig())
    exact_neighbours = np.argsort(-cosine_similarity_matrix(vectors), axis=1)
    recalls = [
        np.isin(index.nearest(n, vectors[n], 5)[0], exact_neighbours[n, :5]).mean()
        for n in range(0, 2_000, 20)
    ]
    assert np.mean(recalls) >= 0.95 and sum(rerank_counts) / len(recalls) < 0.3 * len(
        vectors
    )


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        *((n, [3.0, 4.0]) for n in (9, 7, 7, 8)),
        (6, [-2.0, 0.0]),
        (5, [1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = documents(spark, [*rows, *enumerate(invalid_vectors, 20)], SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT BETWEEN 6 AND 9")
    ).orderBy("rank")
    assert list(map(tuple, neighbours_df.collect())) == [
        (0, 1, 7, 0.6),
        (0, 2, 8, 0.6),
        (0, 3, 9, 0.6),
        (0, 4, 6, -1.0),
    ]

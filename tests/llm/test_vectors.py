"""Compare vector near-duplicate detection and top-k search against brute-force pairwise results."""

import math
import operator

import numpy as np
import pytest
from pyspark.sql.functions import avg, size

from tests.llm.corpus import embeddings, expected_components
from tests.rows import collect_sorted
from wattlake.llm import embedding_dedup, search
from wattlake.llm.embedding_dedup import Hyperplanes, find_near_duplicates
from wattlake.llm.search import VoronoiPlan, quantize, search_top_k

INVALID_ROWS = [
    (5000, None),
    (5001, [1.0, None]),
    (5002, [1.0, math.nan]),
    (5003, [-math.inf, 1.0]),
    (None, [1.0]),
]


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_top_k(rows: list[tuple], query_ids: list[int], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * value) for value in vector] for vec_id, vector in rows
    }
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(map(operator.mul, vectors[query_id], candidate)), vec_id)
            for vec_id, candidate in vectors.items()
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("table_size", [1000, 10**7])
def test_lsh_meets_target_recall_at_similarity_threshold(table_size):
    rng = np.random.default_rng(0)
    vectors = unit(rng.normal(size=(3000, 64)))
    planes = Hyperplanes.choose(table_size, 64, threshold=0.9, recall=0.999, seed=0)
    rotated = rotate_vectors(vectors, 0.9, rng)
    is_close = planes.are_close(planes.sketches(vectors), planes.sketches(rotated))
    assert (
        (planes.buckets(vectors) == planes.buckets(rotated)).any(axis=1)
        & is_close.diagonal()
    ).mean() >= 0.995
    assert np.triu(is_close, 1).sum() < 10


def test_edges_and_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_VECTORS", 50)
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(100, 24)))
    chain = [base[1]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.93, rng))
    cluster = rotate_vectors(np.tile(base[0], (120, 1)), 0.95, rng)
    above_threshold = rotate_vectors(base[10:30], 0.9001, rng)
    below_threshold = rotate_vectors(base[30:50], 0.8999, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                chain,
                cluster,
                above_threshold * 7,
                below_threshold,
                np.tile(cluster[0], (40, 1)),
            ]
        )
    )
    edges = np.argwhere(np.triu(unit(vectors) @ unit(vectors).T >= 0.9, 1)).tolist()

    rows = list(enumerate(vectors.tolist()))
    zero_rows = [(6000, [0.0, -0.0]), (6001, [0.0, -0.0]), (6002, [])]
    extreme_rows = [(7000, [1e300]), (7001, [1e-300, 0.0])]
    rows += [*INVALID_ROWS, *zero_rows, *extreme_rows, rows[0], (1, None)]
    expected = expected_components(
        {vec_id for vec_id, _ in rows} - {None}, [*edges, (7000, 7001)]
    )
    assert collect_sorted(
        find_near_duplicates(embeddings(spark, rows), recall=1 - 1e-7)
    ) == sorted(
        (vec_id, count, component_id, vec_id == component_id)
        for vec_id, (component_id, count) in expected.items()
    )


def test_top_k_is_exact_with_ties_large_values_and_tiling(spark, monkeypatch):
    monkeypatch.setattr(search, "_TILE_VALUES", 8 * 40)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 8)) * rng.uniform(0.1, 3, (200, 1))
    vectors = rng.permutation(np.vstack([vectors, np.tile(4 * vectors[0], (100, 1))]))
    rows = [*enumerate(vectors.tolist()), (-3, [0.0] * 8), (300, []), (303, [0.5])]
    rows += [(306, [1e7 + 0.01]), (307, [1e7 + 0.03])]
    quantized_df = quantize(
        embeddings(spark, [*rows, *INVALID_ROWS, rows[3], (309, [1e30])]), 256
    )
    query_ids = sorted(vec_id for vec_id, _ in rows if vec_id % 3 == 0)
    assert collect_sorted(
        search_top_k(quantized_df.where("vec_id % 3 = 0"), quantized_df, 5)
    ) == brute_force_top_k(rows, query_ids, 5)


def test_clustered_candidates_have_low_replication_factor(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(unit(rng.normal(size=(8, 16))), 60, axis=0) + rng.normal(
        0, 0.01, (480, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    candidates = quantize(embeddings(spark, rows), 256)
    plan = VoronoiPlan.fit(candidates, candidates, 5)
    (replication_factor,) = (
        candidates.select(size(plan.destinations()).alias("copies"))
        .agg(avg("copies"))
        .first()
    )
    assert len(plan.offered) == 3 and replication_factor < 1.3
    assert collect_sorted(search_top_k(candidates, candidates, 5)) == brute_force_top_k(
        rows, range(480), 5
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    quantized_df = quantize(
        embeddings(spark, [(1, [1.0, -0.001]), (2, [-1.0, 1.0])]), 256
    )
    assert collect_sorted(search_top_k(quantized_df, quantized_df, 5)) == [
        (1, 1, 2, -65792),
        (2, 1, 1, -65792),
    ]
    assert (
        collect_sorted(search_top_k(quantized_df.where("FALSE"), quantized_df, 5)) == []
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert collect_sorted(find_near_duplicates(empty_df)) == []
    assert collect_sorted(search_top_k(*[quantize(empty_df, 256)] * 2, 5)) == []

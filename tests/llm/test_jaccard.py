"""Test the n-gram Jaccard join and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, expected_components, edge_case_documents, words
from tests.rows import make_dataframe, collect_sorted
from wattlake.llm import jaccard
from wattlake.llm.arrays import to_padded_matrix
from wattlake.llm.jaccard import (
    choose_banding,
    deduplicate_by_cluster,
    cluster_near_duplicates,
)
from wattlake.llm.links import connected_components
from wattlake.session import materialize


def shingles(text: str | None) -> frozenset:
    tokens = (text or "").lower().split()
    return frozenset(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99), (1.0, 0.5)]
)
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    bands, rows = choose_banding(threshold, recall)
    assert bands * rows <= 192
    assert (
        1 - (1 - threshold**rows) ** (bands - 1)
        < recall
        <= 1 - (1 - threshold**rows) ** bands
    )


def test_band_collision_rate_at_threshold_matches_theory():
    texts = [
        numbered_words(f"{pair}x", start, start + 94)
        for pair in range(500)
        for start in (0, 10)
    ]
    hashes = to_padded_matrix(jaccard._band_hashes(pa.array(texts), 5, 31, 6))
    collisions = hashes[::2] == hashes[1::2]
    assert (
        collisions.mean() == pytest.approx(0.8**6, abs=0.015)
        and collisions.any(axis=1).all()
    )


def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_TEXTS", 16)
    rng, template = random.Random(1), words(0, 120)
    texts = [" ".join(words(seed, 60)) for seed in range(1, 60)]
    texts += [
        " ".join(f"x{variant}" if rng.random() < 0.012 else word for word in template)
        for variant in range(150)
    ]
    texts += [numbered_words("chain", start, start + 100) for start in range(0, 200, 8)]
    texts += [
        numbered_words("at", 0, 8),
        numbered_words("at", 0, 9),
        numbered_words("under", 0, 83),
        numbered_words("under", 0, 104),
    ]
    texts += ["two words", "Two \n WORDS", "words two", *[texts[0]] * 40]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_documents(1000)]
    rows.append((2000, dict(rows)[1003] + " and a few more words"))

    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(shingle_sets, 2)
    }
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    expected = sorted(
        (doc_id, root, degree, doc_id == root)
        for doc_id, (root, degree) in expected_components(shingle_sets, edges).items()
    )
    docs = documents(spark, rows)
    clusters = materialize(cluster_near_duplicates(docs))
    assert collect_sorted(clusters) == expected

    deduplicated = deduplicate_by_cluster(docs, clusters)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id") == [
        (None,),
        *((doc_id,) for doc_id, *_, is_canonical in expected if is_canonical),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = np.random.default_rng(2)
    edges = list(pairwise(rng.permutation(200).tolist()))
    edges += [(999, leaf) for leaf in range(300, 500)] + rng.integers(
        -300, 0, (200, 2)
    ).tolist()
    expected = expected_components({node for edge in edges for node in edge}, edges)
    degenerate_edges = [(7000, 7000), (None, 1), (2, None), edges[0]]
    components = connected_components(
        make_dataframe(spark, "other BIGINT, node BIGINT", edges + degenerate_edges)
    )
    assert dict(collect_sorted(components)) == {
        node: root for node, (root, _) in expected.items() if node != root
    }

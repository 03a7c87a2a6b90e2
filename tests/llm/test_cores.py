"""Test that large near-duplicate clusters get exact link counts from a linear, not quadratic, number of tiles."""

import numpy as np
import pytest

from tests.llm.corpus import documents, embeddings, expected_components, words
from tests.llm.test_jaccard import shingles
from tests.llm.test_vectors import rotate_vectors, unit
from tests.rows import collect_sorted
from wattlake.llm import embedding_dedup, jaccard


@pytest.fixture
def tiles(monkeypatch):
    """Capture the tile DataFrames built by the similarity joins during a test."""
    captured = []
    for module in (embedding_dedup, jaccard):

        def capture_tiles(*tables, build_tiles=module._tiles):
            captured.append(build_tiles(*tables))
            return captured[-1]

        monkeypatch.setattr(module, "_tiles", capture_tiles)
    return captured


def components_from_matrix(adjacency: np.ndarray) -> list[tuple]:
    """Return `(node, minimum ID in its component, degree)` for each row of an adjacency matrix."""
    components = expected_components(
        range(len(adjacency)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [(node, *stats) for node, stats in components.items()]


def make_near_duplicate(template: list[str], variant: int, n_edits: int) -> str:
    edit_positions = {
        (7 * variant + 19 * edit) % len(template) for edit in range(n_edits)
    }
    return " ".join(
        f"x{variant}" if position in edit_positions else word
        for position, word in enumerate(template)
    )


def test_core_texts_are_compared_only_with_texts_outside_their_core(
    spark, monkeypatch, tiles
):
    monkeypatch.setattr(jaccard, "_BLOCK_TEXTS", 16)
    template_a = words(0, 300)
    template_b = words(1, 300)
    texts = [make_near_duplicate(template_a, i, 1) for i in range(480)] + [
        make_near_duplicate(template_b, i, 1) for i in range(100)
    ]
    texts += [
        make_near_duplicate(template_a, 1000 + i, 2 + i % 8) for i in range(16)
    ] + texts[:5] * 3

    shingle_sets = list(map(shingles, texts))
    shingle_ids = {
        shingle: i for i, shingle in enumerate(frozenset().union(*shingle_sets))
    }
    incidence = np.zeros((len(shingle_sets), len(shingle_ids)), np.float32)
    for row, shingle_set in zip(incidence, shingle_sets):
        row[[shingle_ids[shingle] for shingle in shingle_set]] = 1
    overlaps = incidence @ incidence.T
    sizes = incidence.sum(axis=1)

    clusters = jaccard.cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted(
        clusters, "doc_id", "class_id", "n_links"
    ) == components_from_matrix(9 * overlaps >= 4 * (sizes[:, None] + sizes))
    assert tiles[0].count() < 4 * len(texts)


def test_core_vectors_are_compared_only_with_vectors_outside_their_core(
    spark, monkeypatch, tiles
):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_VECTORS", 40)
    rng = np.random.default_rng(0)
    centre = unit(rng.normal(size=(1, 16)))
    nearby_centre = rotate_vectors(centre, 0.9, rng)
    groups = [
        (centre, 0.995, 1200),
        (nearby_centre, 0.999, 45),
        (centre, 0.975, 10),
        (centre, 0.91, 10),
        (-centre, 0.999, 90),
    ]
    vectors = np.vstack(
        [
            rotate_vectors(np.repeat(group_centre, count, 0), cosine, rng)
            for group_centre, cosine, count in groups
        ]
    )
    vectors = np.vstack([vectors, vectors[:5], vectors[:5]])

    clusters = embedding_dedup.find_near_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), recall=1 - 1e-7
    )
    assert collect_sorted(
        clusters, "vec_id", "component_id", "n_links"
    ) == components_from_matrix(unit(vectors) @ unit(vectors).T >= 0.9)
    assert tiles[0].groupBy("table").count().agg({"count": "avg"}).first()[0] < 4 * len(
        vectors
    )

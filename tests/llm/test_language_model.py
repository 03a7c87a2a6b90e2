"""Test the window network using finite differences, per-word reference scores and shuffled text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, edge_case_documents
from tests.rows import collect_sorted
from wattlake.llm.language_model import (
    LanguageModel,
    WindowNetwork,
    build_vocabulary,
    train,
)


def random_walk_words(seed: int, length: int = 400) -> list[str]:
    """Generate a random walk over a cyclic 20-word vocabulary, advancing one or two words per step."""
    rng = random.Random(seed)
    return [
        f"w{position % 20}"
        for position in np.cumsum([seed] + rng.choices((1, 2), k=length - 1))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train(
        documents(
            spark,
            [(doc_id, " ".join(random_walk_words(doc_id))) for doc_id in range(900)],
        )
    )


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    held_out = random_walk_words(5000)
    docs = documents(
        spark,
        [
            (1, " ".join(held_out)),
            (2, " ".join(random.Random(0).sample(held_out, len(held_out)))),
        ],
    )
    (_, original_perplexity), (_, shuffled_perplexity) = collect_sorted(
        model.score(docs), "doc_id", "perplexity"
    )
    # With one-sided context, no model can achieve a perplexity below 2 on this language.
    assert 1 < original_perplexity < 2 and shuffled_perplexity > 20


def test_log_likelihood_sums_normalized_conditional_log_probs(model):
    def conditional_log_prob(words: list[str], position: int) -> float:
        _, word_ids, contexts = model.vocabulary.windows(pa.array([" ".join(words)]))
        class_log_probs = WindowNetwork(model.weights).forward(contexts[:, [position]])[
            1
        ]
        return (
            class_log_probs[model.vocabulary.classes[word_ids[position]], 0]
            + model.vocabulary.log_shares[word_ids[position]]
        )

    candidates = [f"w{i}" for i in range(20)] + ["unseen"]
    assert sum(
        math.exp(conditional_log_prob(["w1", word, "w4"], 1)) for word in candidates
    ) == pytest.approx(1, abs=1e-4)
    words = [*random_walk_words(1, 30), "unseen"]
    scores = model._scores(pa.array(["w7 w8", " ".join(words).upper(), "w9"]))[
        1
    ].as_py()
    assert scores["n_tokens"] == 31
    assert scores["log_likelihood"] == pytest.approx(
        sum(conditional_log_prob(words, i) for i in range(31)), abs=1e-3
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    weights = rng.normal(0, 0.3, len(WindowNetwork.untrained(np.ones(32)).weights))
    contexts = rng.integers(0, 9, (4, 50))
    classes = rng.integers(0, 32, 50)
    delta = rng.normal(0, 1e-6, len(weights))

    def loss(params: np.ndarray) -> float:
        return -WindowNetwork(params).forward(contexts)[1][classes, np.arange(50)].sum()

    directional_derivative = WindowNetwork(weights).gradient(contexts, classes) @ delta
    assert (loss(weights + delta) - loss(weights - delta)) / 2 == pytest.approx(
        directional_derivative, rel=1e-4
    )


def test_vocabulary_counts_all_rows_and_respects_size_limit(spark):
    vocabulary = build_vocabulary(
        documents(spark, [(1, "a A b c"), (None, "a b"), (1, "d d a b"), (2, None)]), 4
    )
    assert len(vocabulary.hashes) == 2
    assert vocabulary.class_counts[vocabulary.classes].tolist() == [4, 3, 3 + 1]


@pytest.mark.parametrize("max_words", [1, 4, 1000])
def test_unigram_probabilities_are_independent_of_in_memory_vocabulary_size(
    spark, max_words
):
    word_counts = Counter(the=60, of=30, heron=9, egret=4, ibis=2, stork=1)
    # With zero epochs the network ignores context, so a word's probability is its relative corpus frequency.
    unigram_model = train(
        documents(spark, list(enumerate(word_counts.elements()))),
        epochs=0,
        max_words=max_words,
    )
    rows = [
        (1, "heron"),
        (1, "ibis"),
        (2, "stork"),
        (3, "unseen"),
        (4, None),
        *[(None, "Egret the egret of ibis")] * 2,
    ]
    scored = (
        unigram_model.score(documents(spark, rows))
        .orderBy("doc_id", "log_likelihood")
        .collect()
    )
    expected = sorted(
        (
            doc_id or 0,
            sum(
                math.log(max(word_counts[word], 1) / (word_counts.total() + 1))
                for word in (text or "").lower().split()
            ),
        )
        for doc_id, text in rows
    )
    assert [row["doc_id"] for row in scored] == [None, None, 1, 1, 2, 3, 4]
    assert [row["log_likelihood"] for row in scored] == pytest.approx(
        [log_likelihood for _, log_likelihood in expected], abs=5e-3
    )


def test_training_and_scoring_handle_edge_cases(spark):
    rows = edge_case_documents(0)
    docs = documents(spark, rows)
    scored = collect_sorted(train(docs, rounds=1).score(docs))
    assert sorted(row[1] for row in scored) == sorted(
        len((text or "").encode().split()) for _, text in rows
    )
    assert [row[1:] for row in scored if row[0] in (0, 1, 2)] == [(0, 0.0, None)] * 3
    assert all(
        -math.inf < log_likelihood < 0 and perplexity > 1
        for _, n_tokens, log_likelihood, perplexity in scored
        if n_tokens
    )


def test_empty_corpus_produces_usable_model(spark):
    untrained = train(documents(spark, []), rounds=1)
    assert (
        isinstance(untrained, LanguageModel)
        and collect_sorted(untrained.score(documents(spark, []))) == []
    )
    assert math.isfinite(
        untrained._scores(pa.array(["any words"]))[0]["log_likelihood"].as_py()
    )

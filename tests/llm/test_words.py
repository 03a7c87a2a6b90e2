"""Compare the array helpers against pure Python reference results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wattlake.llm.arrays import to_padded_matrix, sizes_to_offsets
from wattlake.llm.fitting import fit_logistic, sigmoid
from wattlake.llm.words import Words, iter_text_chunks

WORDS = st.sampled_from(
    [
        "a",
        "A",
        "é",
        "É",
        "\0",
        "a\0",
        "abcdefgh",
        "abcdefghi",
        "abcdefghj",
        "x" * 40,
        "中",
    ]
)
TEXTS = st.lists(
    st.lists(WORDS | st.sampled_from(" \n\t\x0b"), max_size=30).map("".join), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_ngram_hashes_match_iff_ngrams_match(texts):
    tokenized = [text.lower().split() for text in texts]
    expected = [
        [tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        for tokens in tokenized
    ]
    words = Words.of(pa.array(["before", *texts])[1:])
    hashes, sizes = words.ngrams(3)
    assert words.counts.tolist() == list(map(len, tokenized))
    assert sizes.tolist() == list(map(len, expected))
    ngrams = [ngram for text_ngrams in expected for ngram in text_ngrams]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_chunking_keeps_each_text_intact():
    texts = ["a" * 10, None, "b" * 100, "c", "d"]
    assert [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), 50)] == [
        ["a" * 10, "", "b" * 100],
        ["c", "d"],
    ]


def test_neighbours_do_not_cross_text_boundaries():
    words = Words.of(pa.array(["a b c", "", "d"]))
    assert words.neighbours(np.arange(4), (-2, 1), outside=9).tolist() == [
        [9, 9, 0, 9],
        [1, 2, 9, 9],
    ]


def test_short_lists_are_padded_with_zeros():
    assert to_padded_matrix(pa.array([[9], [1, 2], [], [3]])[1:], 3).tolist() == [
        [1, 2, 0],
        [0, 0, 0],
        [3, 0, 0],
    ]
    assert sizes_to_offsets(np.zeros(0, int)).tolist() == [0]


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    labels = rng.random(len(features)) < sigmoid(features @ true_weights)
    assert (
        np.abs(
            fit_logistic(features.dot, features.T.dot, labels, penalty=0.1)
            - true_weights
        ).max()
        < 0.1
    )

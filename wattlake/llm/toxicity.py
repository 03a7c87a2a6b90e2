"""Predict toxicity categories with a chain of linear classifiers.

Each classifier is a logistic regression on a text's words and stems and on the probabilities of earlier
categories. It is trained on out-of-fold probabilities to avoid label leakage, so its weights reflect how
well the earlier classifiers generalize rather than how well they fit their training data.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    lit,
    when,
    xxhash64,
)

from wattlake.llm.arrays import to_list_array, parent_indices, matrix_to_list_array
from wattlake.llm.fitting import fit_logistic, sigmoid
from wattlake.llm.sampling import bounded_sample
from wattlake.llm.words import (
    ALPHANUMERIC,
    Words,
    hash_spans,
    encode_lowercase_utf8,
    count_values_per_text,
    make_text_udf,
)

# Common abusive English words by category. Used only to categorize texts already labelled toxic, never to flag them.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "vile",
        "worthless",
    ),
}

# G-statistic a word must exceed to be selected as a feature for a category (p-value of about 1e-5).
_MIN_EVIDENCE = 19.5

# Term counts get full weight in texts up to about this many words, and are length-normalized in longer ones.
_PASSAGE_WORDS = 300

# Longer words also emit a prefix of this many bytes as a stem, so that inflected forms share a feature.
_STEM_BYTES = 5


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled: int = 12_000,
) -> DataFrame:
    """Sample at most `max_labelled` training documents, returning `doc_id`, `text` and the 0/1 `categories`.

    Toxic rows are rare, so a third of the limit is reserved for rows with any positive category. Labels and
    texts are deduplicated by taking the maximum per id. Rows with a null id or only null labels are ignored.
    """
    deduped_labels = labels.where(col("doc_id").isNotNull()).groupBy("doc_id")
    deduped_labels = deduped_labels.agg(
        *(F.max(col(name).cast("int")).alias(name) for name in categories)
    )
    is_toxic = array_max(array(*categories)) > 0
    sample = bounded_sample(
        deduped_labels.where(is_toxic), max_labelled // 3, "doc_id"
    ).unionByName(
        bounded_sample(
            deduped_labels.where(~is_toxic), max_labelled - max_labelled // 3, "doc_id"
        )
    )
    labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return labelled_docs.groupBy("doc_id", *categories).agg(F.max("text").alias("text"))


def derive_category_labels(
    examples: DataFrame,
    label_col: str,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> DataFrame:
    """Derive category labels from a single overall toxicity label.

    A toxic text is assigned to every category with a matching seed word, or to `veiled` if none match.
    """
    text = coalesce("text", lit(""))
    matches = {
        name: text.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b")
        for name, words in seed_words.items()
    }
    matches["veiled"] = ~array_max(array(*matches.values()))
    return examples.withColumns(
        {
            name: when(col(label_col) > 0, is_match.cast("int")).otherwise(
                col(label_col)
            )
            for name, is_match in matches.items()
        }
    )


@dataclass(frozen=True)
class _Bags:
    """Sparse bag-of-words matrix in COO format, with `rows` texts and `width` words."""

    rows: int
    width: int
    text: np.ndarray
    word: np.ndarray
    value: np.ndarray

    def among(self, words: np.ndarray) -> "_Bags":
        """Select the columns for `words`, in the given order."""
        column_map = np.full(self.width, -1, np.int32)
        column_map[words] = np.arange(len(words))
        selected = np.flatnonzero((column_map >= 0)[self.word])
        return _Bags(
            self.rows,
            len(words),
            self.text[selected],
            column_map[self.word[selected]],
            self.value[selected],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute `X @ weights`, giving one weighted sum per text."""
        return np.bincount(self.text, self.value * weights[self.word], self.rows)

    def weighted_by(self, residuals: np.ndarray) -> np.ndarray:
        """Compute `X.T @ residuals`, giving one weighted sum per word."""
        return np.bincount(self.word, self.value * residuals[self.text], self.width)


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression classifier for one category."""

    words: np.ndarray
    word_weights: np.ndarray
    chain_weights: np.ndarray
    """The intercept, followed by a weight for each earlier category's probability."""

    def probabilities(self, bags: _Bags, chain_features: np.ndarray) -> np.ndarray:
        """Predict each text's probability. `chain_features` is a column of ones, then earlier categories' probabilities."""
        return sigmoid(
            bags.among(self.words).times(self.word_weights)
            + chain_features @ self.chain_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Ordered per-category classifiers with a shared vocabulary of the word hashes they use."""

    vocabulary: pd.Index
    links: Mapping[str, CategoryClassifier]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every row, returning `doc_id` and `p_<category>` for each category.

        Null texts are treated as empty and have no word features. Null ids and duplicate rows are
        scored like any other row. An empty input gives an empty result.
        """
        scored = docs.select(
            "doc_id",
            make_text_udf(self._probabilities, "array<double>")("text").alias("p"),
        )
        return scored.select(
            "doc_id",
            *(col("p")[i].alias(f"p_{name}") for i, name in enumerate(self.links)),
        )

    def _probabilities(self, texts: pa.StringArray) -> pa.ListArray:
        text_idx, hashes, values = _extract_word_features(texts)
        word_idx = self.vocabulary.get_indexer(hashes)
        bags = _Bags(
            len(texts),
            len(self.vocabulary),
            text_idx[word_idx >= 0],
            word_idx[word_idx >= 0],
            values[word_idx >= 0],
        )
        chain_features = np.ones((len(texts), 1))
        for classifier in self.links.values():
            chain_features = np.column_stack(
                [chain_features, classifier.probabilities(bags, chain_features)]
            )
        return matrix_to_list_array(chain_features[:, 1:])


def fit_chain(
    examples: DataFrame, categories: Sequence[str], num_folds: int = 4
) -> ClassifierChain:
    """Fit the categories in order on the output of `sample_labelled_docs`, collecting its features to the driver.

    Each classifier ignores rows with a null label for its category. A category without positives is never predicted.
    """
    bag_udf = make_text_udf(
        _build_bag_of_words, "array<struct<word: int, value: float>>"
    )
    labels = array(*(coalesce(col(name).cast("int"), lit(-1)) for name in categories))
    # Assign folds by text hash so that duplicate texts cannot leak across folds.
    features_df = examples.select(
        xxhash64("text").alias("draw"),
        "doc_id",
        labels.alias("labels"),
        bag_udf("text").alias("bag"),
    )
    sample = features_df.toArrow().sort_by("doc_id")
    fold = sample["draw"].to_numpy() % num_folds
    labels = pc.list_flatten(sample["labels"]).to_numpy().reshape(-1, len(categories))
    hashes, values = pc.list_flatten(sample["bag"]).flatten()
    dict_encoded = hashes.combine_chunks().dictionary_encode()
    text_idx = np.arange(len(fold), dtype=np.int32).repeat(
        pc.list_value_length(sample["bag"]).to_numpy()
    )
    bags = _Bags(
        len(fold),
        len(dict_encoded.dictionary),
        text_idx,
        dict_encoded.indices.to_numpy(),
        values.to_numpy(),
    )

    chain_features, classifiers = np.ones((bags.rows, 1)), {}
    for name, category_labels in zip(categories, labels.T):
        classifiers[name] = _fit_category_classifier(
            bags, chain_features, category_labels, category_labels >= 0
        )
        if len(classifiers) < len(categories):
            chain_features = np.column_stack(
                [
                    chain_features,
                    _predict_out_of_fold(bags, chain_features, category_labels, fold),
                ]
            )

    used_words = np.unique(
        np.concatenate([classifier.words for classifier in classifiers.values()])
    )
    classifiers = {
        name: replace(classifier, words=used_words.searchsorted(classifier.words))
        for name, classifier in classifiers.items()
    }
    return ClassifierChain(
        pd.Index(dict_encoded.dictionary.to_numpy()[used_words]), classifiers
    )


def _predict_out_of_fold(
    bags: _Bags, chain_features: np.ndarray, labels: np.ndarray, fold: np.ndarray
) -> np.ndarray:
    """Predict each text's probability with a classifier fitted on the other folds."""
    probabilities = np.zeros(bags.rows)
    for holdout_mask in (fold == fold_id for fold_id in np.unique(fold)):
        classifier = _fit_category_classifier(
            bags, chain_features, labels, (labels >= 0) & ~holdout_mask
        )
        probabilities[holdout_mask] = classifier.probabilities(bags, chain_features)[
            holdout_mask
        ]
    return probabilities


def _fit_category_classifier(
    bags: _Bags, chain_features: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> CategoryClassifier:
    """Select features and fit weights for one category, using only the rows in `train_mask` for both steps."""
    is_positive = train_mask & (labels > 0)
    if not is_positive.any():
        return CategoryClassifier(
            np.zeros(0, int),
            np.zeros(0),
            np.append(-30.0, np.zeros(chain_features.shape[1] - 1)),
        )
    words, log_ratios = _select_discriminative_words(
        bags, is_positive, train_mask & ~is_positive
    )
    word_features = bags.among(words)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return (
            word_features.times(log_ratios * weights[: len(words)])
            + chain_features @ weights[len(words) :]
        )[train_mask]

    def multiply_transposed(residuals: np.ndarray) -> np.ndarray:
        full_residuals = np.zeros(bags.rows)
        full_residuals[train_mask] = residuals
        return np.concatenate(
            [
                log_ratios * word_features.weighted_by(full_residuals),
                full_residuals @ chain_features,
            ]
        )

    weights = fit_logistic(
        compute_logits, multiply_transposed, is_positive[train_mask], penalty=1.0
    )
    return CategoryClassifier(
        words, log_ratios * weights[: len(words)], weights[len(words) :]
    )


def _select_discriminative_words(
    bags: _Bags, is_positive: np.ndarray, is_negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words significantly more common in positive texts (G-test) and their log frequency ratios.

    Scaling features by these ratios concentrates the regularization penalty on uninformative words.
    """
    doc_freqs = np.stack(
        [
            np.bincount(bags.word[mask[bags.text]], minlength=bags.width)
            for mask in (is_positive, is_negative)
        ]
    )
    words = np.flatnonzero(doc_freqs[0] > 1)
    doc_freqs = doc_freqs[:, words]
    class_sizes = np.array([[is_positive.sum()], [is_negative.sum()]])
    observed = np.stack([doc_freqs, class_sizes - doc_freqs]) + 1e-9
    expected = (
        observed.sum(axis=1, keepdims=True) * observed.sum(axis=0) / class_sizes.sum()
    )
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    log_ratios = np.subtract(*np.log((doc_freqs + 0.5) / (class_sizes + 1)))
    is_discriminative = (g_statistic > _MIN_EVIDENCE) & (log_ratios > 0)
    return words[is_discriminative], log_ratios[is_discriminative]


def _extract_word_features(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and feature value for each distinct word and stem in each text."""
    data, offsets = encode_lowercase_utf8(texts)
    words = Words.where(data, offsets, ALPHANUMERIC.take(data))
    parent_idx = parent_indices(words.counts)
    long_words = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stem_hashes = hash_spans(
        data, words.starts[long_words], words.starts[long_words] + _STEM_BYTES
    )
    text_idx, hashes, term_counts = count_values_per_text(
        np.append(parent_idx, parent_idx[long_words]),
        np.append(words.hashes, stem_hashes),
    )
    return (
        text_idx,
        hashes,
        np.log1p(
            term_counts * 2 / (1 + words.counts[text_idx] / _PASSAGE_WORDS)
        ).astype(np.float32),
    )


def _build_bag_of_words(texts: pa.StringArray) -> pa.ListArray:
    text_idx, hashes, values = _extract_word_features(texts)
    entries = pa.StructArray.from_arrays([hashes, values], ["word", "value"])
    return to_list_array(entries, np.bincount(text_idx, minlength=len(texts)))

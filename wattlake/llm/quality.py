"""Rank documents by quality with a Bradley-Terry model and filter out the lowest quantile.

A document's raw score (the `merit` column) is a weighted sum of features of its full text. The probability that
one document is preferred to another is the sigmoid of the difference between their raw scores, so the weights
are fitted by logistic regression on the feature differences of preference pairs.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, exp, explode

from wattlake.llm.arrays import to_padded_matrix, parent_indices, matrix_to_list_array
from wattlake.llm.fitting import fit_logistic, sigmoid
from wattlake.llm.sampling import bounded_sample
from wattlake.llm.words import (
    ALPHANUMERIC,
    NOT_ASCII,
    NOT_SPACE,
    Words,
    make_byte_lookup,
    count_values_per_text,
    make_text_udf,
    encode_utf8,
)
from wattlake.session import materialize

_PROSE_PUNCTUATION = make_byte_lookup(".,;:?'\"()-")
_BYTE_RATIO_FEATURES = {
    "letter_share": make_byte_lookup(ascii_lowercase) | NOT_ASCII,
    "capital_share": make_byte_lookup(ascii_uppercase),
    "digit_share": make_byte_lookup(digits),
    "punctuation_share": _PROSE_PUNCTUATION,
    "symbol_share": NOT_SPACE & ~ALPHANUMERIC & ~_PROSE_PUNCTUATION,
    "line_break_share": make_byte_lookup("\n"),
}

# Each feature uses a piecewise-linear basis with knots at these training quantiles, so its effect can be nonlinear.
_KNOT_QUANTILES = (0.0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1.0)

# Raw scores are bounded by the weights, so rounding them bounds the histogram size regardless of document count.
_SCORE_DECIMALS = 3


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and full-text `features` for each row, materialized so the text is read only once.

    Null text is treated as empty. Features depend only on the text.
    """
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(_compute_text_features(texts)),
        "array<float>",
    )
    return materialize(docs.select("doc_id", features_udf("text").alias("features")))


@dataclass(frozen=True)
class Ranker:
    """Scoring model: a weighted sum of ramp functions, each rising from 0 to 1 as a feature goes from `low` to `high`."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, better_idx: np.ndarray, worse_idx: np.ndarray
    ) -> "Ranker":
        """Fit on preference pairs given as row indices into `features`. With no pairs, every raw score is 0."""
        knots = [
            np.unique(np.quantile(values, _KNOT_QUANTILES)) for values in features.T
        ]
        feature_idx = parent_indices(
            np.array([len(values) - 1 for values in knots], int)
        )
        low, high = (
            np.array([knot for values in knots for knot in values[knot_slice]])
            for knot_slice in np.s_[:-1, 1:]
        )
        basis = _compute_ramp_basis(features, feature_idx, low, high)

        def compute_score_differences(weights: np.ndarray) -> np.ndarray:
            raw_scores = basis @ weights
            return raw_scores[better_idx] - raw_scores[worse_idx]

        def apply_transpose(residuals: np.ndarray) -> np.ndarray:
            return (
                np.bincount(better_idx, residuals, len(basis))
                - np.bincount(worse_idx, residuals, len(basis))
            ) @ basis

        return cls(
            feature_idx,
            low,
            high,
            fit_logistic(
                compute_score_differences,
                apply_transpose,
                np.ones(len(better_idx)),
                penalty=1.0,
            ),
        )

    def merits(self, features: np.ndarray) -> np.ndarray:
        """Compute the raw score for each row of `features`."""
        return (
            (
                _compute_ramp_basis(features, self.feature, self.low, self.high)
                * self.weights
            )
            .sum(axis=1)
            .round(_SCORE_DECIMALS)
        )

    def rank(self, features_df: DataFrame) -> DataFrame:
        """Return `doc_id` and the raw score (`merit`) for each row from `extract_quality_features`."""

        def score_batch(features: pa.Array) -> pa.Array:
            return pa.array(self.merits(to_padded_matrix(features)))

        return features_df.select(
            "doc_id", arrow_udf(score_batch, "double")("features").alias("merit")
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Quality filter that accepts documents whose raw score from `ranker` is at least `threshold`."""

    ranker: Ranker
    threshold: float

    def classify(self, features_df: DataFrame, score_cutoff: float = 0.7) -> DataFrame:
        """Return `doc_id`, `merit`, `score` and `predicted` for each row from `extract_quality_features`.

        `score` is the probability of being preferred to a fixed baseline, chosen so that a document at the
        threshold scores `score_cutoff`. `predicted` is 1 at or above the cutoff and 0 otherwise. Null ids and
        duplicate rows are retained.
        """
        baseline_strength = (1 - score_cutoff) * exp(self.threshold - col("merit"))
        scored_df = self.ranker.rank(features_df).withColumn(
            "score", score_cutoff / (score_cutoff + baseline_strength)
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= score_cutoff).cast("int")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that meet the threshold, with all columns. Recomputes features to avoid shuffling the text."""
        raw_score_udf = make_text_udf(
            lambda texts: pa.array(self.ranker.merits(_compute_text_features(texts))),
            "double",
        )
        return docs.where(raw_score_udf("text") >= self.threshold)


def fit_to_labels(
    features_df: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labelled: int = 20_000,
    pairs_per_row: int = 5,
) -> QualityClassifier:
    """Fit a classifier on `doc_id` and `quality` labels, ranking documents labelled 1 above random ones labelled 0.

    The ranker is fitted on at most `max_labelled` rows. The threshold is the `reject_share` quantile of all
    documents' raw scores. `reject_share` defaults to the estimated fraction of documents with quality 0.

    Null labels, duplicate labels and labels with no matching document are ignored. Unless both classes are
    present, all documents get the same score and pass.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    sample = _collect_sample_features(
        bounded_sample(valid_labels, max_labelled, "doc_id"), features_df
    )
    features = to_padded_matrix(sample["features"])
    is_positive = sample["quality"].to_numpy() == 1
    n_pairs = (
        pairs_per_row * len(is_positive)
        if 0 < is_positive.sum() < len(is_positive)
        else 0
    )
    rng = np.random.default_rng(0)
    ranker = Ranker.fit(
        features,
        *(
            rng.choice(np.flatnonzero(class_mask), n_pairs)
            for class_mask in (is_positive, ~is_positive)
        ),
    )
    raw_scores, counts = _compute_score_histogram(ranker, features_df)
    if reject_share is None:
        design_matrix = np.column_stack(
            [ranker.merits(features), np.ones(len(is_positive))]
        )
        slope, intercept = fit_logistic(
            design_matrix.dot, design_matrix.T.dot, ~is_positive, penalty=0.01
        )
        reject_share = (
            sigmoid(slope * raw_scores + intercept) @ counts / max(counts.sum(), 1)
        )
    return QualityClassifier(
        ranker, _histogram_quantile(raw_scores, counts, reject_share)
    )


def fit_to_preferences(
    features_df: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_pairs: int = 50_000,
) -> QualityClassifier:
    """Fit a classifier on at most `max_pairs` preference pairs of `better` and `worse` document ids.

    The threshold is the `reject_share` quantile of all documents' raw scores. Pairs are not deduplicated,
    and pairs with a null or unknown id are ignored.
    """
    pairs = materialize(
        bounded_sample(
            preferences.select("better", "worse").dropna(), max_pairs, "better", "worse"
        )
    )
    sample = _collect_sample_features(
        pairs.select(explode(array("better", "worse")).alias("doc_id")).distinct(),
        features_df,
    )
    doc_ids = sample["doc_id"].to_numpy()
    pair_ids = np.stack([column.to_numpy() for column in pairs.toArrow().columns])
    better_idx, worse_idx = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    ranker = Ranker.fit(to_padded_matrix(sample["features"]), better_idx, worse_idx)
    return QualityClassifier(
        ranker,
        _histogram_quantile(
            *_compute_score_histogram(ranker, features_df), reject_share
        ),
    )


def _collect_sample_features(sample: DataFrame, features_df: DataFrame) -> pa.Table:
    """Collect one feature vector per row of a bounded sample to the driver, sorted by id."""
    grouped = features_df.join(broadcast(sample), "doc_id").groupBy(*sample.columns)
    return (
        grouped.agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([(c, "ascending") for c in sample.columns])
    )


def _compute_score_histogram(
    ranker: Ranker, features_df: DataFrame
) -> list[np.ndarray]:
    """Return the distinct raw scores in ascending order and the document count for each."""
    return [
        column.to_numpy()
        for column in ranker.rank(features_df)
        .groupBy("merit")
        .count()
        .toArrow()
        .sort_by("merit")
    ]


def _histogram_quantile(
    raw_scores: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    """Compute an exact histogram quantile with linear interpolation. Returns -inf if empty, so any score passes."""
    if not 0 <= quantile <= 1:
        raise ValueError(f"The share to reject must be from 0 to 1, not {quantile}.")
    if not len(raw_scores):
        return -math.inf
    position = quantile * (counts.sum() - 1)
    low, high = raw_scores[
        np.searchsorted(
            np.cumsum(counts), [math.floor(position), math.ceil(position)], "right"
        )
    ]
    return float(low + (high - low) * (position % 1))


def _compute_ramp_basis(
    features: np.ndarray, feature_idx: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.clip((features.take(feature_idx, axis=1) - low) / (high - low), 0, 1)


def _compute_text_features(texts: pa.StringArray) -> np.ndarray:
    """Compute one feature row per text: length, character class ratios, word statistics and repetition metrics."""
    data, offsets = encode_utf8(texts)
    byte_counts = np.bincount(
        parent_indices(np.diff(offsets)) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    features = {
        name: byte_counts[:, byte_mask].sum(axis=1) / np.diff(offsets)
        for name, byte_mask in _BYTE_RATIO_FEATURES.items()
    }

    words = Words.where(data, offsets, NOT_SPACE.take(data))
    text_idx = parent_indices(words.counts)
    lengths = words.ends - words.starts
    term_text_idx, _, term_counts = count_values_per_text(text_idx, words.hashes)
    trigrams, n_trigrams = words.ngrams(3)
    trigram_text_idx, _, trigram_counts = count_values_per_text(
        parent_indices(n_trigrams), trigrams
    )

    def normalize_by_word_count(
        parent_idx: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        return np.bincount(parent_idx, values, len(texts)) / np.maximum(words.counts, 1)

    features |= {
        "log_words": np.log1p(words.counts),
        "mean_word_length": normalize_by_word_count(text_idx, lengths),
        "short_word_share": normalize_by_word_count(text_idx, lengths <= 3),
        "symbol_word_share": normalize_by_word_count(
            text_idx, ~ALPHANUMERIC[data[words.starts]]
        ),
        "stutter_share": normalize_by_word_count(
            text_idx[1:], (np.diff(words.hashes) == 0) & (np.diff(text_idx) == 0)
        ),
        "repeated_word_share": normalize_by_word_count(term_text_idx, term_counts - 1),
        "word_concentration": normalize_by_word_count(
            term_text_idx, term_counts * (term_counts - 1)
        )
        / np.maximum(words.counts, 1),
        "repeated_trigram_share": normalize_by_word_count(
            trigram_text_idx, trigram_counts - 1
        ),
    }
    return np.column_stack(list(features.values())).astype(np.float32)

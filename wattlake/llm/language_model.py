"""Score documents by masked pseudo-likelihood using a small network trained on the whole corpus.

Each word is masked in turn and predicted from the two words on either side. The network sums a position-specific
embedding for each context word and predicts the masked word's frequency class; the word's probability within
that class comes from corpus counts. Each task trains a copy of the weights on its partition, and Spark averages them.

Common word counts are serialized with each task. Rare word counts grow with the corpus, so they stay in a
DataFrame that is joined to each document's rare words.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from wattlake.llm.arrays import to_list_array, parent_indices
from wattlake.llm.fitting import Adagrad
from wattlake.llm.words import (
    NOT_SPACE,
    Words,
    iter_text_chunks,
    encode_lowercase_utf8,
    count_values_per_text,
    make_text_udf,
)
from wattlake.session import materialize

_CONTEXT_OFFSETS = (-2, -1, 1, 2)
_HIDDEN_SIZE = 16
_NUM_CLASSES = 32

# The most frequent context words have dedicated embeddings. Other words share embeddings based on a hash of
# their last two bytes, and the last embedding is padding for positions outside the text.
_NUM_DEDICATED_EMBEDDINGS = 1536
_NUM_EMBEDDINGS = 2048

_BATCH_WORDS = 4096
_COUNT_BATCH_WORDS = 2**22
_WEIGHT_BLOCKS = 32

# Logarithms are summed across tasks as integer multiples of this unit, so scores do not depend on row order.
_LOG_UNIT = 2.0**-27

_SCORE_SCHEMA = "struct<n_tokens: long, log_likelihood: double, rare: array<struct<word: long, times: long>>>"


@dataclass(frozen=True)
class Vocabulary:
    """Common word hashes, by descending frequency. The last entry of each array covers all other words."""

    hashes: pd.Index
    classes: np.ndarray
    log_shares: np.ndarray
    """Log-probability of each word within its class. The last entry is for a word that occurs once."""
    class_counts: np.ndarray
    rare_words: DataFrame | None
    """`word` and `uses` for rare words that occur more than once. None in the copy sent to tasks."""

    def windows(self, texts: pa.StringArray) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the texts' words, their vocabulary indices, and the embedding id at each context position."""
        data, offsets = encode_lowercase_utf8(texts)
        words = Words.where(data, offsets, NOT_SPACE.take(data))
        vocab_ids = self.hashes.get_indexer(words.hashes)
        suffix_hashes = data[words.ends - 1] + 37 * data[
            np.maximum(words.ends - 2, words.starts)
        ].astype(np.int32)
        suffix_ids = _NUM_DEDICATED_EMBEDDINGS + suffix_hashes % (
            _NUM_EMBEDDINGS - _NUM_DEDICATED_EMBEDDINGS - 1
        )
        embedding_ids = np.where(
            (vocab_ids >= 0) & (vocab_ids < _NUM_DEDICATED_EMBEDDINGS),
            vocab_ids,
            suffix_ids,
        )
        return (
            words,
            vocab_ids,
            words.neighbours(
                embedding_ids, _CONTEXT_OFFSETS, outside=_NUM_EMBEDDINGS - 1
            ),
        )


class WindowNetwork:
    """Single-hidden-layer network that predicts a word's class from its context. Layers are views into `weights`."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        embeddings, output, self.bias = np.split(
            weights, [-(_HIDDEN_SIZE + 1) * _NUM_CLASSES, -_NUM_CLASSES]
        )
        self.vectors = embeddings.reshape(
            len(_CONTEXT_OFFSETS), _NUM_EMBEDDINGS, _HIDDEN_SIZE
        )
        self.output = output.reshape(_NUM_CLASSES, _HIDDEN_SIZE)

    @classmethod
    def untrained(cls, class_counts: np.ndarray) -> "WindowNetwork":
        """Initialize a network that predicts the class priors regardless of context."""
        network = cls(
            np.zeros(
                (len(_CONTEXT_OFFSETS) * _NUM_EMBEDDINGS + _NUM_CLASSES) * _HIDDEN_SIZE
                + _NUM_CLASSES,
                np.float32,
            )
        )
        network.output[:] = np.random.default_rng(0).normal(
            0, 0.25, network.output.shape
        )
        network.bias[:] = np.log(class_counts + 1e-3)
        return network

    def forward(self, context_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and class log-probabilities, with one column per word."""
        hidden = np.tanh(
            sum(
                embeddings.take(ids, axis=0)
                for embeddings, ids in zip(self.vectors, context_ids)
            )
        ).T
        logits = self.output @ hidden + self.bias[:, None]
        logits -= logits.max(axis=0)
        logits -= np.log(np.exp(logits).sum(axis=0))
        return hidden, logits

    def gradient(self, context_ids: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed negative log-likelihood of the target classes."""
        hidden, log_probabilities = self.forward(context_ids)
        errors = np.exp(log_probabilities)
        errors[classes, np.arange(len(classes))] -= 1
        gradient = WindowNetwork(np.empty_like(self.weights))
        gradient.bias[:], gradient.output[:] = errors.sum(axis=1), errors @ hidden.T
        hidden_errors = (self.output.T @ errors * (1 - hidden * hidden)).astype(
            float, order="C"
        )
        for embedding_grad, ids in zip(gradient.vectors, context_ids):
            embedding_grad.T[:] = [
                np.bincount(ids, unit_errors, _NUM_EMBEDDINGS)
                for unit_errors in hidden_errors
            ]
        return gradient.weights


@dataclass(frozen=True)
class _TaskModel:
    """A vocabulary and network weights that can be used on executors, without a Spark session."""

    vocabulary: Vocabulary
    weights: np.ndarray

    def _scores(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's token count, its score assuming rare words have a corpus count of 1, and its rare words."""
        words, vocab_ids, context_ids = self.vocabulary.windows(texts)
        network = WindowNetwork(self.weights)
        scores = self.vocabulary.log_shares[vocab_ids]
        for batch in (
            slice(start, start + _BATCH_WORDS)
            for start in range(0, len(vocab_ids), _BATCH_WORDS)
        ):
            classes = self.vocabulary.classes[vocab_ids[batch]]
            scores[batch] += network.forward(context_ids[:, batch])[1][
                classes, np.arange(len(classes))
            ]
        text_indices = parent_indices(words.counts)
        totals = np.bincount(text_indices, scores, len(texts)).astype(float)
        rare_counts = _count_words_by_text(
            text_indices[vocab_ids < 0],
            words.hashes[vocab_ids < 0].view(np.int64),
            len(texts),
        )
        return pa.StructArray.from_arrays(
            [words.counts, totals, rare_counts], ["n_tokens", "log_likelihood", "rare"]
        )


class LanguageModel(_TaskModel):
    """The network together with corpus counts for both common and rare words."""

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `log_likelihood` and `perplexity` for each row, scoring its full text.

        The pseudo-log-likelihood sums the natural log of each word's probability given its context.
        Text is lowercased and split on ASCII whitespace. A null, empty or blank text has 0 tokens, a
        log-likelihood of 0 and null perplexity. Null ids and duplicate rows are scored normally, and empty
        input produces empty output. Words unseen in training are treated as having occurred once.
        """
        score_udf = make_text_udf(self._for_tasks()._scores, _SCORE_SCHEMA)
        base_scores = docs.select("doc_id", score_udf("text").alias("scores")).select(
            "doc_id", "scores.*"
        )
        # Ids may be null or duplicated, so add a surrogate key. Materializing keeps it stable for both sides of the join.
        base_scores = materialize(
            base_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_counts = base_scores.select("row", inline("rare")).join(
            self.vocabulary.rare_words, "word"
        )
        adjustments = rare_counts.groupBy("row").agg(
            F.sum(col("times") * floor(log("uses") / _LOG_UNIT + 0.5)).alias("gain")
        )
        total = col("log_likelihood") + coalesce("gain", lit(0)) * _LOG_UNIT
        scored = base_scores.join(adjustments, "row", "left").select(
            "doc_id", "n_tokens", total.alias("log_likelihood")
        )
        return scored.withColumn(
            "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
        )

    def _for_tasks(self) -> _TaskModel:
        """Return the model without its rare word DataFrame, which cannot be serialized into a task."""
        return _TaskModel(replace(self.vocabulary, rare_words=None), self.weights)


def build_vocabulary(docs: DataFrame, max_words: int) -> Vocabulary:
    """Count all words and build a vocabulary of at most `max_words` common words.

    A word is common if it occurs at least twice and has a relative frequency of at least `1 / max_words`.
    Common words are split into classes of roughly equal total frequency, and rare words form the last class.
    A word's probability within its class is proportional to its count; the last class reserves one
    pseudocount for unseen words.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word LONG, uses LONG"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    (total,) = word_counts.agg(coalesce(F.sum("uses"), lit(0))).first()
    is_common = col("uses") >= max(total / max_words, 2)
    common_words = word_counts.where(is_common).toArrow()
    rare_words = word_counts.where(~is_common & (col("uses") > 1))
    hashes, counts = (
        column.to_numpy()
        for column in common_words.sort_by(
            [("uses", "descending"), ("word", "ascending")]
        )
    )

    classes, start = np.zeros(len(counts), int), 0
    for class_id in range(_NUM_CLASSES - 1):
        classes[start:] = class_id
        start += 1 + np.searchsorted(
            np.cumsum(counts[start:]),
            counts[start:].sum() / (_NUM_CLASSES - 1 - class_id),
        )
    class_counts = np.append(
        np.bincount(classes, counts, _NUM_CLASSES - 1), total - counts.sum() + 1
    )
    log_shares = np.append(
        np.log(counts / class_counts[classes]), -np.log(class_counts[-1])
    )
    classes = np.append(classes, _NUM_CLASSES - 1)
    return Vocabulary(
        pd.Index(hashes.view(np.uint64)), classes, log_shares, class_counts, rare_words
    )


def train(
    docs: DataFrame, epochs: int = 1, rounds: int = 3, max_words: int = 1_000_000
) -> LanguageModel:
    """Train on the full corpus for `epochs` passes, averaging weights across tasks `rounds` times per epoch.

    Only the fixed-size weights and at most `max_words` words are collected to the driver. The remaining word
    counts stay in the session's shared directory. A corpus with no words yields the untrained model.
    """
    vocabulary = build_vocabulary(docs, max_words)
    model = LanguageModel(
        vocabulary, WindowNetwork.untrained(vocabulary.class_counts).weights
    )
    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector("weights"), col("words")), "float32"
    )
    for round_index in range(epochs * rounds):
        shard = docs.where(
            pmod(xxhash64("doc_id"), lit(rounds)) == round_index % rounds
        ).select("text")
        train_fn = partial(
            _train_partition,
            model=model._for_tasks(),
            rate=0.15 / (1 + round_index) ** 0.5,
        )
        task_weights = shard.mapInArrow(
            train_fn, "block LONG, weights ARRAY<FLOAT>, words DOUBLE"
        )
        blocks = (
            task_weights.groupBy("block")
            .agg(weighted_mean.alias("weights"))
            .toArrow()
            .sort_by("block")
        )
        if blocks.num_rows:
            model = LanguageModel(
                vocabulary, blocks["weights"].combine_chunks().flatten().to_numpy()
            )
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts over a few million words at a time, so frequent words add few rows to the shuffle."""
    chunks = (
        Words.of(texts).hashes
        for batch in batches
        for texts in iter_text_chunks(batch["text"])
    )
    for first_chunk in chunks:
        buffer = [first_chunk]
        buffered_words = len(first_chunk)
        while (
            buffered_words < _COUNT_BATCH_WORDS
            and (next_chunk := next(chunks, None)) is not None
        ):
            buffer.append(next_chunk)
            buffered_words += len(next_chunk)
        words, counts = np.unique(
            np.concatenate(buffer).view(np.int64), return_counts=True
        )
        yield pa.record_batch({"word": words, "uses": counts})


def _count_words_by_text(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return each text's distinct words and their occurrence counts."""
    codes, unique_hashes = pd.factorize(hashes)
    text_indices, codes, counts = count_values_per_text(text_indices, codes)
    pairs = pa.StructArray.from_arrays(
        [unique_hashes[codes], counts], ["word", "times"]
    )
    return to_list_array(pairs, np.bincount(text_indices, minlength=n_texts))


def _train_partition(
    batches: Iterator[pa.RecordBatch], model: _TaskModel, rate: float
) -> Iterator[pa.RecordBatch]:
    """Train for one pass over a partition and yield the weights in blocks, with the number of words processed."""
    network = WindowNetwork(model.weights.copy())
    n_words = 0
    optimizer = Adagrad(network.weights, rate, damping=4.0)
    for texts in (
        texts for batch in batches for texts in iter_text_chunks(batch["text"])
    ):
        _, vocab_ids, context_ids = model.vocabulary.windows(texts)
        # Use strided slices so each mini-batch draws words from all texts in the chunk.
        stride = -(-len(vocab_ids) // _BATCH_WORDS)
        for start in range(stride):
            classes = model.vocabulary.classes[vocab_ids[start::stride]]
            optimizer.step(
                network.gradient(context_ids[:, start::stride].copy(), classes)
            )
        n_words += len(vocab_ids)
    if n_words:
        blocks = np.array_split(network.weights, _WEIGHT_BLOCKS)
        yield pa.record_batch(
            {
                "block": range(len(blocks)),
                "weights": blocks,
                "words": [float(n_words)] * len(blocks),
            }
        )

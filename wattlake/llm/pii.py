"""Detect PII with regex patterns and a skip-chain conditional random field (CRF).

The patterns detect fixed-format PII, and their spans are always retained. The CRF labels each token from its
shape, its neighbours and the pattern matches, adding names, secrets and irregularly formatted numbers. Skip
edges link repeated occurrences of a token within a document, so "Mr. Tamura" in the first line also tags
a standalone "TAMURA" in the last.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattlake.llm.arrays import sizes_to_offsets, parent_indices, places_of
from wattlake.llm.crf import SkipChainCrf, TokenGraph
from wattlake.llm.pii_examples import Example
from wattlake.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from wattlake.llm.words import (
    ALPHANUMERIC,
    Words,
    make_byte_lookup,
    make_text_udf,
    encode_utf8,
)

LABELS = ("none", *PATTERN_KINDS, "name", "secret")

_DIGITS = make_byte_lookup(digits)
_JOINERS = make_byte_lookup(".@_-+/")
_OPENERS = make_byte_lookup("+(")
_CLAUSE_ENDS = make_byte_lookup(".!?,;")
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# A token's shape is a bitmask: one bit per character group below, one for other letters and one for an initial capital.
_SHAPE_GROUPS = (digits, ascii_uppercase, ".", "@", "-_/", "+(")
_SHAPE_BITS = sum(
    make_byte_lookup(group) << bit for bit, group in enumerate(_SHAPE_GROUPS)
).astype(np.uint8)
_ANY_DIGIT = 1
_OTHER_LETTER = 64
_FIRST_CAPITAL = 128
_IS_CAPITAL = np.array([chr(code).isupper() for code in range(2**11)])

# Categories of punctuation adjacent to a token; all other bytes share one default category.
_MARK_GROUPS = (" ", "\n", ".!?", ",;", ":", "=", "\"'")
_MARKS = sum(
    make_byte_lookup(group) * group_id for group_id, group in enumerate(_MARK_GROUPS, 1)
)

_LENGTH_BUCKETS = np.searchsorted([1, 2, 10, 20, 36], np.arange(38))
_MAX_CUES = 511

# Cardinality of each feature: three shapes, three sizes, the two preceding cues, the previous cue crossed with
# its trailing punctuation, the token's own cue, the punctuation on both sides, and the pattern label.
_FEATURE_CARDINALITIES = (
    *[257] * 3,
    *[127] * 3,
    512,
    512,
    512 * 8,
    512,
    8 * 8,
    len(LABELS),
)

_SPAN_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class _Tokens:
    """Tokens for a batch of texts: alphanumeric runs, including connecting punctuation such as that in addresses."""

    data: np.ndarray
    offsets: np.ndarray
    words: Words

    @classmethod
    def of(cls, texts: pa.StringArray) -> "_Tokens":
        data, offsets = encode_utf8(texts)
        in_token = ALPHANUMERIC.take(data)
        # UTF-8 lead bytes of two- and three-byte punctuation: non-ASCII quotes, dashes and spaces.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            in_token[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                False
            )
        punct_idx = np.flatnonzero(
            ~in_token[:-1] & in_token[1:] & (data[:-1] != ord(" "))
        )
        in_token[punct_idx] = (
            _JOINERS[data[punct_idx]] & in_token[punct_idx - 1]
            | _OPENERS[data[punct_idx]] & _DIGITS[data[punct_idx + 1]]
        )
        return cls(
            data, offsets, Words.where(_LOWER_CASE.take(data), offsets, in_token)
        )

    def byte_places(self, text_idx: int) -> np.ndarray:
        """Return the byte offset of each code point in a text, followed by the text's end offset."""
        start, end = self.offsets[text_idx : text_idx + 2]
        return start + np.flatnonzero(self.data[start:end] & 0xC0 != 0x80)

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert per-text spans to token labels, giving each token the label of the span it overlaps."""
        labels = np.zeros(len(self.words.starts), int)
        for text_idx in (
            text_idx for text_idx, text_spans in enumerate(spans) if text_spans
        ):
            byte_offsets = self.byte_places(text_idx)
            for kind, start, end in spans[text_idx]:
                first_token = np.searchsorted(
                    self.words.ends, byte_offsets[start], "right"
                )
                labels[
                    first_token : np.searchsorted(self.words.starts, byte_offsets[end])
                ] = LABELS.index(kind)
        return labels

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Convert token labels to per-text spans, merging same-label tokens separated only by " " or ") "."""
        tagged_idx = np.flatnonzero(labels)
        starts, ends, kinds = (
            self.words.starts[tagged_idx],
            self.words.ends[tagged_idx],
            labels[tagged_idx],
        )
        is_adjacent = (
            starts[1:] - ends[:-1] == 1 + (self.data[ends[:-1]] == ord(")"))
        ) & (self.data[starts[1:] - 1] == 32)
        is_span_start = np.ones(len(tagged_idx), bool)
        is_span_start[1:] = ~is_adjacent | (np.diff(kinds) != 0)
        starts, ends, kinds = (
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
            kinds[is_span_start],
        )
        spans = [[] for _ in self.words.counts]
        span_offsets = np.searchsorted(starts, self.offsets)
        for text_idx in np.flatnonzero(np.diff(span_offsets)):
            span_slice = slice(*span_offsets[text_idx : text_idx + 2])
            bounds = np.searchsorted(
                self.byte_places(text_idx), [starts[span_slice], ends[span_slice]]
            ).tolist()
            spans[text_idx] = list(
                zip([LABELS[kind] for kind in kinds[span_slice]], *bounds)
            )
        return spans

    def graph(self, cues: pd.Index, pattern_labels: np.ndarray) -> TokenGraph:
        """Build the CRF features and edges for the tokens, given the labels from pattern matching."""
        words, (shape, size) = self.words, self._shapes_and_sizes()
        cue_ids = cues.get_indexer(words.hashes) + 1
        punct_before = _MARKS[self.data[words.starts - 1]]
        punct_after = _MARKS[self.data[words.ends]]
        left_context = np.vstack(
            [
                words.neighbours(cue_ids, (-2, -1), outside=0),
                words.neighbours(cue_ids * 8 + punct_after, (-1,), 0),
            ]
        )
        # The second word of a name inherits the left-context cues of the first.
        is_capitalized = shape & _FIRST_CAPITAL > 0
        second_word_idx = 1 + np.flatnonzero(
            (is_capitalized & (cue_ids == 0) & (self.data[words.ends] == ord(" ")))[:-1]
            & is_capitalized[1:]
        )
        left_context[:, second_word_idx] = left_context[:, second_word_idx - 1] * (
            words.starts[second_word_idx] == words.ends[second_word_idx - 1] + 1
        )
        window_features = words.neighbours(
            shape, (-1, 0, 1), outside=256
        ), words.neighbours(size, (-1, 0, 1), outside=126)
        features = np.vstack(
            [
                *window_features,
                left_context,
                cue_ids,
                punct_before * 8 + punct_after,
                pattern_labels,
            ]
        )
        features += sizes_to_offsets(_FEATURE_CARDINALITIES)[:-1, None]

        # Skip edges only link tokens over two bytes that are capitalized or contain a digit, excluding consecutive repeats.
        hashes = words.hashes.view(np.int64)
        text_idx = parent_indices(words.counts)
        is_consecutive_repeat = (
            words.neighbours(hashes, (-1, 1), outside=0) == hashes
        ).any(axis=0)
        skip_candidates = np.flatnonzero(
            (is_capitalized | (shape & _ANY_DIGIT > 0))
            & (words.ends - words.starts > 2)
            & ~is_consecutive_repeat
        )
        # Break the chain at clause boundaries, or every "Later, Tamura" would add evidence that "Later" is a name.
        # Also break it around pattern matches, which are not evidence against an adjacent name.
        chain_breaks = np.flatnonzero(
            np.diff(text_idx)
            | np.diff(pattern_labels)
            | _CLAUSE_ENDS[self.data[words.ends[:-1]]]
        )
        return TokenGraph(
            features,
            chain_breaks,
            *self._twins(skip_candidates, text_idx[skip_candidates])
        )

    def _shapes_and_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's shape bitmask and a size feature that encodes its digit count and length bucket."""
        data, words = self.data, self.words
        lengths = words.ends - words.starts
        shape_bytes = np.flatnonzero(_SHAPE_BITS.take(data))
        token_idx = np.searchsorted(words.ends, shape_bytes, "right")
        in_token = np.append(words.starts, len(data))[token_idx] <= shape_bytes
        shape_bytes = data[shape_bytes[in_token]]
        token_idx = token_idx[in_token]
        first_byte = data[words.starts].astype(int)
        second_byte = data[words.starts + 1]
        shape = (
            _FIRST_CAPITAL
            * _IS_CAPITAL[
                np.where(
                    first_byte >> 5 == 0b110,
                    (first_byte & 31) << 6 | second_byte & 63,
                    first_byte,
                )
            ]
        )
        shape |= _OTHER_LETTER * (
            np.bincount(token_idx, minlength=len(lengths)) < lengths
        )
        np.bitwise_or.at(shape, token_idx, _SHAPE_BITS[shape_bytes].astype(int))
        n_digits = np.bincount(token_idx[_DIGITS[shape_bytes]], minlength=len(lengths))
        return shape, np.minimum(n_digits, 20) * 6 + _LENGTH_BUCKETS.take(
            lengths, mode="clip"
        )

    def _twins(
        self, token_idx: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and group ids of the given tokens that repeat within a text, ignoring case and punctuation."""
        starts = self.words.starts[token_idx]
        lengths = (self.words.ends - self.words.starts)[token_idx]
        buffers = (
            sizes_to_offsets(lengths).astype(np.int32),
            self.data[np.repeat(starts, lengths) + places_of(lengths)],
        )
        raw_tokens = pa.StringArray.from_buffers(
            len(token_idx), *map(pa.py_buffer, buffers)
        )
        normalized_tokens = pc.replace_substring_regex(
            pc.utf8_lower(raw_tokens), "[.@_+/(-]", ""
        )
        group_ids, _ = pd.factorize(
            text_idx << 32 | normalized_tokens.dictionary_encode().indices.to_numpy()
        )
        order = np.argsort(group_ids, kind="stable")
        order = order[np.bincount(group_ids)[group_ids[order]] > 1]
        return token_idx[order], group_ids[order]


@dataclass(frozen=True)
class Tagger:
    """PII tagger holding the cue word hashes, the trained CRF and the minimum probability for tagging a token."""

    cues: pd.Index
    crf: SkipChainCrf
    confidence: float = 0.8

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "Tagger":
        """Train on texts with ground-truth spans, either hand-annotated or from `generate_weak_examples`."""
        texts, true_spans = zip(*examples)
        tokens = _Tokens.of(pa.array(texts, pa.string()))
        labels = tokens.labels(true_spans)
        # Only words that often precede a mention become cue features. Others would overfit the training examples.
        precedes_mention = tokens.words.neighbours(labels, (1, 2), outside=0).any(
            axis=0
        ) & (labels == 0)
        cue_stats = (
            pd.Series(precedes_mention)
            .groupby(tokens.words.hashes)
            .agg(["sum", "mean"])
        )
        cues = (
            cue_stats["sum"][(cue_stats["sum"] >= 5) & (cue_stats["mean"] >= 0.5)]
            .nlargest(_MAX_CUES)
            .index
        )
        graph = tokens.graph(cues, tokens.labels(list(map(pattern_spans, texts))))
        return cls(
            cues,
            SkipChainCrf.fit(graph, labels, (sum(_FEATURE_CARDINALITIES), len(LABELS))),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Detect PII in the full text of each row and return `doc_id` and `spans`.

        Each span has a `kind`, a `start` and exclusive `end` in code points, and a `by_pattern` flag. Spans are
        sorted by kind in `LABELS` order, then by start. CRF spans never share a token with pattern spans.

        Null or empty text has no spans. Null ids and duplicate rows are processed normally. Empty input
        produces empty output.
        """
        spans_udf = make_text_udf(
            self.spans,
            "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>",
        )
        return docs.select("doc_id", spans_udf("text").alias("spans"))

    def spans(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the PII spans for each text in a batch."""
        tokens = _Tokens.of(texts)
        may_match = np.logical_or.reduceat(
            _DIGITS.take(tokens.data) | (tokens.data == ord("@")), tokens.offsets[:-1]
        )
        pattern_matches = [
            pattern_spans(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, may_match)
        ]
        pattern_labels = tokens.labels(pattern_matches)
        marginals = self.crf.marginals(tokens.graph(self.cues, pattern_labels))
        labels = np.zeros_like(pattern_labels)
        pii_idx = np.flatnonzero(
            (marginals[1:].max(axis=0) >= self.confidence) & (pattern_labels == 0)
        )
        labels[pii_idx] = 1 + marginals[1:, pii_idx].argmax(axis=0)
        combined_spans = (
            [(*span, True) for span in regex_spans]
            + [(*span, False) for span in crf_spans]
            for regex_spans, crf_spans in zip(pattern_matches, tokens.spans(labels))
        )
        return pa.array(
            [
                sorted(spans, key=lambda span: (LABELS.index(span[0]), span[1]))
                for spans in combined_spans
            ],
            _SPAN_LIST_TYPE,
        )

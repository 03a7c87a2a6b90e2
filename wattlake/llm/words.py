"""Vectorized word splitting and hashing on Arrow buffers, without allocating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wattlake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    parent_indices,
    places_of,
    mix64,
)
from wattlake.llm.memory import release_free_memory

# Sized so that a chunk's intermediate arrays fit in a CPU core's cache.
_CHUNK_BYTES = 2**18
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_lookup(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


NOT_ASCII = np.arange(256) > 127
NOT_SPACE = ~make_byte_lookup(whitespace)
ALPHANUMERIC = make_byte_lookup(ascii_letters + digits) | NOT_ASCII


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.StringArray]:
    """Yield the texts in consecutive chunks of about `chunk_bytes`, replacing nulls with empty strings.

    Texts are never split, so peak memory depends on the longest one.
    """
    texts = texts.cast(pa.string()).fill_null("")
    chunk_ids = (
        sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // chunk_bytes
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]


def make_text_udf(
    function: Callable[[pa.StringArray], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per text in a chunk."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [function(chunk) for chunk in iter_text_chunks(texts)]
        )
        release_free_memory()
        return results

    return arrow_udf(apply, return_type)


def encode_utf8(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each terminated by a newline, and their offsets."""
    terminated = pc.binary_join_element_wise(texts, "", "\n")
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def encode_lowercase_utf8(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and encode them with `encode_utf8`."""
    return encode_utf8(pc.utf8_lower(texts))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, block_counts)
    block_idx = places_of(block_counts) + 1
    blocks = (
        uint64_view[starts[span_idx] + 8 * block_idx]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - 8 * block_idx, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(blocks + GOLDEN_GAMMA * block_idx.astype(np.uint64)),
        sizes_to_offsets(block_counts)[:-1],
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte spans."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    """The number of words in each text."""

    @classmethod
    def of(cls, texts: pa.StringArray, alphabet: np.ndarray = NOT_SPACE) -> "Words":
        """Extract words as maximal runs of `alphabet` bytes in the lowercased texts."""
        data, offsets = encode_lowercase_utf8(texts)
        return cls.where(data, offsets, alphabet.take(data))

    @classmethod
    def where(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Extract words from the output of `encode_utf8` as maximal runs of bytes set in `word_mask`."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            starts,
            ends,
            hash_spans(data, starts, ends),
            np.diff(np.searchsorted(starts, offsets)),
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every word n-gram and the number of n-grams per text.

        A text with fewer than `n` words yields one n-gram of all its words, even if it is empty.
        """
        padded = np.zeros(len(self.hashes) + n * (len(self.counts) + 1), np.uint64)
        padded[np.arange(len(self.hashes)) + n * parent_indices(self.counts)] = (
            self.hashes
        )
        rolling_hashes = np.zeros(len(padded) - n, np.uint64)
        for shift in range(n):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded[shift : shift + len(rolling_hashes)]
            )
        sizes = np.maximum(self.counts - n + 1, 1)
        return (
            mix64(
                rolling_hashes[
                    np.repeat(sizes_to_offsets(self.counts + n)[:-1], sizes)
                    + places_of(sizes)
                ]
            ),
            sizes,
        )

    def neighbours(
        self, values: np.ndarray, shifts: tuple[int, ...], outside: int
    ) -> np.ndarray:
        """Return one row per shift with each word's lag or lead value, filled with `outside` past text boundaries."""
        max_shift = max(map(abs, shifts))
        positions = np.arange(len(values)) + max_shift * (
            parent_indices(self.counts) + 1
        )
        padded = np.full(len(values) + max_shift * (len(self.counts) + 1), outside)
        padded[positions] = values
        return np.stack([padded[positions + shift] for shift in shifts])


def count_values_per_text(
    text_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, low 32 bits of value) pairs and their counts."""
    pairs, counts = np.unique(
        text_idx << 32 | values.astype(np.uint32), return_counts=True
    )
    return pairs >> 32, pairs.astype(np.int32), counts

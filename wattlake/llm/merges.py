"""Vectorized byte-level BPE merges over batches of words."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from wattlake.llm.arrays import sizes_to_offsets
from wattlake.llm.chunking import flatten_bytes

# Byte-level BPE maps printable bytes to themselves and all other bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_CHARACTERS = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]

_NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: token id `pairs` in rank order, with their merged token ids in `results`."""

    pairs: pd.Index
    results: np.ndarray
    byte_ids: np.ndarray
    """Token id of each byte: row 0 for bytes within a word, row 1 for the final byte."""

    @classmethod
    def of(cls, model: dict) -> "MergeTable | None":
        """Build the table from a tokenizer file's `model` section, or return None if it is not plain byte-level BPE."""
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            return None
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_ids = np.array(
            [
                [vocab.get(character + end, -1) for character in BYTE_CHARACTERS]
                for end in ("", suffix)
            ]
        )
        pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]],
            dtype=np.int64,
        )
        results = np.array(
            [vocab[left + right] for left, right in model["merges"]], np.int32
        )
        return (
            cls(pairs, results, byte_ids.astype(np.int32))
            if byte_ids.min() >= 0 and pairs.is_unique
            else None
        )

    def encode(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode short, non-empty words as packed token ids, merging the leftmost best-ranked pair until none remain.

        Words with the same symbol count are processed as one matrix and move to the next shorter group after each merge.
        """
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        max_length = lengths.max(initial=0)
        encoded = np.full((len(words), max_length), -1, "<i4")
        word_indices = np.zeros(0, int)
        symbols = np.zeros((0, max_length), np.int32)
        ranks = np.zeros((0, max_length), np.uint32)
        for length in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            new_symbols = self.byte_ids[
                [0] * (length - 1) + [1],
                data[offsets[new_indices, None] + np.arange(length)],
            ]
            new_ranks = np.full(new_symbols.shape, _NO_MERGE, np.uint32)
            new_ranks[:, :-1] = self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])
            word_indices, symbols, ranks = map(
                np.concatenate,
                zip(
                    (word_indices, symbols, ranks),
                    (new_indices, new_symbols, new_ranks),
                ),
            )

            merge_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(word_indices)), merge_pos] != _NO_MERGE
            encoded[word_indices[~can_merge], :length] = symbols[~can_merge]
            word_indices, (symbols, ranks) = word_indices[can_merge], self._merged(
                symbols[can_merge], ranks[can_merge], merge_pos[can_merge]
            )
        byte_offsets = (4 * sizes_to_offsets((encoded >= 0).sum(axis=1))).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(words),
            [None, *map(pa.py_buffer, (byte_offsets, encoded[encoded >= 0]))],
        )

    def _merged(
        self, symbols: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at `merge_pos` in each row. `ranks` holds the merge rank of each symbol paired with the next."""
        (n_words, length), rows = symbols.shape, np.arange(len(merge_pos))
        merged_ids = symbols[rows, merge_pos] = self.results[ranks[rows, merge_pos]]
        keep_mask = np.arange(length) != merge_pos[:, None] + 1
        symbols = symbols[keep_mask].reshape(n_words, length - 1)
        ranks = ranks[keep_mask].reshape(n_words, length - 1)
        prev_ids = symbols[rows, merge_pos - 1]
        next_ids = symbols[rows, np.minimum(merge_pos + 1, length - 2)]
        ranks[rows, merge_pos - 1] = np.where(
            merge_pos > 0, self._ranks(prev_ids, merged_ids), _NO_MERGE
        )
        ranks[rows, merge_pos] = np.where(
            merge_pos < length - 2, self._ranks(merged_ids, next_ids), _NO_MERGE
        )
        return symbols, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(pairs.ravel()).astype(np.uint32).reshape(pairs.shape)
        )

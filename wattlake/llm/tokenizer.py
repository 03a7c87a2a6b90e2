"""Encode and decode Arrow arrays, matching a `tokenizers` model. Ids are packed as little-endian 32-bit integers.

Texts are split into words, and each distinct word is encoded once. Words of plain letters have a known
normalized form, so their BPE merges run in NumPy; other words fall back to the model. Each fast path is
enabled only if probing shows that the model's normalizer and pre-tokenizer are compatible with it.
"""

import json
import os
import re
import struct
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattlake.llm.arrays import to_list_array
from wattlake.llm.chunking import flatten_bytes, split_at
from wattlake.llm.merges import BYTE_CHARACTERS, MergeTable
from wattlake.llm.words import make_byte_lookup

_MAX_CACHED_WORDS = 200_000
_MAX_CACHED_WORD_LENGTH = 64

# Latin and Cyrillic letters that are unchanged by Unicode composition and have one-to-one case mappings.
_PLAIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿА-я]"
_PLAIN_WORD_PATTERN = f"^ ?{_PLAIN_LETTER_PATTERN}{{1,32}}$"
_IS_PLAIN_LETTER = np.array(
    [re.match(_PLAIN_LETTER_PATTERN, chr(code)) is not None for code in range(2**11)]
)
_WORD_DELIMITERS = '.,;:!?"()*#$%& \n'

# One character from each class that normalizers and pre-tokenizers treat differently.
_PROBE_CHARACTERS = "aZ7.' \n\té中\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}"

NormalizeFn = Callable[[pa.StringArray], pa.StringArray]


class BatchTokenizer:
    """Per-task tokenizer with a bounded cache for words that fall back to the model."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_str(tokenizer_json)
        self._model.no_truncation()
        self._model.no_padding()
        self._tokens = pa.array(
            map(self._model.id_to_token, range(self._model.get_vocab_size())),
            pa.string(),
        )
        self._cache: dict[str, bytes] = {}
        self.splits_at_spaces = self._splits_at_spaces()
        self._merges = MergeTable.of(json.loads(self._model.to_str())["model"])
        self._normalize = (
            self._plain_normalizer() if self.splits_at_spaces and self._merges else None
        )

    def encode_afresh(self, texts: list[str]) -> list[bytes]:
        """Encode each text to packed ids with the model, bypassing the cache and fast paths."""
        encodings = self._model.encode_batch_fast(texts, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Encode each text to packed ids, word by word if no token can span two words."""
        if not self.splits_at_spaces:
            return pa.array(self.encode_afresh(texts.to_pylist()), pa.binary())
        words = _split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids_per_word = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids_per_word), b""
        )

    def decode(self, packed: pa.BinaryArray) -> pa.StringArray:
        """Decode each sequence of packed ids to text, including special tokens."""
        data, offsets = flatten_bytes(packed)
        ids = data.view("<u4")
        sizes = np.diff(offsets) // 4
        # A model without a decoder joins its tokens with spaces, which Arrow does many times faster.
        if (
            self._model.decoder is None
            and not self._tokens.null_count
            and ids.max(initial=0) < len(self._tokens)
        ):
            return pc.binary_join(to_list_array(self._tokens.take(ids), sizes), " ")
        texts = self._model.decode_batch(
            to_list_array(ids, sizes).to_pylist(), skip_special_tokens=False
        )
        return pa.array(texts, pa.string())

    def _encode_distinct(self, words: pa.StringArray) -> pa.BinaryArray:
        if not self._normalize:
            return self._encode_cached(words.to_pylist())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._merges.encode(self._normalize(words.filter(is_plain)))
        all_ids = pa.concat_arrays(
            [plain_ids, self._encode_cached(words.filter(~is_plain).to_pylist())]
        )
        return all_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _encode_cached(self, words: list[str]) -> pa.BinaryArray:
        packed = list(map(self._cache.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self.encode_afresh([words[i] for i in cache_misses])
        ):
            packed[i] = ids
            if (
                len(self._cache) < _MAX_CACHED_WORDS
                and len(words[i]) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._cache[words[i]] = ids
        return pa.array(packed, pa.binary())

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text. Merges never cross the boundaries of the returned pieces."""
        normalized = (
            self._model.normalizer.normalize_str(text)
            if self._model.normalizer
            else text
        )
        return [
            piece for piece, _ in self._model.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _splits_at_spaces(self) -> bool:
        """Check whether pre-tokenizing word by word matches the whole text, for any characters at word boundaries."""
        if self._model.pre_tokenizer is None:
            return False
        for token in self._model.get_added_tokens_decoder().values():
            is_word_like = re.match(_PLAIN_LETTER_PATTERN, token.content) or set(
                token.content
            ) & set(_WORD_DELIMITERS)
            if is_word_like or token.lstrip or token.rstrip or token.single_word:
                return False
        probe = "".join(
            f"{a}{b}{separator}{c}"
            for a, b, c in product(_PROBE_CHARACTERS, repeat=3)
            for separator in " \n"
        )
        probe += "".join(
            f"a{delimiter}{next_char}"
            for delimiter in _WORD_DELIMITERS
            for next_char in _PROBE_CHARACTERS
        )
        words = _split_words(pa.array([probe])).values.to_pylist()
        return self._pieces(probe) == [
            piece for word in words for piece in self._pieces(word)
        ]

    def _plain_normalizer(self) -> NormalizeFn | None:
        """Detect the model's plain-word normalization: identity, or left-trim and lowercase. Return None otherwise."""
        letters = map(chr, np.flatnonzero(_IS_PLAIN_LETTER))
        probes = [
            word
            for letter in letters
            for word in (f"{letter}a{letter}", f" {letter}Z{letter}")
        ]
        pieces = list(map(self._pieces, probes))
        for normalize in (
            lambda words: words,
            lambda words: pc.utf8_lower(pc.ascii_ltrim(words, " ")),
        ):
            normalized_bytes = (
                word.encode() for word in normalize(pa.array(probes)).to_pylist()
            )
            if pieces == [
                ["".join(BYTE_CHARACTERS[byte] for byte in word)]
                for word in normalized_bytes
            ]:
                return normalize
        return None


def _split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text before a space or line break next to a word, and between a plain word and its trailing delimiter.

    A word keeps its leading space, but not a leading line break.
    """
    data, offsets = flatten_bytes(texts)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    two_byte_starts = np.flatnonzero(data >> 5 == 0b110)
    is_letter[two_byte_starts] = is_letter[two_byte_starts + 1] = _IS_PLAIN_LETTER[
        (data[two_byte_starts] & 31).astype(int) << 6 | data[two_byte_starts + 1] & 63
    ]
    is_visible = is_letter | (data > ord(" ")) & (data <= ord("~"))
    is_line_break = data == ord("\n")

    def has_neighbour(mask: np.ndarray, direction: int) -> np.ndarray:
        """Return whether each byte's previous (-1) or next (1) byte in the same text is set in `mask`."""
        shifted = np.append(False, mask) if direction < 0 else np.append(mask, False)
        shifted[offsets] = False
        return shifted[:-1] if direction < 0 else shifted[1:]

    is_boundary = (is_line_break | (data == ord(" "))) & (
        has_neighbour(is_visible, -1) | has_neighbour(is_letter, 1)
    )
    is_boundary |= (
        has_neighbour(is_letter, -1) & make_byte_lookup(_WORD_DELIMITERS).take(data)
        | has_neighbour(is_line_break, -1) & is_letter
    )
    return split_at(data, offsets, np.flatnonzero(is_boundary))

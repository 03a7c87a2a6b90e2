"""Content-defined chunking, which splits a passage at the same boundaries regardless of its position in a text."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattlake.llm.arrays import sizes_to_offsets, mix64

MIN_CHUNK_BYTES = 64
_WINDOW = 32

# On average, cut before 1 in 32 spaces, or before 1 in 256 characters where there is no space nearby.
_SPACE_CUT_THRESHOLD = 2**32 // 32
_NON_SPACE_CUT_THRESHOLD = 2**32 // 256

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def flatten_bytes(
    values: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of `values`, which must not contain nulls."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary())), b""
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), sizes_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def split_at(
    data: np.ndarray, offsets: np.ndarray, cut_points: np.ndarray
) -> pa.ListArray:
    """Split the output of `flatten_bytes` at `cut_points`, returning a list of non-empty parts for each text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[cut_points] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32), parts
    )


def content_defined_chunks(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into chunks of about 300 bytes, cutting where a 32-byte rolling hash is below a threshold."""
    data, offsets = flatten_bytes(texts)
    is_space = data == ord(" ")
    rolling_hash = _GEAR_TABLE.take(data)
    near_space = is_space.copy()
    # Each step doubles the window covered by the hash at each position.
    for shift in (2**step for step in range(_WINDOW.bit_length() - 1)):
        rolling_hash[shift:] += rolling_hash[:-shift] << np.uint32(shift)
        near_space[shift:] = near_space[shift:] | near_space[:-shift]
    is_cut = is_space & (rolling_hash < _SPACE_CUT_THRESHOLD)
    for pos in np.flatnonzero(~near_space & (rolling_hash < _NON_SPACE_CUT_THRESHOLD)):
        is_cut[pos] = _starts_with_base_character(data[pos : pos + 4].tobytes())

    # Dropping cut points near the start of a text also keeps the previous text out of the hash windows.
    candidates = np.union1d(np.flatnonzero(is_cut), offsets)
    pos_in_text = (
        candidates - offsets[np.searchsorted(offsets, candidates, "right") - 1]
    )
    candidates = candidates[(pos_in_text == 0) | (pos_in_text >= _WINDOW)]
    return split_at(
        data, offsets, candidates[1:][np.diff(candidates) >= MIN_CHUNK_BYTES]
    )


def _starts_with_base_character(data: bytes) -> bool:
    """Check whether `data` starts with a non-combining UTF-8 character.

    Unicode normalization could reorder a combining mark or compose it with the preceding character.
    """
    return data[0] & 0xC0 != 0x80 and not unicodedata.combining(
        data.decode(errors="replace")[0]
    )

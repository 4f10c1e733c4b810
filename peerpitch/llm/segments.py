"""Byte-level BPE encoding with a per-segment cache.

Words repeat heavily in a corpus, and merges never cross pre-token boundaries. Texts are therefore split at positions
where the split pattern is guaranteed to split too. Each distinct segment is encoded once per task, and the token IDs
are gathered with Arrow.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from peerpitch.errors import PeerpitchError
from peerpitch.llm.arrays import to_binary_array, flatten_strings

# Pre-tokenization regex used by byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token IDs are packed as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")

# A task clears its segment cache once the estimated size exceeds this limit.
_MEMO_BYTES = 64 << 20
_BYTES_PER_MEMO_ENTRY = 130

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Bytes that cannot start whitespace. In UTF-8, all non-ASCII whitespace starts with one of the four excluded bytes.
_STARTS_SOLID = np.array(
    [byte > ord(" ") and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


def tokenizer_file(name: str) -> Path:
    """Return the path to a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise PeerpitchError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark spaces that start a pre-token regardless of the preceding text. The mask includes the end position."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & _STARTS_SOLID[data[1:]]
    is_word_start[offsets - 1] = False
    return is_word_start


def segment_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets that preserve pre-tokens: before a word's leading space and after its ASCII letters."""
    is_boundary = word_start_mask(data, offsets)
    is_letter = _IS_LETTER[data]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class SegmentEncoder:
    """Caching text encoder that wraps a function mapping a batch of segments to their packed token IDs."""

    def __init__(self, encode_segments: Callable[[pa.Array], pa.Array]):
        self._encode_segments = encode_segments
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts with per-text offsets."""
        data, offsets = flatten_strings(texts)
        bounds = segment_bounds(data, offsets)
        segments = to_binary_array(data, bounds).dictionary_encode()
        packed_ids, packed_offsets = flatten_strings(
            self._recall(segments.dictionary).take(segments.indices)
        )
        return (
            packed_ids.view(ID),
            packed_offsets[np.searchsorted(bounds, offsets)] // ID.itemsize,
        )

    def forget(self) -> None:
        self._known, self._known_bytes = {}, 0

    def _recall(self, distinct_segments: pa.Array) -> pa.Array:
        if self._known_bytes > _MEMO_BYTES:
            self.forget()
        cache = self._known
        cache_keys = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        if cache_misses := [segment for segment in cache_keys if segment not in cache]:
            segments = pa.array(cache_misses, pa.binary())
            packed_ids = self._encode_segments(segments)
            cache.update(zip(cache_misses, packed_ids.to_numpy(zero_copy_only=False)))
            self._known_bytes += (
                segments.nbytes
                + packed_ids.nbytes
                + _BYTES_PER_MEMO_ENTRY * len(cache_misses)
            )
        return pa.array([cache[segment] for segment in cache_keys], pa.large_binary())

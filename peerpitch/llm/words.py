"""Word tokenization and shingling for a slice of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerpitch.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_strings,
    mix64,
    numbered,
    lengths_to_offsets,
    hash_spans,
)


@dataclass(frozen=True)
class Words:
    """Hashes and positions of words, split on ASCII whitespace with A-Z lowercased.

    ``starts`` and ``ends`` are UTF-8 byte offsets within each word's text, and ``offsets`` delimits each text's words.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, byte_offsets = flatten_strings(pc.ascii_lower(texts))
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_mid_word[byte_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
        offsets = np.searchsorted(starts, byte_offsets)
        text_starts = np.repeat(byte_offsets[:-1], np.diff(offsets))
        return cls(
            hash_spans(data, starts, ends),
            starts - text_starts,
            ends - text_starts,
            offsets,
        )

    def bounds(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of one text's words."""
        word_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.starts[word_slice], self.ends[word_slice]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return an order-sensitive 64-bit hash of every ``size`` consecutive words, and each text's offset into them.

        A text with fewer than ``size`` words produces a single shingle, and a text with no words produces none.
        """
        n_words = np.diff(self.offsets)
        n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
        # Zero-pad each text so that a short text's shingle does not include words from the next text.
        padded_offsets = lengths_to_offsets(n_words + size)
        padded = np.zeros(padded_offsets[-1] + size, np.uint64)
        text_idx, position = numbered(n_words)
        padded[padded_offsets[text_idx] + position] = self.hashes
        shingle_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(size):
            shingle_hashes *= GOLDEN_GAMMA
            shingle_hashes += padded[step : step + len(shingle_hashes)]
        text_idx, position = numbered(n_shingles)
        return mix64(
            shingle_hashes[padded_offsets[text_idx] + position]
        ), lengths_to_offsets(n_shingles)

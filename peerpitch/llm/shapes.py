"""Tokenize texts and extract word shapes, the only features used by the PII tagger.

A token is an alphanumeric run or any other single character except non-newline whitespace. Its shape encodes its case,
digit count or punctuation character, and whether it is adjacent to the previous token. Cue words have dedicated shapes.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerpitch.llm.arrays import (
    lengths_to_offsets,
    map_characters,
    hash_spans,
    hash_strings,
)
from peerpitch.llm.crf import BREAK, CONTEXT_RADIUS

# Context words that indicate or rule out PII, grouped by category.
CUES = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "miss",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "monsieur",
        "madame",
        "sr",
        "sra",
    ),
    "name": ("name", "signed", "regards", "sincerely"),
    "street": ("street", "road", "avenue", "boulevard", "drive", "square"),
    "phone": ("phone", "telephone", "tel", "call", "mobile", "fax"),
    "card": ("card", "visa", "mastercard", "amex"),
    "identity": ("ssn", "passport", "iban"),
    "code": ("version", "order", "isbn", "invoice", "page", "section", "serial"),
    "at": ("at",),
    "dot": ("dot",),
    "domain": ("com", "org", "net", "edu", "gov", "info", "io", "uk"),
    "year": tuple(map(str, range(1900, 2100))),
}

# Character classes. Alphanumeric characters use combinable bit flags, and all others are multiples of _MARK.
_LOWER, _UPPER, _DIGIT, _NOT_HEX, _ZERO, _ONE_OR_TWO, _MARK = (
    1 << bit for bit in range(7)
)
_PUNCTUATION = "\n" + string.punctuation
_MAX_NUMBER_LENGTH = 20

# Shape ID ranges, in order: punctuation, words by case, alphanumeric codes by length and alphabet, numbers, cues.
_WORD_SHAPE_OFFSET = len(_PUNCTUATION) + 1
_CODE_SHAPE_OFFSET = _WORD_SHAPE_OFFSET + 4
_NUMBER_SHAPE_OFFSET = _CODE_SHAPE_OFFSET + 6
_CUE_SHAPE_OFFSET = _NUMBER_SHAPE_OFFSET + 3 * _MAX_NUMBER_LENGTH
N_SHAPES = 2 * (_CUE_SHAPE_OFFSET + len(CUES))


def _classify_character(character: str) -> int:
    if character in string.digits:
        return _DIGIT | _ZERO * (character == "0") | _ONE_OR_TWO * (character in "12")
    if character.isalpha():
        return (_UPPER if character.isupper() else _LOWER) | _NOT_HEX * (
            character not in string.hexdigits
        )
    if character.isspace() and character != "\n":
        return 0
    return _MARK * (
        1
        + (
            _PUNCTUATION.index(character)
            if character in _PUNCTUATION
            else len(_PUNCTUATION)
        )
    )


def _cue_indices(text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return each token's category index in :data:`CUES`, or -1 if it is not a cue word."""
    cue_words = pa.array([word for group in CUES.values() for word in group])
    category_indices = np.append(
        np.repeat(np.arange(len(CUES)), list(map(len, CUES.values()))), -1
    )
    token_hashes = hash_spans(
        np.frombuffer(text.encode("ascii", "replace").lower(), np.uint8), starts, ends
    )
    return category_indices[
        pc.index_in(token_hashes, pa.array(hash_strings(cue_words)))
        .fill_null(-1)
        .to_numpy()
    ]


@dataclass(frozen=True)
class Tokens:
    """Tokens of a batch of newline-joined texts. Offsets are in code points, and ``origins`` holds the text offsets."""

    shapes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        joined_text = ("\n" * CONTEXT_RADIUS).join(["", *texts, ""])
        char_classes = map_characters(joined_text, _classify_character, np.uint16)
        is_alnum = (char_classes > 0) & (char_classes < _MARK)
        continues_token = np.zeros(len(char_classes) + 1, bool)
        continues_token[1:-1] = is_alnum[1:] & is_alnum[:-1]
        starts = np.flatnonzero((char_classes > 0) & ~continues_token[:-1])
        ends = np.flatnonzero((char_classes > 0) & ~continues_token[1:]) + 1

        first_class = char_classes[starts]
        token_flags = np.bitwise_or.reduceat(char_classes, starts)
        is_mixed_case = token_flags & (_LOWER | _UPPER) == _LOWER | _UPPER
        shapes = np.where(
            first_class >= _MARK,
            first_class // _MARK - 1,
            _WORD_SHAPE_OFFSET + (first_class & _UPPER) + is_mixed_case,
        ).astype(np.int16)
        numeric_indices = np.flatnonzero(token_flags & _DIGIT)
        lengths = ends[numeric_indices] - starts[numeric_indices]
        first_class = first_class[numeric_indices]
        token_flags = token_flags[numeric_indices]
        code_shapes = (
            _CODE_SHAPE_OFFSET
            + 2 * np.searchsorted([4, 24], lengths)
            + (token_flags & _NOT_HEX > 0)
        )
        leading_digit_class = np.select(
            [first_class & _ZERO > 0, first_class & _ONE_OR_TWO > 0], [1, 2]
        ) * (lengths <= 4)
        number_shapes = (
            _NUMBER_SHAPE_OFFSET
            + 3 * (np.minimum(lengths, _MAX_NUMBER_LENGTH) - 1)
            + leading_digit_class
        )
        shapes[numeric_indices] = np.where(
            token_flags & (_LOWER | _UPPER), code_shapes, number_shapes
        )
        cue_indices = _cue_indices(joined_text, starts, ends)
        shapes[cue_indices >= 0] = _CUE_SHAPE_OFFSET + cue_indices[cue_indices >= 0]

        is_adjacent = (
            (starts == np.roll(ends, 1))
            & (shapes != BREAK)
            & (np.roll(shapes, 1) != BREAK)
        )
        return cls(
            2 * shapes + is_adjacent,
            starts,
            ends,
            CONTEXT_RADIUS
            + lengths_to_offsets([len(text) + CONTEXT_RADIUS for text in texts]),
        )

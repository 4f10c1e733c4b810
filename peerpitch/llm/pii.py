"""Detect and redact personally identifiable information (PII).

Four regex patterns detect PII with a verifiable format. A conditional random field (CRF) over word shapes covers what
they miss: names after a title, street addresses, national phone numbers, obfuscated email addresses, and card numbers with
an invalid check digit. Both run row by row without a shuffle. Span offsets are in code points, end exclusive.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch.errors import PeerpitchError
from peerpitch.llm.crf import BREAK, ChainModel
from peerpitch.llm.frames import TEXT_EXPR, map_text_column
from peerpitch.llm.shapes import N_SHAPES, Tokens

# (*SKIP) does not change the matches. It prevents retrying a failed match from each later character of the same run.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

MAX_KINDS = 63

_DIGITS = "0123456789"
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


def _passes_luhn(digits: Sequence[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in match.split("."))
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(character) for character in match if character in _DIGITS]
    if kind == "card":
        return 14 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches for each PII kind, skipping those that fail validation."""
    has_digit = any(digit in text for digit in _DIGITS)
    for kind, pattern in PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            matches = pattern.finditer(text)
            yield from (
                Span(kind, *match.span(), True)
                for match in matches
                if _is_valid_match(kind, match[0])
            )


@dataclass(frozen=True)
class PiiTagger:
    """A BIO tagger: tag ``2 * i + 1`` begins a ``kinds[i]`` span and ``2 * i + 2`` continues it. Regex kinds come first."""

    kinds: tuple[str, ...]
    model: ChainModel

    def model_spans(self, texts: Sequence[str]) -> list[list[Span]]:
        tokens = Tokens.of(texts)
        tags = self.model.decode(tokens.shapes)
        kind_ids = (tags - 1) >> 1
        is_continuation = (
            (tags > 0) & (tags % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        )
        first = np.flatnonzero((tags > 0) & ~is_continuation)
        last = np.flatnonzero((tags > 0) & ~np.roll(is_continuation, -1))
        rows = np.searchsorted(tokens.origins, tokens.starts[first], "right") - 1
        starts = tokens.starts[first] - tokens.origins[rows]
        ends = tokens.ends[last] - tokens.origins[rows]
        spans: list[list[Span]] = [[] for _ in texts]
        for row, kind_id, start, end in zip(
            rows, kind_ids[first], starts.tolist(), ends.tolist()
        ):
            spans[row].append(Span(self.kinds[kind_id], start, end, False))
        return spans

    def spans(self, texts: Sequence[str]) -> Iterator[list[Span]]:
        """Yield each text's regex spans plus the model spans not contained in any of them, sorted by start and kind."""
        for text, predicted_spans in zip(texts, self.model_spans(texts)):
            pattern_spans = sorted(
                find_pattern_spans(text), key=lambda span: span.start
            )
            starts, max_ends = [span.start for span in pattern_spans], [
                0,
                *accumulate((span.end for span in pattern_spans), max),
            ]
            extra_spans = [
                span
                for span in predicted_spans
                if span.end > max_ends[bisect_right(starts, span.start)]
            ]
            yield sorted(
                pattern_spans + extra_spans,
                key=lambda span: (span.start, self.kinds.index(span.kind)),
            )


def _encode_tagged_sequence(
    text: str, spans: Sequence[dict], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    tokens = Tokens.of([text])
    starts = tokens.starts - tokens.origins[0]
    in_text = (starts >= 0) & (starts < len(text))
    shapes = tokens.shapes[in_text]
    starts = starts[in_text]
    tags = np.zeros(in_text.sum(), np.int64)
    for span in spans:
        token_indices = np.flatnonzero(
            (starts >= span["start"]) & (starts < span["end"]) & (shapes != BREAK)
        )
        tags[token_indices] = 2 * kinds.index(span["kind"]) + 2
        tags[token_indices[:1]] -= 1
    return shapes, tags


def train_tagger(
    labelled: DataFrame, max_examples: int = 4000, max_characters: int = 2000
) -> PiiTagger:
    """Train a tagger on sentences with a ``text`` and ``spans`` of ``kind``, ``start`` and ``end``.

    Samples up to ``max_examples`` sentences no longer than ``max_characters``. Null ``spans`` mean the sentence has no
    PII, and spans with a null field are dropped. Without training data, only the regex patterns apply.
    """
    valid_spans_expr = "filter(spans, span -> span.kind IS NOT NULL AND span.start < span.end) AS spans"
    sentences = labelled.selectExpr(f"{TEXT_EXPR} AS text", valid_spans_expr).filter(
        f"length(text) <= {max_characters}"
    )
    examples = (
        sentences.sort(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
        .to_pylist()
    )
    labelled_kinds = {
        span["kind"] for example in examples for span in example["spans"] or ()
    }
    kinds = (*PATTERNS, *sorted(labelled_kinds - PATTERNS.keys()))
    if len(kinds) > MAX_KINDS:
        raise PeerpitchError(
            f"the labels name more than {MAX_KINDS} kinds of personal data"
        )
    sequences = [
        _encode_tagged_sequence(example["text"], example["spans"] or (), kinds)
        for example in examples
    ]
    return PiiTagger(kinds, ChainModel.fit(sequences, N_SHAPES, 2 * len(kinds) + 1))


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a ``pii`` column of possibly overlapping spans, each with ``kind``, ``start``, ``end`` and ``by_pattern``."""

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(tagger.spans(texts.to_pylist())), pa.list_(_SPAN_ARROW_TYPE)
        )

    return docs.withColumn("pii", map_text_column(docs, detect_spans, _SPANS_SCHEMA))


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. Null texts stay null.
    """

    def redact_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        return pa.array(
            list(map(_redact_text, texts, tagger.spans(texts))), pa.string()
        )

    return docs.withColumn(
        "text",
        F.when(
            F.col("text").isNotNull(), map_text_column(docs, redact_batch, "string")
        ),
    )

"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters share the same hash functions, so a slot holds one bit per
language, and the AND of an n-gram's slots is a bitmask of the languages that contain it. A text is assigned to the
language that matches the most n-grams, after correcting for each filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch.errors import PeerpitchError
from peerpitch.functions.sql import aliased_columns, literal_list, map_lookup
from peerpitch.llm.arrays import (
    GOLDEN_GAMMA,
    to_struct_array,
    flatten_strings,
    mix64,
    lengths_to_offsets,
    map_characters,
)
from peerpitch.llm.frames import (
    TEXT_EXPR,
    Columns,
    map_text_column,
    flat_map_texts,
    sample,
    with_text_results,
)
from peerpitch.staging import materialize, share_out

UNDETERMINED = "und"

# Every worker holds the filters in memory. Training fails if it exceeds these limits rather than overfilling a filter.
MAX_LANGUAGES = 1024
MAX_MODEL_BYTES = 512 << 20

_LONGEST_GRAM = 4
_SPACE = ord(" ")
_PREDICTION = "lang_pred string, score double"

# Exclude an n-gram from a language if another uses it over this many times as often, as with quoted foreign text.
_FOREIGN_FACTOR = 5

# Eight filters share a plane, with 16 slots per n-gram of the largest. This keeps false positive rates within 0.5%.
_N_PROBES, _SLOTS_PER_GRAM = 3, 16
_PAGE_SLOTS = 1 << 12
_LOW_HALF = (1 << 32) - 1

_POSITIONS_AT_ONCE = 1 << 15
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _SPACE


def _hash_n_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (text indices, hashes) for all n-grams that contain a letter.

    Texts are first normalized to lowercase words separated by single spaces.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = map_characters("".join(padded), _normalize_character, np.uint32)
    offsets = lengths_to_offsets(list(map(len, padded)))
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]
    text_indices = np.repeat(np.arange(len(padded), dtype=np.int32), np.diff(offsets))[
        keep_mask
    ]
    for start in range(0, len(code_points), _POSITIONS_AT_ONCE):
        block = slice(start, start + _POSITIONS_AT_ONCE + _LONGEST_GRAM - 1)
        chars = code_points[block].astype(np.uint64)
        text_idx = text_indices[block]
        hashes = np.ones(_POSITIONS_AT_ONCE, np.uint64)
        for shift in range(min(_LONGEST_GRAM, len(chars))):
            n = min(_POSITIONS_AT_ONCE, len(chars) - shift)
            hashes = hashes[:n] * GOLDEN_GAMMA + chars[shift : shift + n]
            is_valid = (
                text_idx[:n] == text_idx[shift : shift + n]
                if shift
                else chars[:n] != _SPACE
            )
            yield text_idx[:n][is_valid], mix64(hashes[is_valid])


def _bloom_positions(hashes: np.ndarray) -> list[np.ndarray]:
    """Compute each n-gram's probe positions by double hashing, as 32-bit fractions that scale to any plane size."""
    return [hashes + probe * (hashes >> 32) & _LOW_HALF for probe in range(_N_PROBES)]


def _count_n_grams(batch: pa.RecordBatch) -> Columns:
    languages = batch["lang"].dictionary_encode()
    lang_indices = languages.indices.to_numpy()
    partial_counts = [
        pa.table({"lang": lang_indices[text_idx], "gram": hashes.view(np.int64)})
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([([], "count_all")])
        for text_idx, hashes in _hash_n_grams(batch["text"])
    ]
    counts = (
        pa.concat_tables(partial_counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("count_all", "sum")])
    )
    lang_idx, gram, n = (
        counts[name].to_numpy() for name in ("lang", "gram", "count_all_sum")
    )
    return {"lang": languages.dictionary.take(lang_idx), "gram": gram, "n": n}


@dataclass(frozen=True)
class LanguageModel:
    """Bloom filters for a set of languages, with language ``i`` stored in bit ``i % 8`` of ``planes[i // 8]``.

    ``false_hit_rates[i]`` is the filter's false positive rate. ``usual_scores[i]`` is the expected score of an unseen
    text in that language, which is low for languages with a large alphabet.
    """

    languages: tuple[str, ...]
    planes: Sequence[np.ndarray]
    false_hit_rates: np.ndarray
    usual_scores: Sequence[float]

    @classmethod
    def of(
        cls, expected_scores: dict[str, float], planes: Sequence[np.ndarray]
    ) -> "LanguageModel":
        filters = (planes[i // 8] & 1 << i % 8 for i in range(len(expected_scores)))
        fill_ratios = np.array([np.count_nonzero(bits) / len(bits) for bits in filters])
        return cls(
            tuple(expected_scores),
            planes,
            fill_ratios**_N_PROBES,
            tuple(expected_scores.values()),
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        hits = np.zeros((len(texts), len(self.planes), 8))
        n_grams = np.zeros(len(texts))
        for text_idx, hashes in _hash_n_grams(texts):
            if not len(text_idx):
                continue
            rows, bin_offsets, probes = (
                slice(text_idx[0], text_idx[-1] + 1),
                (text_idx - text_idx[0]).astype(np.int64) << 8,
                _bloom_positions(hashes),
            )
            for plane_idx, plane in enumerate(self.planes):
                slots = ((probe * len(plane) >> 32).view(np.int64) for probe in probes)
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=bin_offsets[-1] + 256
                ).reshape(-1, 256)
                hits[rows, plane_idx] += mask_counts @ _BITS_OF_BYTE
            n_grams[rows] += mask_counts.sum(axis=1)

        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(n_grams, 1)[:, None]
        )
        corrected_rates = np.maximum(hit_rates - self.false_hit_rates, 0) / np.maximum(
            1 - self.false_hit_rates, 1e-9
        )
        scores = np.column_stack(
            [np.where(n_grams[:, None] > 0, corrected_rates, -1), np.zeros(len(texts))]
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )


def _build_bloom_planes(
    grams: DataFrame, plane_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Build the planes by inserting each ``gram`` into the filter of language ``number``. Tasks fill them by page."""

    def build_page(key: tuple, bits: pa.Table) -> pa.Table:
        page = np.zeros(_PAGE_SLOTS, np.uint8)
        np.bitwise_or.at(
            page, bits["slot"].to_numpy(), 1 << bits["bit"].to_numpy().astype(np.uint8)
        )
        return pa.table({"page": [key[0].as_py()], "masks": [page.tobytes()]})

    plane_offsets = lengths_to_offsets(plane_sizes)
    offset_expr, size_expr = (
        f"array({literal_list(values)})[int(number div 8)]"
        for values in (plane_offsets, plane_sizes)
    )
    probe_exprs = (
        f"((gram & {_LOW_HALF}) + {n} * shiftrightunsigned(gram, 32)) & {_LOW_HALF}"
        for n in range(_N_PROBES)
    )
    pages = (
        grams.selectExpr("number", f"explode(array({', '.join(probe_exprs)})) AS probe")
        .selectExpr(
            "number % 8 AS bit",
            f"{offset_expr} + shiftright(probe * {size_expr}, 32) AS slot",
        )
        .selectExpr(
            f"slot div {_PAGE_SLOTS} AS page", f"slot % {_PAGE_SLOTS} AS slot", "bit"
        )
        .groupBy("page")
        .applyInArrow(build_page, "page bigint, masks binary")
        .toArrow()
    )
    slots = np.zeros((plane_offsets[-1] // _PAGE_SLOTS, _PAGE_SLOTS), np.uint8)
    for batch in pages.to_batches():
        slots[batch["page"].to_numpy()] = flatten_strings(batch["masks"])[0].reshape(
            -1, _PAGE_SLOTS
        )
    return np.split(slots.ravel(), plane_offsets[1:-1])


def train_language_model(
    labelled_docs: DataFrame, texts_per_language: int = 1000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, using at most ``texts_per_language`` distinct texts per language.

    Rows with no letters, or whose language is null or ``und``, are ignored. Spark counts the n-grams and populates the
    filters, and each plane is sized for the n-grams it must hold. A language's expected score is a leave-one-out
    estimate: the fraction of n-gram occurrences that the filter would still match if that occurrence were held out.
    """
    training_df = labelled_docs.selectExpr(
        "string(lang) AS lang", f"{TEXT_EXPR} AS text"
    ).filter(f"lang != '{UNDETERMINED}'")
    sampled_df = share_out(
        sample(training_df, "text", "lang", texts_per_language), "text"
    )
    partial_counts = flat_map_texts(
        sampled_df, _count_n_grams, "lang string, gram bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(*aliased_columns(n="sum(n)"))
    )
    totals_df = counts.groupBy("lang").agg(
        *aliased_columns(n="sum(n)", n_distinct="count(1)")
    )
    totals = totals_df.sort("lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise PeerpitchError(f"the labels name more than {MAX_LANGUAGES} languages")

    if not totals:
        return LanguageModel.of({}, [np.zeros(1, np.uint8)])
    max_grams_per_plane = (
        max(total.n_distinct for total in totals[start : start + 8])
        for start in range(0, len(totals), 8)
    )
    plane_sizes = [
        -(-_SLOTS_PER_GRAM * n_distinct // _PAGE_SLOTS) * _PAGE_SLOTS
        for n_distinct in max_grams_per_plane
    ]
    if sum(plane_sizes) > MAX_MODEL_BYTES:
        raise PeerpitchError(
            f"the filters would take {sum(plane_sizes) >> 20} MiB; lower texts_per_language"
        )

    native_grams = materialize(
        counts.selectExpr(
            "gram",
            "n",
            f"{map_lookup('lang', {total.lang: i for i, total in enumerate(totals)})} AS number",
            f"n / {map_lookup('lang', {total.lang: total.n for total in totals})} AS rate",
        )
        .selectExpr("*", "max(rate) OVER (PARTITION BY gram) AS top_rate")
        .filter(f"rate * {_FOREIGN_FACTOR} >= top_rate")
        .select("number", "gram", "n")
    )
    leave_one_out_hits = dict(
        native_grams.groupBy("number")
        .agg(*aliased_columns(n_known="sum(if(n > 1, n, 0))"))
        .collect()
    )
    expected_scores = {
        total.lang: leave_one_out_hits.get(i, 0) / total.n
        for i, total in enumerate(totals)
    }
    return LanguageModel.of(
        expected_scores, _build_bloom_planes(native_grams, plane_sizes)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams found in the predicted language.

    Ties are broken alphabetically. Texts with no letters are labelled ``und`` with a score of 0, as are all texts if
    the model has no languages.
    """
    return with_text_results(docs, model.predict, _PREDICTION)


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score_ratio: float = 0.4,
) -> DataFrame:
    """Keep the rows predicted to be in one of ``languages``, which defaults to all languages in the model.

    A text must score above ``min_score_ratio`` times its language's expected score. The threshold is relative so that
    languages with more n-grams than any sample can cover are not held to the scores of small alphabets.
    """
    prediction = map_text_column(docs, model.predict, _PREDICTION)
    expected_scores = zip(model.languages, model.usual_scores)
    thresholds = {
        lang: min_score_ratio * score
        for lang, score in expected_scores
        if languages is None or lang in languages
    }
    threshold_map = F.expr(
        f"map({literal_list(value for entry in thresholds.items() for value in entry)})"
    ).cast("map<string, double>")
    return docs.filter(
        prediction["score"] > F.try_element_at(threshold_map, prediction["lang_pred"])
    )

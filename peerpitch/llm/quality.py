"""A compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. A text's *gain* is the number of bytes saved per input
byte by compressing with the good dictionary instead of the bad one. Logistic regression maps the gain to a probability.

The labelled texts are split into folds, and each fold gets a pair of dictionaries trained on the other folds. The
regression is fitted to the out-of-fold gains, and a text is scored by its mean gain across the same pairs.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch.llm.arrays import flatten_strings, matrix_to_list_array
from peerpitch.llm.frames import TEXT_EXPR, semi_join, map_text_column, sample
from peerpitch.operators.groups import top_n_per_group
from peerpitch.staging import materialize

log = logging.getLogger(__name__)

# Compress in blocks: a dictionary only helps at the start of a stream, so gain would otherwise decay with text length.
BLOCK_BYTES = 1024

_DICTIONARY_BYTES = 1 << 14
_COMPRESSION_LEVEL = 3

# Each dictionary pair trains on all folds but one. With few labels, using only half would miss whole categories of bad text.
_N_FOLDS = 4

# Text length in bytes at which the gain and the class prior are weighted equally.
_TRUSTED_BYTES = 64


def _build_dictionary(blocks: Sequence[bytes]) -> bytes:
    """Train a dictionary on the blocks, or concatenate them if they all fit within the dictionary size."""
    if sum(map(len, blocks)) <= _DICTIONARY_BYTES:
        log.warning(
            "%d labelled blocks are too few to train a dictionary on, and serve as one whole",
            len(blocks),
        )
        return b"".join(blocks)
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, list(blocks), k=64, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


@dataclass(frozen=True)
class Dictionaries:
    bad: bytes
    good: bytes

    @classmethod
    def of(cls, blocks: Sequence[dict]) -> "Dictionaries":
        return cls(
            *(
                _build_dictionary(
                    [row["block"] for row in blocks if row["quality"] == label]
                )
                for label in (0, 1)
            )
        )

    def gains(self, texts: pa.Array) -> np.ndarray:
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.bad, self.good)
        )
        data, offsets = flatten_strings(texts)
        bytes_saved = np.zeros(len(texts))
        for row, text in enumerate(map(memoryview, np.split(data, offsets[1:-1]))):
            blocks = (
                text[start : start + BLOCK_BYTES]
                for start in range(0, len(text), BLOCK_BYTES)
            )
            bytes_saved[row] = sum(
                len(compress_bad(block)) - len(compress_good(block)) for block in blocks
            )
        return bytes_saved / np.maximum(np.diff(offsets), 1)


def _calibration_features(gains: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    length_weight = n_bytes / (n_bytes + _TRUSTED_BYTES)
    return np.column_stack([100 * gains * length_weight, length_weight])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class QualityModel:
    """A logistic quality model. ``prior`` is the log-odds for an empty text, and ``weights`` are the feature coefficients."""

    folds: Sequence[Dictionaries]
    prior: float
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        gains = np.mean(
            [dictionaries.gains(texts) for dictionaries in self.folds], axis=0
        )
        features = _calibration_features(gains, np.diff(flatten_strings(texts)[1]))
        return pa.array(_sigmoid(self.prior + (features * self.weights).sum(axis=1)))


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights with damped Newton steps, fixing the intercept at the log-odds of the labels."""
    intercept = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(len(weights))
    for _ in range(100):
        probabilities = _sigmoid(intercept + features @ weights)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        weights += 0.5 * np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - ridge @ weights
        )
    return weights


def _sample_blocks(texts: DataFrame, n: int) -> list[dict]:
    """Sample up to ``n`` blocks per label, round-robin across texts from varying offsets so long texts do not dominate."""
    blocks = (
        texts.selectExpr(
            "*",
            "binary(text) AS bytes",
            f"int(ceil(octet_length(text) / {BLOCK_BYTES})) AS n_blocks",
        )
        .filter("n_blocks > 0")
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS place")
        .selectExpr(
            "quality",
            "fold",
            "draw",
            "pmod(place + pmod(draw, n_blocks), n_blocks) AS turn",
            f"substring(bytes, place * {BLOCK_BYTES} + 1, {BLOCK_BYTES}) AS block",
        )
    )
    sampled = top_n_per_group(
        blocks, ["quality"], ["turn", "draw"], n, "number"
    ).select("quality", "number", "fold", "block")
    return (
        sampled.toArrow()
        .sort_by([("quality", "ascending"), ("number", "ascending")])
        .to_pylist()
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 2000,
    blocks_per_label: int = 4000,
) -> QualityModel:
    """Train on up to ``docs_per_label`` documents per class, where ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1.

    Each dictionary is built from at most ``blocks_per_label`` blocks. Labels that are null or match no document are
    ignored, and duplicate texts count once. With no labels, every text scores 0.5. A document with both labels counts
    once in each class, like a disagreement between two annotators.
    """
    labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )
    labels = materialize(semi_join(labels, docs.select("doc_id")).distinct())
    n_bad, n_good = labels.selectExpr(
        "count_if(quality = 0)", "count_if(quality = 1)"
    ).first()
    texts = materialize(
        docs.select("doc_id", "text")
        .join(
            F.broadcast(sample(labels, "doc_id", "quality", docs_per_label)), "doc_id"
        )
        .selectExpr("quality", f"{TEXT_EXPR} AS text")
        .distinct()
        .selectExpr(
            "*", "xxhash64(text) AS draw", f"pmod(hash(text), {_N_FOLDS}) AS fold"
        )
    )
    blocks = _sample_blocks(texts, blocks_per_label)
    fold_dictionaries = [
        Dictionaries.of([block for block in blocks if block["fold"] != fold])
        for fold in range(_N_FOLDS)
    ]

    def compute_fold_gains(batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.column_stack(
                [dictionaries.gains(batch) for dictionaries in fold_dictionaries]
            )
        )

    out_of_fold_gain = map_text_column(texts, compute_fold_gains, "array<double>")[
        F.col("fold")
    ]
    calibration_rows = sorted(
        texts.select(out_of_fold_gain, F.octet_length("text"), "quality").collect()
    )
    gains, n_bytes, quality = np.array(calibration_rows, float).reshape(-1, 3).T
    weights = _calibrate(_calibration_features(gains, n_bytes), quality)
    return QualityModel(
        fold_dictionaries, float(np.log((n_good + 1) / (n_bad + 1))), weights
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the text is good. Empty texts get the class prior."""
    return docs.withColumn("score", map_text_column(docs, model.scores, "double"))

"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by its *recipe*: the ordered list of its chunk IDs.
Two texts are equal if and only if their recipes are, so aggregations and joins use recipes instead of the full text.

A chunk's ID is its fingerprint, after verifying that all chunks with that fingerprint have the same bytes. On a hash
collision, each distinct content is assigned a variant number that becomes part of the ID.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from peerpitch import settings
from peerpitch.functions.sql import aliased_columns
from peerpitch.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    to_struct_array,
    sliding_uint64,
    flatten_strings,
    numbered,
)
from peerpitch.llm.frames import (
    Columns,
    semi_join,
    anti_join,
    find_duplicate_keys,
    flat_map_texts,
    split_by_key_validity,
    with_text_results,
)
from peerpitch.staging import lookup, materialize_with_metrics, spill

_WINDOW_BYTES = 8
_BYTES_PER_BROADCAST_KEY = 48


def _slice_buffer(data: np.ndarray, bounds: np.ndarray) -> list[memoryview]:
    view, bounds = memoryview(data), bounds.tolist()
    return [view[start:end] for start, end in zip(bounds, bounds[1:])]


def _sha256_digests(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [sha256(text).digest() for text in _slice_buffer(data, offsets)], pa.binary()
    )


@dataclass(frozen=True)
class Chunker:
    """Splits ASCII-lowercased texts into chunks of about ``mean_bytes``, wherever a rolling hash is below a threshold.

    Lowering ``fingerprint_bits`` causes more collisions to resolve but never changes the deduplication result.
    """

    mean_bytes: int = 1024
    fingerprint_bits: int = 64

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk boundaries of all texts. Chunks are capped at eight times the mean size."""
        hashes = (
            sliding_uint64(data)[: max(len(data) - _WINDOW_BYTES, 0)] * GOLDEN_GAMMA
        )
        window_starts = np.flatnonzero(hashes <= (2**64 - 1) // self.mean_bytes)
        within_text = (
            window_starts + _WINDOW_BYTES
            < offsets[np.searchsorted(offsets, window_starts, "right")]
        )
        candidates = np.union1d(window_starts[within_text] + _WINDOW_BYTES, offsets)
        cut_points = np.union1d(
            candidates[1:][np.diff(candidates) >= self.mean_bytes // 8], offsets
        )
        max_chunk_bytes = 8 * self.mean_bytes
        segment_idx, chunk_idx = numbered(-(-np.diff(cut_points) // max_chunk_bytes))
        return np.append(
            cut_points[segment_idx] + chunk_idx * max_chunk_bytes, len(data)
        )

    def fingerprints(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        hashes = np.fromiter(
            map(xxh3_64_intdigest, _slice_buffer(data, bounds)), np.uint64
        )
        return (hashes >> (64 - self.fingerprint_bits)).view(np.int64)

    def recipes(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(pc.ascii_lower(texts))
        bounds = self.bounds(data, offsets)
        recipe = to_list_array(
            self.fingerprints(data, bounds), np.searchsorted(bounds, offsets)
        )
        return to_struct_array(digest=_sha256_digests(data, offsets), recipe=recipe)

    def chunks(self, batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_strings(pc.ascii_lower(batch["text"]))
        bounds = self.bounds(data, offsets)
        text_idx, chunk_idx = numbered(np.diff(np.searchsorted(bounds, offsets)))
        return {
            "digest": _sha256_digests(data, offsets).take(text_idx),
            "place": chunk_idx,
            "fingerprint": self.fingerprints(data, bounds),
            "content": to_binary_array(data, bounds),
        }


def _find_fingerprint_collisions(recipes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the fingerprints that map to more than one distinct content.

    This is the only step that shuffles content, once per distinct chunk per task. A fingerprint that occurs once cannot
    collide, so its chunk is filtered out before the shuffle if the repeated fingerprints are few enough to broadcast.
    """
    fingerprints = recipes.selectExpr("explode(recipe) AS fingerprint")
    duplicate_keys, metrics = materialize_with_metrics(
        find_duplicate_keys(fingerprints, "fingerprint"), n_keys="count(1)"
    )
    if metrics["n_keys"] * _BYTES_PER_BROADCAST_KEY <= settings.BROADCAST_BYTES.of(
        recipes.sparkSession
    ):
        chunks = semi_join(chunks, F.broadcast(duplicate_keys))
    return spill(
        find_duplicate_keys(
            chunks.select("fingerprint", "content").distinct(), "fingerprint"
        )
    )


def build_chunk_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each row's ``doc_id``, the SHA-256 ``digest`` of its text, and its chunk IDs.

    The IDs consist of the fingerprints in ``recipe`` and, for those that collide, the variant numbers in ``variants``.
    """
    schema = "digest binary, recipe array<bigint>"
    recipes = spill(
        with_text_results(docs.select("doc_id", "text"), chunker.recipes, schema).drop(
            "text"
        )
    )
    schema = "digest binary, place int, fingerprint bigint, content binary"
    chunks = flat_map_texts(docs.select("text"), chunker.chunks, schema)
    collisions = _find_fingerprint_collisions(recipes, chunks)
    empty_variants = F.array().cast("array<int>")
    if collisions.isEmpty():
        return recipes.withColumn("variants", empty_variants)

    colliding_chunks = spill(semi_join(chunks, lookup(collisions)).distinct())
    variant_expr = (
        "row_number() OVER (PARTITION BY fingerprint ORDER BY content) AS variant"
    )
    variants = (
        colliding_chunks.join(
            lookup(
                colliding_chunks.select("fingerprint", "content")
                .distinct()
                .selectExpr("*", variant_expr)
            ),
            ["fingerprint", "content"],
        )
        .groupBy("digest")
        .agg(
            *aliased_columns(
                variants="sort_array(collect_list(struct(place, variant))).variant"
            )
        )
    )
    return recipes.join(lookup(variants), "digest", "left").withColumn(
        "variants", F.coalesce("variants", empty_variants)
    )


def exact_duplicate_groups(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are ASCII-lowercased before they are compared and hashed. The largest ID in each group is kept. Duplicate rows
    each count towards the group size and get the same result. A null ID is kept only if all IDs in its group are null.
    """
    recipes = build_chunk_recipes(docs, chunker)
    group_keys = ["recipe", "variants"]
    groups = (
        recipes.groupBy(*group_keys)
        .agg(*aliased_columns(last_id="max(doc_id)", n_rows="count(1)"))
        .filter("n_rows > 1")
    )
    return recipes.join(lookup(groups), group_keys, "left").selectExpr(
        "doc_id",
        "coalesce(last_id, doc_id) AS keep_id",
        "coalesce(n_rows, 1) AS group_size",
        "doc_id <=> coalesce(last_id, doc_id) AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Drop duplicate documents and repeated rows. Rows whose ID is null or maps to several texts are retained."""
    valid_docs, invalid_docs = split_by_key_validity(docs)
    duplicate_ids = (
        exact_duplicate_groups(valid_docs, chunker).filter("NOT kept").select("doc_id")
    )
    return anti_join(valid_docs, lookup(duplicate_ids)).union(invalid_docs)

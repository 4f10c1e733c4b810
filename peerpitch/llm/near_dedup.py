"""Near-duplicate grouping with banded MinHash LSH, without materializing all pairs in a bucket.

1. Documents with identical shingle sets are linked to the one with the smallest id, which represents them from then on.
2. In each bucket, the document with the smallest id is the *pivot* and the rest are its *followers*. Each follower is
   compared with the pivot, first by signature and then on the full shingle sets. This resolves a near-duplicate cluster
   of any size in linear time.
3. If a bucket's followers still span several components, those outside the largest component are compared with all the
   others, in tiles of bounded size. Each tile returns only a spanning forest of the edges it finds.

As a result, two documents that share a bucket and meet the threshold always end up in the same component, and no other
pairs are linked directly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch.functions.sql import aliased_columns
from peerpitch.llm.components import connected_components
from peerpitch.llm.frames import (
    HotKeys,
    semi_join,
    anti_join,
    split_by_key_validity,
    with_text_results,
)
from peerpitch.llm.minhash import MinHash
from peerpitch.settings import IntSetting
from peerpitch.staging import lookup, spill

# Approximate number of shingles per tile side. Each document adds a fixed overhead, which also bounds the document count.
TILE_SHINGLES = IntSetting("spark.peerpitch.llm.tileShingles", 1 << 19)
_SHINGLES_PER_DOCUMENT = 512


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    return with_text_results(docs, minhash.sketches, schema).drop("text")


def _assign_bucket_pivots(sketches: DataFrame) -> DataFrame:
    """Return a row per ``bucket`` and follower ``doc_id``, with the bucket's smallest id as ``pivot``."""
    members = sketches.selectExpr("doc_id", "n_shingles", "explode(buckets) AS bucket")
    shared_buckets = (
        members.groupBy("bucket")
        .agg(*aliased_columns(pivot="min(doc_id)", n_docs="count(1)"))
        .filter("n_docs > 1")
    )
    return members.join(lookup(shared_buckets.drop("n_docs")), "bucket").filter(
        "doc_id > pivot"
    )


def _verify_pivot_edges(
    followers: DataFrame, features: DataFrame, minhash: MinHash
) -> DataFrame:
    candidates = followers.select("doc_id", "pivot").distinct()
    hot_keys = HotKeys.of(candidates, ["pivot"])

    def join_features(pairs: DataFrame, column: str) -> DataFrame:
        # Join the pivot side last so that its data is not shuffled once per follower.
        docs = features.selectExpr("doc_id", f"{column} AS own")
        pivots = features.select("doc_id", column)
        return hot_keys.join(
            pairs.select("doc_id", "pivot").join(docs, "doc_id"),
            pivots.toDF("pivot", "other"),
            "doc_id",
        )

    def is_near_duplicate(shingles: pa.Array, other: pa.Array) -> pa.Array:
        return minhash.confirm(shingles, other)

    match_count_expr = "size(filter(own, (minimum, place) -> minimum = other[place]))"
    pairs = join_features(candidates, "signature")
    pairs = join_features(
        pairs.filter(f"{match_count_expr} >= {minhash.min_agreement}"), "shingles"
    )
    return pairs.filter(
        F.arrow_udf(is_near_duplicate, "boolean")("own", "other")
    ).select("doc_id", "pivot")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _tiles(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Assign documents to tiles, each keyed by a ``bucket`` and a pair of blocks, ``low`` and ``high``.

    A bucket's largest component is its *core*. Non-core documents fill the first blocks and core documents the rest.
    Two core blocks are never paired. Buckets that contain the same documents are deduplicated.
    """
    shingles_per_block = TILE_SHINGLES.of(followers.sparkSession)
    members = _with_component(followers, components)
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .agg(
            *aliased_columns(
                weight=f"sum(n_shingles + {_SHINGLES_PER_DOCUMENT})",
                roll="bit_xor(xxhash64(doc_id))",
            )
        )
        .groupBy("bucket")
        .agg(
            *aliased_columns(
                core="max_by(component, weight)",
                n_core_blocks=f"ceil(max(weight) / {shingles_per_block})",
                n_stray_blocks=f"ceil((sum(weight) - max(weight)) / {shingles_per_block})",
                roll="bit_xor(roll)",
            )
        )
        .filter("n_stray_blocks > 0")
        .dropDuplicates(["roll"])
    )
    block_expr = "if(in_core, n_stray_blocks, 0) + pmod(xxhash64(doc_id), if(in_core, n_core_blocks, n_stray_blocks))"
    paired_blocks_expr = (
        "sequence(0L, n_stray_blocks + if(in_core, 0, n_core_blocks) - 1)"
    )
    return (
        members.join(lookup(unresolved_buckets), "bucket")
        .selectExpr("*", "component = core AS in_core")
        .selectExpr(
            "bucket",
            "doc_id",
            "component",
            f"{block_expr} AS block",
            f"explode({paired_blocks_expr}) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _spanning_edges(source: np.ndarray, other: np.ndarray) -> pa.Table:
    """Reduce the edges ``(source[i], other[i])`` to a spanning forest that links each non-root node to its root."""
    nodes = np.union1d(source, other)
    source = np.searchsorted(nodes, source)
    other = np.searchsorted(nodes, other)
    roots = np.arange(len(nodes))
    while len(source):
        np.minimum.at(roots, np.maximum(source, other), np.minimum(source, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[source] != roots[other]
        source = roots[source[is_unmerged]]
        other = roots[other[is_unmerged]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.table(
        {"node": nodes[is_non_root], "component": nodes[roots[is_non_root]]}
    )


def _find_edges_within_tiles(
    tiles: DataFrame, features: DataFrame, minhash: MinHash
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        (batch,) = tile.combine_chunks().to_batches()
        sides = (
            batch.filter(pc.equal(batch["block"], batch[side]))
            for side in ("low", "high")
        )
        return _spanning_edges(*minhash.links_between(*sides))

    grouped = tiles.join(features, "doc_id").groupBy("bucket", "low", "high")
    return grouped.applyInArrow(find_tile_edges, "node bigint, component bigint")


def _compute_sketches_and_components(
    docs: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sketches = spill(_compute_sketches(docs, minhash))
    non_empty = sketches.filter("n_shingles > 0")
    duplicates = (
        non_empty.groupBy("digest")
        .agg(*aliased_columns(original="min(doc_id)", n_docs="count(1)"))
        .filter("n_docs > 1")
    )
    non_empty = non_empty.join(lookup(duplicates.drop("n_docs")), "digest", "left")
    exact_match_edges = non_empty.filter("original < doc_id").select(
        "doc_id", "original"
    )

    followers = spill(
        _assign_bucket_pivots(non_empty.filter("original IS NULL OR original = doc_id"))
    )
    candidate_ids = lookup(
        followers.selectExpr("explode(array(doc_id, pivot)) AS doc_id").distinct()
    )
    schema = "signature array<tinyint>, shingles binary"
    features = spill(
        with_text_results(
            semi_join(docs, candidate_ids), minhash.evidence, schema
        ).drop("text")
    )

    components = connected_components(_verify_pivot_edges(followers, features, minhash))
    tile_edges = _find_edges_within_tiles(
        _tiles(followers, components), features, minhash
    )
    return sketches, connected_components(
        components.union(tile_edges).union(exact_match_edges)
    )


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component of near duplicates, and that document is the one kept.
    A text with no words matches nothing. Duplicate rows count as one document. Rows whose id is null or maps to several
    texts have no usable key, so each is kept as its own component.
    """
    valid_docs, invalid_key_docs = split_by_key_validity(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    sketches, components = _compute_sketches_and_components(valid_docs, minhash)
    return _with_component(
        sketches.union(_compute_sketches(invalid_key_docs, minhash)), components
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of the documents that :func:`near_duplicate_groups` marks as kept."""
    valid_docs, invalid_key_docs = split_by_key_validity(docs)
    _, components = _compute_sketches_and_components(valid_docs, minhash)
    return anti_join(valid_docs, lookup(components.selectExpr("node AS doc_id"))).union(
        invalid_key_docs
    )

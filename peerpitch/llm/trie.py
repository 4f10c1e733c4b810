"""Build a prefix trie of conversations to measure the potential savings from prefix caching or tree batching.

Turns are hashed to 128-bit digests before the shuffle. Conversations are range-partitioned by path and ID to avoid
skew, so a common prefix or a heavily duplicated conversation is spread across many shards. Each shard computes its
local nodes in one pass, and partial counts for the few :mod:`~peerpitch.llm.skeleton` nodes are summed afterwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerpitch.functions.sql import aliased_columns, sum_exprs
from peerpitch.llm.frames import TEXT_EXPR
from peerpitch.llm.skeleton import (
    DIGEST_BYTES,
    NODE_PARTS_SCHEMA,
    Skeleton,
    iter_shard_nodes,
    shared_turns,
)
from peerpitch.operators.groups import over_clause
from peerpitch.settings import IntSetting
from peerpitch.staging import lookup, materialize, materialize_with_metrics, spill

# Target number of turns per shard. Does not affect results.
SHARD_TURNS = IntSetting("spark.peerpitch.llm.shardTurns", 1 << 20)

_NODES_PER_BATCH = 10_000
_COUNT_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS, "n_words"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of turns, shared by the conversations that start with it.

    ``nodes`` has one row per node, keyed by its minimum ``conv_id`` and its ``depth``. Each row also has
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, and the ``n_words`` of the prefix's last turn.
    Two columns aggregate over the subtree, including the node itself: ``n_leaves`` counts the leaf nodes, and
    ``saved_tokens`` is the sum of ``(n_convs - 1) * n_words``.

    ``endings`` lists the conversations that end at each node in ``ended_ids``, sorted ascending. A node with many such
    conversations may have multiple rows, with non-overlapping ID ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def _clean_turns(turns_df: DataFrame) -> DataFrame:
    role_expr = "coalesce(make_valid_utf8(string(role)), '') AS role"
    return turns_df.selectExpr(
        "bigint(conv_id) AS conv_id", "turn", role_expr, f"{TEXT_EXPR} AS text"
    ).where("conv_id IS NOT NULL")


def with_turn_depth(turns_df: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``depth``, ``role`` and ``text``. Join to nodes to get each node's last turn."""
    depth_expr = f"bigint(row_number() {over_clause(['conv_id'], ['turn', 'role', 'text'])}) AS depth"
    return _clean_turns(turns_df).selectExpr("conv_id", depth_expr, "role", "text")


def _build_paths(turns_df: DataFrame, conversations_df: DataFrame | None) -> DataFrame:
    """Build each conversation's ``path`` and per-turn ``n_words``. Text is only shuffled when needed to break ties."""
    turns_df = _clean_turns(turns_df)
    duplicate_keys_df = (
        turns_df.groupBy(*aliased_columns(tied_id="conv_id", tied_turn="turn"))
        .count()
        .where("count > 1")
        .drop("count")
    )
    digest_expr = f"unhex(left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * DIGEST_BYTES}))"
    n_words_expr = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"
    step_expr = f"struct(turn, if(tied_id IS NULL, NULL, struct(role, text)), {digest_expr} AS digest, {n_words_expr} AS n_words)"
    flagged_turns_df = turns_df.join(
        lookup(duplicate_keys_df),
        F.expr("conv_id = tied_id AND turn <=> tied_turn"),
        "left",
    )
    steps_df = flagged_turns_df.selectExpr("conv_id", f"{step_expr} AS step")
    if conversations_df is not None:
        conv_ids_df = conversations_df.selectExpr("bigint(conv_id) AS conv_id").where(
            "conv_id IS NOT NULL"
        )
        steps_df = steps_df.unionByName(conv_ids_df, allowMissingColumns=True)
    return (
        steps_df.groupBy("conv_id")
        .agg(*aliased_columns(steps="sort_array(collect_list(step))"))
        .selectExpr(
            "conv_id",
            "unhex(array_join(transform(steps, step -> hex(step.digest)), '')) AS path",
            "steps.n_words",
        )
    )


def _range_partition_paths(paths_df: DataFrame) -> DataFrame:
    """Range-partition and sort the paths into shards.

    Range boundaries are sampled, so the result is materialized to keep both downstream reads consistent.
    """
    spark = paths_df.sparkSession
    paths_df, metrics = materialize_with_metrics(
        paths_df, n_turns="coalesce(sum(size(n_words) + 1), 0)"
    )
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        -(-metrics["n_turns"] // SHARD_TURNS.of(spark)),
    )
    partitioned_df = paths_df.repartitionByRange(
        n_shards, "path", "conv_id"
    ).sortWithinPartitions("path", "conv_id")
    return materialize(
        partitioned_df.selectExpr(
            "spark_partition_id() AS shard", "path", "conv_id", "n_words"
        )
    )


def _build_skeleton(shards_df: DataFrame) -> Skeleton:
    """Build the skeleton from each shard's first and last paths.

    Each range ends at a sampled row, so only the last shard can be empty and adjacent shards have consecutive IDs.
    """

    @F.arrow_udf("int")
    def common_prefix_depth(left_paths: pa.Array, right_paths: pa.Array) -> pa.Array:
        return pa.array(
            map(shared_turns, left_paths.to_pylist(), right_paths.to_pylist()),
            pa.int32(),
        )

    shard_ranges_df = shards_df.groupBy("shard").agg(
        *aliased_columns(first="min(path)", last="max(path)")
    )
    boundaries_df = (
        shard_ranges_df.join(
            shard_ranges_df.selectExpr("shard - 1 AS shard", "first AS next").hint(
                "merge"
            ),
            "shard",
        )
        .withColumns(
            {
                "common_depth": common_prefix_depth("first", "last"),
                "depth": common_prefix_depth("last", "next"),
            }
        )
        .selectExpr(
            "shard",
            "common_depth",
            "depth",
            f"length(last) = {DIGEST_BYTES} * depth AS was_leaf",
        )
    )
    return Skeleton.of(boundary[1:] for boundary in sorted(boundaries_df.collect()))


def _build_node_parts(shards_df: DataFrame) -> DataFrame:
    skeleton_broadcast = shards_df.sparkSession.sparkContext.broadcast(
        _build_skeleton(shards_df)
    )
    schema = to_arrow_schema(StructType.fromDDL(NODE_PARTS_SCHEMA))

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard_id, shard_rows in groupby(rows, itemgetter(0)):
            node_parts = iter_shard_nodes(
                skeleton_broadcast.value, shard_id, (row[1:] for row in shard_rows)
            )
            while batch_rows := list(islice(node_parts, _NODES_PER_BATCH)):
                yield pa.record_batch(list(zip(*batch_rows)), schema)

    return spill(shards_df.mapInArrow(build_partition_nodes, NODE_PARTS_SCHEMA))


def build_prefix_trie(
    turns_df: DataFrame, conversations_df: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from conversation turns with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Turns are ordered by ``turn`` (nulls first), with ties broken by role and then text. A null role or text is treated
    as an empty string, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are ignored.
    ``conversations_df`` may supply additional IDs, and a conversation with no turns ends at the root. If there are no
    conversations, the trie has no nodes. Each conversation is shuffled as a single row of 20 bytes per turn,
    regardless of text length.
    """
    node_parts_df = _build_node_parts(
        _range_partition_paths(_build_paths(turns_df, conversations_df))
    )
    local_nodes_df = node_parts_df.where("skeleton_node IS NULL")
    partial_nodes_df = node_parts_df.where("skeleton_node IS NOT NULL")
    skeleton_nodes_df = partial_nodes_df.groupBy(
        "skeleton_node", "skeleton_parent", "depth", "n_words"
    ).agg(*aliased_columns(conv_id="min(conv_id)", **sum_exprs(_COUNT_COLUMNS)))
    conv_id_lookup_df = lookup(
        skeleton_nodes_df.selectExpr("skeleton_node AS number", "conv_id AS name")
    )
    resolved_nodes_df = (
        local_nodes_df.where("skeleton_parent IS NOT NULL")
        .select(*skeleton_nodes_df.columns)
        .union(skeleton_nodes_df)
        .join(conv_id_lookup_df, F.expr("skeleton_parent = number"), "left")
        .withColumnRenamed("name", "parent_conv_id")
    )
    skeleton_endings_df = partial_nodes_df.join(
        conv_id_lookup_df, F.expr("skeleton_node = number")
    ).select("name", "depth", "ended_ids")
    return PrefixTrie(
        local_nodes_df.where("skeleton_parent IS NULL")
        .select(*_NODE_COLUMNS)
        .union(resolved_nodes_df.select(*_NODE_COLUMNS)),
        local_nodes_df.select("conv_id", "depth", "ended_ids")
        .union(skeleton_endings_df)
        .where("size(ended_ids) > 0"),
    )

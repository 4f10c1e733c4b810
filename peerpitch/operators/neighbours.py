"""k-nearest-neighbour search over the percentile profiles in a pool, avoiding all-pairs comparison in large pools.

A pool is partitioned with a k-d tree until each cell fits in one task. Each probe (query profile) first searches its
own cell, where the distance to its k-th neighbour gives a radius that must contain all true neighbours. It then
searches the few cells with the nearest bounding boxes, which completes an approximate search. An exact search also
covers the remaining cells within the updated radius. A pool that fits in one task is a single cell.

An approximate search first runs an exact search on a sample to find how many cells reach :data:`TARGET_RECALL`.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerpitch import settings
from peerpitch.functions.sql import aliased_columns, literal
from peerpitch.keys import PLAYER_SEASON_KEYS, POOL_KEYS
from peerpitch.operators.groups import Groups, top_n_per_group, over_clause
from peerpitch.staging import lookup, materialize, share_out, spill

DISTANCE_DECIMALS = 6

_RECORD_KEY = [*POOL_KEYS, "player_id"]
_PAIRS_SCHEMA = """competition_id bigint, season_id bigint, position_group string, player_id bigint,
    similar_competition_id bigint, similar_player_id bigint, distance double, place int"""
_NEIGHBOUR_ORDER = ["distance", "similar_player_id", "similar_competition_id"]

# Distances this close may tie after rounding, and ties go to the lower id, so every search radius is padded.
_DISTANCE_TOLERANCE = 10.0 ** (1 - DISTANCE_DECIMALS)
_PROBES_PER_BLOCK = 256
# The number of probes that one shard of a cell handles, as a multiple of the maximum cell size.
_CELLS_PER_SHARD = 4

# The maximum number of cells, including its own, that a probe searches initially.
INITIAL_SEARCH_CELLS = 8
# The fraction of a sample's true neighbours that an approximate search must find.
TARGET_RECALL = 0.95
_RECALL_SAMPLE_SIZE = 500


def _to_profile_matrix(records: pa.Table) -> np.ndarray:
    return (
        records["profile"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(records.num_rows, -1)
    )


def _shortlist_candidates(
    probes: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return probe indices, candidate indices and distances for the pairs that may be among a probe's ``k`` nearest.

    A matrix product finds these pairs quickly but loses some precision, so their distances are recomputed directly.
    """
    if not (probes.num_rows and candidates.num_rows):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    probe_matrix = _to_profile_matrix(probes)
    candidate_matrix = _to_profile_matrix(candidates)
    probe_ids = probes["player_id"].to_numpy()
    candidate_ids = candidates["player_id"].to_numpy()
    kth, pairs = min(k, len(candidate_matrix)) - 1, []
    for start in range(0, len(probe_matrix), _PROBES_PER_BLOCK):
        block = probe_matrix[start : start + _PROBES_PER_BLOCK]
        sq_distances = (
            (block**2).sum(axis=1)[:, None]
            - 2 * block @ candidate_matrix.T
            + (candidate_matrix**2).sum(axis=1)
        )
        sq_distances[probe_ids[start : start + len(block), None] == candidate_ids] = (
            np.inf
        )
        radius = (
            np.sqrt(np.abs(np.partition(sq_distances, kth, axis=1)[:, kth]))
            + 10 * _DISTANCE_TOLERANCE
        )
        pairs.append(np.argwhere(sq_distances < radius[:, None] ** 2) + [start, 0])
    probe_idx, candidate_idx = np.concatenate(pairs).T
    return (
        probe_idx,
        candidate_idx,
        np.linalg.norm(
            probe_matrix[probe_idx] - candidate_matrix[candidate_idx], axis=1
        ).round(DISTANCE_DECIMALS),
    )


def _find_k_nearest(probes: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest candidates for each probe, excluding records of the same player."""
    probe_idx, candidate_idx, distances = _shortlist_candidates(probes, candidates, k)
    player_ids, competition_ids = (
        candidates[name].to_numpy()[candidate_idx]
        for name in ("player_id", "competition_id")
    )
    order = np.lexsort((competition_ids, player_ids, distances, probe_idx))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(probe_idx, probe_idx[order])
    top_k_idx = order[ranks <= k]
    return pa.table(
        {
            **{name: probes[name].take(probe_idx[top_k_idx]) for name in _RECORD_KEY},
            "similar_competition_id": competition_ids[top_k_idx],
            "similar_player_id": player_ids[top_k_idx],
            "distance": distances[top_k_idx],
            "place": ranks[ranks <= k].astype(np.int32),
        }
    )


def _build_kd_tree(
    candidates: DataFrame, pool_keys: list[str], leaf_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Repeatedly split cells with more than ``leaf_size`` candidates at the mean of their highest-variance axis.

    Returns the candidates with their ``cell``, a path of 0s and 1s, and the bounding boxes of each level's cells.
    """
    axes = range(candidates.selectExpr("size(profile)").first()[0])
    axis_stats = {
        name: f"array({', '.join(f'{function}(get(profile, {axis}))' for axis in axes)})"
        for name, function in {
            "low": "min",
            "high": "max",
            "mean": "avg",
            "spread": "var_pop",
        }.items()
    }
    pending = candidates.selectExpr("*", "'' AS cell")
    leaves = []
    levels = []
    while True:
        boxes = lookup(
            pending.groupBy(*pool_keys, "cell")
            .agg(*aliased_columns(n_candidates="count(1)", **axis_stats))
            .selectExpr(
                "*", "int(array_position(spread, array_max(spread))) - 1 AS axis"
            )
            .selectExpr(
                *pool_keys,
                "cell",
                "low",
                "high",
                "axis",
                # Rounding may push the mean to either bound; both child cells must still be non-empty.
                "greatest(get(low, axis), if(get(mean, axis) < get(high, axis), get(mean, axis), NULL)) AS cut",
                f"n_candidates <= {leaf_size} OR get(low, axis) = get(high, axis) AS is_leaf",
            )
        )
        levels.append(boxes)
        with_boxes = pending.join(boxes, [*pool_keys, "cell"])
        leaves.append(
            with_boxes.filter("is_leaf").selectExpr(*_RECORD_KEY, "profile", "cell")
        )
        children = with_boxes.filter("NOT is_leaf").selectExpr(
            *_RECORD_KEY, "profile", "cell || int(get(profile, axis) > cut) AS cell"
        )
        pending = spill(children)
        if pending.isEmpty():
            return materialize(reduce(DataFrame.unionByName, leaves)), levels


def _find_cells_to_search(
    probes: DataFrame,
    levels: list[DataFrame],
    pool_keys: list[str],
    max_cells: int | None = None,
) -> DataFrame:
    """Traverse the tree to the leaves within each probe's ``radius``, keeping only the nearest ``max_cells`` if set."""
    axis_distances = "transform(profile, (x, axis) -> greatest(get(low, axis) - x, x - get(high, axis), 0D))"
    # A probe that has reached a leaf joins to no box on deeper levels, so it keeps its cell and distance.
    sq_box_distance = f"if(is_leaf IS NULL, away, aggregate({axis_distances}, 0D, (total, gap) -> total + gap * gap)) AS away"
    frontier = probes.selectExpr("*", "'' AS cell", "0D AS away")
    for boxes in levels:
        reachable = frontier.join(boxes, [*pool_keys, "cell"], "left").selectExpr(
            *probes.columns, "cell", "is_leaf", sq_box_distance
        )
        reachable = reachable.filter("away <= radius * radius")
        if max_cells:
            reachable = top_n_per_group(
                reachable, PLAYER_SEASON_KEYS, ["away", "cell"], max_cells, "nearness"
            )
        child_cells = "explode(if(NOT is_leaf, array(cell || '0', cell || '1'), array(cell))) AS cell"
        frontier = reachable.selectExpr(*probes.columns, child_cells, "away")
    return frontier


def _with_search_radius(probes: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    radius = (
        f"coalesce(distance + {literal(_DISTANCE_TOLERANCE)}, double('inf')) AS radius"
    )
    kth_distances = neighbours.filter(f"place = {k}").select(
        *PLAYER_SEASON_KEYS, "distance"
    )
    return probes.join(kth_distances, PLAYER_SEASON_KEYS, "left").selectExpr(
        *probes.columns, radius
    )


def _search_cells(
    probes: DataFrame, candidates: DataFrame, pool_keys: list[str], k: int
) -> DataFrame:
    """Search each probe's ``cell``. To limit skew, a cell with many probes is replicated and its probes are salted."""
    cell_keys = [*pool_keys, "cell"]
    probes_per_shard = _CELLS_PER_SHARD * settings.CELL_ROWS.of(probes.sparkSession)
    probes = probes.selectExpr(*_RECORD_KEY, "profile", "cell")
    shard_counts = lookup(
        probes.groupBy(*cell_keys).agg(
            *aliased_columns(n_shards=f"1 + count(1) div {probes_per_shard}")
        )
    )
    salted_probes = probes.join(shard_counts, cell_keys).selectExpr(
        "*", "pmod(xxhash64(competition_id, player_id), n_shards) AS shard"
    )
    replicated_candidates = candidates.join(shard_counts, cell_keys).selectExpr(
        "*", "explode(sequence(0, n_shards - 1)) AS shard"
    )
    salted_probes, replicated_candidates = (
        share_out(df.toDF(*df.columns), *cell_keys, "shard")
        for df in (salted_probes, replicated_candidates)
    )
    return (
        salted_probes.groupBy(*cell_keys, "shard")
        .cogroup(replicated_candidates.groupBy(*cell_keys, "shard"))
        .applyInArrow(
            lambda left, right: _find_k_nearest(left, right, k), _PAIRS_SCHEMA
        )
    )


def _tune_search_cell_count(
    probes: DataFrame,
    candidates: DataFrame,
    levels: list[DataFrame],
    pool_keys: list[str],
    k: int,
) -> int:
    """Double the cell count from :data:`INITIAL_SEARCH_CELLS` until a probe sample reaches :data:`TARGET_RECALL`."""
    hashed_sample = (
        probes.selectExpr("*", f"xxhash64({', '.join(_RECORD_KEY)}) AS lot")
        .orderBy("lot")
        .limit(_RECALL_SAMPLE_SIZE)
    )
    sample = spill(hashed_sample.drop("lot"))
    neighbours = _search_cells(
        spill(_find_cells_to_search(sample, levels, pool_keys)),
        candidates,
        pool_keys,
        k,
    )
    candidate_cells = candidates.selectExpr(
        *pool_keys,
        "competition_id AS similar_competition_id",
        "player_id AS similar_player_id",
        "cell",
    )
    ground_truth = spill(
        top_n_per_group(
            neighbours.drop("place"), PLAYER_SEASON_KEYS, _NEIGHBOUR_ORDER, k, "place"
        )
        .join(
            candidate_cells, [*pool_keys, "similar_competition_id", "similar_player_id"]
        )
        .join(sample.select(*PLAYER_SEASON_KEYS, "home"), PLAYER_SEASON_KEYS)
    )

    def count_misses(max_cells: int) -> int:
        searched_cells = _find_cells_to_search(sample, levels, pool_keys, max_cells)
        return (
            ground_truth.filter("cell <> home")
            .join(searched_cells, [*PLAYER_SEASON_KEYS, "cell"], "left_anti")
            .count()
        )

    max_cells, max_misses = (
        INITIAL_SEARCH_CELLS,
        (1 - TARGET_RECALL) * ground_truth.count(),
    )
    while count_misses(max_cells) > max_misses:
        max_cells *= 2
    return max_cells


def find_nearest_profiles(
    profiles: DataFrame,
    pool_keys: Sequence[str] = tuple(POOL_KEYS),
    k: int = 5,
    exact: bool = True,
) -> DataFrame:
    """For each row of ``build_percentile_profiles``, return the ``k`` nearest records of other players in its pool.

    Distance is Euclidean, rounded to six decimals, and ties go to the lower player id. If ``exact`` is false, each
    record searches only as many of its nearest cells as a sample of all records needs to reach :data:`TARGET_RECALL`.
    """
    pool_keys = list(pool_keys)
    pools = Groups.measure(
        profiles.selectExpr(*_RECORD_KEY, "profile"), pool_keys, settings.CELL_ROWS
    )
    records = pools.rows
    if not pools.oversized:
        grouped_by_pool = share_out(records, *pool_keys).groupBy(*pool_keys)
        return grouped_by_pool.applyInArrow(
            lambda group: _find_k_nearest(group, group, k), _PAIRS_SCHEMA
        )

    # Among identical profiles only the k + 1 lowest ids can be a neighbour, so drop the rest from the candidates.
    duplicate_rank = (
        f"dense_rank() {over_clause([*pool_keys, 'profile'], ['player_id'])} AS copy_no"
    )
    pruned_records = materialize(
        records.selectExpr("*", duplicate_rank)
        .filter(f"copy_no <= {k + 1}")
        .drop("copy_no")
    )
    candidates, levels = _build_kd_tree(
        pruned_records, pool_keys, settings.CELL_ROWS.of(profiles.sparkSession)
    )

    profile_cells = materialize(
        candidates.select(*pool_keys, "profile", "cell").distinct()
    )
    probes = materialize(records.join(profile_cells, [*pool_keys, "profile"]))
    own_cell_neighbours = materialize(_search_cells(probes, candidates, pool_keys, k))

    def refine_neighbours(
        neighbours: DataFrame, cells_to_search: DataFrame
    ) -> DataFrame:
        new_neighbours = _search_cells(
            cells_to_search.filter("cell <> home"), candidates, pool_keys, k
        )
        return top_n_per_group(
            neighbours.unionByName(new_neighbours).drop("place"),
            PLAYER_SEASON_KEYS,
            _NEIGHBOUR_ORDER,
            k,
            "place",
        )

    probes = probes.withColumnRenamed("cell", "home")
    probes_with_radius = _with_search_radius(probes, own_cell_neighbours, k)
    max_cells = (
        INITIAL_SEARCH_CELLS
        if exact
        else _tune_search_cell_count(
            probes_with_radius, candidates, levels, pool_keys, k
        )
    )
    nearest_cells = _find_cells_to_search(
        probes_with_radius, levels, pool_keys, max_cells
    )
    probes = spill(
        nearest_cells.groupBy(*probes.columns).agg(
            *aliased_columns(near="collect_list(cell)")
        )
    )
    approx_neighbours = refine_neighbours(
        own_cell_neighbours, probes.selectExpr("*", "explode(near) AS cell")
    )
    if not exact:
        return approx_neighbours
    approx_neighbours = materialize(approx_neighbours)
    remaining_cells = _find_cells_to_search(
        _with_search_radius(probes, approx_neighbours, k), levels, pool_keys
    ).filter("NOT array_contains(near, cell)")
    return refine_neighbours(approx_neighbours, remaining_cells)

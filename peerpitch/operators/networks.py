"""PageRank on each team's pass network for a season."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerpitch import metrics, settings
from peerpitch.functions.sql import aliased_columns, literal
from peerpitch.keys import TEAM_SEASON_KEYS
from peerpitch.operators.events import deduplicate_events
from peerpitch.operators.groups import Groups
from peerpitch.staging import lookup, spill

DAMPING_FACTOR = 0.85

_NODE_KEY = [*TEAM_SEASON_KEYS, "player_id"]
_CENTRALITY_SCHEMA = """competition_id bigint, season_id bigint, team_id bigint, player_id bigint,
    passes_made bigint, passes_received bigint, centrality double"""


def build_pass_edges(events: DataFrame) -> DataFrame:
    """Count the completed passes from each player to each other player, per team and season."""
    completed_passes = events.filter(
        f"{metrics.COMPLETED_PASS} AND player_id <> pass_recipient_id"
    )
    return (
        deduplicate_events(completed_passes, *_NODE_KEY, "pass_recipient_id")
        .groupBy(*_NODE_KEY, "pass_recipient_id")
        .agg(*aliased_columns(n_passes="count(1)"))
    )


def _run_pagerank_in_tasks(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run PageRank by power iteration, processing each network in memory within a single task."""

    def compute_pagerank(network: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [network["player_id"].to_numpy(), network["pass_recipient_id"].to_numpy()]
        )
        player_ids, node_idx = np.unique(endpoints, return_inverse=True)
        (passer_idx, recipient_idx), pass_counts, n = (
            np.split(node_idx, 2),
            network["n_passes"].to_numpy(),
            len(player_ids),
        )
        made, received = (
            np.bincount(idx, pass_counts, n).astype(np.int64)
            for idx in (passer_idx, recipient_idx)
        )
        edge_weights = damping * pass_counts / made[passer_idx]
        centrality, delta = np.full(n, 1 / n), np.inf
        while delta > tolerance:
            contributions = np.bincount(
                recipient_idx, centrality[passer_idx] * edge_weights, n
            )
            next_centrality = contributions + (1 - contributions.sum()) / n
            centrality, delta = (
                next_centrality,
                np.abs(next_centrality - centrality).sum(),
            )
        key_columns = {
            name: pa.repeat(network[name][0], n) for name in TEAM_SEASON_KEYS
        }
        return pa.table(
            {
                **key_columns,
                "player_id": player_ids,
                "passes_made": made,
                "passes_received": received,
                "centrality": centrality,
            }
        )

    return edges.groupBy(*TEAM_SEASON_KEYS).applyInArrow(
        compute_pagerank, _CENTRALITY_SCHEMA
    )


def _run_pagerank_with_joins(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run PageRank with distributed joins and aggregations, for networks too large for a single task."""
    nodes = (
        edges.selectExpr(
            *TEAM_SEASON_KEYS,
            "stack(2, player_id, n_passes, 0L, pass_recipient_id, 0L, n_passes) AS (player_id, made, received)",
        )
        .groupBy(*_NODE_KEY)
        .agg(*aliased_columns(passes_made="sum(made)", passes_received="sum(received)"))
    )
    node_counts = nodes.groupBy(*TEAM_SEASON_KEYS).agg(
        *aliased_columns(n_players="count(1)")
    )
    ranks = spill(
        nodes.join(lookup(node_counts), TEAM_SEASON_KEYS).selectExpr(
            "*", "1 / n_players AS centrality"
        )
    )
    while True:
        non_dangling_mass = ranks.groupBy(*TEAM_SEASON_KEYS).agg(
            *aliased_columns(followed="sum(if(passes_made > 0, centrality, 0))")
        )
        contributions = (
            edges.join(ranks, _NODE_KEY)
            .groupBy(*TEAM_SEASON_KEYS, *aliased_columns(player_id="pass_recipient_id"))
            .agg(*aliased_columns(passed_on="sum(centrality * n_passes / passes_made)"))
        )
        next_centrality = f"{literal(damping)} * coalesce(passed_on, 0) + (1 - {literal(damping)} * followed) / n_players"
        ranks = spill(
            ranks.join(lookup(non_dangling_mass), TEAM_SEASON_KEYS)
            .join(contributions, _NODE_KEY, "left")
            .selectExpr(
                *nodes.columns,
                "n_players",
                f"{next_centrality} AS centrality",
                f"abs({next_centrality} - centrality) AS change",
            )
        )
        deltas = ranks.groupBy(*TEAM_SEASON_KEYS).agg(
            *aliased_columns(change="sum(change)")
        )
        if deltas.filter(f"change > {literal(tolerance)}").isEmpty():
            return ranks.drop("n_players", "change")


def compute_pass_centrality(
    edges: DataFrame, damping: float = DAMPING_FACTOR, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each player's PageRank from :func:`build_pass_edges` output. Centralities sum to 1 per network.

    A network has converged when the L1 change in its centralities between iterations is at most ``tolerance``.
    """
    networks = Groups.measure(edges, TEAM_SEASON_KEYS)
    if not networks.oversized:
        return _run_pagerank_in_tasks(networks.rows, damping, tolerance)
    edges_with_count = networks.totals(n_links="1")
    fits_in_task = f"n_links <= {settings.GROUP_ROWS.of(edges.sparkSession)}"
    return _run_pagerank_in_tasks(
        edges_with_count.filter(fits_in_task), damping, tolerance
    ).unionByName(
        _run_pagerank_with_joins(
            spill(edges_with_count.filter(f"NOT {fits_in_task}")), damping, tolerance
        )
    )

"""Expected threat (xT): the probability that possession in a pitch zone ends in a goal (Karun Singh, 2019)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerpitch import metrics
from peerpitch.functions import pitch
from peerpitch.functions.sql import aliased_columns, sum_exprs
from peerpitch.keys import PLAYER_SEASON_KEYS
from peerpitch.operators.events import deduplicate_events
from peerpitch.staging import lookup, materialize

CELL_YARDS = 10

_N_GRID_ROWS = pitch.WIDTH // CELL_YARDS
_N_GRID_CELLS = _N_GRID_ROWS * (pitch.LENGTH // CELL_YARDS)
_GRID_SCHEMA = "competition_id bigint, cell_x int, cell_y int, n_actions bigint, n_moves bigint, n_goals bigint, threat double"


def _cell_index_expr(location_col: str) -> str:
    return f"{pitch.cell_x(location_col, CELL_YARDS)} * {_N_GRID_ROWS} + {pitch.cell_y(location_col, CELL_YARDS)}"


def _solve_threat_grid(counts: pa.Table) -> pa.Table:
    start, end, n_actions, n_goals = (
        counts[name].to_numpy()
        for name in ("start_cell", "end_cell", "n_actions", "n_goals")
    )
    cell_actions, cell_goals = (
        np.bincount(start, weights, _N_GRID_CELLS).astype(np.int64)
        for weights in (n_actions, n_goals)
    )
    transitions = np.zeros((_N_GRID_CELLS, _N_GRID_CELLS), np.int64)
    transitions[start[end >= 0], end[end >= 0]] = n_actions[end >= 0]

    # The minimal solution is 0 for cells with no path to a goal; on the remaining cells the solution is unique.
    reaches_goal = cell_goals > 0
    while (frontier := ~reaches_goal & transitions[:, reaches_goal].any(axis=1)).any():
        reaches_goal |= frontier
    threat = np.zeros(_N_GRID_CELLS)
    threat[reaches_goal] = np.linalg.solve(
        np.diag(cell_actions[reaches_goal])
        - transitions[np.ix_(reaches_goal, reaches_goal)],
        cell_goals[reaches_goal],
    )

    active_cells = np.flatnonzero(cell_actions).astype(np.int32)
    return pa.table(
        {
            "competition_id": pa.repeat(counts["competition_id"][0], len(active_cells)),
            "cell_x": active_cells // _N_GRID_ROWS,
            "cell_y": active_cells % _N_GRID_ROWS,
            "n_actions": cell_actions[active_cells],
            "n_moves": transitions.sum(axis=1)[active_cells],
            "n_goals": cell_goals[active_cells],
            "threat": threat[active_cells],
        }
    )


def count_actions(events: DataFrame, *keys: str) -> DataFrame:
    """Count distinct actions and goals by competition, ``keys``, ``start_cell`` and ``end_cell`` (-1 if not a move)."""
    is_move = f"({metrics.CARRY} OR {metrics.COMPLETED_PASS}) AND {pitch.is_on_pitch('end_location')}"
    actions = (
        events.filter(
            "type IN ('Pass', 'Carry', 'Shot') AND shot_type IS DISTINCT FROM 'Penalty'"
        )
        .filter(pitch.is_on_pitch("location"))
        .selectExpr("*", f"{metrics.END_LOCATION} AS end_location")
    )
    return (
        deduplicate_events(
            actions,
            "competition_id",
            *keys,
            f"{_cell_index_expr('location')} AS start_cell",
            f"if({is_move}, {_cell_index_expr('end_location')}, -1) AS end_cell",
            f"{metrics.SHOT} AND {metrics.GOAL} AS is_goal",
        )
        .groupBy("competition_id", *keys, "start_cell", "end_cell")
        .agg(*aliased_columns(n_actions="count(1)", n_goals="count_if(is_goal)"))
    )


def build_threat_grid(counts: DataFrame) -> DataFrame:
    """Compute each competition's threat per cell: (goals + total threat of the moves' end cells) / actions.

    The output of :func:`count_actions` aggregates to at most 96 x 97 rows per competition, so it is solved exactly.
    """
    return (
        counts.groupBy("competition_id", "start_cell", "end_cell")
        .agg(*aliased_columns(**sum_exprs(["n_actions", "n_goals"])))
        .groupBy("competition_id")
        .applyInArrow(_solve_threat_grid, _GRID_SCHEMA)
    )


def compute_threat_added(events: DataFrame) -> DataFrame:
    """Sum the threat added by each player's completed passes and carries per scope; moves to lower threat subtract."""
    counts = materialize(count_actions(events, "season_id", "player_id"))
    threat_by_cell = f"map_from_entries(collect_list(struct(cell_x * {_N_GRID_ROWS} + cell_y, threat)))"
    grids = (
        build_threat_grid(counts)
        .groupBy("competition_id")
        .agg(*aliased_columns(threat=threat_by_cell))
    )
    start_threat, end_threat = (
        f"coalesce(try_element_at(threat, {cell}), 0)"
        for cell in ("start_cell", "end_cell")
    )
    return (
        counts.filter("player_id IS NOT NULL AND end_cell >= 0")
        .join(lookup(grids), "competition_id")
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(
            *aliased_columns(
                n_moves="sum(n_actions)",
                threat_added=f"sum(n_actions * ({end_threat} - {start_threat}))",
            )
        )
    )

"""Pitch geometry. A point is an array that starts with x and y, in yards; every team attacks towards x = 120."""

from peerpitch.functions.numbers import is_finite

# Pitch dimensions, the centre and width of the opponent's goal, and the x coordinate where the defensive third ends.
LENGTH = 120
WIDTH = 80
GOAL_X = 120
GOAL_Y = 40
GOAL_WIDTH = 8
OWN_THIRD_END = 40


def x_coord(point: str) -> str:
    return f"get({point}, 0)"


def y_coord(point: str) -> str:
    return f"get({point}, 1)"


def is_valid_point(point: str) -> str:
    """Check whether the point has finite x and y coordinates. It may lie off the pitch."""
    return f"({is_finite(x_coord(point))} AND {is_finite(y_coord(point))})"


def is_on_pitch(point: str) -> str:
    """Check whether the point is on the pitch, boundaries included. False for null, incomplete and NaN points."""
    x, y = x_coord(point), y_coord(point)
    return (
        f"coalesce({x} >= 0 AND {x} <= {LENGTH} AND {y} >= 0 AND {y} <= {WIDTH}, false)"
    )


def goal_distance(point: str) -> str:
    """Return the distance in yards to the centre of the goal; null for an invalid point."""
    return (
        f"CASE WHEN {is_valid_point(point)}"
        f" THEN sqrt(pow({GOAL_X} - {x_coord(point)}, 2) + pow({GOAL_Y} - {y_coord(point)}, 2)) END"
    )


def yards_gained(start: str, end: str) -> str:
    """Return the reduction in distance to goal; null if ``start`` is in the defensive third or a point is invalid."""
    return f"CASE WHEN {x_coord(start)} >= {OWN_THIRD_END} THEN {goal_distance(start)} - {goal_distance(end)} END"


def cell_x(point: str, size: int) -> str:
    """Return the grid column of an on-pitch point, for ``size``-yard cells. The goal line is in the last column."""
    return f"int(least(floor({x_coord(point)} / {size}), {LENGTH // size - 1}))"


def cell_y(point: str, size: int) -> str:
    """Return the grid row of an on-pitch point, for ``size``-yard cells. The far touchline is in the last row."""
    return f"int(least(floor({y_coord(point)} / {size}), {WIDTH // size - 1}))"

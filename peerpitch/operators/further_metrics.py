"""Metrics beyond the standard thirteen, including some derived from other players' events.

* ``xa`` sums the expected goals of shots whose key pass the player made. The key pass is the first pass in the match
  with the referenced id.
* ``touches`` counts the player's on-ball events, regardless of outcome.
* ``aerials_won`` counts the lost aerial duels for which the provider's duel record lists the player as the winner.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame

from peerpitch import metrics
from peerpitch.functions.clock import minutes
from peerpitch.functions.sql import aliased_columns, literal_list, sum_exprs
from peerpitch.keys import EVENT_KEYS, PLAYER_SEASON_KEYS, SCOPE_KEYS
from peerpitch.operators.events import deduplicate_events, aggregate_totals
from peerpitch.operators.playtime import compute_appearances

# The provider's event types in which the player has the ball.
TOUCH_TYPES = (
    "Pass",
    "Carry",
    "Shot",
    "Dribble",
    "Interception",
    "Block",
    "Clearance",
    "Ball Recovery",
    "Goal Keeper",
)


def _compute_assisted_xg(events: DataFrame) -> DataFrame:
    """Sum the expected goals of the shots from each key pass and attribute them to the passer."""
    shots = events.filter(f"{metrics.SHOT} AND shot_key_pass_id IS NOT NULL")
    shots_by_key_pass = shots.groupBy(
        "match_id", *SCOPE_KEYS, *aliased_columns(event_id="shot_key_pass_id")
    )
    passes = events.filter("type = 'Pass'").groupBy("match_id", "event_id")
    passers = passes.agg(*aliased_columns(player_id="min_by(player_id, event_seq)"))
    return shots_by_key_pass.agg(*aliased_columns(xa=f"sum({metrics.XG})")).join(
        passers, ["match_id", "event_id"]
    )


def _find_aerial_wins(events: DataFrame, duels: DataFrame) -> DataFrame:
    """Return the winner of each lost aerial duel. Duel records without a matching event are dropped."""
    lost_duels = aggregate_totals(
        events.filter("type = 'Duel' AND duel_type = 'Aerial Lost'"),
        [*EVENT_KEYS, *SCOPE_KEYS],
        {"n_rows": "1L"},
    )
    return lost_duels.join(duels.distinct(), EVENT_KEYS).selectExpr(
        *SCOPE_KEYS, "winner_id AS player_id", "n_rows AS aerials_won"
    )


def compute_further_metrics(events: DataFrame, duels: DataFrame | None) -> DataFrame:
    """Compute minutes, expected assists, touches, aerials won and per-90 rates for each player with events in a scope.

    Duplicate shots, touches and duels are counted, as in the standard totals, but key passes and duel records are
    deduplicated to avoid join fan-out. Events identify only the loser of a duel, so ``aerials_won`` is null without
    ``duels``.
    """
    touch_expr = metrics.indicator(f"type IN ({literal_list(TOUCH_TYPES)})")
    appearances = compute_appearances(events, touches=touch_expr)
    contributions = [
        appearances.selectExpr(
            *PLAYER_SEASON_KEYS, "n_events", "played_ms", "touches", "0L AS aerials_won"
        ),
        _compute_assisted_xg(events),
        *([] if duels is None else [_find_aerial_wins(events, duels)]),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), contributions)
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(
            *aliased_columns(
                **sum_exprs(["n_events", "played_ms", "xa", "touches", "aerials_won"])
            )
        )
        .filter("n_events > 0")
        .selectExpr(
            "* EXCEPT (aerials_won)",
            f"if({duels is None}, NULL, aerials_won) AS aerials_won",
        )
        .selectExpr(
            *PLAYER_SEASON_KEYS,
            f"{minutes('played_ms')} AS minutes",
            "double(xa) AS xa",
            "touches",
            "aerials_won",
            f"{metrics.xg_per90('xa')} AS xa_per90",
            f"{metrics.per90('touches')} AS touches_per90",
            f"{metrics.per90('aerials_won')} AS aerials_won_per90",
        )
    )


def passes_received(events: DataFrame) -> DataFrame:
    """Count the completed and progressive passes each player received in each scope, with per-90 rates.

    Duplicate rows are counted once. A recipient with no events of their own has no minutes, and therefore no rates.
    """
    count_columns = ["passes_received", "progressive_passes_received"]
    received_passes = deduplicate_events(
        events.filter(f"{metrics.COMPLETED_PASS} AND pass_recipient_id IS NOT NULL"),
        *SCOPE_KEYS,
        "pass_recipient_id AS player_id",
        "1L AS passes_received",
        f"{metrics.TOTALS['progressive_passes']} AS progressive_passes_received",
    )
    return (
        received_passes.unionByName(
            compute_appearances(events).select(*PLAYER_SEASON_KEYS, "played_ms"),
            allowMissingColumns=True,
        )
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(*aliased_columns(**sum_exprs(["played_ms", *count_columns])))
        .selectExpr(
            *PLAYER_SEASON_KEYS,
            f"{minutes('played_ms')} AS minutes",
            *count_columns,
            *(f"{metrics.per90(name)} AS {name}_per90" for name in count_columns),
        )
    )

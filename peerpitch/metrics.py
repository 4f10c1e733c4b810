"""Metric definitions: each event's contribution to each total, and the rates derived from those totals.

All jobs share these definitions, so player, team, league and live totals stay consistent.
String comparisons are exact, including case and whitespace.
"""

from collections.abc import Iterable, Mapping

from peerpitch.functions.clock import MS_PER_MINUTE
from peerpitch.functions.numbers import to_decimal, ratio
from peerpitch.functions.pitch import yards_gained
from peerpitch.functions.sql import literal, literal_list

# The provider's labels for successful tackles and for cards that result in a sending-off.
WON_TACKLE_OUTCOMES = ("Won", "Success In Play", "Success Out")
SENDING_OFF_CARDS = ("Red Card", "Second Yellow")

# A pass or carry is progressive if it moves the ball at least this many yards closer to goal.
PROGRESSION_YARDS = 10

SHOT = "type = 'Shot'"
NON_PENALTY_SHOT = f"({SHOT} AND shot_type IS DISTINCT FROM 'Penalty')"
GOAL = "(shot_outcome <=> 'Goal')"
COMPLETED_PASS = "(type = 'Pass' AND pass_outcome IS NULL)"
CARRY = "type = 'Carry'"
KEY_PASS = "(pass_shot_assist IS TRUE OR pass_goal_assist IS TRUE)"
WON_TACKLE = f"(type = 'Duel' AND duel_type = 'Tackle' AND duel_outcome IN ({literal_list(WON_TACKLE_OUTCOMES)}))"
SENDING_OFF = "(foul_committed_card IN ({0}) OR bad_behaviour_card IN ({0}))".format(
    literal_list(SENDING_OFF_CARDS)
)
BEFORE_SHOOTOUT = "period IN (1, 2, 3, 4)"
MATCH_SHOT = f"({SHOT} AND {BEFORE_SHOOTOUT})"

# The end location of a pass or carry, and a shot's xG as a decimal (for exact sums) that defaults to 0.
END_LOCATION = f"if({CARRY}, carry_end_location, pass_end_location)"
XG = f"coalesce({to_decimal('shot_xg')}, 0)"


def indicator(condition: str) -> str:
    """Return a SQL expression that is 1 when the condition is true and 0 otherwise."""
    return f"if({condition}, 1L, 0L)"


def is_progressive(end_location: str, threshold: float = PROGRESSION_YARDS) -> str:
    """Return a predicate for a progressive action from ``location`` to ``end_location``; false, not null, if invalid."""
    return f"coalesce({yards_gained('location', end_location)} >= {literal(threshold)}, false)"


def progression_totals(threshold: float = PROGRESSION_YARDS) -> dict[str, str]:
    return {
        "progressive_passes": indicator(
            f"{COMPLETED_PASS} AND {is_progressive('pass_end_location', threshold)}"
        ),
        "progressive_carries": indicator(
            f"{CARRY} AND {is_progressive('carry_end_location', threshold)}"
        ),
        "successful_dribbles": indicator(
            "type = 'Dribble' AND dribble_outcome = 'Complete'"
        ),
    }


COUNTING_TOTALS = {
    "np_goals": indicator(f"{NON_PENALTY_SHOT} AND {GOAL}"),
    "npxg": f"if({NON_PENALTY_SHOT}, {XG}, NULL)",
    "shots": indicator(SHOT),
    "assists": indicator("pass_goal_assist"),
    "key_passes": indicator(KEY_PASS),
    "passes_attempted": indicator("type = 'Pass'"),
    "passes_completed": indicator(COMPLETED_PASS),
    "tackles_won": indicator(WON_TACKLE),
    "interceptions": indicator("type = 'Interception'"),
    "blocks": indicator("type = 'Block'"),
}
PROGRESSION_TOTALS = progression_totals()
TOTALS = {**COUNTING_TOTALS, **PROGRESSION_TOTALS}


def event_aggregates(totals: Mapping[str, str] = TOTALS) -> dict[str, str]:
    """Return the aggregate expressions that compute the given totals from event rows."""
    return {
        name: f"coalesce(sum({contribution}), 0)"
        for name, contribution in totals.items()
    }


def per90(total: str) -> str:
    """Return an expression for a count per 90 minutes of ``played_ms``."""
    return ratio(f"{total} * {90 * MS_PER_MINUTE}D", "played_ms")


def xg_per90(total: str) -> str:
    """Return an expression for xG per 90 minutes of ``played_ms``. The cast keeps 18 decimal places in the quotient."""
    return ratio(
        f"CAST({total} AS DECIMAL(27, 15)) * {90 * MS_PER_MINUTE}", "played_ms"
    )


# SQL expression for each rate, evaluated on a row of totals and played_ms.
RATES = {
    **{
        f"{total}_per90": xg_per90(total) if total == "npxg" else per90(total)
        for total in TOTALS
    },
    "pass_completion_pct": ratio("100D * passes_completed", "passes_attempted"),
}


def report_columns(names: Iterable[str]) -> list[str]:
    """Return select expressions for the named totals and rates: counts unchanged, everything else as doubles."""
    expressions = {**RATES, "npxg": "double(npxg)"}
    return [
        f"{expressions[name]} AS {name}" if name in expressions else name
        for name in names
    ]

"""Match clock and playing time calculations.

The clock restarts each period. Elapsed time equals the clock in the first half, and the first half's actual length
plus the clock in any other period. A match ends after two halves, including stoppage time; extra time is not modelled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch import metrics
from peerpitch.functions.clock import clock_ms, is_valid_clock, minutes
from peerpitch.functions.sql import aliased_columns, literal_list, sum_exprs
from peerpitch.keys import EVENT_KEYS, SCOPE_KEYS
from peerpitch.operators.events import deduplicate_events
from peerpitch.staging import lookup

PLAYERS_PER_TEAM = 11

# Event columns required by pre_aggregate_events, excluding those referenced by its totals.
TIMING_COLUMNS = (
    *EVENT_KEYS,
    *SCOPE_KEYS,
    "period",
    "timestamp",
    "type",
    "team_id",
    "player_id",
    "player",
    "substitution_replacement_id",
    "foul_committed_card",
    "bad_behaviour_card",
)

_IS_HALF_END = "type = 'Half End'"
_IS_SUBSTITUTION = "type = 'Substitution'"
_TIMING_DETAIL_COLUMNS = (
    *("type", "period", "timestamp"),
    *("substitution_replacement_id", "foul_committed_card", "bad_behaviour_card"),
)


def half_end_aggregates(clock_expr: str = clock_ms("timestamp")) -> dict[str, str]:
    """Return aggregate expressions for the latest valid ``Half End`` time of each half."""
    return {
        "first_half_ms": f"max(if({_IS_HALF_END} AND period = 1, {clock_expr}, NULL))",
        "second_half_ms": f"max(if({_IS_HALF_END} AND period = 2, {clock_expr}, NULL))",
    }


def compute_period_lengths(events: DataFrame) -> DataFrame:
    """Compute ``first_half_ms`` and ``second_half_ms`` for each match with at least one ``Half End`` event."""
    return (
        events.filter(_IS_HALF_END)
        .groupBy("match_id")
        .agg(*aliased_columns(**half_end_aggregates()))
    )


def with_match_clock(events: DataFrame, period_lengths: DataFrame) -> DataFrame:
    """Add ``clock_ms``, ``elapsed_ms``, ``match_end_ms`` and the :func:`compute_period_lengths` columns to events."""
    return (
        events.selectExpr("*", f"{clock_ms('timestamp')} AS clock_ms")
        .join(lookup(period_lengths), "match_id", "left")
        .selectExpr(
            "*",
            "if(period = 1, clock_ms, first_half_ms + clock_ms) AS elapsed_ms",
            "first_half_ms + second_half_ms AS match_end_ms",
        )
    )


def find_invalid_timestamps(events: DataFrame) -> DataFrame:
    """Return the events whose timestamp is not ``HH:MM:SS.mmm``, each with its row count in ``n_rows``."""
    invalid_events = events.filter(f"NOT {is_valid_clock('timestamp')}")
    return invalid_events.groupBy(*SCOPE_KEYS, *EVENT_KEYS, "type", "timestamp").agg(
        *aliased_columns(n_rows="count(1)")
    )


def extract_sending_offs(events: DataFrame) -> DataFrame:
    """Return deduplicated red cards and second yellows with their elapsed match time."""
    is_foul_sending_off = (
        f"foul_committed_card IN ({literal_list(metrics.SENDING_OFF_CARDS)})"
    )
    cards = deduplicate_events(
        events.filter(metrics.SENDING_OFF),
        *SCOPE_KEYS,
        "team_id",
        "player_id",
        "player",
        f"if({is_foul_sending_off}, foul_committed_card, bad_behaviour_card) AS card",
        "period",
        "timestamp",
    )
    return with_match_clock(cards, compute_period_lengths(events))


def extract_substitutions(events: DataFrame) -> DataFrame:
    """Return deduplicated substitutions with the outgoing player, incoming player and elapsed match time."""
    substitutions = deduplicate_events(
        events.filter(_IS_SUBSTITUTION),
        *SCOPE_KEYS,
        "team_id",
        "player_id AS off_player_id",
        "substitution_replacement_id AS on_player_id",
        "period",
        "timestamp",
    )
    return with_match_clock(substitutions, compute_period_lengths(events))


def pre_aggregate_events(events: DataFrame, *keys: str, **totals: str) -> DataFrame:
    """Pre-aggregate events for minutes and player names, with optional extra grouping ``keys`` and ``totals``.

    Each match reduces to a few rows per player before the shuffle, regardless of its number of events or duplicates.
    Every aggregate is a sum, min or max, so results from separate batches can be unioned. Times after the first half
    are kept in separate columns because the length of the first half is not yet known at this stage.
    """
    timed_events = events.selectExpr(
        "*",
        f"if({_IS_HALF_END} OR {_IS_SUBSTITUTION} OR {metrics.SENDING_OFF}, {clock_ms('timestamp')}, NULL) AS clock_ms",
        f"if({_IS_SUBSTITUTION}, substitution_replacement_id, NULL) AS replacement_id",
    )
    return timed_events.groupBy(
        "match_id",
        *SCOPE_KEYS,
        "team_id",
        "player_id",
        "player",
        "replacement_id",
        *keys,
    ).agg(
        *aliased_columns(
            n_events="count(1)",
            first_seq="min(event_seq)",
            **half_end_aggregates("clock_ms"),
            sub_first_ms=f"min(if({_IS_SUBSTITUTION} AND period = 1, clock_ms, NULL))",
            sub_later_ms=f"min(if({_IS_SUBSTITUTION} AND period <> 1, clock_ms, NULL))",
            card_first_ms=f"min(if({metrics.SENDING_OFF} AND period = 1, clock_ms, NULL))",
            card_later_ms=f"min(if({metrics.SENDING_OFF} AND period <> 1, clock_ms, NULL))",
            **{name: f"sum({expr})" for name, expr in totals.items()},
        )
    )


def collect_timing_facts(events: DataFrame) -> DataFrame:
    """Return one row per match with the ``facts`` needed for minutes: players, half ends, substitutions and sendings-off.

    The facts are a set, so duplicate events have no effect and a streaming query can use them as its full match state.
    """
    is_timing_event = f"{_IS_HALF_END} OR {_IS_SUBSTITUTION} OR {metrics.SENDING_OFF}"
    detail_exprs = ", ".join(
        f"if({is_timing_event}, {name}, NULL) AS {name}"
        for name in _TIMING_DETAIL_COLUMNS
    )
    return events.groupBy("match_id", *SCOPE_KEYS).agg(
        *aliased_columns(facts=f"collect_set(struct(player_id, {detail_exprs}))")
    )


def participants_from_aggregates(aggregates: DataFrame, *totals: str) -> DataFrame:
    """Return one row per match and player referenced in ``aggregates``; ``n_events`` counts the player's own events.

    Playing time starts at the earliest substitution that brings the player on, or otherwise at kick-off. It ends at
    the earliest substitution that takes them off, or otherwise at full time, unless they were sent off earlier.
    ``played_ms`` is null if the end time is unknown.

    The window runs over pre-aggregated rows rather than events, so partition size scales with players per match.
    """
    first_half, second_half = (
        f"max({half}_half_ms) OVER (PARTITION BY match_id)"
        for half in ("first", "second")
    )
    attribute_cols = [
        name for name in ("player", "team", "team_id") if name in aggregates.columns
    ]
    return (
        aggregates.selectExpr(
            "*",
            f"{first_half} AS half_time_ms",
            f"{first_half} + {second_half} AS full_time_ms",
        )
        .selectExpr(
            "*",
            "least(sub_first_ms, half_time_ms + sub_later_ms) AS sub_ms",
            "least(card_first_ms, half_time_ms + card_later_ms) AS card_ms",
            # A substitution involves two players, so emit one row for the event's player and one for the replacement.
            "stack(2, player_id, true, replacement_id, false) AS (person_id, own)",
        )
        .filter("person_id IS NOT NULL")
        .groupBy("match_id", *SCOPE_KEYS, F.expr("person_id AS player_id"))
        .agg(
            *aliased_columns(
                **{
                    name: f"min_by({name}, if(own AND {name} IS NOT NULL, first_seq, NULL))"
                    for name in attribute_cols
                },
                on_ms="coalesce(min(if(own, NULL, sub_ms)), 0)",
                due_off_ms="coalesce(min(if(own, sub_ms, NULL)), max(full_time_ms))",
                card_ms="min(if(own, card_ms, NULL))",
                match_end_ms="max(full_time_ms)",
                **sum_exprs(["n_events", *totals], where="own"),
            )
        )
        .selectExpr(
            "* EXCEPT (due_off_ms, card_ms)",
            "least(due_off_ms, card_ms) AS off_ms",
            "coalesce(card_ms < due_off_ms, card_ms IS NOT NULL) AS sent_off",
        )
        .selectExpr("*", "if(off_ms < on_ms, 0, off_ms - on_ms) AS played_ms")
    )


def appearances_from_aggregates(aggregates: DataFrame, *totals: str) -> DataFrame:
    """Filter :func:`participants_from_aggregates` to players with at least one event of their own in the match."""
    return participants_from_aggregates(aggregates, *totals).filter("n_events > 0")


def compute_appearances(events: DataFrame, **totals: str) -> DataFrame:
    """Compute playing time and any ``totals`` per player and match; see :func:`appearances_from_aggregates`."""
    return appearances_from_aggregates(pre_aggregate_events(events, **totals), *totals)


def appearances_from_facts(timing_facts: DataFrame) -> DataFrame:
    """Run :func:`compute_appearances` on :func:`collect_timing_facts` output. Player names and teams are null."""
    null_cols = (
        "bigint(NULL) AS event_seq",
        "bigint(NULL) AS team_id",
        "string(NULL) AS player",
    )
    return compute_appearances(
        timing_facts.selectExpr("match_id", *SCOPE_KEYS, "inline(facts)", *null_cols)
    )


def compute_appearances_with_team(events: DataFrame) -> DataFrame:
    """Like :func:`compute_appearances`, plus the ``team`` name from the player's first event.

    This is a separate function so that season totals do not have to read the ``team`` column.
    """
    return appearances_from_aggregates(pre_aggregate_events(events, "team"))


def audit_team_minutes(appearances: DataFrame) -> DataFrame:
    """Check that each team's playing time sums to eleven times the match length, minus time lost to sendings-off."""
    lost_ms = "sum(if(sent_off, greatest(match_end_ms - off_ms, 0), 0))"
    return (
        appearances.groupBy("match_id", "team_id")
        .agg(
            *aliased_columns(
                n_players="count(1)",
                n_sent_off="count_if(sent_off)",
                actual_ms="coalesce(sum(played_ms), 0)",
                expected_ms=f"{PLAYERS_PER_TEAM} * max(match_end_ms) - {lost_ms}",
            )
        )
        .selectExpr(
            "* EXCEPT (actual_ms, expected_ms)",
            f"{minutes('actual_ms')} AS actual_minutes",
            f"{minutes('expected_ms')} AS expected_minutes",
            "actual_ms - expected_ms AS gap_ms",
            """CASE WHEN expected_ms IS NULL THEN 'unknown' WHEN actual_ms < expected_ms THEN 'short'
                WHEN actual_ms > expected_ms THEN 'over' ELSE 'ok' END AS status""",
        )
    )

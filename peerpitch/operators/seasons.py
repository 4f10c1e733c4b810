"""The player-season table and other roll-ups of a player's matches.

A season is built from two kinds of *partial aggregates*. Totals and position counts are aggregated directly from
events, which reduces them to a row or two per player before the shuffle. Only minutes and names need an intermediate
per-match aggregation. The two read nearly disjoint columns, and partials from separate matches can be unioned.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch import metrics
from peerpitch.functions.clock import is_valid_clock, minutes
from peerpitch.functions.sql import aliased_columns, sum_exprs
from peerpitch.keys import PLAYER_SEASON_KEYS, SCOPE_KEYS
from peerpitch.operators.events import aggregate_totals
from peerpitch.operators.groups import Groups
from peerpitch.operators.playtime import compute_appearances

# Stat columns of the player-season table in schema order. They follow the identity columns and minutes.
STAT_COLUMNS = [
    *metrics.COUNTING_TOTALS,
    "pass_completion_pct",
    *(f"{total}_per90" for total in metrics.COUNTING_TOTALS),
    *metrics.PROGRESSION_TOTALS,
    *(f"{total}_per90" for total in metrics.PROGRESSION_TOTALS),
]

# On-field position. The provider's 'Substitute' label is not a position, so it maps to null.
FIELD_POSITION = "nullif(position, 'Substitute')"
# Aggregate over (position, position_events) rows: the most frequent position, with ties broken alphabetically.
_MODAL_POSITION = (
    "min(if(position IS NULL, NULL, struct(-position_events, position))).position"
)
# Aggregate over appearances: the lowest match_id with a non-null player name, together with that name.
_FIRST_PLAYER_NAME = "min(if(player IS NULL, NULL, struct(match_id, player)))"


def compute_modal_positions(
    events: DataFrame, keys: Sequence[str] = tuple(PLAYER_SEASON_KEYS)
) -> DataFrame:
    """Return the most frequent position per player key, with its event count and the number of distinct positions."""
    return (
        events.filter(f"player_id IS NOT NULL AND {FIELD_POSITION} IS NOT NULL")
        .groupBy(*keys, "position")
        .agg(*aliased_columns(position_events="count(1)"))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                position=_MODAL_POSITION,
                n_events="max(position_events)",
                n_positions="count(1)",
            )
        )
    )


def _aggregate_playing_time(played: DataFrame, keys: Sequence[str]) -> DataFrame:
    return played.groupBy(*keys).agg(
        *aliased_columns(
            named=_FIRST_PLAYER_NAME, n_matches="count(1)", **sum_exprs(["played_ms"])
        )
    )


def _parts(
    events: DataFrame,
    total_exprs: Mapping[str, str],
    played: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    player_events = events.filter("player_id IS NOT NULL").selectExpr(
        "* EXCEPT (position)", f"{FIELD_POSITION} AS position"
    )
    position_totals = aggregate_totals(player_events, [*keys, "position"], total_exprs)
    return position_totals.unionByName(
        _aggregate_playing_time(played, keys), allowMissingColumns=True
    )


def compute_season_partials(
    events: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, str] = metrics.TOTALS,
    played: DataFrame | None = None,
) -> DataFrame:
    """Compute partial aggregates per player key. Pass existing appearances as ``played`` to avoid recomputing them.

    Each key has one row per position, with ``position_events`` and ``totals``, and one row with ``n_matches``,
    ``played_ms`` and the first recorded player name.
    """
    return _parts(
        events,
        {"position_events": "1L", **totals},
        compute_appearances(events) if played is None else played,
        keys,
    )


def merge_parts(
    parts: DataFrame, keys: Sequence[str], totals: Iterable[str] = tuple(metrics.TOTALS)
) -> DataFrame:
    """Roll up finer-grained partials, such as per-match ones, to one row per ``keys`` and position."""
    agg_exprs = sum_exprs(["position_events", "played_ms", *totals])
    return parts.groupBy(*keys, "position").agg(
        *aliased_columns(named="min(named)", **agg_exprs)
    )


def merge_partials(
    parts: DataFrame, keys: Sequence[str], totals: Iterable[str] = tuple(metrics.TOTALS)
) -> DataFrame:
    """Merge partials into one row per key: first recorded name, modal position, and exact ``played_ms`` and totals."""
    agg_exprs = sum_exprs(["played_ms", *totals])
    return parts.groupBy(*keys).agg(
        *aliased_columns(
            player="min(named).player", position=_MODAL_POSITION, **agg_exprs
        )
    )


def compute_season_totals(
    events: DataFrame,
    totals: Mapping[str, str] = metrics.TOTALS,
    keys: Sequence[str] = tuple(PLAYER_SEASON_KEYS),
) -> DataFrame:
    """Compute and merge partials per player season, or per any other ``keys`` that include the player."""
    return merge_partials(compute_season_partials(events, keys, totals), keys, totals)


def with_rates(totals: DataFrame, *leading_cols: str) -> DataFrame:
    """Project :func:`compute_season_totals` output to the player-season schema, preceded by any ``leading_cols``."""
    identity_cols = [
        *leading_cols,
        *SCOPE_KEYS,
        "player",
        "player_id",
        "position",
        f"{minutes('played_ms')} AS minutes",
    ]
    return totals.selectExpr(*identity_cols, *metrics.report_columns(STAT_COLUMNS))


def _build_total_exprs(threshold: float) -> dict[str, str]:
    return {**metrics.COUNTING_TOTALS, **metrics.progression_totals(threshold)}


def player_seasons(
    events: DataFrame, threshold: float = metrics.PROGRESSION_YARDS
) -> DataFrame:
    """Build the player-season table: minutes, modal position, thirteen totals and their rates."""
    return with_rates(compute_season_totals(events, _build_total_exprs(threshold)))


def compute_audited_partials(
    events: DataFrame, threshold: float = metrics.PROGRESSION_YARDS
) -> DataFrame:
    """Compute season partials covering every event row, so row counts and timestamp checks need no extra scan.

    Events without a player are included. Each event with an invalid timestamp gets its own row with ``unreadable`` set.
    """
    invalid_event_expr = f"if({is_valid_clock('timestamp')}, NULL, struct(match_id, event_seq, type, timestamp)) AS unreadable"
    normalized_events = events.selectExpr(
        "* EXCEPT (position)", f"{FIELD_POSITION} AS position"
    )
    position_totals = normalized_events.groupBy(
        *PLAYER_SEASON_KEYS, "position", F.expr(invalid_event_expr)
    ).agg(
        *aliased_columns(
            position_events="count(1)",
            **metrics.event_aggregates(_build_total_exprs(threshold)),
        )
    )
    return position_totals.unionByName(
        _aggregate_playing_time(compute_appearances(events), PLAYER_SEASON_KEYS),
        allowMissingColumns=True,
    )


def compute_scope_sizes(audited_partials: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_events`` (including duplicates) and ``n_player_rows`` per scope from :func:`compute_audited_partials`."""
    count_cols = aliased_columns(
        n_events="sum(position_events)", n_player_rows="count(DISTINCT player_id)"
    )
    return audited_partials.groupBy(*SCOPE_KEYS, *keys).agg(*count_cols)


def find_invalid_timestamps(audited_partials: DataFrame) -> DataFrame:
    """Return the events in :func:`compute_audited_partials` output whose timestamp is not ``HH:MM:SS.mmm``."""
    return audited_partials.filter("unreadable IS NOT NULL").selectExpr(
        *SCOPE_KEYS, "unreadable.*", "position_events AS n_rows"
    )


def seasons_from_partials(parts: DataFrame) -> DataFrame:
    """Build player-season rows from partials of any granularity that contain the standard totals."""
    player_partials = parts.filter("player_id IS NOT NULL")
    return with_rates(
        merge_partials(
            merge_parts(player_partials, PLAYER_SEASON_KEYS), PLAYER_SEASON_KEYS
        )
    )


def build_match_log(played: DataFrame, match_list: DataFrame) -> DataFrame:
    """Build the player-match fact table: each appearance with its kick-off, side and opponent, if the match is listed."""
    fixtures = match_list.selectExpr(
        "match_id", "kick_off", "home_team_id", "away_team_id"
    )
    return played.join(fixtures, "match_id", "left").selectExpr(
        "match_id",
        "player_id",
        *SCOPE_KEYS,
        "kick_off",
        "team_id",
        "CASE team_id WHEN home_team_id THEN 'home' WHEN away_team_id THEN 'away' END AS side",
        "CASE team_id WHEN home_team_id THEN away_team_id WHEN away_team_id THEN home_team_id END AS opponent_id",
        f"{minutes('played_ms')} AS minutes",
        *metrics.report_columns(metrics.TOTALS),
    )


def aggregate_careers(events: DataFrame) -> DataFrame:
    """Aggregate each player's stats over all competitions and seasons. Rates use career totals, not season rates."""
    reported_stats = ["np_goals", "npxg", "assists", "progressive_passes"]
    totals = {
        name: metrics.TOTALS[name]
        for name in [*reported_stats, "passes_attempted", "passes_completed"]
    }
    career_totals = (
        aggregate_totals(events, [*PLAYER_SEASON_KEYS, "team_id"], totals)
        .groupBy("player_id")
        .agg(
            *aliased_columns(
                n_competitions="count(DISTINCT competition_id)",
                n_seasons="count(DISTINCT season_id)",
                n_teams="count(DISTINCT team_id)",
                **sum_exprs(totals),
            )
        )
    )
    return career_totals.join(
        _aggregate_playing_time(compute_appearances(events), ["player_id"]), "player_id"
    ).selectExpr(
        "player_id",
        "named.player",
        "n_competitions",
        "n_seasons",
        "n_teams",
        "n_matches",
        f"{minutes('played_ms')} AS minutes",
        *metrics.report_columns(
            [
                *reported_stats,
                *(f"{name}_per90" for name in reported_stats),
                "pass_completion_pct",
            ]
        ),
    )


def compute_position_spells(events: DataFrame, match_list: DataFrame) -> DataFrame:
    """Split each player's season into runs of consecutive listed matches in the same position.

    Uses gaps and islands: the difference between a match's row number in the season and its row number for that
    position is constant within a run.
    """
    match_positions = compute_modal_positions(
        events, [*PLAYER_SEASON_KEYS, "match_id"]
    ).selectExpr(*PLAYER_SEASON_KEYS, "match_id", "position")
    player_groups = Groups.measure(
        match_positions.join(match_list.select("match_id", "kick_off"), "match_id"),
        PLAYER_SEASON_KEYS,
    )
    order_cols = ["kick_off", "match_id"]
    spells = (
        player_groups.refine(player_groups.numbered(order_cols, "match_no"), "position")
        .numbered(order_cols, "match_no_there")
        .groupBy(
            *PLAYER_SEASON_KEYS,
            "position",
            *aliased_columns(run="match_no - match_no_there"),
        )
        .agg(
            *aliased_columns(
                first_match_no="min(match_no)",
                n_matches="count(1)",
                first_kick_off="min(kick_off)",
                last_kick_off="max(kick_off)",
            )
        )
    )
    return (
        player_groups.refine(spells)
        .numbered(["first_match_no"], "spell_no")
        .selectExpr(
            *PLAYER_SEASON_KEYS,
            "spell_no",
            "position",
            "n_matches",
            "first_kick_off",
            "last_kick_off",
        )
    )

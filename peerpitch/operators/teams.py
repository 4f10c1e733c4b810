"""Team- and competition-level aggregations: profiles, trends and league tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerpitch import metrics as definitions
from peerpitch.chart import Metric
from peerpitch.functions.clock import minutes
from peerpitch.functions.sql import aliased_columns, sum_exprs
from peerpitch.keys import SCOPE_KEYS, TEAM_SEASON_KEYS
from peerpitch.operators import ranking
from peerpitch.operators.events import aggregate_totals
from peerpitch.operators.groups import Groups, over_clause
from peerpitch.operators.playtime import half_end_aggregates
from peerpitch.staging import lookup

WIN_POINTS = 3
DRAW_POINTS = 1

IS_PLAYED = "(home_score IS NOT NULL AND away_score IS NOT NULL)"

_STANDINGS_KEY = [*SCOPE_KEYS, "stage"]
# Per-match expressions that are summed to produce a team's record.
_RESULT_TOTALS = {
    "played": "1",
    "won": "int(goals_for > goals_against)",
    "drawn": "int(goals_for = goals_against)",
    "lost": "int(goals_for < goals_against)",
    "goals_for": "goals_for",
    "goals_against": "goals_against",
    "points": "points",
    "home_points": "if(side = 'home', points, 0)",
}


def filter_played_matches(match_list: DataFrame) -> DataFrame:
    """Return matches where both scores are non-null."""
    return match_list.filter(IS_PLAYED)


def filter_matches_with_events(match_list: DataFrame, events: DataFrame) -> DataFrame:
    """Return played matches that have at least one event."""
    return filter_played_matches(match_list).join(
        events.select("match_id").distinct(), "match_id", "left_semi"
    )


def unpivot_match_sides(matches: DataFrame) -> DataFrame:
    """Unpivot played matches by ``side``, adding ``team_id``, ``goals_for``, ``goals_against`` and ``points``."""
    return matches.selectExpr(
        "*",
        """stack(2, 'home', home_team_id, home_score, away_score, 'away', away_team_id, away_score, home_score)
            AS (side, team_id, goals_for, goals_against)""",
    ).selectExpr(
        "*",
        f"""CASE WHEN goals_for > goals_against THEN {WIN_POINTS} WHEN goals_for = goals_against THEN {DRAW_POINTS}
            ELSE 0 END AS points""",
    )


def build_team_seasons(events: DataFrame) -> DataFrame:
    """Aggregate each team's minutes, totals and rates per scope, including events without a player."""
    match_window = over_clause(["match_id"])
    return (
        events.groupBy("match_id", *TEAM_SEASON_KEYS)
        .agg(
            *aliased_columns(**half_end_aggregates(), **definitions.event_aggregates())
        )
        .selectExpr(
            "*",
            f"max(first_half_ms) {match_window} + max(second_half_ms) {match_window} AS played_ms",
        )
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(*aliased_columns(**sum_exprs(["played_ms", *definitions.TOTALS])))
        .selectExpr(
            *TEAM_SEASON_KEYS,
            f"{minutes('played_ms')} AS minutes",
            *definitions.report_columns([*definitions.TOTALS, *definitions.RATES]),
        )
    )


def compute_team_percentiles(events: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Rank teams within their scope on the player metrics, with no minimum-minutes threshold."""
    pools = ranking.group_into_pools(
        build_team_seasons(events), metrics, "team_id", "minutes", pool=SCOPE_KEYS
    )
    return ranking.percentiles(pools, metrics).selectExpr(
        *TEAM_SEASON_KEYS, "metric", "minutes", "value", "percentile"
    )


def compute_season_trends(events: DataFrame) -> DataFrame:
    """Compute per-match goals, chances, progression and passing for each scope, plus the previous season's npxG."""
    per_match_metrics = [
        "np_goals",
        "npxg",
        "shots",
        "progressive_passes",
        "progressive_carries",
        "tackles_won",
    ]
    totals = {
        name: definitions.TOTALS[name]
        for name in [*per_match_metrics, "passes_attempted", "passes_completed"]
    }
    return (
        aggregate_totals(events, ["match_id", *TEAM_SEASON_KEYS], totals)
        .groupBy(*SCOPE_KEYS)
        .agg(
            *aliased_columns(
                n_matches="count(DISTINCT match_id)",
                n_teams="count(DISTINCT team_id)",
                **sum_exprs(totals),
            )
        )
        .selectExpr(
            *SCOPE_KEYS,
            "n_matches",
            "n_teams",
            *(
                f"double({name}) / n_matches AS {name}_per_match"
                for name in per_match_metrics
            ),
            *definitions.report_columns(["pass_completion_pct"]),
        )
        .selectExpr(
            "*",
            f"lag(npxg_per_match) {over_clause(['competition_id'], ['season_id'])} AS previous_npxg_per_match",
        )
    )


def compute_home_away_splits(match_list: DataFrame) -> DataFrame:
    """Compute each team's home and away record per scope."""
    return (
        unpivot_match_sides(filter_played_matches(match_list))
        .groupBy(*TEAM_SEASON_KEYS, "side")
        .agg(
            *aliased_columns(
                **{name: f"sum({sql})" for name, sql in _RESULT_TOTALS.items()}
            )
        )
        .selectExpr("* EXCEPT (home_points)", "points / played AS points_per_match")
    )


def build_weekly_standings(match_list: DataFrame) -> DataFrame:
    """Build each league or group table after every week in which it had a match, including teams that did not play.

    Teams are ranked by points, goal difference and goals scored, with team id as the final tiebreaker.
    """
    matches = filter_played_matches(match_list)
    team_week_keys = [*_STANDINGS_KEY, "match_week", "team_id"]
    results = unpivot_match_sides(matches).selectExpr(
        *team_week_keys, *(f"{sql} AS {name}" for name, sql in _RESULT_TOTALS.items())
    )
    weeks = matches.groupBy(*_STANDINGS_KEY).agg(
        *aliased_columns(weeks="collect_set(match_week)")
    )
    team_week_spine = (
        results.select(*_STANDINGS_KEY, "team_id")
        .distinct()
        .join(lookup(weeks), _STANDINGS_KEY)
        .selectExpr(*_STANDINGS_KEY, "explode(weeks) AS match_week", "team_id")
    )
    cumulative_window = over_clause([*_STANDINGS_KEY, "team_id"], ["match_week"])
    standings = (
        results.unionByName(team_week_spine, allowMissingColumns=True)
        .groupBy(*team_week_keys)
        .agg(*aliased_columns(**sum_exprs(_RESULT_TOTALS)))
        .selectExpr(
            *team_week_keys,
            *(f"sum({name}) {cumulative_window} AS {name}" for name in _RESULT_TOTALS),
        )
    )
    return (
        Groups.measure(standings, [*_STANDINGS_KEY, "match_week"])
        .numbered(
            ["-points", "goals_against - goals_for", "-goals_for", "team_id"], "place"
        )
        .selectExpr(*team_week_keys, "place", *_RESULT_TOTALS)
    )

"""Point-in-time percentiles after each match week.

Each match is aggregated once. Snapshots come from cumulative sums over a player's weeks and are carried forward until
the player's next match. Matches missing from the match list have no week and are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerpitch.chart import DEFAULT_GROUP, MIN_MINUTES, Metric
from peerpitch.functions.clock import minutes
from peerpitch.functions.sql import aliased_columns, literal
from peerpitch.keys import PLAYER_SEASON_KEYS, SCOPE_KEYS
from peerpitch.metrics import TOTALS
from peerpitch.operators import ranking, seasons
from peerpitch.operators.groups import over_clause
from peerpitch.staging import lookup

_PLAYER_WEEK_KEY = [*PLAYER_SEASON_KEYS, "match_week"]


def _filter_eligible_players(
    weekly_parts: DataFrame, position_map: DataFrame, group: str, min_minutes: float
) -> DataFrame:
    """Keep the partial aggregates of players who can enter the pool: they reach ``min_minutes`` and played in ``group``."""
    season_window = over_clause(PLAYER_SEASON_KEYS)
    return (
        ranking.with_position_group(weekly_parts, position_map)
        .selectExpr(
            "*",
            f"{minutes(f'sum(played_ms) {season_window}')} AS minutes",
            f"bool_or(position_group = {literal(group)}) {season_window} AS ever_in_group",
        )
        .filter("ever_in_group")
        .transform(ranking.regulars, min_minutes)
    )


def _build_weekly_snapshots(weekly_parts: DataFrame, weeks: DataFrame) -> DataFrame:
    """Build a snapshot of the player-season table as of each of a scope's ``weeks``."""
    week_window = over_clause([*PLAYER_SEASON_KEYS, "position"], ["match_week"])
    running_totals = weekly_parts.selectExpr(
        *PLAYER_SEASON_KEYS,
        "position",
        "match_week AS from_week",
        f"lead(match_week) {week_window} AS until_week",
        f"min(named) {week_window} AS named",
        *(
            f"sum({name}) {week_window} AS {name}"
            for name in ["position_events", "played_ms", *TOTALS]
        ),
    )
    forward_filled = running_totals.join(lookup(weeks), SCOPE_KEYS).selectExpr(
        "*",
        "explode(filter(weeks, week -> week >= from_week AND (week < until_week) IS NOT FALSE)) AS match_week",
    )
    return seasons.with_rates(
        seasons.merge_partials(forward_filled, _PLAYER_WEEK_KEY), "match_week"
    )


def compute_weekly_percentiles(
    events: DataFrame,
    match_list: DataFrame,
    position_map: DataFrame,
    metrics: Sequence[Metric],
    group: str = DEFAULT_GROUP,
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Compute a group's percentiles as of each week in which its scope has events, using only matches up to that week."""
    match_weeks = match_list.select("match_id", "match_week")
    weeks = (
        events.selectExpr("match_id", *SCOPE_KEYS)
        .distinct()
        .join(match_weeks, "match_id")
        .groupBy(*SCOPE_KEYS)
        .agg(*aliased_columns(weeks="collect_set(match_week)"))
    )
    members = (
        seasons.compute_season_partials(events, ["match_id", *PLAYER_SEASON_KEYS])
        .join(match_weeks, "match_id")
        .transform(seasons.merge_parts, _PLAYER_WEEK_KEY)
        .transform(_filter_eligible_players, position_map, group, min_minutes)
        .transform(_build_weekly_snapshots, weeks)
        .transform(ranking.pool_members, position_map, min_minutes, group)
    )
    pools = ranking.group_into_pools(
        members, metrics, "player_id", "minutes", pool=[*SCOPE_KEYS, "match_week"]
    )
    return ranking.percentiles(pools, metrics).selectExpr(
        *SCOPE_KEYS,
        "match_week",
        "player_id",
        "metric",
        "minutes",
        "value",
        "percentile",
        "n_ranked",
    )

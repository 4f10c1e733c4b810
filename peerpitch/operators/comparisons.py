"""Additional player comparisons: by name, across leagues, by role, over time, and under different thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerpitch import metrics as definitions
from peerpitch.chart import MIN_MINUTES, Chart, Metric
from peerpitch.functions.clock import minutes
from peerpitch.functions.pitch import yards_gained
from peerpitch.functions.sql import aliased_columns, literal_list
from peerpitch.keys import LEAGUE_SEASON_KEYS, PLAYER_SEASON_KEYS, POOL_KEYS, SCOPE_KEYS
from peerpitch.operators import ranking, seasons
from peerpitch.operators.groups import Groups, over_clause
from peerpitch.staging import lookup


def resolve_requests(
    requests: DataFrame, scopes: DataFrame, members: DataFrame
) -> DataFrame:
    """Resolve each request to a pool member by exact name match, using the lowest id for duplicate names.

    Adds the scope keys and ``player_id``, and sets ``error`` for unmatched requests.
    """
    ids_by_name = members.groupBy(
        *SCOPE_KEYS, *aliased_columns(search_text="player")
    ).agg(*aliased_columns(player_id="min(player_id)"))
    return (
        requests.join(scopes, LEAGUE_SEASON_KEYS, "left")
        .join(lookup(ids_by_name), [*SCOPE_KEYS, "search_text"], "left")
        .selectExpr(
            "*",
            """CASE WHEN player_id IS NOT NULL THEN NULL WHEN search_text IS NULL THEN 'no_name'
                WHEN competition_id IS NULL THEN 'unknown_season' ELSE 'not_in_pool' END AS error""",
        )
    )


def build_player_comparisons(
    resolved_requests: DataFrame, percentiles: DataFrame, chart: Chart
) -> DataFrame:
    """Return one row per resolved request and metric, with the player's value and percentile in the full pool."""
    comparisons = (
        resolved_requests.filter("error IS NULL")
        .selectExpr("request_id", *PLAYER_SEASON_KEYS)
        .join(percentiles, PLAYER_SEASON_KEYS)
    )
    return ranking.with_chart_details(comparisons, chart).selectExpr(
        "request_id",
        "metric",
        "player_id",
        "metric_order",
        "label",
        "category",
        "value",
        "percentile",
        "minutes",
        "pool_size",
    )


def compute_cross_league_percentiles(
    members: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Compute each member's position-group percentile within their league and across all of the season's competitions."""
    cross_league_pools = ranking.group_into_pools(
        members,
        metrics,
        "competition_id",
        "player_id",
        pool=["season_id", "position_group"],
    )
    overall_percentiles = ranking.percentiles(cross_league_pools, metrics).selectExpr(
        "* EXCEPT (percentile, n_ranked, pool_size)",
        "percentile AS overall_percentile",
        "n_ranked AS n_overall",
    )
    return ranking.with_percentile(
        cross_league_pools.refine(overall_percentiles, "metric", "competition_id")
    ).selectExpr(
        *PLAYER_SEASON_KEYS,
        "metric",
        "position_group",
        "value",
        "percentile AS league_percentile",
        "overall_percentile",
        "n_overall AS n_ranked",
    )


def compute_role_percentiles(
    player_seasons: DataFrame,
    metrics: Sequence[Metric],
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Compute percentiles by role among players with at least ``min_minutes``.

    A role is the position without its Left/Right prefix, so no position map is needed.
    """
    members = (
        ranking.regulars(player_seasons, min_minutes)
        .filter("position IS NOT NULL")
        .selectExpr("*", r"regexp_replace(position, r'\A(Left|Right) ', '') AS role")
    )
    pools = ranking.group_into_pools(
        members, metrics, "player_id", pool=[*SCOPE_KEYS, "role"]
    )
    return ranking.percentiles(pools, metrics).selectExpr(
        *PLAYER_SEASON_KEYS, "metric", "role", "value", "percentile", "n_ranked"
    )


def compute_percentile_changes(
    percentiles: DataFrame, adjacent_seasons: DataFrame
) -> DataFrame:
    """Compare each percentile with the player's in the competition's previous season, regardless of position group."""
    season_window = over_clause(
        ["competition_id", "player_id", "metric"], ["season_id"]
    )
    return (
        percentiles.join(lookup(adjacent_seasons), SCOPE_KEYS)
        .selectExpr(
            "*",
            f"lag(struct(season_id, position_group, percentile)) {season_window} AS earlier",
        )
        .selectExpr(
            "*", "if(earlier.season_id = previous_season_id, earlier, NULL) AS previous"
        )
        .selectExpr(
            *PLAYER_SEASON_KEYS,
            "metric",
            "previous_season_id",
            "position_group",
            "previous.position_group AS previous_group",
            "percentile",
            "previous.percentile AS previous_percentile",
            """CASE WHEN previous IS NULL THEN 'new' WHEN percentile > previous.percentile THEN 'up'
                WHEN percentile < previous.percentile THEN 'down'
                WHEN percentile = previous.percentile THEN 'same' END AS direction""",
        )
    )


def sweep_min_minutes(
    player_seasons: DataFrame,
    position_map: DataFrame,
    metrics: Sequence[Metric],
    thresholds: Sequence[int] = (450, 900, 1200),
) -> DataFrame:
    """Compute pool sizes and mean percentiles by category, rebuilding and re-ranking the pools at each minutes threshold."""
    members = (
        ranking.pool_members(player_seasons, position_map, min(thresholds))
        .selectExpr("*", f"explode(array({literal_list(thresholds)})) AS min_minutes")
        .filter("minutes >= min_minutes")
    )
    pools = ranking.group_into_pools(
        members, metrics, "player_id", pool=["min_minutes", *POOL_KEYS]
    )
    return (
        ranking.with_metric_details(ranking.percentiles(pools, metrics), metrics)
        .groupBy(
            "min_minutes",
            *PLAYER_SEASON_KEYS,
            "category_key",
            "position_group",
            "pool_size",
        )
        .agg(*aliased_columns(mean_percentile="avg(percentile)"))
    )


def sweep_progression_thresholds(
    events: DataFrame,
    thresholds: Sequence[int] = (5, 10, 15, 20),
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Count progressive actions and rank players within their scope at each distance threshold.

    All thresholds are aggregated together. Only players with at least ``min_minutes`` are included.
    """
    action_conditions = {
        "passes": definitions.COMPLETED_PASS,
        "carries": definitions.CARRY,
    }
    events_with_gain = events.selectExpr(
        "*", f"{definitions.END_LOCATION} AS end_location"
    ).selectExpr("*", f"{yards_gained('location', 'end_location')} AS gain")
    totals = {
        f"{action}_{index}": definitions.indicator(
            f"{condition} AND gain >= {int(threshold)}"
        )
        for index, threshold in enumerate(thresholds)
        for action, condition in action_conditions.items()
    }
    stack_args = ", ".join(
        f"{int(threshold)}, passes_{index}, carries_{index}"
        for index, threshold in enumerate(thresholds)
    )
    rates = (
        seasons.compute_season_totals(events_with_gain, totals)
        .selectExpr(
            *PLAYER_SEASON_KEYS,
            "played_ms",
            f"{minutes('played_ms')} AS minutes",
            f"stack({len(thresholds)}, {stack_args}) AS (threshold, progressive_passes, progressive_carries)",
        )
        .selectExpr(
            "*",
            f"{definitions.per90('(progressive_passes + progressive_carries)')} AS progressive_per90",
        )
    )
    return (
        Groups.measure(ranking.regulars(rates, min_minutes), [*SCOPE_KEYS, "threshold"])
        .standings("progressive_per90")
        .selectExpr(
            *PLAYER_SEASON_KEYS,
            "threshold",
            "progressive_passes",
            "progressive_carries",
            "progressive_per90",
            "int(1 + n_ranked - n_up_to) AS place",
        )
    )

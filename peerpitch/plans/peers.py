"""Query plans that compare players with their peers."""

from pyspark.sql import DataFrame, SparkSession

from peerpitch.jobs import build, compare
from peerpitch.keys import PLAYER_SEASON_KEYS, POOL_KEYS
from peerpitch.operators import (
    comparisons,
    history,
    neighbours,
    ranking,
    seasons,
    sketches,
)
from peerpitch.operators.events import get_adjacent_seasons
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse


def load_pool_members(tables: Tables, group: str | None = None) -> DataFrame:
    """Compute the members of the standard pools directly from the event cache, optionally for one position group."""
    return ranking.pool_members(
        seasons.player_seasons(tables.match_events), tables.position_map, group=group
    )


def load_percentiles(tables: Tables) -> DataFrame:
    return ranking.compute_peer_percentiles(load_pool_members(tables), tables.metrics)


def load_profiles(tables: Tables) -> DataFrame:
    return ranking.build_percentile_profiles(load_percentiles(tables), tables.metrics)


def peer_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peer pools: players with at least 900 minutes, grouped by competition, season and position group."""
    pools = ranking.group_into_pools(
        load_pool_members(Tables(spark, folder)),
        [],
        "player_id",
        "player",
        "position",
        "minutes",
    )
    return pools.totals(pool_size="1").selectExpr(
        *PLAYER_SEASON_KEYS,
        "player",
        "position",
        "position_group",
        "minutes",
        "pool_size"
    )


def peer_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pool member's value and percentile for every chart metric."""
    tables = Tables(spark, folder)
    return ranking.with_metric_details(
        load_percentiles(tables), tables.metrics
    ).selectExpr(
        *PLAYER_SEASON_KEYS,
        "metric",
        "position_group",
        "metric_order",
        "category_key",
        "value",
        "percentile",
        "n_ranked"
    )


def percentile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot percentiles to one row per pool member and one column per chart metric."""
    tables = Tables(spark, folder)
    percentiles_df = ranking.compute_peer_percentiles(
        load_pool_members(tables), tables.metrics, "player"
    )
    return ranking.pivot_percentiles(percentiles_df, tables.metrics, "player")


def player_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player's values and percentiles for each search request that exactly matches a forward's name."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    build.build_player_seasons(tables.match_events, warehouse)
    return compare.compare_requested_players(tables.search_requests, tables, warehouse)


def leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five regular players per season for every chart metric."""
    tables = Tables(spark, folder)
    return ranking.build_leaderboards(
        seasons.player_seasons(tables.match_events), tables.metrics
    )


def cross_league_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's positional percentiles across all of a season's competitions and within their own league."""
    tables = Tables(spark, folder)
    return comparisons.compute_cross_league_percentiles(
        load_pool_members(tables), tables.metrics
    )


def role_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles within finer-grained peer groups, e.g. ranking strikers separately from wingers."""
    tables = Tables(spark, folder)
    return comparisons.compute_role_percentiles(
        seasons.player_seasons(tables.match_events), tables.metrics
    )


def percentile_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change in each percentile since the competition's previous season."""
    tables = Tables(spark, folder)
    return comparisons.compute_percentile_changes(
        load_percentiles(tables), get_adjacent_seasons(tables.match_events)
    )


def weekly_percentile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return percentiles for forwards as of the end of each match week."""
    tables = Tables(spark, folder)
    return history.compute_weekly_percentiles(
        tables.match_events, tables.match_list, tables.position_map, tables.metrics
    )


def minutes_floor_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return pool sizes and each player's mean percentile per category at minimums of 450, 900 and 1200 minutes."""
    tables = Tables(spark, folder)
    return comparisons.sweep_min_minutes(
        seasons.player_seasons(tables.match_events), tables.position_map, tables.metrics
    )


def progression_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return progressive action counts and player ranks at thresholds of 5, 10, 15 and 20 yards."""
    return comparisons.sweep_progression_thresholds(Tables(spark, folder).match_events)


def similar_players(spark: SparkSession, folder: str) -> DataFrame:
    """Find each pool member's five nearest neighbours in their pool by percentile profile, using exact search."""
    return neighbours.find_nearest_profiles(
        load_profiles(Tables(spark, folder)), POOL_KEYS
    ).selectExpr(
        *PLAYER_SEASON_KEYS, "place", "position_group", "similar_player_id", "distance"
    )


def approx_similar_players(spark: SparkSession, folder: str) -> DataFrame:
    """Find each pool member's five approximate nearest neighbours across all competitions in the season."""
    profiles_df = load_profiles(Tables(spark, folder))
    return neighbours.find_nearest_profiles(
        profiles_df, ["season_id", "position_group"], exact=False
    ).selectExpr(
        *PLAYER_SEASON_KEYS,
        "place",
        "position_group",
        "similar_competition_id",
        "similar_player_id",
        "distance"
    )


def approx_metric_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 10th to 90th percentile cutoffs of each metric among peers from all leagues."""
    tables = Tables(spark, folder)
    return sketches.estimate_metric_cutoffs(load_pool_members(tables), tables.metrics)

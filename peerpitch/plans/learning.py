"""Query plans for machine learning and statistical models built on event data."""

from pyspark.sql import DataFrame, SparkSession

from peerpitch.chart import DEFAULT_GROUP
from peerpitch.jobs import train
from peerpitch.keys import PLAYER_SEASON_KEYS, SCOPE_KEYS
from peerpitch.metrics import TOTALS
from peerpitch.models import players, reliability
from peerpitch.models.actions import EXPECTED_GOALS
from peerpitch.operators import playtime, ranking, seasons
from peerpitch.operators.events import get_adjacent_seasons
from peerpitch.plans.peers import load_profiles
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse
from peerpitch.staging import materialize


def _load_appearances_and_members(
    tables: Tables, group: str | None, **total_exprs: str
) -> tuple[DataFrame, DataFrame]:
    appearances_df = materialize(
        playtime.compute_appearances(tables.match_events, **total_exprs)
    )
    partials_df = seasons.compute_season_partials(
        tables.match_events, PLAYER_SEASON_KEYS, played=appearances_df
    )
    player_seasons_df = seasons.with_rates(
        seasons.merge_partials(partials_df, PLAYER_SEASON_KEYS)
    )
    return appearances_df, ranking.pool_members(
        player_seasons_df, tables.position_map, group=group
    )


def xg_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save an expected-goals model, and predict the goal probability of every non-penalty shot."""
    return train.train(
        EXPECTED_GOALS, Tables(spark, folder).match_events, Warehouse.scratch(spark)
    ).drop(*SCOPE_KEYS)


def pass_completion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a pass completion model and predict the completion probability of every pass."""
    return train.train_passing(
        Tables(spark, folder).match_events, Warehouse.scratch(spark)
    ).drop(*SCOPE_KEYS)


def player_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each position group's percentile profiles into four playing styles."""
    return train.cluster_playing_styles(
        load_profiles(Tables(spark, folder)), Warehouse.scratch(spark)
    )


def position_group_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each regular player's position group from their actions, including players with unmapped positions."""
    tables = Tables(spark, folder)
    return players.predict_position_groups(tables.match_events, tables.position_map)


def next_season_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each regular player's non-penalty expected goals per 90 for the next season."""
    events_df = Tables(spark, folder).match_events
    return players.forecast_npxg(
        seasons.player_seasons(events_df), get_adjacent_seasons(events_df)
    )


def rate_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a 90% confidence interval for each forward's non-penalty expected goals per 90."""
    appearances_df, forwards_df = _load_appearances_and_members(
        Tables(spark, folder), DEFAULT_GROUP, npxg=TOTALS["npxg"]
    )
    return reliability.bootstrap_npxg_intervals(appearances_df, forwards_df)


def position_metric_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the chart metrics for each position group by how well they discriminate between its players."""
    tables = Tables(spark, folder)
    appearances_df, members_df = _load_appearances_and_members(tables, None, **TOTALS)
    return reliability.build_metric_templates(
        appearances_df, members_df, tables.metrics
    )

"""Query plans for team, match and competition reports."""

from pyspark.sql import DataFrame, SparkSession

from peerpitch.jobs import star
from peerpitch.keys import LEAGUE_SEASON_KEYS, SCOPE_KEYS
from peerpitch.operators import elo, networks, odds, shots, sketches, teams, threat
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the team and league star schema and return both sides of every listed match, joined to the dimensions."""
    warehouse = Warehouse.scratch(spark)
    star.build_star_schema(Tables(spark, folder), warehouse)
    return star.read_team_matches(warehouse).selectExpr(
        *(
            "match_id",
            "side",
            *SCOPE_KEYS,
            *LEAGUE_SEASON_KEYS,
            "kick_off",
            "team_id",
            "team",
            "opponent_id",
        ),
        *(
            "goals_for",
            "goals_against",
            "has_events",
            "shots",
            "npxg",
            "passes_attempted",
            "passes_completed",
        ),
        *("progressive_passes", "npxg_against", "n_players", "player_minutes"),
    )


def team_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentile ranks of team per-90 metrics within each competition season."""
    tables = Tables(spark, folder)
    return teams.compute_team_percentiles(tables.match_events, tables.metrics)


def league_table_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Build the standings of every league and cup group after each match week."""
    return teams.build_weekly_standings(Tables(spark, folder).match_list)


def home_away_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's home and away record and points per match."""
    return teams.compute_home_away_splits(Tables(spark, folder).match_list)


def league_season_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-match goal, shooting, passing and progression metrics for each competition season."""
    return teams.compute_season_trends(Tables(spark, folder).match_events)


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both teams' Elo ratings before and after every played match."""
    return elo.compute_elo_ratings(Tables(spark, folder).match_list)


def rolling_xg_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's average xG for and against over a rolling five-match window."""
    tables = Tables(spark, folder)
    return shots.compute_rolling_form(tables.match_list, tables.match_events)


def expected_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each team's actual points with the expected points derived from shot xG."""
    tables = Tables(spark, folder)
    return odds.compute_expected_points(tables.match_list, tables.match_events)


def match_xg_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return every shot with both teams' cumulative goals and xG."""
    return shots.build_xg_timeline(Tables(spark, folder).match_events)


def shot_map(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each team's non-penalty shots, goals and xG by five-yard grid cell."""
    return shots.build_shot_map(Tables(spark, folder).match_events)


def on_pitch_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute goals and xG for and against each player's team while the player was on the pitch."""
    return shots.compute_on_pitch_impact(Tables(spark, folder).match_events)


def possession_xg_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's xG chain and xG buildup from the possessions they were involved in."""
    return shots.xg_chain(Tables(spark, folder).match_events)


def pass_network_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's PageRank centrality in their team's pass network for the season."""
    return networks.compute_pass_centrality(
        networks.build_pass_edges(Tables(spark, folder).match_events)
    )


def expected_threat_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Build each competition's expected threat (xT) grid: the probability that possession in a zone leads to a goal."""
    return threat.build_threat_grid(
        threat.count_actions(Tables(spark, folder).match_events)
    )


def player_threat_added(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected threat (xT) added by each player's passes and carries per season."""
    return threat.compute_threat_added(Tables(spark, folder).match_events)


def approx_gain_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of yards gained by passes and carries in each competition."""
    return sketches.estimate_gain_quantiles(Tables(spark, folder).match_events)


def approx_coverage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up approximate distinct counts of players and matches in the events by season, competition and overall."""
    return sketches.build_coverage_rollup(Tables(spark, folder).match_events)

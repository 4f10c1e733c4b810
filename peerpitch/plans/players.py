"""Query plans that derive playing time, positions, totals and the player-season table from events."""

from pyspark.sql import DataFrame, SparkSession

from peerpitch import metrics
from peerpitch.functions.clock import minutes, ms_to_seconds
from peerpitch.jobs import build, refresh
from peerpitch.keys import EVENT_KEYS, PLAYER_SEASON_KEYS, SCOPE_KEYS
from peerpitch.operators import events, playtime, ranking, seasons
from peerpitch.operators.further_metrics import compute_further_metrics, passes_received
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse
from peerpitch.staging import run_concurrently


def _to_seconds_columns(*prefixes: str) -> list[str]:
    return [
        f"{ms_to_seconds(f'{prefix}_ms')} AS {prefix}_seconds" for prefix in prefixes
    ]


def match_clock(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Add a continuous match clock to each event. Malformed timestamps are reported, or fail the run if ``strict``."""
    events_df = Tables(spark, folder).match_events
    timed_events_df, _ = run_concurrently(
        spark,
        lambda: playtime.with_match_clock(
            events_df, playtime.compute_period_lengths(events_df)
        ),
        lambda: build.check_clocks(events_df, Warehouse.scratch(spark), strict),
    )
    return timed_events_df.selectExpr(
        *EVENT_KEYS,
        "period",
        *_to_seconds_columns("clock", "first_half", "elapsed", "match_end"),
    )


def period_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual length of both halves of each match, including stoppage time."""
    lengths_df = playtime.compute_period_lengths(Tables(spark, folder).match_events)
    return lengths_df.selectExpr(
        "match_id", *_to_seconds_columns("first_half", "second_half")
    )


def substitution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outgoing player, incoming player and elapsed time for each substitution."""
    substitutions_df = playtime.extract_substitutions(
        Tables(spark, folder).match_events
    )
    return substitutions_df.selectExpr(
        *EVENT_KEYS,
        *SCOPE_KEYS,
        "team_id",
        "off_player_id",
        "on_player_id",
        *_to_seconds_columns("elapsed"),
    )


def sending_offs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every red card and second yellow, with its elapsed time and the match length."""
    cards_df = playtime.extract_sending_offs(Tables(spark, folder).match_events)
    return cards_df.selectExpr(
        *EVENT_KEYS,
        *SCOPE_KEYS,
        "team_id",
        "player_id",
        "player",
        "card",
        *_to_seconds_columns("elapsed", "match_end"),
    )


def player_match_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's minutes per match from substitutions, sendings-off and the actual match length."""
    return playtime.compute_appearances(Tables(spark, folder).match_events).selectExpr(
        "match_id",
        "player_id",
        "player",
        "team_id",
        *_to_seconds_columns("on", "off"),
        "sent_off",
        f"{minutes('played_ms')} AS minutes",
        *_to_seconds_columns("match_end"),
    )


def team_minutes_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each team's minutes sum to eleven times the match length, minus time lost to sendings-off."""
    return playtime.audit_team_minutes(
        playtime.compute_appearances(Tables(spark, folder).match_events)
    )


def modal_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's most frequent position per season, with its position group."""
    tables = Tables(spark, folder)
    positions_df = ranking.with_position_group(
        seasons.compute_modal_positions(tables.match_events), tables.position_map
    )
    return positions_df.selectExpr(
        *PLAYER_SEASON_KEYS, "position", "position_group", "n_events", "n_positions"
    )


def event_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event row's contribution to the thirteen totals, for events with a known player."""
    return events.compute_event_flags(Tables(spark, folder).match_events)


def counting_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the ten attacking, passing and defending totals per player and season."""
    return events.aggregate_player_totals(
        Tables(spark, folder).match_events, metrics.COUNTING_TOTALS
    )


def progressive_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every completed pass and carry with its distances to goal and a flag for whether it is progressive."""
    return events.flag_progressive_actions(Tables(spark, folder).match_events).drop(
        *SCOPE_KEYS, "gain"
    )


def progression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count progressive passes, progressive carries and successful dribbles per player and season."""
    return events.aggregate_player_totals(
        Tables(spark, folder).match_events, metrics.PROGRESSION_TOTALS
    )


def deferred_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate expected assists, touches and aerial duels won per player and season."""
    tables = Tables(spark, folder)
    return compute_further_metrics(tables.match_events, tables.aerial_duels)


def progressive_passes_received(spark: SparkSession, folder: str) -> DataFrame:
    """Count completed passes and progressive passes received per player and season."""
    return passes_received(Tables(spark, folder).match_events)


def player_season_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the player-season table: minutes, modal position, thirteen totals and their rates."""
    return build.build_player_seasons(
        Tables(spark, folder).match_events, Warehouse.scratch(spark)
    )


def player_season_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert totals from newly loaded matches into the player-season table and report which rows changed."""
    return refresh.upsert_player_seasons(
        Tables(spark, folder), Warehouse.scratch(spark)
    ).selectExpr(
        *PLAYER_SEASON_KEYS,
        "change",
        "n_new_matches",
        "player",
        "position",
        "minutes",
        "np_goals",
        "npxg",
        "passes_attempted",
        "progressive_passes",
        "npxg_per90",
        "pass_completion_pct",
    )


def player_match_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opponent, minutes and all thirteen totals for each appearance."""
    tables = Tables(spark, folder)
    return seasons.build_match_log(
        playtime.compute_appearances(tables.match_events, **metrics.TOTALS),
        tables.match_list,
    )


def player_team_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Split the player-season table by team, so players who transferred mid-season can be evaluated at each club."""
    totals_df = seasons.compute_season_totals(
        Tables(spark, folder).match_events, keys=[*PLAYER_SEASON_KEYS, "team_id"]
    )
    return seasons.with_rates(totals_df, "team_id")


def player_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each player's statistics across all competitions and seasons."""
    return seasons.aggregate_careers(Tables(spark, folder).match_events)


def position_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Split each player's season into spells of consecutive appearances in the same position."""
    tables = Tables(spark, folder)
    return seasons.compute_position_spells(tables.match_events, tables.match_list)

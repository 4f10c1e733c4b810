"""Validate and load provider data other than match files, and inspect the event cache."""

from pyspark.sql import DataFrame

from peerpitch.chart import MIN_MINUTES
from peerpitch.keys import CLUB_SEASON_KEYS, EVENT_KEYS
from peerpitch.operators import provider_profiles, quality, stat_tables
from peerpitch.sources.schemas import conform_events
from peerpitch.sources.sheets import parse_sheets
from peerpitch.sources.warehouse import Warehouse
from peerpitch.staging import materialize, run_concurrently


def _save_sheet_errors(sheets: DataFrame, warehouse: Warehouse) -> None:
    warehouse.save(
        "sheet_errors",
        sheets.filter("error IS NOT NULL").select(
            "sheet_id", *CLUB_SEASON_KEYS, "stat_type", "error"
        ),
    )


def load_stat_sheets(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the status of every fetched sheet. Unreadable sheets go to ``sheet_errors`` without failing the job."""
    status = stat_tables.get_sheet_status(parse_sheets(files))
    _save_sheet_errors(status, warehouse)
    return status


def merge_stat_sheets(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge each club season's latest sheets into the ``stat_players`` table, and return it.

    The schema is the same whatever the sheets contain: a fixed set of typed columns, plus an ``other_cells`` map with
    every other flattened column keyed by name. Also writes ``sheet_errors``, ``clubs_lacking_stats`` (the excluded
    clubs), and ``stat_player_counts`` by league and by position.
    """
    sheets = materialize(parse_sheets(files))
    latest_sheets = stat_tables.get_latest_sheets(sheets)

    def merge_and_save() -> DataFrame:
        players = warehouse.save(
            "stat_players",
            stat_tables.cells_to_columns(stat_tables.merge_sheets(latest_sheets)),
        )
        warehouse.save(
            "stat_player_counts", quality.value_counts(players, ["league", "pos"])
        )
        return players

    return run_concurrently(
        warehouse.spark,
        merge_and_save,
        lambda: _save_sheet_errors(sheets, warehouse),
        lambda: warehouse.save(
            "clubs_lacking_stats", stat_tables.clubs_lacking_stats(sheets)
        ),
    )[0]


def profile_provider_players(
    xg_players: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Save peer percentiles for the xG provider's players with at least ``min_minutes`` to ``provider_percentiles``.

    No events are read. Defending counts come from the raw stat sheets, with or without the advanced stats. Unreadable
    sheets go to ``sheet_errors`` without failing the job.
    """
    sheets = materialize(parse_sheets(files))
    seasons, _ = run_concurrently(
        warehouse.spark,
        lambda: provider_profiles.build_provider_seasons(
            xg_players, stat_tables.get_latest_sheets(sheets)
        ),
        lambda: _save_sheet_errors(sheets, warehouse),
    )
    return warehouse.save(
        "provider_percentiles",
        provider_profiles.provider_percentiles(seasons, min_minutes),
    )


def inspect_xg_table(xg_players: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count rows and players by position. Saves the columns, and which expected ones are present, to ``xg_columns``."""
    warehouse.save(
        "xg_columns", quality.build_column_report(xg_players, quality.WANTED_XG_COLUMNS)
    )
    return quality.summarize_xg_positions(xg_players)


def inspect_events(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Summarize event types by scope, with an example of each. Saves the input schema to ``event_columns``."""
    warehouse.save("event_columns", quality.build_column_report(events))
    return quality.summarize_event_types(conform_events(events))


def quarantine_events(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Copy invalid events with all their columns to ``quarantined_events``, and return one row per event and reason."""
    quarantined = warehouse.save(
        "quarantined_events", quality.find_invalid_events(events)
    )
    return quarantined.selectExpr(
        *EVENT_KEYS, "explode(reasons) AS reason", "event_id", "type", "n_copies"
    )

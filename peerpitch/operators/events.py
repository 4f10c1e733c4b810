"""Row-level event transformations and totals aggregated directly from events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from peerpitch import metrics
from peerpitch.functions import pitch
from peerpitch.functions.sql import aliased_columns
from peerpitch.keys import EVENT_KEYS, PLAYER_SEASON_KEYS, SCOPE_KEYS


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select the event key and the given expressions, and drop duplicate rows.

    Duplicates are exact copies, so only the selected columns are shuffled, after map-side deduplication.
    """
    return events.selectExpr(*EVENT_KEYS, *columns).distinct()


def compute_event_flags(
    events: DataFrame, totals: Mapping[str, str] = metrics.TOTALS
) -> DataFrame:
    """Return each event's contribution to each total, so that a figure can be traced back to its events.

    Events without a ``player_id`` are excluded.
    """
    id_columns = [*EVENT_KEYS, *PLAYER_SEASON_KEYS, "type"]
    return (
        events.filter("player_id IS NOT NULL")
        .selectExpr(
            *id_columns,
            *(f"coalesce({sql}, 0) AS {name}" for name, sql in totals.items()),
        )
        .selectExpr(*id_columns, *metrics.report_columns(totals))
    )


def aggregate_totals(
    events: DataFrame, keys: Sequence[str], totals: Mapping[str, str] = metrics.TOTALS
) -> DataFrame:
    """Aggregate event totals by ``keys``. Duplicate rows are included in the totals."""
    return events.groupBy(*keys).agg(
        *aliased_columns(**metrics.event_aggregates(totals))
    )


def aggregate_player_totals(
    events: DataFrame, totals: Mapping[str, str] = metrics.TOTALS
) -> DataFrame:
    """Aggregate each player's totals per scope, across teams."""
    player_totals = aggregate_totals(
        events.filter("player_id IS NOT NULL"), PLAYER_SEASON_KEYS, totals
    )
    return player_totals.selectExpr(
        *PLAYER_SEASON_KEYS, *metrics.report_columns(totals)
    )


def flag_progressive_actions(
    events: DataFrame, threshold: float = metrics.PROGRESSION_YARDS
) -> DataFrame:
    """Return every completed pass and carry with its distances to goal and an ``is_progressive`` flag."""
    return (
        events.filter(f"{metrics.COMPLETED_PASS} OR {metrics.CARRY}")
        .selectExpr(
            *SCOPE_KEYS,
            *EVENT_KEYS,
            "player_id",
            "type",
            "location",
            f"{metrics.END_LOCATION} AS end_location",
        )
        .selectExpr(
            "* EXCEPT (location, end_location)",
            f"if({pitch.is_valid_point('location')}, {pitch.x_coord('location')}, NULL) AS start_x",
            f"{pitch.goal_distance('location')} AS start_distance",
            f"{pitch.goal_distance('end_location')} AS end_distance",
            f"{pitch.yards_gained('location', 'end_location')} AS gain",
            f"{metrics.is_progressive('end_location', threshold)} AS is_progressive",
        )
    )


def count_events_per_match(events: DataFrame) -> DataFrame:
    """Return one row per match that has events, with its scope and ``n_events``, including duplicates."""
    return events.groupBy("match_id", *SCOPE_KEYS).agg(
        *aliased_columns(n_events="count(1)")
    )


def get_adjacent_seasons(events: DataFrame) -> DataFrame:
    """Return each scope with its competition's ``previous_season_id`` and ``next_season_id``; ids may have gaps."""
    season_window = "OVER (PARTITION BY competition_id ORDER BY season_id)"
    return (
        events.select(*SCOPE_KEYS)
        .distinct()
        .selectExpr(
            "*",
            f"lag(season_id) {season_window} AS previous_season_id",
            f"lead(season_id) {season_window} AS next_season_id",
        )
    )

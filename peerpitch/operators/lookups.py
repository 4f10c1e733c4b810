"""Match an analyst's watchlist against the providers' player names by literal substring, with no wildcards."""

from pyspark.sql import DataFrame

from peerpitch.functions.sql import aliased_columns
from peerpitch.operators.groups import Groups, top_n_per_group
from peerpitch.operators.substrings import join_on_substring
from peerpitch.staging import spread


def _join_on_name_substring(players: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Join players to the watchlist entries whose ``player_text`` is a case-insensitive substring of their name."""
    return join_on_substring(
        players.selectExpr("*", "lower(player) AS lower_name"),
        "lower_name",
        watchlist.selectExpr("*", "lower(player_text) AS fragment"),
        "fragment",
    )


def look_up_watchlist(watchlist: DataFrame, xg_players: DataFrame) -> DataFrame:
    """Return the rows matching each entry on name, team and league, or on name alone if there are none."""
    output_columns = [
        "xg_player_id",
        "player",
        "team",
        "league",
        "season",
        "minutes",
        "goals",
    ]
    team_league_filter = " AND ".join(
        f"({column}_text IS NULL OR contains(lower({column}), lower({column}_text)))"
        for column in ("team", "league")
    )
    name_matches = _join_on_name_substring(spread(xg_players), watchlist).selectExpr(
        "watch_id", *output_columns, f"{team_league_filter} AS fits"
    )
    return (
        Groups.measure(name_matches, ["watch_id"])
        .totals(n_fitting="int(fits)")
        .filter("fits OR n_fitting = 0")
        .selectExpr(
            "watch_id", "if(fits, 'all', 'player') AS matched_on", *output_columns
        )
    )


def suggest_names(watchlist: DataFrame, players: DataFrame, n: int = 40) -> DataFrame:
    """For each unmatched watchlist entry, return the first ``n`` player names with the same initial."""
    names = players.select("player").distinct()
    unmatched_entries = watchlist.join(
        _join_on_name_substring(names, watchlist).select("watch_id").distinct(),
        "watch_id",
        "left_anti",
    )
    names_with_initial = names.selectExpr("player", "left(lower(player), 1) AS initial")
    return (
        top_n_per_group(names_with_initial, ["initial"], ["player"], n, "suggestion_no")
        .join(
            unmatched_entries.selectExpr(
                "watch_id", "left(lower(player_text), 1) AS initial"
            ),
            "initial",
        )
        .select("watch_id", "suggestion_no", "player")
    )


def find_name_variants(watchlist: DataFrame, events: DataFrame) -> DataFrame:
    """Return the name variants in the events that contain each entry's ``player_text``, with no normalization."""
    name_variants = (
        events.filter("player IS NOT NULL")
        .groupBy("player")
        .agg(
            *aliased_columns(
                n_events="count(1)", n_player_ids="count(DISTINCT player_id)"
            )
        )
    )
    matched_variants = join_on_substring(
        name_variants,
        "player",
        watchlist.select("watch_id", "player_text"),
        "player_text",
    )
    return (
        Groups.measure(matched_variants, ["watch_id"])
        .numbered(["player"], "variant_no")
        .selectExpr("watch_id", "player", "variant_no", "n_events", "n_player_ids")
    )

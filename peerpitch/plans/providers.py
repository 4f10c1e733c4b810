"""Query plans for external provider tables and their links to the event data."""

from pyspark.sql import DataFrame, SparkSession

from peerpitch.jobs import providers
from peerpitch.operators import identity, lookups, quality, seasons, stat_tables
from peerpitch.sources.sheets import parse_sheets
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse


def stat_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fetched stat sheets and report each one's parse status, size and whether it is the latest version."""
    return providers.load_stat_sheets(
        Tables(spark, folder).stat_files, Warehouse.scratch(spark)
    ).drop("fetched_at", "error")


def stat_headers_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the two-level headers of every readable sheet into snake_case column names."""
    return stat_tables.flatten_headers(parse_sheets(Tables(spark, folder).stat_files))


def stat_metric_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which of fifteen wanted metrics each league season's sheets hold, and where."""
    return stat_tables.compute_metric_coverage(
        stat_tables.get_latest_sheets(parse_sheets(Tables(spark, folder).stat_files))
    )


def stat_tables_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the standard, shooting and misc sheets into one player table, for clubs that have advanced stats."""
    players = providers.merge_stat_sheets(
        Tables(spark, folder).stat_files, Warehouse.scratch(spark)
    )
    return players.selectExpr(
        "league", "season", "team", "player", *stat_tables.COLUMN_TYPES
    )


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of the merged stat table by league and by position, including missing positions."""
    latest_sheets = stat_tables.get_latest_sheets(
        parse_sheets(Tables(spark, folder).stat_files)
    )
    return quality.value_counts(
        stat_tables.cells_to_columns(stat_tables.merge_sheets(latest_sheets)),
        ["league", "pos"],
    )


def xg_table_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Report player counts and row completeness per position in the xG provider's table."""
    return providers.inspect_xg_table(
        Tables(spark, folder).xg_players, Warehouse.scratch(spark)
    )


def watchlist_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up watchlist players in the xG provider's table by name, team and league, falling back to name only."""
    tables = Tables(spark, folder)
    return lookups.look_up_watchlist(tables.watchlist, tables.xg_players)


def prefix_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to forty names with the same first letter for each unmatched watchlist name."""
    tables = Tables(spark, folder)
    return lookups.suggest_names(tables.watchlist, tables.xg_players)


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact spellings of each watchlist name in the events."""
    tables = Tables(spark, folder)
    return lookups.find_name_variants(tables.watchlist, tables.match_events)


def cross_provider_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link players in the event data to the xG provider's players by name and return both sources' metrics."""
    tables = Tables(spark, folder)
    return identity.link_by_name(
        seasons.player_seasons(tables.match_events),
        tables.match_list,
        tables.xg_players,
    )


def fuzzy_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve club and player identities across the three providers, tolerating abbreviated and misspelled names."""
    tables = Tables(spark, folder)
    return identity.resolve_identities(
        tables.match_events, tables.match_list, tables.xg_players, tables.stat_files
    )


def provider_table_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-90 rates and peer percentiles from the two external providers, for players without event data."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    return providers.profile_provider_players(
        tables.xg_players, tables.stat_files, warehouse
    )

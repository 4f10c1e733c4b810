"""Query plans for event ingestion and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from peerpitch.jobs import corrections, ingest, lineups, providers, repair
from peerpitch.keys import SCOPE_KEYS
from peerpitch.operators import quality
from peerpitch.operators.load_columns import extra_column_usage
from peerpitch.sources.deliveries import screen_deliveries
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse
from peerpitch.staging import spread


def match_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return every listed match with its cached event count and delivered file count."""
    tables = Tables(spark, folder)
    return quality.build_match_catalog(
        tables.match_list, tables.match_events, tables.match_files
    )


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load listed matches that are not cached and report the reason for each failure."""
    return ingest.load_missing(Tables(spark, folder), Warehouse.scratch(spark)).outcome


def season_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load listed matches that are not cached, with one retry, and return each match's ingestion status."""
    return ingest.ingest(Tables(spark, folder), Warehouse.scratch(spark))


def stored_match_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Store the event cache and every listed match that loads, and return each match's size and extra columns."""
    return ingest.store_everything(Tables(spark, folder), Warehouse.scratch(spark))


def stored_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Load missing matches and count the values in each extra column of the event table, by season."""
    warehouse = Warehouse.scratch(spark)
    load_result = ingest.load_missing(Tables(spark, folder), warehouse)
    events_df = warehouse.events.read() if load_result.n_loaded else load_result.events
    return extra_column_usage(events_df, warehouse.events.extra_types(), SCOPE_KEYS)


def stored_events_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Store the event cache, read it back and reconcile each match's row count against the ledger."""
    warehouse = Warehouse.scratch(spark)
    corrections.import_cached_matches(Tables(spark, folder).match_events, warehouse)
    return repair.audit_store(warehouse)


def lineup_minutes_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's role and minutes from the starting line-ups, alongside minutes derived from events only."""
    return lineups.audit_lineups(
        Tables(spark, folder).match_files, Warehouse.scratch(spark)
    )


def match_file_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the events of all readable match files into one typed table."""
    return ingest.flatten_deliveries(
        Tables(spark, folder).match_files, Warehouse.scratch(spark)
    ).selectExpr(
        "file_id",
        "element_no",
        "match_id",
        "event_id",
        "event_seq",
        "period",
        "timestamp",
        "type",
        "team_id",
        "player",
        "player_id",
        "position",
        "location",
        "pass_end_location",
        "pass_outcome",
        "pass_goal_assist",
        "shot_outcome",
        "shot_xg",
        "substitution_replacement_id",
    )


def typed_event_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store every flat field in the match files, known or new, with its own data type, and profile the result."""
    return ingest.store_typed_values(
        Tables(spark, folder).match_files, Warehouse.scratch(spark)
    )


def dropped_columns_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """List every populated field in the match files, flagging nested fields that must be dropped."""
    return ingest.audit_delivered_columns(
        Tables(spark, folder).match_files, Warehouse.scratch(spark)
    )


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each season, the required event columns that its match files never populate."""
    tables = Tables(spark, folder)
    screened_df = screen_deliveries(spread(tables.match_files))
    return quality.find_unpopulated_columns(
        screened_df.join(tables.match_list.select("match_id", *SCOPE_KEYS), "match_id")
    )


def match_corrections_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite matches in a stored copy of the cache with their latest deliveries, and count the changes."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    corrections.import_cached_matches(tables.match_events, warehouse)
    return corrections.merge_corrections(tables.match_files, warehouse)


def event_cache_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by season and type, with the first event of each group as an example."""
    return providers.inspect_events(
        Tables(spark, folder).raw_match_events, Warehouse.scratch(spark)
    )


def example_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five events of each type, with all columns."""
    return quality.select_example_events(Tables(spark, folder).match_events)


def event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid events that would distort minutes or metrics, with one row per failure reason."""
    return providers.quarantine_events(
        Tables(spark, folder).match_events, Warehouse.scratch(spark)
    )


def season_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count listed, played, cached, missing and unlisted matches per season."""
    tables = Tables(spark, folder)
    return quality.compute_season_coverage(tables.match_list, tables.match_events)


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the goals counted from each cached match's events against its listed score."""
    tables = Tables(spark, folder)
    return quality.reconcile_scores(tables.match_list, tables.match_events)

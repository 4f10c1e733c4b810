"""Query plans that run each streaming job over an input table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from peerpitch.sources import schemas
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse
from peerpitch.streaming import feed, players
from peerpitch.streaming.runner import read_parquet_stream


def _read_event_feed(tables: Tables) -> DataFrame:
    return read_parquet_stream(
        tables.spark, tables.path("match_events"), schemas.MATCH_EVENTS
    )


def stream_match_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest match files as they arrive and report which matches are stored, waiting or unlisted."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    files_df = read_parquet_stream(
        spark, tables.path("match_files"), schemas.MATCH_FILES
    )
    feed.start_deliveries_stream(
        files_df, tables.match_list, warehouse
    ).awaitTermination()
    return feed.get_delivery_status(warehouse)


def stream_player_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each player's season totals from the deduplicated event feed."""
    warehouse = Warehouse.scratch(spark)
    players.start_player_totals_stream(
        _read_event_feed(Tables(spark, folder)), warehouse
    ).awaitTermination()
    return players.read_live_totals(warehouse)


def stream_match_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish player minutes once both halves have ended, and update them when late events arrive."""
    warehouse = Warehouse.scratch(spark)
    players.start_match_minutes_stream(
        _read_event_feed(Tables(spark, folder)), warehouse
    ).awaitTermination()
    return warehouse.table(players.MINUTES_TABLE).read()


def stream_percentile_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return percentiles for forwards, re-ranking each pool as its events arrive."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    players.start_percentiles_stream(
        _read_event_feed(tables), tables.position_map, tables.metrics, warehouse
    ).awaitTermination()
    return warehouse.read(players.PERCENTILES_TABLE)


def stream_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly feed volume per competition, with counts of late events and events for unlisted matches."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    feed.start_volume_stream(
        _read_event_feed(tables), tables.match_list, warehouse
    ).awaitTermination()
    return warehouse.table(feed.VOLUME_TABLE).read()


def stream_assisted_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Join each shot to its key pass when the two events arrive within ten minutes of each other."""
    warehouse = Warehouse.scratch(spark)
    feed.start_assisted_shots_stream(
        _read_event_feed(Tables(spark, folder)), warehouse
    ).awaitTermination()
    return warehouse.table(feed.ASSISTS_TABLE).read()

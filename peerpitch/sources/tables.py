"""Access to the tables in the input folder."""

from collections.abc import Callable
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, Row, SparkSession

from peerpitch.chart import (
    STANDARD_CATEGORIES,
    STANDARD_METRICS,
    STANDARD_POSITIONS,
    Category,
    Chart,
    Metric,
)
from peerpitch.errors import ChartError
from peerpitch.functions.sql import literal_list
from peerpitch.sources import landing, schemas
from peerpitch.sources.paths import HadoopPath

# Chart definitions are configuration: they are collected to the driver and copied into every profile.
MAX_DEFINITIONS = 1_000


def standard_position_map(spark: SparkSession) -> DataFrame:
    pairs = [
        f"({literal_list((name, group))})"
        for group, names in STANDARD_POSITIONS.items()
        for name in names
    ]
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(pairs)} AS position_map(position, position_group)"
    )


class Tables:
    """The input tables in one folder, each a Parquet file or folder named ``{name}.parquet``.

    ``match_list``, ``match_files``, ``stat_files`` and ``published_files`` may instead be a folder ``{name}`` of raw
    files, in the layout described in :mod:`peerpitch.sources.landing`. The three definition tables are optional.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return HadoopPath(self.spark, self.path(name)).exists()

    @cached_property
    def raw_match_events(self) -> DataFrame:
        """The event cache with its schema as stored."""
        return self.spark.read.parquet(self.path("match_events"))

    @cached_property
    def match_events(self) -> DataFrame:
        """The event cache conformed to the standard schema. Raises an error listing any missing required columns."""
        return schemas.conform_events(self.raw_match_events)

    @cached_property
    def match_events_or_empty(self) -> DataFrame:
        """The event cache, or an empty DataFrame if it does not exist, for jobs that can start without one."""
        if self.has("match_events"):
            return self.match_events
        return self.spark.createDataFrame([], schemas.MATCH_EVENTS).limit(0)

    @cached_property
    def cache_fingerprint(self) -> int:
        """A hash of the event cache's file metadata that changes whenever a file is added, removed or rewritten."""
        if not self.has("match_events"):
            return 0
        files = self.spark.read.load(
            self.path("match_events"), "binaryFile", recursiveFileLookup=True
        )
        (metadata_hash,) = files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        # A file may have arrived since the reader listed the cache, so include the reader's file listing too.
        input_files = sorted(self.raw_match_events.inputFiles())
        return int.from_bytes(
            sha256(repr((metadata_hash, input_files)).encode()).digest()[:8]
        )

    @cached_property
    def match_list(self) -> DataFrame:
        return self._table_or_files(
            "match_list", schemas.MATCH_LIST, landing.read_match_list
        )

    @cached_property
    def match_files(self) -> DataFrame:
        return self._table_or_files(
            "match_files", schemas.MATCH_FILES, landing.read_match_files
        )

    @cached_property
    def aerial_duels(self) -> DataFrame | None:
        """The winner of each aerial duel, or None if the provider does not supply this table."""
        return (
            self._table("aerial_duels", schemas.AERIAL_DUELS)
            if self.has("aerial_duels")
            else None
        )

    @cached_property
    def stat_files(self) -> DataFrame:
        return self._table_or_files(
            "stat_files", schemas.STAT_FILES, landing.read_stat_files
        )

    @cached_property
    def published_files(self) -> DataFrame:
        return self._table_or_files(
            "published_files", schemas.PUBLISHED_FILES, landing.read_published_files
        )

    @cached_property
    def xg_players(self) -> DataFrame:
        """The expected-goals provider's table, read without enforcing a schema."""
        return self.spark.read.parquet(self.path("xg_players"))

    @cached_property
    def search_requests(self) -> DataFrame:
        return self._table("search_requests", schemas.SEARCH_REQUESTS)

    @cached_property
    def watchlist(self) -> DataFrame:
        return self._table("watchlist", schemas.WATCHLIST)

    @cached_property
    def position_map(self) -> DataFrame:
        if not self.has("position_map"):
            return standard_position_map(self.spark)
        return self._table("position_map", schemas.POSITION_MAP)

    @cached_property
    def metrics(self) -> tuple[Metric, ...]:
        if not self.has("metric_defs"):
            return STANDARD_METRICS
        rows = self._definitions("metric_defs", schemas.METRIC_DEFS)
        return tuple(
            Metric(*row)
            for row in sorted(rows, key=lambda row: (row.metric_order, row.metric))
        )

    @cached_property
    def categories(self) -> tuple[Category, ...]:
        if not self.has("category_defs"):
            return STANDARD_CATEGORIES
        rows = self._definitions("category_defs", schemas.CATEGORY_DEFS)
        rows.sort(key=lambda row: (row.category_order, row.category_key))
        return tuple(
            Category(row.category_key, row.category, row.color) for row in rows
        )

    @cached_property
    def chart(self) -> Chart:
        return Chart(self.metrics, self.categories)

    def has_raw(self, name: str) -> bool:
        return HadoopPath(self.spark, f"{self.folder}/{name}").exists()

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _table_or_files(
        self, name: str, schema: str, read_raw: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        if not self.has(name) and self.has_raw(name):
            return read_raw(self.spark, f"{self.folder}/{name}")
        return self._table(name, schema)

    def _definitions(self, name: str, schema: str) -> list[Row]:
        rows = self._table(name, schema).take(MAX_DEFINITIONS + 1)
        if len(rows) > MAX_DEFINITIONS:
            raise ChartError(f"{name} has more than {MAX_DEFINITIONS} rows")
        return rows

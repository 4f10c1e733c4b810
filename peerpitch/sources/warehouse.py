"""Access to the output warehouse, and helpers that partition events for writing."""

from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from peerpitch import settings
from peerpitch.chart import DEFAULT_GROUP
from peerpitch.functions.sql import aliased_columns
from peerpitch.keys import SCOPE_KEYS
from peerpitch.sources.event_store import EventStore
from peerpitch.sources.scoped import ScopePartitionedTable
from peerpitch.sources.site import Site
from peerpitch.sources.stored import WarehouseTable
from peerpitch.staging import narrow_scans, new_scratch_path

EVENTS_TABLE = "events"
LEDGER_TABLE = "match_ledger"
LIVE_EVENTS_TABLE = "live_events"
TYPED_VALUES_TABLE = "typed_values"

# Shuffle before a write that would otherwise produce more than this multiple of the minimum file count.
_MAX_FRAGMENTATION_FACTOR = 4

_FILE_POSITION_COLUMN = "_place_in_file"


def range_partition_by_scope(df: DataFrame, n_rows: int) -> DataFrame:
    """Range-partition matches for an event table, so a small scope fits in one task and a large one spans several.

    Each write task sorts all of its rows, so the partition count scales with ``n_rows``. It is left to Spark only when
    there are too few rows to use every core, because Spark coalesces small ranges but never splits a large one.
    """
    spark = df.sparkSession
    n_tasks = ceil(n_rows / settings.RANGE_ROWS.of(spark))
    if n_tasks < min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        return df.repartitionByRange(*SCOPE_KEYS, "match_id")
    return df.repartitionByRange(max(n_tasks, 1), *SCOPE_KEYS, "match_id")


def with_file_positions(events: DataFrame) -> DataFrame:
    """Add the file row index, a retry-safe tiebreaker for duplicate events in :func:`repartition_if_fragmented`.

    The index exists only for file sources and is unavailable after a join, so call this first.
    """
    try:
        return events.withColumn(
            _FILE_POSITION_COLUMN, events.metadataColumn("_metadata")["row_index"]
        )
    except AnalysisException:
        return events


def repartition_if_fragmented(events: DataFrame) -> DataFrame:
    """Repartition stored events, if needed, before copying them to an event table.

    Shuffles only if writing the existing partitions (the small input splits that the table reads) would fragment each
    scope across many files, leave most cores idle or give one task too many rows to sort. If the rows then exceed one
    task's limit, they are range-partitioned evenly, which can split even a single match or duplicates of one event.
    """
    spark = events.sparkSession
    n_cores = events.sparkSession.sparkContext.defaultParallelism
    rows_per_file = (
        events.selectExpr(*SCOPE_KEYS, "spark_partition_id() AS task")
        .groupBy(*SCOPE_KEYS, "task")
        .count()
    )
    agg_columns = aliased_columns(
        n_files="count(1)",
        n_scopes="count(DISTINCT competition_id, season_id)",
        n_tasks="count(DISTINCT task)",
        n_rows="coalesce(sum(count), 0)",
        largest_task="coalesce(max(task_rows), 0)",
    )
    with narrow_scans(spark):
        stats = (
            rows_per_file.selectExpr(
                "*", "sum(count) OVER (PARTITION BY task) AS task_rows"
            )
            .agg(*agg_columns)
            .first()
        )
    max_task_rows = settings.WRITE_ROWS.of(spark)
    is_fragmented = stats.n_files > _MAX_FRAGMENTATION_FACTOR * (
        stats.n_scopes + stats.n_tasks
    )
    has_low_parallelism = 2 * stats.n_tasks < n_cores
    tiebreakers = (
        [_FILE_POSITION_COLUMN] if _FILE_POSITION_COLUMN in events.columns else []
    )
    if not (is_fragmented or has_low_parallelism or stats.largest_task > max_task_rows):
        return events.drop(_FILE_POSITION_COLUMN) if tiebreakers else events
    if stats.n_rows <= max_task_rows:
        return events.drop(_FILE_POSITION_COLUMN).hint("rebalance", *SCOPE_KEYS)
    # Rebalancing uses compressed size, which underestimates duplicate rows. Range bounds are sampled, so leave headroom.
    n_ranges = ceil(
        stats.n_rows / min(settings.RANGE_ROWS.of(spark), max_task_rows / 2)
    )
    return events.repartitionByRange(
        max(n_ranges, n_cores), *SCOPE_KEYS, "match_id", *tiebreakers
    ).drop(_FILE_POSITION_COLUMN)


class Warehouse:
    """All state persisted between job runs: tables, reports, models, streaming checkpoints and the site."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.events = EventStore(spark, f"{self.folder}/{EVENTS_TABLE}")
        self.player_seasons = self.player_table("player_seasons")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on the cluster's shared storage, for runs whose outputs are temporary."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> WarehouseTable:
        """Return the table ``name``.

        Live events are partitioned by scope. Writes of live events and typed values are verified by row count.
        """
        path = f"{self.folder}/tables/{name}"
        if name == LIVE_EVENTS_TABLE:
            return WarehouseTable(
                self.spark, path, partition_by=SCOPE_KEYS, verify=True
            )
        return WarehouseTable(self.spark, path, verify=name == TYPED_VALUES_TABLE)

    def player_table(self, name: str) -> ScopePartitionedTable:
        """Return a player table that is partitioned and overwritten by scope."""
        return ScopePartitionedTable(
            self.spark, f"{self.folder}/players/{name}", "player_id"
        )

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``, regardless of its table type."""
        if name == EVENTS_TABLE:
            return self.events.read()
        if name == LEDGER_TABLE:
            return self.events.ledger()
        scoped_table = self.player_table(name)
        return scoped_table.read() if scoped_table.exists() else self.table(name).read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the rows read back from it."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def site(self, position_group: str = DEFAULT_GROUP) -> Site:
        """Return a position group's site. Each group has its own because a season folder holds only one manifest."""
        suffix = "" if position_group == DEFAULT_GROUP else f"-{position_group.lower()}"
        return Site(self.spark, f"{self.folder}/site{suffix}")

    def stream_folder(self, name: str) -> str:
        return f"{self.folder}/streams/{name}"

"""Plain Parquet tables that are partitioned by scope and updated by partition overwrite::

    rows/run=0000000003/competition_id=11/season_id=27/...
    commits/0000000003.json    maps each scope to the run that holds its current data

Overwriting a scope reads no existing table data, and reading a scope scans only its own partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerpitch.keys import SCOPE_KEYS
from peerpitch.sources.runs import RunDirectories
from peerpitch.sources.stored import write_parquet
from peerpitch.staging import get_target_parallelism, run_concurrently


def _list_partition_dirs(df: DataFrame) -> list[str]:
    return sorted(
        {
            "/".join(file.split("/")[-1 - len(SCOPE_KEYS) : -1])
            for file in df.inputFiles()
        }
    )


class ScopePartitionedTable(RunDirectories):
    """A table partitioned by scope. Large scopes are split into files by ranges of the non-null ``key`` column."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self._key = key
        self._listed: tuple[int, DataFrame] | None = None

    def progress(self) -> int:
        """Return the last committed progress marker, or -1 if there is none."""
        return self._last_note()["progress"] if self.exists() else -1

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes. Scope filters prune partitions."""
        return self._current().filter(f"{self._key} IS NOT NULL")

    def scopes(self) -> DataFrame:
        """Return every scope that has been written, including empty ones."""
        return self._current().select(*SCOPE_KEYS).distinct()

    def replace(
        self, df: DataFrame, scopes: DataFrame, progress: int | None = None
    ) -> None:
        """Atomically overwrite the partitions in ``scopes`` with ``df``, leaving other partitions unchanged.

        Every row must belong to one of ``scopes``. An empty scope is stored as a placeholder row with a null key, so
        that it still has a partition folder. ``progress`` records how far the source has been processed.
        """
        commit = self._last_note() if self.exists() else {"runs": {}, "progress": -1}
        scopes = scopes.select(*SCOPE_KEYS).distinct()
        run = self._next_run()
        folder = self._folder(run)
        partitioned_df = df.repartitionByRange(
            get_target_parallelism(self.spark), *SCOPE_KEYS, self._key
        )
        n_scopes, _ = run_concurrently(
            self.spark,
            scopes.count,
            lambda: write_parquet(partitioned_df, folder, SCOPE_KEYS),
        )
        written_df = self._scan(df.schema, [folder]).drop("run")
        if len(_list_partition_dirs(written_df)) < n_scopes:
            empty_scopes = scopes.join(
                written_df.select(*SCOPE_KEYS).distinct(), SCOPE_KEYS, "left_anti"
            )
            written_df.limit(0).unionByName(
                empty_scopes, allowMissingColumns=True
            ).write.parquet(folder, "append", SCOPE_KEYS)
            written_df = self._scan(df.schema, [folder])
        updated_runs = dict.fromkeys(_list_partition_dirs(written_df), run)
        progress = commit["progress"] if progress is None else progress
        self._finish(
            run,
            {
                "schema": df.schema.jsonValue(),
                "runs": commit["runs"] | updated_runs,
                "progress": progress,
            },
        )

    def _current(self) -> DataFrame:
        """Return the current snapshot. A version's folders are immutable, so its file listing is cached."""
        version, cached = self.version(), self._listed
        if cached is None or cached[0] != version:
            cached = self._listed = version, self._list_current()
        return cached[1]

    def _list_current(self) -> DataFrame:
        commit = self._last_note()
        schema = StructType.fromJson(commit["schema"])
        runs = commit["runs"]
        latest_run = max(runs.values()) if runs else self.version()
        older_partitions = (
            f"{self._folder(run)}/{scope}"
            for scope, run in runs.items()
            if run != latest_run
        )
        return self._scan(
            schema, [self._folder(latest_run), *older_partitions]
        ).selectExpr(*schema.names)

"""Versioned output: each run writes to a new folder, so a failed run cannot corrupt data and no file is deleted."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerpitch.errors import MissingTableError
from peerpitch.sources.paths import HadoopPath


class RunDirectories:
    """Numbered run folders under ``path``, each visible once it has a file in ``commits``. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return self.version() >= 0

    def version(self) -> int:
        """Return the number of the latest committed run, or -1 if there is none."""
        name = HadoopPath(self.spark, f"{self.path}/commits/*.json").last_match()
        return int(name.removesuffix(".json")) if name else -1

    def _last_note(self) -> dict:
        if (version := self.version()) < 0:
            raise MissingTableError(f"nothing has been written to {self.path}")
        return json.loads(self._note_file(version).read_text())

    def _next_run(self) -> int:
        """Return the next unused run number.

        Checks both folders and commits: a failed run has no commit file, and a committed run's folder may be missing.
        """
        last_run_dir = HadoopPath(self.spark, f"{self.path}/rows/run=*").last_match()
        return (
            max(
                int(last_run_dir.removeprefix("run=")) if last_run_dir else -1,
                self.version(),
            )
            + 1
        )

    def _finish(self, run: int, commit: dict) -> None:
        self._note_file(run).create_text(json.dumps(commit))

    def _note_file(self, run: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/commits/{run:010d}.json")

    def _folder(self, run: int, subdir: str = "rows") -> str:
        return f"{self.path}/{subdir}/run={run:010d}"

    def _scan(
        self,
        schema: StructType,
        folders: Iterable[str],
        subdir: str = "rows",
        **options: str | bool,
    ) -> DataFrame:
        """Read ``folders``, including the ``run`` partition column. ``options`` are passed to Spark's reader."""
        reader = self.spark.read.format("parquet").schema(
            StructType(list(schema)).add("run", "long")
        )
        return reader.load(list(folders), basePath=f"{self.path}/{subdir}", **options)

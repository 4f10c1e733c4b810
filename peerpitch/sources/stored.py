"""Parquet tables with atomic commits.

Overwriting Parquet in place can lose rows or mix old and new data if a job fails mid-write. Instead, each write goes
to a new batch folder and becomes visible only once a small commit file references it::

    rows/batch=0000000003/...        rows added by the write
    replaced/batch=0000000003/...    delete keys that supersede rows in earlier batches, if any
    commits/0000000003.json          batches that make up this version of the table

A failed job leaves only an uncommitted folder, and no file is ever deleted. Each table assumes a single writer.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from peerpitch.errors import MissingTableError, RoundTripError, UnwritableColumnError
from peerpitch.functions.sql import aliased_columns, quoted
from peerpitch.sources.paths import HadoopPath

_EMPTY_COMMIT_METADATA = {"batches": [], "progress": -1}


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), verify: bool = False
) -> None:
    """Write ``df`` to a new Parquet folder, raising an error that names the column if its type is unsupported.

    With ``verify``, read the folder back and check its row count against the count observed during the write.
    """
    observation = Observation()
    observed_df = (
        df.observe(observation, *aliased_columns(n_rows="count(1)")) if verify else df
    )
    try:
        observed_df.write.parquet(path, partitionBy=list(partition_by))
    except AnalysisException as error:
        if error.getCondition() != "UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE":
            raise
        details = error.getMessageParameters()
        raise UnwritableColumnError(
            details["columnName"].strip("`"), details["columnType"]
        ) from error
    if verify:
        n_written = observation.get["n_rows"]
        n_read = df.sparkSession.read.schema(df.schema).parquet(path).count()
        if n_read != n_written:
            raise RoundTripError(
                f"{path} holds {n_read} rows after {n_written} were written"
            )


class WarehouseTable:
    """A versioned Parquet table in the warehouse.

    A write may include ``progress``, a marker of how far its source has been processed, such as a streaming
    batch id. It is committed atomically with the rows, so a restarted job knows exactly where to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        verify: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._verify = verify

    def exists(self) -> bool:
        return self.version() >= 0

    def version(self) -> int:
        """Return the number of the latest committed batch, or -1 if there is none."""
        name = HadoopPath(self.spark, f"{self.path}/commits/*.json").last_match()
        return int(name.removesuffix(".json")) if name else -1

    def progress(self) -> int:
        """Return the last committed progress marker, or -1 if there is none."""
        return self._commit()["progress"]

    def read(self, after: int = -1) -> DataFrame:
        """Return the current rows, or only those written since version ``after``. Later writes do not affect them."""
        commit = self._commit()
        if not commit["batches"]:
            raise MissingTableError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(commit["schema"])
        batches = [batch for batch in commit["batches"] if batch["number"] > after]
        if not batches:
            return self.read().limit(0)
        return self._live_rows(schema, batches).selectExpr(*map(quoted, schema.names))

    def append(self, df: DataFrame, progress: int | None = None) -> None:
        """Append rows. Schemas are merged by column name, and columns missing from a batch are read as null."""
        self._write(df, self._commit(), progress)

    def replace(
        self,
        df: DataFrame,
        keys: DataFrame,
        progress: int | None = None,
        prune: bool = False,
    ) -> None:
        """Atomically delete the stored rows that match ``keys`` on all of its columns and insert ``df``.

        With ``prune``, the stored keys are scanned first, and batches left with no live rows are skipped by later reads.
        """
        commit = self._commit()
        if prune and commit["batches"]:
            current_df = self._live_rows(
                StructType.fromJson(commit["schema"]), commit["batches"]
            )
            remaining_df = (
                current_df.join(keys, keys.columns, "left_anti")
                .select("batch")
                .distinct()
            )
            live_ids = {row.batch for row in remaining_df.collect()}
            # Keep a fully superseded batch in the commit only while its delete keys may still apply to an older batch.
            retained = (
                batch
                for batch in commit["batches"]
                if live_ids and batch["number"] >= min(live_ids)
            )
            commit = {
                **commit,
                "batches": [
                    {**batch, "spent": batch["number"] not in live_ids}
                    for batch in retained
                ],
            }
        self._write(df, commit, progress, keys if commit["batches"] else None)

    def overwrite(self, df: DataFrame, progress: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, {**self._commit(), "batches": []}, progress)

    def compact(self, max_batches: int = 1) -> None:
        """Rewrite the table as a single batch if it has more than ``max_batches`` batches."""
        if len(self._commit()["batches"]) > max_batches:
            self.overwrite(self.read().hint("rebalance", *self._partition_by))

    def _live_rows(self, schema: StructType, batches: Sequence[dict]) -> DataFrame:
        df = self._scan(
            "rows",
            schema,
            (batch["number"] for batch in batches if not batch.get("spent")),
        )
        batch_ids_by_key = defaultdict(list)
        for batch in batches[1:]:
            if batch["replaces"]:
                batch_ids_by_key[tuple(batch["replaces"])].append(batch["number"])
        for key_columns, batch_ids in batch_ids_by_key.items():
            deletes_df = self._scan(
                "replaced",
                StructType([schema[name] for name in key_columns]),
                batch_ids,
            )
            key_conditions = [df[name] == deletes_df[name] for name in key_columns]
            df = df.join(
                deletes_df,
                [*key_conditions, df["batch"] < deletes_df["batch"]],
                "left_anti",
            )
        return df

    def _commit(self) -> dict:
        version = self.version()
        return (
            json.loads(self._commit_file(version).read_text())
            if version >= 0
            else _EMPTY_COMMIT_METADATA
        )

    def _commit_file(self, batch_id: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/commits/{batch_id:010d}.json")

    def _folder(self, subdir: str, batch_id: int) -> str:
        return f"{self.path}/{subdir}/batch={batch_id:010d}"

    def _scan(
        self, subdir: str, schema: StructType, batch_ids: Iterable[int]
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType(list(schema)).add("batch", "long"))
        folders = [self._folder(subdir, batch_id) for batch_id in batch_ids]
        return reader.option("basePath", f"{self.path}/{subdir}").parquet(*folders)

    def _write(
        self,
        df: DataFrame,
        base_commit: dict,
        progress: int | None,
        keys: DataFrame | None = None,
    ) -> None:
        last_batch_dir = HadoopPath(
            self.spark, f"{self.path}/rows/batch=*"
        ).last_match()
        batch_id = (
            int(last_batch_dir.removeprefix("batch=")) + 1 if last_batch_dir else 0
        )
        write_parquet(
            df, self._folder("rows", batch_id), self._partition_by, self._verify
        )
        if keys is not None:
            write_parquet(keys, self._folder("replaced", batch_id))
        base_schema = (
            StructType.fromJson(base_commit["schema"]) if base_commit["batches"] else []
        )
        commit = {
            "schema": StructType(
                list(
                    {field.name: field for field in [*base_schema, *df.schema]}.values()
                )
            ).jsonValue(),
            "batches": [
                *base_commit["batches"],
                {"number": batch_id, "replaces": [] if keys is None else keys.columns},
            ],
            "progress": base_commit["progress"] if progress is None else progress,
        }
        self._commit_file(batch_id).create_text(json.dumps(commit))

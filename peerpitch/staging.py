"""Utilities for staging intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peerpitch import settings
from peerpitch.errors import PeerpitchError
from peerpitch.functions.sql import aliased_columns

_BYTES_PER_FIELD = 16
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"

# Per-session stack of split sizes saved by active narrow_scans contexts. The first entry is the original setting.
_saved_split_sizes: WeakKeyDictionary[SparkSession, list[str | None]] = (
    WeakKeyDictionary()
)
_split_size_lock = Lock()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not _is_local(spark):
            raise PeerpitchError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="peerpitch-")
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that downstream steps can reuse the result without recomputing it."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    staged_df = materialize(rows.observe(observation, *aliased_columns(**metric_exprs)))
    return staged_df, observation.get


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends instead of waiting for garbage collection.

    An explicit session setting takes precedence.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


@contextmanager
def narrow_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file split size, for tasks that sort or parse their entire input.

    A smaller session setting is preserved. Contexts may overlap across threads: the last to exit restores the setting.
    """
    max_bytes = settings.SPLIT_BYTES.of(spark)
    with _split_size_lock:
        previous = spark.conf.get(_SPLIT_SIZE_KEY, None)
        if (
            previous is None
            or spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                previous
            )
            > max_bytes
        ):
            spark.conf.set(_SPLIT_SIZE_KEY, max_bytes)
        _saved_split_sizes.setdefault(spark, []).append(previous)
    try:
        yield
    finally:
        with _split_size_lock:
            if (previous := _saved_split_sizes[spark].pop()) is None:
                spark.conf.unset(_SPLIT_SIZE_KEY)
            else:
                spark.conf.set(_SPLIT_SIZE_KEY, previous)


def spill(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet and reading them back.

    This also resets the size estimates that compound across iterative joins, allows column pruning downstream, and
    frees the disk space used by upstream shuffles.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    return (
        F.broadcast(df)
        if n_bytes <= settings.BROADCAST_BYTES.of(df.sparkSession)
        else df.hint("merge")
    )


def lookup(rows: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join against a large, possibly skewed DataFrame.

    The rows are materialized and their size is estimated. Within the broadcast threshold they are broadcast, so the
    large side is not shuffled. Above it, a sort-merge join reshuffles both sides, which lets AQE split skewed partitions.
    """
    return lookup_with_metrics(rows)[0]


def lookup_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`lookup` and collect the given aggregate metrics in the same pass."""
    row_bytes_expr = f"{_BYTES_PER_FIELD * (len(rows.columns) + 1)} + octet_length(string(struct(*)))"
    staged_df, metrics = materialize_with_metrics(
        rows, n_bytes=f"coalesce(sum({row_bytes_expr}), 0)", **metric_exprs
    )
    return _with_join_hint(staged_df, metrics["n_bytes"]), metrics


def lookup_with_row_count(staged_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a :func:`lookup` join hint without an extra pass, for materialized numeric data of at most ``max_rows`` rows."""
    return _with_join_hint(
        staged_df, max_rows * 2 * _BYTES_PER_FIELD * (len(staged_df.columns) + 1)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that is expensive to parse across all cores, unless it already has enough partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    On a cluster, some executors may not have registered yet, so the shuffle partition count is used as a lower bound.
    """
    min_partitions = (
        1 if _is_local(spark) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(spark.sparkContext.defaultParallelism, min_partitions)


def share_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores for CPU-heavy work, where Spark would otherwise size tasks by bytes."""
    return rows.repartition(get_target_parallelism(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

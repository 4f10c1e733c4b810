"""Helpers for reading streams, starting queries, and writing micro-batches exactly once.

Query state lives in Spark's state store, so each micro-batch reads and writes only the data it changes, regardless of
how long the stream has been running.
"""

import logging
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerpitch import settings
from peerpitch.sources.paths import HadoopPath
from peerpitch.sources.scoped import ScopePartitionedTable
from peerpitch.sources.stored import WarehouseTable
from peerpitch.sources.warehouse import Warehouse
from peerpitch.staging import materialize

log = logging.getLogger(__name__)

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_CONFIG = {
    # Use RocksDB because state may exceed the heap, and changelog checkpointing so each batch uploads only its changes.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # None of these queries waits on a watermark to emit output, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_query_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream. New files are processed oldest first."""
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def start_stateful_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a stateful query that calls ``process_batch`` with each micro-batch of ``stream_df`` and its batch ID.

    The query runs every ``trigger_interval``, such as ``"30 seconds"``. Without an interval it processes all available
    data and stops. Session settings take precedence over ``_STATE_STORE_CONFIG``. Spark captures the configuration at
    query start, so the previous values are restored immediately afterwards.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must be executed for Spark to rebuild its state, even if the tables already committed it.
        process_batch(materialize(batch_df), batch_id)

    spark = warehouse.spark
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        materialize_and_process
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    n_partitions = (
        settings.STATE_PARTITIONS.of(spark) or spark.sparkContext.defaultParallelism
    )
    with _query_start_lock:
        query_config = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_CONFIG.items()
        }
        query_config["spark.sql.shuffle.partitions"] = str(n_partitions)
        previous_config = {key: spark.conf.get(key, None) for key in query_config}
        try:
            _apply_config(spark, query_config)
            return writer.option(
                "checkpointLocation", warehouse.stream_folder(checkpoint_name)
            ).start()
        finally:
            _apply_config(spark, previous_config)


def _apply_config(spark: SparkSession, config: Mapping[str, str | None]) -> None:
    for key, value in config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def write_batch_idempotently(
    table: WarehouseTable | ScopePartitionedTable,
    batch_id: int,
    build_changes: Callable[[], tuple[DataFrame, DataFrame | None]],
) -> None:
    """Write a micro-batch unless the table has already committed it.

    ``build_changes`` returns the rows to write and the keys to replace. If the keys are ``None``, the rows are appended.
    """
    if table.progress() >= batch_id:
        return
    rows, keys = build_changes()
    if keys is None:
        table.append(rows, batch_id)
    else:
        table.replace(rows, keys, batch_id)
    log.info("%s has taken batch %d", table.path, batch_id)

"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerpitch.functions.sql import aliased_columns
from peerpitch.llm.arrays import flatten_strings, numbered, iter_row_slices
from peerpitch.operators.groups import top_n_per_group
from peerpitch.staging import lookup, materialize

# The normalized document text used by every operator: valid UTF-8 and never null.
TEXT_EXPR = "coalesce(make_valid_utf8(string(text)), '')"

# Tasks process about this many bytes of text at a time, so memory scales with the longest text, not the batch size.
SLICE_BYTES = 1 << 20

# Spark's default limit of 64 MB per batch suits narrow rows. Text batches reach it in both the JVM and the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Maximum number of keys salted in a join. Any other key has less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT, _SALTS_PER_TASK = 128, 8

Columns = dict[str, np.ndarray | pa.Array]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless the session already has one.

    The setting is not restored afterwards, because Spark only reads it when a query runs.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def _release_worker_memory(cleanup: Callable[[], None] | None) -> None:
    """Free a task's memory for the executor's later stages, since Python workers are reused across tasks."""
    if cleanup:
        cleanup()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_text_column(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    cleanup: Callable[[], None] | None = None,
) -> Column:
    """Return a column that applies ``func`` to the texts of ``docs``. Each task calls ``cleanup`` when it finishes."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_row_slices(flatten_strings(texts)[1], SLICE_BYTES):
                yield func(texts[row_slice])
        _release_worker_memory(cleanup)

    _limit_arrow_batch_size(docs.sparkSession)
    return F.arrow_udf(apply, return_type)(F.expr(TEXT_EXPR))


def with_text_results(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    cleanup: Callable[[], None] | None = None,
) -> DataFrame:
    """Add or replace a column for each field of the struct returned by :func:`map_text_column`."""
    result = map_text_column(docs, func, schema, cleanup)
    return docs.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    cleanup: Callable[[], None] | None = None,
) -> DataFrame:
    """Map each slice of ``df`` to any number of rows with ``func``. Select only the required columns beforehand."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(
                flatten_strings(batch["text"])[1], SLICE_BYTES
            ):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)
        _release_worker_memory(cleanup)

    _limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", F.expr(TEXT_EXPR)).mapInArrow(apply, schema)


def flat_map_documents(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Flat-map ``func`` over batches of a narrow ``df``, keeping all rows of a ``doc_id`` in the same batch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            doc_ids = batch["doc_id"].to_numpy()
            if last_doc_start := int(np.searchsorted(doc_ids, doc_ids[-1])):
                yield pa.RecordBatch.from_pydict(
                    func(pa.concat_batches([*pending, batch[:last_doc_start]])),
                    arrow_schema,
                )
                pending = []
            pending.append(batch[last_doc_start:])
        if pending:
            yield pa.RecordBatch.from_pydict(
                func(pa.concat_batches(pending)), arrow_schema
            )
        _release_worker_memory(None)

    return (
        df.repartition("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(apply, schema)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one row."""
    return df.groupBy(key).count().where("count > 1").select(key)


def split_by_key_validity(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a valid ``key``, one per key, and rows with an invalid one.

    A key is invalid if it is null or maps to several distinct contents. Rows with the same non-null key and content are
    deduplicated. Only the keys and the contents of duplicate keys are shuffled.
    """
    keyed_df = df.where(F.col(key).isNotNull())
    null_key_df = df.where(F.col(key).isNull())
    if find_duplicate_keys(keyed_df, key).isEmpty():
        return keyed_df, null_key_df
    duplicate_keys = lookup(find_duplicate_keys(keyed_df, key))
    deduped_df = materialize(
        semi_join(keyed_df, duplicate_keys).dropDuplicates([key, content_col])
    )
    conflicting_keys = lookup(find_duplicate_keys(deduped_df, key))
    valid_df = anti_join(keyed_df, duplicate_keys).union(
        anti_join(deduped_df, conflicting_keys)
    )
    return valid_df, null_key_df.union(semi_join(deduped_df, conflicting_keys))


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    (key,) = keys.columns
    return df.alias("_rows").join(
        keys.alias("_keys"), F.expr(f"_rows.{key} = _keys.{key}"), how
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column DataFrame ``keys``, preserving column order."""
    return _filter_by_keys(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys``, the complement of :func:`semi_join`."""
    return _filter_by_keys(df, keys, "left_anti")


@dataclass(frozen=True)
class HotKeys:
    """The ``hashes`` of the skewed values of ``keys``, which have too many rows for one task, and their salt counts."""

    keys: Sequence[str]
    hashes: np.ndarray
    n_salts: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], count_col: str | None = None
    ) -> "HotKeys":
        """Detect hot keys by counting rows, or from ``count_col`` if ``df`` is already aggregated to one row per key.

        The hot keys share a budget of a few salts per task.
        """
        key_counts = (
            df.selectExpr(*keys, f"{count_col} AS count")
            if count_col
            else df.groupBy(*keys).count()
        )
        hot_keys = (
            key_counts.where(f"count > {_ROWS_PER_SALT}")
            .groupBy(F.xxhash64(*keys))
            .agg(*aliased_columns(count="sum(count)"))
        )
        hashes, counts = (
            np.array(hot_keys.orderBy(F.desc("count")).take(_MAX_HOT_KEYS), np.int64)
            .reshape(-1, 2)
            .T
        )
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            keys,
            hashes,
            -(
                -counts
                // max(_ROWS_PER_SALT, counts.sum() // (_SALTS_PER_TASK * n_partitions))
            ),
        )

    def join(
        self, left: DataFrame, right: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted join of ``left`` with ``right``, which must have unique keys.

        The left rows of a hot key are salted by a hash of ``salt_by``, and its right row is replicated for each salt.
        """
        if not len(self.hashes):
            return left.join(right, list(self.keys), how)
        key_idx, salts = numbered(self.n_salts)
        salted_left = self._salted(
            left, self.hashes, self.n_salts, f"pmod(xxhash64({salt_by}), _number)"
        )
        replicated_right = self._salted(right, self.hashes[key_idx], salts, "_number")
        return salted_left.join(replicated_right, [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def _salted(
        self, df: DataFrame, hashes: np.ndarray, salt_params: np.ndarray, salt_expr: str
    ) -> DataFrame:
        hot_keys = F.broadcast(
            df.sparkSession.createDataFrame(
                pa.table({"_key": hashes, "_number": salt_params})
            )
        )
        joined_df = df.withColumn("_key", F.xxhash64(*self.keys)).join(
            hot_keys, "_key", "left"
        )
        return joined_df.selectExpr(
            "* EXCEPT (_key, _number)", f"coalesce({salt_expr}, 0) AS _salt"
        )


def sample(df: DataFrame, key_expr: str, label_col: str, n: int) -> DataFrame:
    """Return a stratified training sample of at most ``n`` distinct rows per non-null value of ``label_col``.

    Rows are selected by a hash of the expressions in ``key_expr``, so the result is independent of partitioning and row
    order. Labels are counted first, so only about ``2 * n`` rows per label are shuffled.
    """
    label_counts = lookup(df.groupBy(label_col).agg(*aliased_columns(_size="count(1)")))
    candidates = (
        df.join(label_counts, label_col)
        .where(f"pmod(xxhash64({key_expr}), _size) < {2 * n + 16}")
        .drop("_size")
        .distinct()
    )
    return top_n_per_group(
        candidates, [label_col], [f"xxhash64({key_expr})"], n, "_place"
    ).drop("_place")

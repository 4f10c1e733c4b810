"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its few nearest buckets. Candidates in those buckets
are scored exactly. The number of probes needed depends on the data, so it is tuned empirically: a sample of the queries
is answered by brute force, and the probe count is increased until the sample reaches the target recall.

Consecutive buckets of a table form a *shard*. A query is sent once to each shard it probes, along with the list of probed
buckets, and yields one list of hits. Shuffle size therefore scales with the number of shards visited, not of probes.

Tables are searched two at a time, so at most two copies of the vectors are on disk at once. Each query's k-th best score
so far is passed to the next tables as a lower bound (``floor``). Candidates below it are neither rescored nor returned.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerpitch.functions.sql import aliased_columns
from peerpitch.llm.arrays import flatten_lists, numbered, lengths_to_offsets
from peerpitch.llm.frames import semi_join, anti_join, split_by_key_validity
from peerpitch.llm.polytopes import CrossPolytopes
from peerpitch.settings import IntSetting
from peerpitch.staging import lookup, share_out, spill

log = logging.getLogger(__name__)

# A shard with more vectors or queries than this is split into cells, which are searched by separate tasks.
CELL_VECTORS = IntSetting("spark.peerpitch.llm.cellVectors", 32_768)

_TABLES_AT_ONCE = 2
_SHARDS_PER_CORE = 4
_ROWS_AT_ONCE = 512
_BLOCK_ROWS = 1024
_PAIRS_AT_ONCE = 1 << 14
_VISITS = "array<struct<shard: bigint, buckets: array<bigint>>>"
_NO_FLOOR = "double(NULL) AS floor"
_HITS = "query_id bigint, vec_id bigint, score double"
_NO_HITS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
).empty_table()


@dataclass(frozen=True)
class IndexSettings:
    """Settings for ``n_tables`` tables of about ``bucket_rows`` vectors per bucket, tuned on up to ``tuning_queries``."""

    n_tables: int = 6
    bucket_rows: int = 512
    target_recall: float = 0.95
    tuning_queries: int = 256


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return split_by_key_validity(
        rows.filter(f"{is_finite} AND exists(embedding, x -> x != 0)"),
        "vec_id",
        "embedding",
    )[0]


def _to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    values, offsets = flatten_lists(embeddings)
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < np.diff(offsets)[:, None]] = values
    return matrix


def _to_ids_and_matrix(rows: pa.Table, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), _to_matrix(
        rows["embedding"].combine_chunks(), dimension
    )


def _group_buckets_by_shard(buckets: np.ndarray, shards: np.ndarray) -> pa.Array:
    """Group each row of sorted buckets into a list of ``(shard, buckets)`` structs."""
    is_run_start = np.diff(shards, prepend=-1) != 0
    runs = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_run_start), is_run_start.size), buckets.ravel()
    )
    shard_groups = pa.StructArray.from_arrays(
        [pa.array(shards[is_run_start]), runs], ["shard", "buckets"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_run_start.sum(axis=1)), shard_groups
    )


def _top_k_hits(
    queries: pa.Table, vectors: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` vectors, excluding those that are certainly below its ``floor``, if set.

    Rounding in a matrix product varies by position, so the product is only used to select candidates. These are rescored
    with a fixed summation order, so that equal vectors tie and a pair gets the same score in every cell.
    """
    (query_ids, query_matrix), (vector_ids, vector_matrix) = _to_ids_and_matrix(
        queries, dimension
    ), _to_ids_and_matrix(vectors, dimension)
    approx_scores = query_matrix @ vector_matrix.T
    tolerance = (
        4
        * dimension
        * np.finfo(float).eps
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(vector_matrix).max()
    )
    is_candidate = (query_ids[:, None] != vector_ids) & ~(
        approx_scores < (queries["floor"].to_numpy() - tolerance)[:, None]
    )
    if (exceeds_k := is_candidate.sum(axis=1) > k).any():
        approx_scores = np.where(
            is_candidate[exceeds_k], approx_scores[exceeds_k], -np.inf
        )
        is_candidate[exceeds_k] &= ~(
            approx_scores
            < (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance[exceeds_k])[
                :, None
            ]
        )
    query_idx, vector_idx = np.nonzero(is_candidate)
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        scores[batch] = (
            query_matrix[query_idx[batch]] * vector_matrix[vector_idx[batch]]
        ).sum(axis=1)
    top_k = np.lexsort([vector_ids[vector_idx], -scores, query_idx])[
        numbered(is_candidate.sum(axis=1))[1] < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vector_ids[vector_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _search_buckets(
    queries: pa.Table, vectors: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` hits in its probed ``buckets``. ``vectors`` must be sorted by bucket (``home``)."""
    probed_buckets, offsets = flatten_lists(queries["buckets"].combine_chunks())
    query_idx = numbered(np.diff(offsets))[0]
    vector_buckets = vectors["home"].to_numpy()
    partial_hits = [_NO_HITS]
    for bucket in np.intersect1d(probed_buckets, vector_buckets):
        bucket_queries, (start, end) = queries.take(
            query_idx[probed_buckets == bucket]
        ), np.searchsorted(vector_buckets, [bucket, bucket + 1])
        for block_start in range(start, end, _BLOCK_ROWS):
            partial_hits.append(
                _top_k_hits(
                    bucket_queries,
                    vectors[block_start : min(block_start + _BLOCK_ROWS, end)],
                    dimension,
                    k,
                )
            )
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    hits = pa.concat_tables(partial_hits).sort_by(sort_keys)
    query_ids = hits["query_id"].to_numpy()
    return hits.filter(np.arange(len(hits)) - np.searchsorted(query_ids, query_ids) < k)


def _search_cell(cell: pa.Table, dimension: int, k: int) -> pa.Table:
    """Search a cell's vectors for the top ``k`` hits of its queries, one block of queries at a time."""
    queries, vectors = cell.filter(cell["is_query"]), cell.filter(
        pc.invert(cell["is_query"])
    )
    vectors = vectors.append_column(
        "home", pc.list_element(vectors["buckets"], 0)
    ).sort_by("home")
    blocks = (
        queries[start : start + _BLOCK_ROWS].combine_chunks()
        for start in range(0, len(queries), _BLOCK_ROWS)
    )
    return pa.concat_tables(
        [_NO_HITS, *(_search_buckets(block, vectors, dimension, k) for block in blocks)]
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Rank each query's hits and keep the top ``k``, deduplicating hits found in several tables.

    Spark applies the rank limit before the shuffle.
    """
    rank_expr = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        hits.selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )


@dataclass(frozen=True)
class _LshIndex:
    vectors: DataFrame
    dimension: int
    tables: CrossPolytopes
    shards_per_table: int

    def with_buckets(
        self, rows: DataFrame, n_probes: int, table_slice: slice = slice(None)
    ) -> DataFrame:
        """Explode each row by ``shard`` of the selected tables, with the ``buckets`` it hashes to or probes there."""
        tables = self.tables
        dimension = self.dimension
        shards_per_table = self.shards_per_table

        def assign_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for embeddings in batches:
                for start in range(0, len(embeddings), _ROWS_AT_ONCE):
                    vectors = _to_matrix(
                        embeddings[start : start + _ROWS_AT_ONCE], dimension
                    )
                    buckets = np.sort(
                        tables.buckets(vectors, n_probes, table_slice).reshape(
                            len(vectors), -1
                        )
                    )
                    yield _group_buckets_by_shard(
                        buckets, buckets * shards_per_table // tables.n_buckets
                    )

        return rows.select(
            "*", F.inline(F.arrow_udf(assign_buckets, _VISITS)("embedding"))
        )

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Run a brute-force search for a small set of queries over all vectors, one batch at a time."""
        dimension = self.dimension

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _top_k_hits(
                    queries, pa.table(batch), dimension, k
                ).to_batches()

        return _rank_hits(self.vectors.mapInArrow(search_batches, _HITS), k)

    def probes_needed(
        self, queries: DataFrame, n_queries: int, k: int, settings: IndexSettings
    ) -> int:
        """Return the number of probes per table needed for a sample of the queries to reach the target recall."""
        oversampled = queries.filter(
            f"pmod(xxhash64(vec_id), {max(n_queries, 1)}) < {2 * settings.tuning_queries}"
        )
        sample_df = oversampled.sort(F.xxhash64("vec_id")).limit(
            settings.tuning_queries
        )
        sample_table = sample_df.selectExpr("*", _NO_FLOOR).toArrow().sort_by("vec_id")
        ground_truth = self.vectors.join(
            F.broadcast(self.exact_search(sample_table, k)), "vec_id"
        )
        true_buckets = (
            self.with_buckets(ground_truth, 1)
            .selectExpr("query_id", "vec_id", "buckets[0] AS bucket")
            .toArrow()
        )
        if not len(true_buckets):
            return 1
        true_buckets = true_buckets.sort_by(
            [(name, "ascending") for name in true_buckets.column_names]
        )
        query_ids, query_matrix = _to_ids_and_matrix(sample_table, self.dimension)
        query_idx = np.searchsorted(query_ids, true_buckets["query_id"].to_numpy())
        total_buckets = self.tables.n_tables * self.tables.n_buckets
        n_probes, recall = 0, 0.0
        while recall < settings.target_recall and n_probes < self.tables.n_buckets:
            n_probes = min(
                max(n_probes + 1, ceil(1.1 * n_probes)), self.tables.n_buckets
            )
            probe_keys = np.arange(len(query_matrix))[
                :, None, None
            ] * total_buckets + self.tables.buckets(query_matrix, n_probes)
            is_probed = np.isin(
                query_idx * total_buckets + true_buckets["bucket"].to_numpy(),
                probe_keys,
            )
            recall = is_probed.reshape(-1, self.tables.n_tables).any(axis=1).mean()
        log.info(
            "%d of %d buckets a table give a recall of %.3f",
            n_probes,
            self.tables.n_buckets,
            recall,
        )
        return n_probes

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return each query's top ``k`` hits across all tables, materialized on disk."""
        cell_size = CELL_VECTORS.of(queries.sparkSession)
        grid_aggs = aliased_columns(
            n_rows=f"1 + count_if(NOT is_query) div {cell_size}",
            n_columns=f"1 + count_if(is_query) div {cell_size}",
        )
        bounded_queries = queries.selectExpr("*", _NO_FLOOR)
        top_hits = None
        skewed_shards = lookup(
            self._visits(bounded_queries, n_probes)
            .groupBy("shard")
            .agg(*grid_aggs)
            .filter("n_rows * n_columns > 1")
        )
        for start in range(0, self.tables.n_tables, _TABLES_AT_ONCE):
            hits = self._hits(
                self._visits(
                    bounded_queries, n_probes, slice(start, start + _TABLES_AT_ONCE)
                ),
                skewed_shards,
                k,
            )
            top_hits = spill(
                _rank_hits(
                    hits if top_hits is None else hits.union(top_hits.drop("rank")), k
                )
            )
            lower_bounds = top_hits.filter(f"rank = {k}").selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            bounded_queries = queries.join(lower_bounds, "vec_id", "left")
        return top_hits

    def _visits(
        self, queries: DataFrame, n_probes: int, table_slice: slice = slice(None)
    ) -> DataFrame:
        bucketed_vectors = self.with_buckets(self.vectors, 1, table_slice).selectExpr(
            "*", _NO_FLOOR, "false AS is_query"
        )
        return bucketed_vectors.unionByName(
            self.with_buckets(queries, n_probes, table_slice).selectExpr(
                "*", "true AS is_query"
            )
        )

    def _hits(
        self, shard_rows: DataFrame, skewed_shards: DataFrame, k: int
    ) -> DataFrame:
        """Search each shard, splitting skewed shards into a grid of cells.

        Each vector is replicated across one row of the grid, and each query across one column.
        """
        dimension = self.dimension
        cells = (
            shard_rows.join(skewed_shards, "shard", "left")
            .fillna(1, ["n_rows", "n_columns"])
            .selectExpr(
                "*",
                "explode(sequence(0L, if(is_query, n_rows, n_columns) - 1)) AS copy",
            )
            .selectExpr(
                "shard",
                "if(is_query, copy, pmod(xxhash64(vec_id), n_rows)) AS cell_row",
                "if(is_query, pmod(xxhash64(vec_id), n_columns), copy) AS cell_column",
                "is_query",
                "vec_id",
                "embedding",
                "buckets",
                "floor",
            )
        )

        def find_cell_hits(cell: pa.Table) -> pa.Table:
            return _search_cell(cell, dimension, k)

        cell_keys = ["shard", "cell_row", "cell_column"]
        return (
            share_out(cells, *cell_keys)
            .groupBy(*cell_keys)
            .applyInArrow(find_cell_hits, _HITS)
        )


def _shards_per_table(
    spark: SparkSession, tables: CrossPolytopes, n_vectors: int
) -> int:
    """Choose enough shards that an average one fills half a cell and every core has work. Does not affect results."""
    min_shards = (
        _SHARDS_PER_CORE
        * spark.sparkContext.defaultParallelism
        / min(tables.n_tables, _TABLES_AT_ONCE)
    )
    return min(
        ceil(max(2 * n_vectors / CELL_VECTORS.of(spark), min_shards)), tables.n_buckets
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns, and a query never matches its own id. Scores are exact, in
    double precision, and ties go to the smaller id. A query with fewer than ``k`` hits is retried with more probes until
    it has ``k`` or has probed every bucket. Shorter vectors are zero-padded. Duplicate rows count once. A row is ignored
    if its vector is null, all zeros or has a null or non-finite component, or if its id is null or maps to several vectors.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    combined = vectors.withColumn("is_query", F.lit(False)).union(
        queries.withColumn("is_query", F.lit(True))
    )
    stats_exprs = (
        "coalesce(max(size(embedding)), 1)",
        "count_if(NOT is_query)",
        "count_if(is_query)",
    )
    dimension, n_vectors, n_queries = combined.selectExpr(*stats_exprs).first()
    tables = CrossPolytopes.sized_for(
        dimension, n_vectors / settings.bucket_rows, settings.n_tables
    )
    index = _LshIndex(
        vectors,
        dimension,
        tables,
        _shards_per_table(vectors.sparkSession, tables, n_vectors),
    )

    n_probes = index.probes_needed(queries, n_queries, k, settings)
    hits = index.search(queries, k, n_probes)
    while n_probes < tables.n_buckets:
        completed_ids = hits.filter(f"rank = {k}").select("query_id")
        pending_queries = anti_join(queries, completed_ids.toDF("vec_id"))
        if pending_queries.isEmpty():
            break
        n_probes = (
            min(8 * n_probes, tables.n_buckets) if n_vectors > k else tables.n_buckets
        )
        hits = spill(
            semi_join(hits, completed_ids).union(
                index.search(pending_queries, k, n_probes)
            )
        )
    return hits

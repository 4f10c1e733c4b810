"""Tests for cross-polytope LSH nearest-neighbour search against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest

from peerpitch.llm import neighbours, queries
from peerpitch.llm.neighbours import IndexSettings, nearest_neighbours
from peerpitch.llm.polytopes import CrossPolytopes, hadamard
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(rows, ids, matrix, k):
    """Assert that every query has k correctly scored and ranked results, then return recall@k."""
    hits_by_query = defaultdict(list)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    for row in sorted(rows):
        hits_by_query[row.query_id].append(row)
    assert set(hits_by_query) == {vec_id for vec_id in ids if vec_id % 20 == 0}
    n_correct = 0
    for query_id, hits in hits_by_query.items():
        scores = (matrix * matrix[index_by_id[query_id]]).sum(axis=1)
        assert [hit.rank for hit in hits] == list(range(1, k + 1))
        assert [hit.score for hit in hits] == pytest.approx(
            [scores[index_by_id[hit.vec_id]] for hit in hits], rel=1e-12
        )
        assert hits == sorted(hits, key=lambda hit: (-hit.score, hit.vec_id))
        true_neighbours = [
            ids[i] for i in np.lexsort([ids, -scores]) if ids[i] != query_id
        ][:k]
        n_correct += len({hit.vec_id for hit in hits} & set(true_neighbours))
    return n_correct / (k * len(hits_by_query))


def test_recall_on_sample(corpus):
    vectors = corpus.table("embeddings")
    ids = [row["vec_id"] for row in vectors]
    matrix = np.array([row["embedding"] for row in vectors])
    assert (
        validate_and_compute_recall(
            corpus.rows(queries.embedding_neighbours), ids, matrix, 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_duplicate_vectors_and_held_out_queries(
    cramped_spark,
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, size=(1500, 1))
    matrix[1::3] = 3 * matrix[1]
    vectors_df = table(cramped_spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    settings = IndexSettings(n_tables=4, bucket_rows=12, tuning_queries=40)
    rows = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings
    ).collect()
    assert validate_and_compute_recall(rows, list(range(1500)), matrix, 10) >= 0.9
    assert [row.vec_id for row in sorted(rows) if row.query_id == 40] == list(
        range(1, 30, 3)
    )


def test_results_are_independent_of_bucket_partitioning(spark, cramped_spark):
    matrix = np.random.default_rng(2).normal(size=(3300, 8))
    matrix[1::3] = matrix[1]

    def run_search(session):
        vectors_df = table(session, enumerate(matrix.tolist()), VECTORS_SCHEMA)
        return sorted(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 2 = 0"), 3, IndexSettings(2)
            ).collect()
        )

    large_cell_hits = run_search(spark)
    assert len(large_cell_hits) == 3 * 1650
    assert large_cell_hits == run_search(cramped_spark)


def test_multi_pass_score_pruning_preserves_results_with_ties_and_negative_scores(
    spark, monkeypatch
):
    matrix = np.random.default_rng(3).integers(1, 3, size=(600, 8)).astype(float)
    matrix[::40] *= -1
    vectors_df = table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)

    def run_search(tables_per_pass):
        monkeypatch.setattr(neighbours, "_TABLES_AT_ONCE", tables_per_pass)
        return sorted(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, IndexSettings(3)
            ).collect()
        )

    single_pass_hits = run_search(3)
    assert (
        validate_and_compute_recall(single_pass_hits, list(range(600)), matrix, 20)
        >= 0.9
    )
    assert run_search(2) == single_pass_hits


def test_rotations_preserve_norms_and_multi_probe_starts_at_query_bucket():
    assert hadamard(np.eye(16)) @ hadamard(np.eye(16)) == pytest.approx(np.eye(16))
    lsh = CrossPolytopes.sized_for(20, 200, 3)
    vectors = np.random.default_rng(1).normal(size=(50, 20))
    assert lsh.n_axes == (32, 2)
    all_probes = lsh.buckets(vectors, lsh.n_buckets)
    assert (np.sort(all_probes.reshape(50, -1)) == np.arange(3 * lsh.n_buckets)).all()
    assert (all_probes[..., :1] == lsh.buckets(7 * vectors)).all()
    assert (all_probes[..., :9] == lsh.buckets(vectors, 9)).all()


def test_handles_edge_cases(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 0.0, 5.0]),
        (3, [2.0, 0.0, 5.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [np.nan, 1.0]),
        (20, [np.inf, 1.0]),
    ]
    ambiguous_rows = [(None, [1.0, 1.0]), (9, [1.0]), (9, [2.0])]
    vectors_df = with_conflicting_columns(
        table(spark, valid_rows + invalid_rows + ambiguous_rows, VECTORS_SCHEMA)
    )
    rows = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20
    ).collect()
    assert sorted(rows) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df, 20).collect() == []

"""Tests for the compression-based quality classifier, evaluated on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from peerpitch.llm import queries
from peerpitch.llm.frames import sample
from peerpitch.llm.quality import score_quality, train_quality_model
from tests.llm.corpus import prose, table, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed, n_words):
    """Generate synthetic spam text."""
    return prose(seed, n_words, "BUY!! $$$ WIN### 777 FREE%% >>")


def test_held_out_scores_are_accurate_and_calibrated(corpus, texts):
    labels = {label["doc_id"]: label["quality"] for label in corpus.table("labels")}
    rows = corpus.rows(queries.quality_scores)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    results = [
        (row.score, row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_score, y_pred, y_true = np.array(results).T
    assert min((y_pred[y_true == label] == label).mean() for label in (0, 1)) >= 0.9
    assert ((y_score - y_true) ** 2).mean() < y_true.var() / 4


def test_scores_match_blockwise_compression_reference(spark, corpus, texts):
    labels = [(label["doc_id"], label["quality"]) for label in corpus.table("labels")]
    model = train_quality_model(
        table(spark, texts.items()), table(spark, labels, LABELS_SCHEMA)
    )
    bad, good = (
        [
            zstandard.ZstdCompressor(
                3, zstandard.ZstdCompressionDict(content), write_dict_id=False
            )
            for content in dicts
        ]
        for dicts in zip(*((fold.bad, fold.good) for fold in model.folds))
    )
    for row in score_quality(table(spark, texts.items()), model).collect():
        data = row.text.encode()
        blocks = [data[i : i + 1024] for i in range(0, len(data), 1024)]
        sizes = [
            sum(len(c.compress(block)) for c in codecs for block in blocks)
            / len(codecs)
            for codecs in (bad, good)
        ]
        evidence = (
            model.weights[0] * 100 * (sizes[0] - sizes[1]) / len(data)
            + model.weights[1]
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.prior - evidence * len(data) / (len(data) + 64)))
        )


def test_conflicting_labels_give_neutral_scores(spark):
    docs = [
        (doc_id, (junk if doc_id % 2 else prose)(doc_id, 150)) for doc_id in range(12)
    ]
    labels = [(doc_id, quality) for doc_id, _ in docs for quality in (0, 1)]
    model = train_quality_model(table(spark, docs), table(spark, labels, LABELS_SCHEMA))
    assert model.scores(
        pa.array([prose(50, 100), junk(51, 100)])
    ).to_pylist() == pytest.approx([0.5, 0.5])


def test_handles_edge_case_rows(cramped_spark):
    docs = [
        (doc_id, (junk if doc_id % 4 == 0 else prose)(doc_id, 150))
        for doc_id in range(80)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]
    docs += [docs[0], docs[1], (None, "no id"), (90, None), (91, "")]
    labels += [labels[0], (None, 1), (2, None), (3, 7), (90, 0), (91, 1), (999, 0)]
    model = train_quality_model(
        with_conflicting_columns(table(cramped_spark, docs)),
        with_conflicting_columns(table(cramped_spark, labels, LABELS_SCHEMA)),
    )
    held_out = [
        (1, prose(100, 100)),
        (1, prose(101, 200_000)),
        (2, junk(102, 100)),
        (3, junk(103, 200_000)),
    ]
    input_df = with_conflicting_columns(
        table(cramped_spark, [*held_out, (None, None), (4, "")])
    )
    scores = [
        row.score for row in score_quality(input_df, model).select("score").collect()
    ]
    assert min(scores[:2]) > 0.9 and max(scores[2:4]) < 0.1
    assert scores[4] == scores[5] == pytest.approx(62 / 84)


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert score_quality(table(spark, [(1, "text")]), model).first().score == 0.5
    assert score_quality(table(spark, []), model).collect() == []


def test_training_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'common' END AS label"
    )
    sampled = sorted(sample(df, "id", "label", 50).collect())
    assert [row.label for row in sampled] == ["common"] * 50 + ["rare"] * 3
    assert sampled == sorted(sample(df.repartition(5), "id", "label", 50).collect())

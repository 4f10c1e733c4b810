"""Tests for each stage of the corpus pipeline. The email address and texts are synthetic."""

import pytest

import corpus_pipeline
from peerpitch.staging import spill
from tests.comparing import assert_same_rows
from tests.llm.corpus import replace_words, prose, table, with_conflicting_columns
from tests.llm.test_packing import expected_chunks, validate_and_count_sequences

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_all_stages(df):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = df.columns
        df = spill(stage(df.sparkSession, df, "unused"))
        assert name == "packing" or df.columns == input_columns
        results[name] = df.collect()
    return results


def test_sample_corpus_is_deduplicated_and_densely_packed(corpus, texts):
    rows = corpus.rows(corpus_pipeline.run)
    assert (
        0.8 * len(texts) < len({row.doc_id for row in rows}) < len(set(texts.values()))
    )
    assert sum(row.length for row in rows) > 0.99 * 1024 * validate_and_count_sequences(
        rows, 1024
    )


def test_each_stage_handles_edge_case_rows(spark):
    long = prose(9, 30_000)
    clean = {
        1: prose(1, 200),
        3: f"{prose(3, 80)} <EMAIL> {prose(4, 9)}",
        4: prose(5, 60),
        5: long,
        None: prose(6, 40),
    }
    raw = {
        **clean,
        2: replace_words(clean[1], [50], "ka"),
        3: clean[3].replace("<EMAIL>", "zoe@example.org"),
    }
    docs = [
        (doc_id, f"kalo mine\n{text}", "xx" if doc_id else None, None, None)
        for doc_id, text in raw.items()
    ]
    docs += [docs[2], (6, None, "xx", "a", 0), (7, "", None, "a", 0)]
    docs += [(8, "12 34", "xx", "a", 5), (9, "東京", None, "a", 2)]
    results = run_all_stages(
        with_conflicting_columns(table(spark, docs, DOCUMENTS_SCHEMA))
    )

    assert_same_rows([row[:5] for row in results["language_id"]], docs[:7])
    assert_same_rows(
        [row[:2] for row in results["line_dedup"]], [*raw.items(), (4, raw[4])]
    )
    assert_same_rows(
        [row[:2] for row in results["near_dedup"]],
        [(doc_id, raw[doc_id]) for doc_id in clean],
    )
    assert_same_rows([row[:2] for row in results["pii"]], clean.items())
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"extra"}
        for row in results["pii"]
    )
    assert_same_rows(
        [row[:5] for row in results["packing"]],
        expected_chunks(list(clean.items()), 1024),
    )


def test_text_duplicated_across_a_third_of_its_source_is_packed_once(spark):
    texts = {doc_id: prose(min(doc_id, 20), 80) for doc_id in range(30)}
    docs = [
        (doc_id, f"kalo mine\n{text}", "xx", "a", None)
        for doc_id, text in texts.items()
    ]
    packed = run_all_stages(table(spark, docs, DOCUMENTS_SCHEMA))["packing"]
    assert_same_rows(
        [row[:5] for row in packed], expected_chunks(list(texts.items())[:21], 1024)
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, "no label", None, None, 8), (2, "…", None, None, 1)]]
)
def test_handles_empty_or_unlabelled_table(spark, docs):
    results = run_all_stages(table(spark, docs, DOCUMENTS_SCHEMA))
    assert [len(rows) for rows in results.values()] == [len(docs) // 2] * 5


def test_logs_row_counts_per_stage(spark, tmp_path, caplog):
    docs = [
        (1, prose(1, 80), "xx"),
        (2, prose(1, 80), "xx"),
        (3, "12 34", "xx"),
        (4, prose(2, 80), "xx"),
    ]
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with caplog.at_level("INFO", corpus_pipeline.log.name):
        corpus_pipeline.run(spark, str(tmp_path))
    assert (
        "language_id: 4 rows in, 3 out" in caplog.text
        and "near_dedup: 3 rows in, 2 out" in caplog.text
    )

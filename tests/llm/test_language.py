"""Tests for language identification, evaluated on held-out documents."""

import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from peerpitch.errors import PeerpitchError
from peerpitch.llm import language, queries
from peerpitch.llm.language import (
    LanguageModel,
    identify_language,
    keep_languages,
    train_language_model,
)
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.test_plans import get_physical_plan

# Synthetic languages, enough of them that the language bitmask needs more than one byte.
SYLLABLES = {
    f"l{i}": " ".join(
        consonant + vowel for consonant in consonants for vowel in "aeiou"
    )
    for i, consonants in enumerate(
        ["bc", "df", "gh", "jk", "lm", "np", "qr", "st", "vw", "жш"]
    )
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(cramped_spark):
    rows = [
        (prose(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(8)
    ]
    rows += [
        (None, "l0"),
        ("", "l1"),
        ("123", "digits"),
        ("xyzzy", None),
        ("xyzzy", "und"),
        *[rows[0]] * 50,
    ]
    return train_language_model(
        with_conflicting_columns(table(cramped_spark, rows, LABELLED_SCHEMA))
    )


def test_accuracy_on_held_out_documents(corpus):
    labels = {doc["doc_id"]: doc["lang"] for doc in corpus.table("documents")}
    rows = corpus.rows(queries.languages)
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_identifies_every_trained_language(model):
    assert model.languages == tuple(SYLLABLES)
    test_texts = pa.array(
        [prose(99, 10, syllables).upper() for syllables in SYLLABLES.values()]
    )
    batch_predictions = model.predict(test_texts).to_pylist()
    assert [row["lang_pred"] for row in batch_predictions] == list(SYLLABLES)
    assert batch_predictions == [
        model.predict(test_texts[i : i + 1])[0].as_py() for i in range(len(test_texts))
    ]


def test_corrects_for_false_positives_in_saturated_bloom_filter(model):
    planes = [plane.copy() for plane in model.planes]
    planes[0] |= np.random.default_rng(0).random(len(planes[0])) < 0.93
    saturated_model = LanguageModel.of(
        dict(zip(model.languages, model.usual_scores)), planes
    )
    unseen_syllables = " ".join(chr(0x4E00 + i) for i in range(500))
    text = pa.array(
        [f"{prose(5, 400, SYLLABLES['l1'])} {prose(6, 600, unseen_syllables)}"]
    )
    assert saturated_model.predict(text)[0]["lang_pred"].as_py() == "l1"
    uncorrected_model = replace(
        saturated_model, false_hit_rates=np.zeros(len(model.languages))
    )
    assert uncorrected_model.predict(text)[0]["lang_pred"].as_py() == "l0"


def n_grams_of(text):
    padded = f" {' '.join(''.join(c.lower()[0] if c.isalpha() else ' ' for c in text).split())} "
    return [
        gram
        for n in (1, 2, 3, 4)
        for i in range(len(padded) - n + 1)
        if (gram := padded[i : i + n]) != " "
    ]


def test_scores_match_exact_n_gram_sets(spark, corpus):
    docs = list(
        {
            doc["text"]: (doc["text"], doc["lang"]) for doc in corpus.table("documents")
        }.values()
    )
    counts = {lang: Counter() for _, lang in docs}
    for text, lang in docs[:200]:
        counts[lang].update(n_grams_of(text))
    totals = {lang: counts[lang].total() for lang in counts}

    def frequency(lang, gram):
        return counts[lang][gram] / totals[lang]

    gram_sets = {
        lang: {
            g
            for g in counts[lang]
            if all(5 * frequency(lang, g) >= frequency(other, g) for other in counts)
        }
        for lang in counts
    }
    test_texts = [text for text, _ in docs[200:300] if len(n_grams_of(text)) > 500]
    predictions = train_language_model(
        table(spark, docs[:200], LABELLED_SCHEMA)
    ).predict(pa.array(test_texts))
    for grams, prediction in zip(map(n_grams_of, test_texts), predictions.to_pylist()):
        exact_scores = {
            lang: np.mean([gram in gram_sets[lang] for gram in grams])
            for lang in gram_sets
        }
        assert prediction["score"] == pytest.approx(
            exact_scores[prediction["lang_pred"]], abs=0.01
        )
        assert prediction["score"] == pytest.approx(
            max(exact_scores.values()), abs=0.01
        )


def test_large_alphabet_language_does_not_degrade_precision_or_recall(
    spark, corpus, monkeypatch
):
    rng = Random(0)
    alphabet = [chr(0x4E00 + i) for i in range(3000)]
    synthetic_docs = [
        ("".join(rng.choices(alphabet, k=500)), "zz") for _ in range(1300)
    ]
    docs = [(doc["text"], doc["lang"]) for doc in corpus.table("documents")]
    train_df = table(spark, docs[:700] + synthetic_docs[:1000], LABELLED_SCHEMA)
    test_docs = docs[700:] + synthetic_docs[1000:]
    trained_model = train_language_model(train_df)
    assert trained_model.false_hit_rates.max() < 0.006
    rows = identify_language(
        keep_languages(table(spark, test_docs, LABELLED_SCHEMA), trained_model),
        trained_model,
    ).collect()
    assert len(rows) == len(test_docs)
    assert (
        np.mean([row.lang_pred == row.lang for row in rows if row.lang != "zz"]) >= 0.98
    )
    assert all(
        row.lang_pred == "zz" and row.score < 0.4 for row in rows if row.lang == "zz"
    )
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 1 << 16)
    with pytest.raises(PeerpitchError, match="texts_per_language"):
        train_language_model(table(spark, synthetic_docs[:20], LABELLED_SCHEMA))


def test_handles_edge_cases(spark, model):
    docs = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "12 + 3 …"),
        (3, "東京"),
        (4, prose(7, 300_000, SYLLABLES["l9"])),
    ]
    input_df = with_conflicting_columns(table(spark, docs))
    predictions_df = identify_language(input_df, model)
    rows = predictions_df.select("lang_pred", "score").collect()
    assert [(row.lang_pred, round(row.score, 1)) for row in rows] == [
        *[("und", 0)] * 4,
        ("l0", 0),
        ("l9", 1),
    ]
    assert get_physical_plan(predictions_df).count("apply(") == 1
    filtered_df = keep_languages(input_df, model)
    assert (filtered_df.columns, [row.doc_id for row in filtered_df.collect()]) == (
        input_df.columns,
        [4],
    )
    assert keep_languages(input_df, model, ("l0",)).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert identify_language(table(spark, [(1, "text")]), empty_model).first()[2:] == (
        "und",
        0,
    )
    assert identify_language(table(spark, []), empty_model).collect() == []

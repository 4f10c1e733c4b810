"""Tests for PII detection and redaction. All addresses, numbers and names in this file are synthetic."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerpitch.llm import queries
from peerpitch.llm.crf import BREAK, CONTEXT_RADIUS, ChainModel
from peerpitch.llm.pii import find_pii, find_pattern_spans, redact_pii, train_tagger
from peerpitch.llm.pii_examples import LABELLED_SCHEMA, generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_luhn_valid(numbers):
    return (
        sum(
            n if i % 2 == 0 else 2 * n - 9 * (n > 4)
            for i, n in enumerate(reversed(numbers))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(digits(match)) <= 19 and is_luhn_valid(digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def test_sample_corpus_has_all_pattern_spans_and_model_adds_only_card_numbers(
    corpus, texts
):
    rows = corpus.rows(queries.personal_data)
    model_only = []
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = sorted(
            find_reference_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        expected = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in expected] == expected
        for kind, start, end in (
            span.split(":")
            for span in row.spans.split(",")
            if span and span not in expected
        ):
            model_only.append(f"{kind} {texts[row.doc_id][int(start) : int(end)]}")
    assert len(model_only) > 5 and all(
        re.fullmatch(r"card \d{16}", span) for span in model_only
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a_.@+ -(0", "1.2", ".25", "256", "b.c", "00000", "4111 1111 "]
        ),
        max_size=25,
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert [
        span[:3] for span in find_pattern_spans("".join(parts))
    ] == find_reference_spans("".join(parts))


def test_pattern_matching_takes_linear_time_on_long_runs():
    assert (
        list(
            find_pattern_spans(f"{'a' * 500_000} @ {'1' * 500_000} {'0' * 5000}1.2.3.4")
        )[0].kind
        == "ip"
    )


@pytest.mark.parametrize("lead_of_outside", [0, 1])
def test_decode_returns_highest_scoring_path(lead_of_outside):
    rng = np.random.default_rng(lead_of_outside)
    untrained_model = ChainModel.fit([], n_shapes=5, n_tags=3)
    weights = rng.normal(size=untrained_model.weights.shape) + [
        0.6 * lead_of_outside,
        0,
        0,
    ]
    model = ChainModel(5, weights, 2 * rng.normal(size=(3, 3)))
    padding = [BREAK] * CONTEXT_RADIUS
    shapes, expected = [*padding], [*padding]
    for _ in range(40):
        chain = rng.integers(1, 5, size=rng.integers(1, 7))
        emissions = model.emissions(np.array([*padding, *chain, *padding]))
        paths = np.array(
            [(0, *path, 0) for path in product(range(3), repeat=len(chain))]
        )
        scores = emissions[np.arange(len(chain)), paths[:, 1:-1]].sum(axis=1)
        scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        shapes += [*chain, *padding]
        expected += [*paths[scores.argmax(), 1:-1], *padding]
    assert model.decode(np.array(shapes)).tolist() == expected


def test_precision_and_recall_on_held_out_sentences(spark, tagger):
    held_out = generate_synthetic_examples(spark, 1500, seed=1).collect()
    expected = {(i, *span) for i, row in enumerate(held_out) for span in row.spans}
    spans_by_text = tagger.model_spans([row.text for row in held_out])
    predicted = {
        (i, *span[:3]) for i, spans in enumerate(spans_by_text) for span in spans
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_model_detects_pii_missed_by_patterns(spark, tagger):
    sentences = {
        "Please ask Dr. Zoë Quillfeather about it.": "Please ask Dr. <NAME> about it.",
        "She lives at 221 Imaginary Street now.": "She lives at <ADDRESS> now.",
        "Ring (202) 555-0143 or write to zoe at example dot org today.": "Ring <PHONE> or write to <EMAIL> today.",
        "🙂 zoe@example.org paid with 4111 1111 1111 1112 from 192.0.2.7.": "🙂 <EMAIL> paid with <CARD> from <IP>.",
        "Version 2.0 came out on 2021-03-15 and costs $19.99.": "Version 2.0 came out on 2021-03-15 and costs $19.99.",
    }
    redacted_df = redact_pii(table(spark, enumerate(sentences)), tagger)
    assert [row.text for row in redacted_df.collect()] == list(sentences.values())


def test_model_has_no_false_positives_on_hand_written_text(tagger):
    non_pii_texts = [
        "Look at the dot product of the two vectors before you normalise them.",
        "Harvests were poor in 2015 2016 2017 2018 and again in 2021.",
        "The train leaves at 10:45 from platform 3, and a return ticket costs $24.50.",
        "Version 2.14.1 fixes the crash that was reported on 2023-05-17.",
        "She took the road north, past the old square, and did not call home for a week.",
        "The name of the rose is a phrase that turns up in many poems.",
        "Between 1914-1918 the town lost 1,204,000 visitors, or about 37% of its trade.",
        "See section 4.2 on page 118 for a proof that 3 + 4 = 7.",
        "Each player draws a card, looks at it, and passes it to the left.",
        "New York and San Francisco are about 2900 miles apart.",
        "Add 250 g of flour, 2 eggs and 125 ml of milk, then bake at 180 degrees.",
        "The net result is posted at example.org every Monday.",
    ]
    assert [
        text
        for text, spans in zip(non_pii_texts, tagger.model_spans(non_pii_texts))
        if spans
    ] == []
    ((name_span,),) = tagger.spans(
        ["Good morning. My name is Jorvan Ulmsted and I teach music."]
    )
    assert name_span[:3] == ("name", 25, 39)


def test_handles_edge_case_rows(cramped_spark, tagger):
    long = prose(0, 200_000)
    docs = [
        (None, None),
        (1, "a@b.co"),
        (1, "a@b.co"),
        (2, f"{long} a@b.co"),
        *enumerate(EDGE_CASE_TEXTS[:7]),
    ]
    input_df = with_conflicting_columns(table(cramped_spark, docs))
    email = [("email", 0, 6, True)]
    expected = [
        [],
        email,
        email,
        [("email", len(long) + 1, len(long) + 7, True)],
        *[[]] * 7,
    ]
    assert [
        row.pii for row in find_pii(input_df, tagger).select("pii").collect()
    ] == expected
    redacted_df = redact_pii(input_df, tagger)
    assert redacted_df.columns == input_df.columns
    expected = [None, "<EMAIL>", "<EMAIL>", f"{long} <EMAIL>", *EDGE_CASE_TEXTS[:7]]
    assert [row.text for row in redacted_df.collect()] == expected
    assert find_pii(table(cramped_spark, []), tagger).collect() == []


@pytest.mark.parametrize(
    "labelled",
    [[], [(None, None), ("", []), ("a b", [None, (None, 0, 1), ("name", None, 1)])]],
)
def test_patterns_still_apply_without_valid_labels(spark, labelled):
    untrained_tagger = train_tagger(table(spark, labelled, LABELLED_SCHEMA))
    overlapping_df = table(spark, [(1, "Dr. Who, 192.0.2.7@example.org!")])
    assert find_pii(overlapping_df, untrained_tagger).first().pii == [
        ("email", 9, 30, True),
        ("ip", 9, 18, True),
    ]
    assert (
        redact_pii(overlapping_df, untrained_tagger).first().text == "Dr. Who, <EMAIL>!"
    )

"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from peerpitch.llm import bpe, queries, segments
from peerpitch.llm.arrays import to_binary_array, flatten_strings
from peerpitch.llm.perfect_hash import PerfectHash
from peerpitch.llm.segments import (
    SPLIT_PATTERN,
    SegmentEncoder,
    segment_bounds,
    tokenizer_file,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns
from tests.test_plans import get_physical_plan

WHITESPACE_TEXTS = st.lists(
    st.text("  \n\t\u00a0\u2003\u3000'sltaé1.!€", max_size=12), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(tokenizer_file(queries.RANKS_FILE))


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def encode_texts(vocabulary, texts):
    ids, offsets = SegmentEncoder(vocabulary.encode_segments).encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def test_sample_matches_tiktoken(corpus, texts, vocabulary):
    def build_expected_row(doc_id, text):
        ids = reference.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    reference = build_tiktoken_encoding(vocabulary)
    assert_same_rows(
        corpus.rows(queries.bpe_round_trip),
        [build_expected_row(*doc) for doc in texts.items()],
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_arbitrary_text_matches_tiktoken(name):
    vocabulary = bpe.Vocabulary.read(tokenizer_file(name))
    reference = build_tiktoken_encoding(vocabulary)

    @settings(deadline=None, max_examples=200)
    @given(
        WHITESPACE_TEXTS
        | st.lists(
            st.text(st.characters(exclude_categories=["Cs", "Cn"])),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(vocabulary, texts) == [
            reference.encode_ordinary(text) for text in texts
        ]

    assert_matches_reference()


@settings(deadline=None, max_examples=500)
@given(WHITESPACE_TEXTS)
def test_segmentation_preserves_pre_tokens(texts):
    data, offsets = flatten_strings(pa.array(texts))
    parts = (
        to_binary_array(data, segment_bounds(data, offsets))
        .cast(pa.string())
        .to_pylist()
    )
    actual, expected = (
        [t for text in batch for t in regex.findall(SPLIT_PATTERN, text)]
        for batch in (parts, texts)
    )
    assert actual == expected


def test_segment_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(segments, "_MEMO_BYTES", 100)
    encoder = SegmentEncoder(vocabulary.encode_segments)
    for text in (prose(1, 50), prose(2, 50), prose(1, 60)):
        assert encoder.encode(pa.array([text]))[0].tolist() == build_tiktoken_encoding(
            vocabulary
        ).encode_ordinary(text)


@settings(deadline=None)
@given(st.sets(st.binary(max_size=20), min_size=1), st.lists(st.binary(max_size=20)))
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, lookup_keys):
    perfect_hash = PerfectHash.of(pa.array(keys, pa.binary()))
    assert sorted(perfect_hash.find(pa.array(keys, pa.binary()))) == list(
        range(len(keys))
    )
    assert list(perfect_hash.find(pa.array(lookup_keys, pa.binary())) >= 0) == [
        key in keys for key in lookup_keys
    ]


def test_round_trip_handles_edge_cases(cramped_spark, vocabulary):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (1, " "),
        (50, prose(0, 300_000)),
        (51, "ab" * 10_000),
    ]
    df = bpe.decode(
        bpe.encode(with_conflicting_columns(table(cramped_spark, docs)), vocabulary),
        vocabulary,
    )
    reference = build_tiktoken_encoding(vocabulary)
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode(), "extra")
        for doc_id, text in docs
    ]
    actual = df.select("doc_id", "ids", "decoded", "score").toArrow().to_pylist()
    assert [tuple(row.values()) for row in actual] == expected
    assert get_physical_plan(df).count(
        "ArrowEvalPython"
    ) == 2 and "Exchange" not in get_physical_plan(df)
    assert (
        bpe.decode(
            bpe.encode(table(cramped_spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_round_trip_encodes_only_once(spark, vocabulary):
    assert (
        get_physical_plan(
            bpe.encode_and_decode(table(spark, [(1, "a")]), vocabulary)
        ).count("apply(")
        == 1
    )


def test_invalid_ids_decode_to_null_and_invalid_utf8_is_replaced(spark, vocabulary):
    id_lists = [[64], None, [64, None], [], [-1], [64, 10**6], [65]]
    decoded_df = bpe.decode(
        table(spark, [(ids,) for ids in id_lists], "ids array<int>").coalesce(1),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"a",
        None,
        None,
        b"",
        None,
        None,
        b"b",
    ]
    # Synthetic input that is deliberately invalid UTF-8.
    malformed_df = bpe.encode(spark.sql("SELECT string(X'61FF') AS text"), vocabulary)
    assert (
        bpe.decode(malformed_df, vocabulary).select("decoded").first().decoded
        == "a\ufffd".encode()
    )

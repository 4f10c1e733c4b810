"""Tests for document chunking and sequence packing, with sequential best-fit decreasing as the baseline."""

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from peerpitch.llm import queries
from peerpitch.llm.packing import assemble_sequences, pack_best_fit
from peerpitch.llm.pieces import TextTokenizer, tokenize_into_pieces
from peerpitch.llm.segments import tokenizer_file
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns


def encode_with_reference_tokenizer(texts, file_name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(file_name)))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def expected_chunks(docs, capacity):
    for (doc_id, _), ids in zip(
        docs, encode_with_reference_tokenizer([text or "" for _, text in docs])
    ):
        ids = np.array([*ids, 2], "<u4")
        bounds = sorted({0, *range(len(ids), 0, -capacity)})
        for chunk_index, (start, end) in enumerate(zip(bounds, bounds[1:])):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_sample_chunks_match_reference_tokenizer_and_pack_efficiently(corpus, texts):
    rows = corpus.rows(queries.packed_pieces)
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(list(texts.items()), 1024)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        validate_and_count_sequences(rows, 1024)
        <= best_fit_decreasing([row.length for row in rows], 1024) + 1
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_texts_match_reference_tokenizer(name):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("  \n\u00a0\u2003'slaé1.€", k=12)) for _ in range(500)),
    ]
    ids, offsets = TextTokenizer(tokenizer_file(name)).encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == encode_with_reference_tokenizer(texts, name)


def test_assigns_each_chunk_to_best_fitting_sequence(spark):
    rows = pack_best_fit(
        table(spark, [(length,) for length in (60, 70, 80, 18, 29, 39)], "length int"),
        100,
    ).collect()
    assert {row.length: row.offset for row in rows} == {
        60: 0,
        70: 0,
        80: 0,
        18: 80,
        29: 70,
        39: 60,
    }


def test_equal_lengths_across_partitions_pack_as_efficiently_as_sequential_baseline(
    cramped_spark,
):
    rng = Random(1)
    lengths = [1] * 1500 + [21] * 700 + [rng.randint(1, 64) for _ in range(1500)]
    rows = pack_best_fit(
        table(cramped_spark, enumerate(lengths), "doc_id bigint, length int"), 64
    ).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    assert validate_and_count_sequences(rows, 64) <= 1.002 * best_fit_decreasing(
        lengths, 64
    )


def test_handles_edge_cases(spark):
    tokenizer = TextTokenizer(tokenizer_file(queries.TOKENIZER_FILE))
    docs = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, " a" * 15),
        (3, " a" * 16),
        (4, " a" * 31),
        (5, prose(0, 20_000)),
    ]
    chunks_df = tokenize_into_pieces(
        with_conflicting_columns(table(spark, docs)), tokenizer, 16, 2
    )
    packed_df = pack_best_fit(with_conflicting_columns(chunks_df), 16)
    rows = packed_df.collect()
    assert_same_rows([row[:5] for row in rows], expected_chunks(docs, 16))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(rows, 16)
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )
    assert (
        pack_best_fit(
            tokenize_into_pieces(table(spark, []), tokenizer, 16, 2), 16
        ).collect()
        == []
    )


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    rows = pack_best_fit(
        table(spark, [(None,), (0,), (-1,), (17,)], "length int"), 16
    ).collect()
    assert [row[1:] for row in rows] == [(None, None)] * 4

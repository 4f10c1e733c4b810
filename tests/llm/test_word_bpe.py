"""Tests for end-of-word BPE: rank arrays against a reference implementation, full texts against `tokenizers`."""

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peerpitch.errors import PeerpitchError
from peerpitch.llm import queries, word_bpe
from peerpitch.llm.arrays import lengths_to_offsets
from peerpitch.llm.rank_array import SHORT_WORD, MergeTable
from peerpitch.llm.segments import tokenizer_file
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns
from tests.test_plans import get_physical_plan

# Fragments that trigger edge cases in normalisation, lowercasing or special token matching.
EDGE_CASE_FRAGMENTS = [
    *" \n\xa0 \x1c\x85'aAsStT1<|>İΣßJ가̸̌́각",
    *("<|endoftext|>", "<|STARTOFTEXT|>"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return word_bpe.WordVocabulary.read(tokenizer_file(queries.WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.WORD_TOKENIZER_FILE)))

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


def apply_reference_merges(word, merges):
    ranks = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(zip(word, word[1:])) if pair in ranks
    ]:
        (_, merged_id), i = min(candidates)
        word = [*word[:i], merged_id, *word[i + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(6))
def test_rank_arrays_merge_leftmost_lowest_rank_pair_for_any_merge_table(seed):
    rng = Random(seed)
    merges = [
        (rng.randrange(min(new_id, 9)), rng.randrange(min(new_id, 9)), new_id)
        for new_id in range(3, 40)
    ]
    if seed % 2:
        rng.shuffle(merges)
    sizes = [*range(12), *range(12), SHORT_WORD, SHORT_WORD + 1, 500]
    words = [
        [rng.randrange(n_letters) for _ in range(size)]
        for size in sizes
        for n_letters in (1, 2, 3)
    ]
    merge_table = MergeTable.of(merges)
    ids, offsets = merge_table.merge(
        np.concatenate(words).astype(np.int32),
        lengths_to_offsets(list(map(len, words))),
    )
    assert merge_table.is_ordered == (seed % 2 == 0)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        apply_reference_merges(w, merges) for w in words
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_tokenizers_library(vocabulary, library, texts):
    ids = word_bpe.WordEncoder(vocabulary).encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist())) == list(
        map(library, texts)
    )


def test_sample_corpus_matches_tokenizers_library(corpus, texts, library):
    expected = []
    for doc_id, (ids, decoded) in zip(texts, map(library, texts.values())):
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(corpus.rows(queries.word_bpe_round_trip), expected)


def test_cache_eviction_does_not_change_encoding(vocabulary, library, monkeypatch):
    monkeypatch.setattr(word_bpe, "_MEMO_BYTES", 20_000)
    encoder = word_bpe.WordEncoder(vocabulary)
    for text in (prose(seed % 3, 100) for seed in range(8)):
        assert encoder.encode(pa.array([text])).to_pylist() == [library(text)[0]]


def test_handles_edge_case_rows(spark, vocabulary, library):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "a",
        prose(1, 200_000),
        prose(2, 20_000).replace(" ", ""),
        "=" * 100_001,
    ]
    docs_df = with_conflicting_columns(table(spark, [(None, text) for text in texts]))
    single_pass_df = word_bpe.encode_and_decode(docs_df, vocabulary)
    two_pass_df = word_bpe.decode(word_bpe.encode(docs_df, vocabulary), vocabulary)
    for df in (single_pass_df, two_pass_df):
        assert df.columns == docs_df.columns
        assert df.select("ids", "decoded").collect() == list(map(library, texts))
    assert "Exchange" not in get_physical_plan(single_pass_df)
    assert word_bpe.encode_and_decode(table(spark, []), vocabulary).collect() == []


def test_decoding_skips_unknown_ids(spark, vocabulary):
    df = table(
        spark, [(None,), ([],), ([0, None, -1, 49407, 10**6, 256],)], "ids array<int>"
    )
    assert [row.decoded for row in word_bpe.decode(df, vocabulary).collect()] == [
        None,
        "",
        "! <|endoftext|> !</w>",
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(PeerpitchError, match="word ends"):
        word_bpe.WordVocabulary.read(tokenizer_file(queries.TOKENIZER_FILE))

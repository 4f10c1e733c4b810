"""Tests for repeated passage detection: compact window properties and comparison with brute-force results."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from peerpitch.llm import holders, queries
from peerpitch.llm.arrays import mix64
from peerpitch.llm.holders import SourceSearch
from peerpitch.llm.passages import remove_repeated_passages, find_repeated_passages
from peerpitch.llm.windows import PassageRule, cartesian_tree_nodes
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    replace_words,
    prose,
    get_shingles,
    table,
    with_conflicting_columns,
    words_of,
)


def assert_matches_brute_force(rows, texts):
    """Assert that each passage is a near duplicate of an earlier one and that only those passages are removed.

    Also assert that no 50-word sequence remains in more than one document.
    """
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    doc_ids_by_ngram = defaultdict(set)
    for row in rows:
        text = texts[row.doc_id].encode()
        masked = bytearray(text)
        for passage in row.passages:
            target = text[passage.start : passage.end]
            source = texts[passage.source_id].encode()[
                passage.source_start : passage.source_end
            ]
            target_set = get_shingles(target, 5)
            source_set = get_shingles(source, 5)
            assert (
                passage.source_id < row.doc_id
                and passage.n_words == len(words_of(target)) >= 50
            )
            assert (
                passage.similarity
                == len(target_set & source_set) / len(target_set | source_set)
                >= 0.8
            )
            masked[passage.start : passage.end] = b"\xff" * len(target)
        assert row.text.encode() == masked.replace(
            b"\xff", b""
        ) and row.n_removed_bytes == masked.count(b"\xff")
        for words in map(words_of, bytes(masked).split(b"\xff")):
            for i in range(len(words) - 49):
                doc_ids_by_ngram[hash(tuple(words[i : i + 50]))].add(row.doc_id)
    assert max(map(len, doc_ids_by_ngram.values())) == 1


def test_sample_corpus_matches_brute_force(corpus, texts):
    rows = corpus.rows(queries.deduplicated_passages)
    assert_matches_brute_force(rows, texts)
    assert 50 < sum(row.n_passages > 0 for row in rows) < 300


@pytest.mark.parametrize("n_distinct", [1, 3, 10**9])
def test_each_subsequence_is_in_exactly_one_window_centred_on_its_min_hash(n_distinct):
    hashes = mix64(
        np.random.default_rng(0).integers(n_distinct, size=400).astype(np.uint64)
    )
    offsets = np.array([0, 0, 5, 13, 150, 400])
    width = 8
    low, centre, high = cartesian_tree_nodes(hashes, offsets, width)
    assert (
        np.searchsorted(offsets, low, "right") == np.searchsorted(offsets, high)
    ).all()
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start in range(doc_start, doc_end):
            for end in range(start + width, doc_end + 1, 7):
                (min_index,) = centre[
                    (low <= start) & (start <= centre) & (centre < end) & (end <= high)
                ]
                assert hashes[min_index] == hashes[start:end].min()


def test_min_length_passages_at_similarity_threshold_almost_always_collide():
    rule = PassageRule()
    originals = [prose(seed, 50) for seed in range(5000)]
    texts = [*originals, *(replace_words(text, [25], "x") for text in originals)]
    windows = rule.compact_windows(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    signatures = defaultdict(set)
    for doc_id, signature in zip(windows["doc_id"].to_pylist(), windows["signature"]):
        signatures[doc_id].add(signature)
    n_missed = sum(
        len(signatures[n] & signatures[n + 5000]) < rule.min_collisions
        for n in range(5000)
    )
    assert n_missed <= 3


def test_detects_injected_passages(cramped_spark):
    def add_doc(doc_id, passage):
        # Surround the passage with words unique to this document so a match cannot extend by chance.
        texts[doc_id] = (
            f"é {prose(1000 + doc_id, 70)} {doc_id}\n{passage} {doc_id} {prose(2000 + doc_id, 70)}"
        )

    texts = {}
    base_passage = prose(3, 200)
    split_words = prose(4, 52).split()
    for doc_id in (1, 2):
        add_doc(doc_id, prose(1, 50))
        add_doc(doc_id + 2, prose(2, 49))
    add_doc(5, base_passage)
    add_doc(6, replace_words(base_passage, [45, 90, 135], "x").upper())
    add_doc(7, replace_words(base_passage, range(5, 200, 12), "y"))
    # The two halves of this passage come first, so they hold the first occurrence of all its min-hashes.
    for doc_id, part in {
        8: split_words[:30],
        9: split_words[22:],
        10: split_words,
        11: split_words,
    }.items():
        add_doc(doc_id, " ".join(part))
    for doc_id in range(100, 200):
        add_doc(doc_id, prose(5, 60))

    rows = remove_repeated_passages(table(cramped_spark, texts.items())).collect()
    assert_matches_brute_force(rows, texts)
    actual = {
        row.doc_id: [(p.source_id, p.n_words) for p in row.passages]
        for row in rows
        if row.passages
    }
    assert actual == {2: [(1, 50)], 6: [(5, 200)], 11: [(10, 52)]} | dict.fromkeys(
        range(101, 200), [(100, 60)]
    )


def find_near_duplicate_positions(words, earlier_versions):
    """Return the word positions inside near-duplicate passages, computed by brute force.

    Assumes the versions of the text differ only by word substitutions.
    """
    positions = set()
    for version in earlier_versions:
        matching = [
            i for i in range(len(words) - 4) if words[i : i + 5] == version[i : i + 5]
        ]
        for (first_rank, first), (last_rank, last) in combinations(
            enumerate(matching), 2
        ):
            n_equal = last_rank - first_rank + 1
            n_tokens = last - first + 1
            if n_tokens >= 46 and n_equal / (2 * n_tokens - n_equal) >= 0.8:
                positions.update(range(first, last + 5))
    return positions


def test_finds_near_duplicates_when_earlier_docs_share_their_shingles(cramped_spark):
    fragments = [[*range(start), *range(start + 20, 60)] for start in range(0, 41, 5)]
    distant_variants = [[14, 44], [20, 38], [8, 26, 51], [17, 41], [23, 35]]
    texts, expected = {}, {}
    for group in range(24):
        earlier_versions = []
        distractors = [fragments, distant_variants, [range(52, 60), *distant_variants]][
            group % 3
        ]
        for changes in [*distractors, [], [30], [29], [31]]:
            doc_id = len(texts)
            texts[doc_id] = replace_words(
                prose(300 + group, 60), changes, f"x{doc_id}-"
            )
            words = texts[doc_id].split()
            duplicate_positions = find_near_duplicate_positions(words, earlier_versions)
            expected[doc_id] = [
                word for i, word in enumerate(words) if i not in duplicate_positions
            ]
            earlier_versions.append(words)

    rows = remove_repeated_passages(table(cramped_spark, texts.items())).collect()
    assert sum(not words for words in expected.values()) == 72
    assert (
        len([row.doc_id for row in rows if row.text.split() != expected[row.doc_id]])
        == 0
    )
    assert_matches_brute_force(rows, texts)


def test_tile_search_matches_pairwise_verification():
    def make_variant(words):
        words = list(words)
        for i in rng.integers(150, size=rng.integers(9)):
            words[i : i + rng.integers(3)] = words[rng.integers(150) :][
                : rng.choice([0, 1, 1, 7])
            ]
        return " ".join(words)

    def get_non_space_offsets(spans):
        return {
            (doc_id, i)
            for doc_id, start, end in spans
            for i in range(start, end)
            if texts[doc_id][i] != " "
        }

    rng = np.random.default_rng(1)
    rule = PassageRule()
    texts = [make_variant(prose(400 + doc_id % 4, 180).split()) for doc_id in range(80)]
    targets = [
        {"doc_id": doc_id, "start": 0, "text": text}
        for doc_id, text in enumerate(texts)
    ]
    sources = [
        {"source_id": doc_id, "source_start": 0, "source_text": text}
        for doc_id, text in enumerate(texts)
    ]
    pairs = pa.RecordBatch.from_pylist(
        [targets[j] | sources[i] for i, j in combinations(range(80), 2)]
    )
    expected = rule.verified_passages(pairs)
    tile = pa.Table.from_pylist(
        [excerpt | {"known": None} for excerpt in targets]
    ), pa.Table.from_pylist(sources)
    actual = get_non_space_offsets(
        (p["doc_id"], p["start"], p["end"]) for p in SourceSearch(rule).passages(*tile)
    )
    assert actual and actual == get_non_space_offsets(
        zip(expected["doc_id"], expected["start"], expected["end"])
    )


def find_near_duplicate_docs(texts):
    """Yield the IDs of documents with a 50-, 75- or 100-word span that nearly duplicates one in an earlier document.

    Uses brute force: computes the Jaccard similarity of all equal-length spans that start with the same shingle.
    """
    occurrences, shingles = defaultdict(list), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        doc_shingles = shingles[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)
        ]
        span_pairs = (
            (
                doc_shingles[i : i + n],
                set(shingles[source_id][source_start : source_start + n]),
            )
            for i, shingle in enumerate(doc_shingles)
            for source_id, source_start in occurrences[shingle]
            for n in (46, 71, 96)
            if i + n <= len(doc_shingles)
        )
        if any(
            span[-1] in src and len(src & set(span)) >= 0.8 * len(src | set(span))
            for span, src in span_pairs
        ):
            yield doc_id
        for i, shingle in enumerate(doc_shingles):
            occurrences[shingle].append((doc_id, i))


def test_recall_on_sample_corpus(corpus, texts):
    expected = set(find_near_duplicate_docs(texts))
    actual = {
        row.doc_id for row in corpus.rows(queries.deduplicated_passages) if row.passages
    }
    assert len(expected) > 50 and len(expected & actual) >= 0.99 * len(expected)


def reverse_blocks(text, n_blocks):
    words = text.split()
    return " ".join(
        word for block in reversed(np.array_split(words, n_blocks)) for word in block
    )


def test_finds_reordered_passages_regardless_of_tiling(spark, cramped_spark):
    rng = np.random.default_rng(2)
    short = prose(8, 90)
    long = prose(9, 270)
    # The fragments hold the first occurrence of the long text's min-hashes, so only a tile search finds its duplicate.
    parts = (" ".join(long.split()[i : i + 30]) for i in range(0, 270, 20))
    fragments = [
        f"{prose(500 + n, 30)} {part} {prose(600 + n, 30)}"
        for n, part in enumerate(parts)
    ]
    variants = [
        replace_words(prose(10, 150), rng.integers(150, size=3), f"x{n}-")
        for n in range(24)
    ]
    texts = dict(enumerate([*fragments, *variants], 10)) | {
        1: short,
        2: reverse_blocks(short, 2),
    }
    texts |= {100: long, 101: reverse_blocks(long, 6)}
    rows, cramped_rows = (
        remove_repeated_passages(table(s, texts.items())).collect()
        for s in (spark, cramped_spark)
    )
    assert_matches_brute_force(rows, texts)
    actual = {
        row.doc_id: [(p.source_id, p.n_words) for p in row.passages] for row in rows
    }
    assert (actual[2], actual[101]) == ([(1, 90)], [(100, 270)])
    assert_same_rows(rows, cramped_rows)


@pytest.mark.parametrize(("n_changes", "n_originals"), [(1, 0), (3, 1)])
def test_tile_match_count_scales_linearly_with_near_duplicate_group_size(
    monkeypatch, n_changes, n_originals
):
    def count_matches(index, *args):
        for batch in original_matches(index, *args):
            n_matches[-1] += len(batch[0])
            yield batch

    rng = np.random.default_rng(3)
    original_matches = holders._TokenIndex.matches
    n_matches = [0]
    monkeypatch.setattr(holders._TokenIndex, "matches", count_matches)
    changes = [*[[]] * n_originals, *rng.integers(150, size=(1000, n_changes))]
    texts = [
        replace_words(prose(11, 150), positions, f"x{doc_id}-")
        for doc_id, positions in enumerate(changes)
    ]
    for n in (500, 1000):
        targets = pa.table(
            {
                "doc_id": range(n),
                "start": [0] * n,
                "text": texts[:n],
                "known": [None] * n,
            }
        )
        sources = targets.drop_columns("known").rename_columns(
            ["source_id", "source_start", "source_text"]
        )
        assert (
            len(
                {
                    passage["doc_id"]
                    for passage in SourceSearch(PassageRule()).passages(
                        targets, sources
                    )
                }
            )
            == n - 1
        )
        n_matches.append(0)
    assert n_matches[1] < 2.3 * n_matches[0]


def test_handles_edge_case_rows(spark):
    long, short = prose(6, 200_000), prose(7, 60)
    docs = [
        (1, None),
        (2, ""),
        (3, long),
        (4, f"new {long}"),
        (5, "na " * 5000),
        (6, "na " * 5000),
        (7, short),
    ]
    ambiguous_docs = [(None, short), (9, short), (9, "other")]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(table(spark, [*docs, docs[-1], *ambiguous_docs]))
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, long),
        (4, "new "),
        docs[4],
        (6, " "),
        (7, short),
        *ambiguous_docs,
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text").collect(), expected)
    assert find_repeated_passages(table(spark, [])).collect() == []

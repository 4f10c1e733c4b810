"""Tests for near-duplicate grouping and connected components against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from peerpitch.llm import near_dedup, queries, queries_sql
from peerpitch.llm.components import connected_components
from peerpitch.llm.minhash import MinHash
from peerpitch.llm.near_dedup import near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    prose,
    get_shingles,
    find_connected_components,
    table,
    with_conflicting_columns,
)


def brute_force_near_dedup(docs, shingle_size, threshold_pct):
    shingle_sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in docs}
    pairs = combinations([item for item in shingle_sets.items() if item[1]], 2)
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_sample_matches_reference_sql(corpus):
    expected = [row.values() for row in corpus.query(queries_sql.NEAR_DUPLICATES_SQL)]
    assert_same_rows(corpus.rows(queries.near_duplicates), expected)


def test_shingle_sets_and_minhash_signatures():
    minhash = MinHash(3, 0.85, n_bands=200)
    base_text = prose(0, 400)
    texts = [
        base_text,
        replace_words(base_text, range(0, 400, 20), "x"),
        *EDGE_CASE_TEXTS,
        "one two",
    ]
    shingles, offsets = minhash.shingle_sets(pa.array(texts))
    assert list(np.diff(offsets)) == [len(get_shingles(text, 3)) for text in texts]
    signatures = minhash.minima(shingles, offsets)
    set_a = get_shingles(texts[0], 3)
    set_b = get_shingles(texts[1], 3)
    assert (
        abs(
            (signatures[0] == signatures[1]).mean()
            - len(set_a & set_b) / len(set_a | set_b)
        )
        < 0.05
    )
    assert MinHash(3, 0.85).miss_chance < 1e-6 and MinHash().miss_chance < 1e-4


def test_finds_all_near_duplicates_when_buckets_contain_false_positives(cramped_spark):
    rng, texts = Random(1), [prose(1, 120)]
    for i in range(150):
        texts.append(
            replace_words(
                rng.choice(texts[:40]),
                rng.sample(range(120), rng.randint(1, 5)),
                f"e{i}_",
            )
        )
    texts += [f"{prose(2, 60)} {prose(100 + i, 8)}" for i in range(30)] + texts[:10]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_near_dedup(docs, 3, 85)
    assert 40 < sum(row[3] for row in expected) < 140
    assert_same_rows(
        near_duplicate_groups(table(cramped_spark, docs), MinHash(3, 0.85)).collect(),
        expected,
    )


def test_large_near_duplicate_group_produces_no_tiles(spark, monkeypatch):
    captured_tiles, make_tiles = [], near_dedup._tiles
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda *args: captured_tiles.append(make_tiles(*args)) or captured_tiles[0],
    )
    base_text = prose(3, 200)
    docs_df = table(
        spark, [(i, replace_words(base_text, [i % 200], f"e{i}_")) for i in range(600)]
    )
    assert {row.component_id for row in near_duplicate_groups(docs_df).collect()} == {0}
    assert captured_tiles[0].isEmpty()


def test_handles_edge_cases(spark):
    long_text = prose(4, 200_000)
    words = prose(5, 22).split()
    docs = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, "two"),
        (7, "É"),
        (8, "é"),
    ]
    docs += [
        (9, long_text),
        (-(2**63), replace_words(long_text, [5], "x")),
        (10, " ".join(words)),
        (11, " ".join(words[:19])),
    ]
    docs += [(12, " ".join(words[4:]))]
    ambiguous_docs = [(None, "two words"), (20, "two words"), (20, "two")]
    input_df = with_conflicting_columns(
        table(spark, [*docs, docs[3], docs[4], *ambiguous_docs])
    )
    expected = brute_force_near_dedup(docs, 3, 85)
    assert {(11, 17, 10, False), (12, 16, 12, True)} <= set(expected)
    expected += [(doc_id, 1, doc_id, True) for doc_id, _ in ambiguous_docs]
    assert_same_rows(
        near_duplicate_groups(input_df, MinHash(3, 0.85)).collect(), expected
    )
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(2)
    path = rng.sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (700, 700),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        table(spark, [*edges, *edges[:5], (3, None)], "a bigint, b bigint")
    )
    assert_same_rows(
        components_df.collect(),
        [(node, root) for node, root in roots.items() if node != root],
    )

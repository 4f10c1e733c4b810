"""Tests for the conversation trie, compared with brute-force prefix enumeration. All chat turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from peerpitch.llm import trie
from peerpitch.llm.trie import with_turn_depth, build_prefix_trie
from tests.comparing import assert_same_rows
from tests.llm.corpus import prose, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_words = {
        node: len(node[-1][1].encode().split()) if node else 0 for node in ids_by_prefix
    }
    n_children = {
        node: sum(bool(other) and other[:-1] == node for other in ids_by_prefix)
        for node in ids_by_prefix
    }
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        yield (
            *(
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
                n_children[node],
            ),
            sum(not n_children[other] for other in subtree),
            sum((len(ids_by_prefix[other]) - 1) * n_words[other] for other in subtree),
            n_words[node],
            [conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)],
        )


def collect_trie_rows(prefix_trie):
    endings = defaultdict(list)
    for conv_id, depth, ids in sorted(prefix_trie.endings.collect()):
        endings[conv_id, depth] += ids
    return [(*node, endings[node[:2]]) for node in prefix_trie.nodes.collect()]


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return table(spark, Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def session_with_shard_size(spark, n_turns):
    session = spark.newSession()
    session.conf.set(trie.SHARD_TURNS.key, str(n_turns))
    return session


@pytest.mark.parametrize(("seed", "shard_turns"), [(0, 4), (1, 15), (2, 10**6)])
def test_trie_matches_brute_force_for_any_shard_size(spark, seed, shard_turns):
    rng = Random(seed)
    session = session_with_shard_size(spark, shard_turns)
    choices = [
        ("user", "hi there"),
        ("user", "hi there"),
        ("bot", "hi there"),
        ("user", "a b\nc"),
    ]
    conversations = {
        conv_id: rng.choices(choices, k=rng.randrange(5)) for conv_id in range(-20, 60)
    }
    result = build_prefix_trie(
        make_turns_df(session, conversations),
        table(session, zip(conversations), "conv_id bigint"),
    )
    assert_same_rows(collect_trie_rows(result), list(brute_force_trie(conversations)))


def test_duplicate_conversations_are_distributed_across_shards(spark):
    session = session_with_shard_size(spark, 300)
    common = [("user", "hello"), ("bot", "hello to you")]
    conversations = {
        n: common if n % 3 else [common[0], ("bot", f"reply {n % 50}")]
        for n in range(1500)
    }
    result = build_prefix_trie(make_turns_df(session, conversations))
    assert_same_rows(collect_trie_rows(result), list(brute_force_trie(conversations)))
    assert max(len(row.ended_ids) for row in result.endings.collect()) < 200


def test_handles_edge_case_rows(cramped_spark):
    long = prose(1, 200_000)
    rows = [
        (1, 0, "user", None),
        (2, None, "user", ""),
        (2, -5, None, long),
        (None, 0, "user", "nobody's"),
    ]
    rows += [
        (3, 7, "user", "b"),
        (3, 7, "user", "a"),
        (3, 7, "user", "a"),
        (4, 1, "user", "a"),
        (4, 2, "user", "a"),
    ]
    rows += [(5, 0, "use", "ra"), (6, None, "user", ""), (6, 0, "", long)]
    conversations = {
        1: [("user", "")],
        2: [("user", ""), ("", long)],
        3: [("user", "a"), ("user", "a"), ("user", "b")],
        4: [("user", "a"), ("user", "a")],
        5: [("use", "ra")],
        6: [("user", ""), ("", long)],
    }
    turns_df = with_conflicting_columns(
        table(cramped_spark, rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 AS depth", "2 AS path")
    result = build_prefix_trie(turns_df)
    assert_same_rows(collect_trie_rows(result), list(brute_force_trie(conversations)))
    last_turns = result.nodes.join(
        with_turn_depth(turns_df), ["conv_id", "depth"]
    ).collect()
    assert len(last_turns) == 6
    assert all(
        (node.role, node.text) == conversations[node.conv_id][node.depth - 1]
        for node in last_turns
    )
    assert (
        collect_trie_rows(build_prefix_trie(table(cramped_spark, [], TURNS_SCHEMA)))
        == []
    )


def test_handles_very_long_conversations_with_shared_prefix(spark):
    turns_df = spark.range(3 * 20_000).selectExpr(
        "id % 3 AS conv_id",
        "id div 3 AS turn",
        "'user' AS role",
        "string(if(id < 45000, id div 3, id)) AS text",
    )
    nodes_df = build_prefix_trie(turns_df).nodes
    assert nodes_df.count() == 1 + 15_000 + 3 * 5_000
    assert nodes_df.filter("depth = 0").collect() == [
        (0, 0, None, 3, 1, 3, 2 * 15_000, 0)
    ]

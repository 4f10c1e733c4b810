"""Test slugs, name normalisation and substring search. All names and malformed files are synthetic."""

import json
import random
from itertools import product
from peerpitch.operators import search
from peerpitch.operators.substrings import join_on_substring
from peerpitch.sources import schemas
from tests.builders import collect_as_dict, make_df


def test_substring_join_returns_each_pair_once(any_spark):
    rng = random.Random(5)
    texts = [
        None,
        "",
        "a" * 40,
        *("".join(rng.choices("ab%😀", k=rng.randint(1, 40))) for _ in range(40)),
    ]
    needles = [
        "",
        "_",
        "a" * 17,
        "a" * 41,
        *(
            text[start : start + size]
            for text in texts[3:13]
            for start, size in [(0, 1), (2, 3), (1, 9), (3, 25)]
        ),
    ]
    pairs = join_on_substring(
        make_df(any_spark, enumerate(texts), "t int, text string"),
        "text",
        make_df(any_spark, enumerate(needles), "n int, needle string"),
        "needle",
    )
    expected = [
        (t, n)
        for (t, text), (n, needle) in product(enumerate(texts), enumerate(needles))
        if needle in (text or "")
    ]
    assert sorted(map(tuple, pairs.select("t", "n").collect())) == expected


def test_search_uses_latest_valid_manifest_and_shards_large_manifests(spark):
    def make_manifest(names):
        players = [{"name": name, "slug": f"p{i}"} for i, name in enumerate(names, 1)]
        return json.dumps(
            {"competition": {"league": "L", "season": "S"}, "players": players}
        )

    names = [None, *(f"Filler {i}" for i in range(4500)), "Dovek Voruñez", "Ørvek"]
    files = [
        ("v2/l/index.json", make_manifest(["Old Voruñez"])),
        ("v3/l/index.json", make_manifest(names)),
        ("v4/l/index.json", "{"),
    ]
    queries = [None, " VORUNEZ\t", "orvek", "%", "dovek  vor"]
    requests = [
        (request_id, None, "L", "S", query) for request_id, query in enumerate(queries)
    ] + [(9, None, "M", "S", "a")]
    result = search.search_and_view(
        make_df(spark, requests, schemas.SEARCH_REQUESTS),
        make_df(spark, files, schemas.PUBLISHED_FILES),
    )
    assert collect_as_dict(result, "request_id", "status", "n_hits", "slug") == {
        0: ("load_error", 4503, "p1"),
        1: ("load_error", 1, "p4502"),
        **dict.fromkeys([2, 3, 4], ("no_hit", 0, None)),
        9: ("no_manifest", 0, None),
    }

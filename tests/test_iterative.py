"""Check distributed nearest-neighbour search, Elo, PageRank and match odds against brute-force results."""

import random
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pytest

from peerpitch import settings
from peerpitch.operators import elo, neighbours, networks, odds, threat
from peerpitch.sources import schemas
from tests import brute_force
from tests.builders import (
    KICK_OFF,
    collect_as_dict,
    make_event,
    make_events_df,
    make_fixture,
    make_df,
    make_match,
)
from tests.comparing import assert_same_rows

PROFILES_SCHEMA = "competition_id bigint, season_id bigint, position_group string, player_id bigint, profile array<double>"
OUTPUT_COLUMNS = [
    "competition_id",
    "player_id",
    "place",
    "similar_player_id",
    "distance",
]


@pytest.fixture
def limited(spark):
    def make_session(group_rows: int, cell_rows: int = 1):
        session = spark.newSession()
        session.conf.set(settings.GROUP_ROWS.key, str(group_rows))
        session.conf.set(settings.CELL_ROWS.key, str(cell_rows))
        return session

    return make_session


def brute_force_nearest_neighbours(records):
    points = np.array([record[4] for record in records])
    ids = np.array([record[3] for record in records])
    for competition, _, _, player, profile in records:
        distances = np.linalg.norm(points[ids != player] - profile, axis=1).round(6)
        nearest = sorted(zip(distances.tolist(), ids[ids != player].tolist()))[:5]
        yield from (
            (competition, player, rank, neighbour, distance)
            for rank, (distance, neighbour) in enumerate(nearest, 1)
        )


def test_exact_neighbour_search_handles_ties_and_duplicate_profiles(limited):
    rng = np.random.default_rng(2)
    points = np.vstack(
        [
            rng.integers(0, 5, (200, 4)) * 25.0,
            rng.uniform(0, 100, (200, 4)),
            np.full((200, 4), 50.0),
        ]
    )
    records = [
        (1, 1, "Forward", int(player), point)
        for player, point in zip(rng.permutation(600), points.tolist())
    ]
    result = neighbours.find_nearest_profiles(
        make_df(
            limited(100, 60),
            [*records, (2, 1, "Forward", 1, [0.0] * 4)],
            PROFILES_SCHEMA,
        )
    )
    assert_same_rows(
        result.select(*OUTPUT_COLUMNS).collect(),
        brute_force_nearest_neighbours(records),
    )


def test_approximate_search_has_high_recall_and_excludes_same_player(limited):
    points = np.random.default_rng(3).uniform(0, 100, (2000, 12)).tolist()
    records = [(i % 2, 1, "Forward", i // 2, point) for i, point in enumerate(points)]
    result = neighbours.find_nearest_profiles(
        make_df(limited(10_000, 200), records, PROFILES_SCHEMA),
        ["season_id", "position_group"],
        exact=False,
    )
    rows = result.select(*OUTPUT_COLUMNS).collect()
    kth_distances = {row[:2]: row[4] for row in brute_force_nearest_neighbours(records)}
    assert len(rows) == 5 * len(records)
    assert all(row.player_id != row.similar_player_id for row in rows)
    assert np.mean([row.distance <= kth_distances[row[:2]] for row in rows]) > 0.95


def test_approximate_search_maintains_recall_with_hundreds_of_cells(limited):
    points = np.random.default_rng(5).uniform(0, 100, (6000, 12))
    records = [
        (1, 1, "Forward", player, point) for player, point in enumerate(points.tolist())
    ]
    rows = neighbours.find_nearest_profiles(
        make_df(limited(10_000, 30), records, PROFILES_SCHEMA), exact=False
    ).collect()
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 5)[5].round(6)
        for point in points
    ]
    recall = np.mean([row.distance <= kth_distances[row.player_id] for row in rows])
    assert len(rows) == 5 * len(records)
    assert recall >= 0.9


def test_chunked_elo_matches_single_pass(limited):
    rng, matches = random.Random(4), []
    for week in range(4):
        teams = rng.sample(range(40), 40)
        for home, away in [*zip(teams[::2], teams[1::2]), (1, 1)]:
            match_fields = {
                "home_team_id": home,
                "away_team_id": away,
                "home_score": rng.randint(0, 2),
                "away_score": 1,
            }
            matches.append(
                make_fixture(
                    len(matches),
                    1 + (home > 37),
                    kick_off=KICK_OFF + timedelta(weeks=week),
                    **match_fields,
                )
            )
    ratings = elo.compute_elo_ratings(
        make_df(
            limited(8),
            [*matches[::-1], make_fixture(999, home_score=None)],
            schemas.MATCH_LIST,
        )
    )
    assert_same_rows(ratings.collect(), brute_force.compute_elo(matches))


def test_join_based_page_rank_matches_linear_system_solution(limited):
    rng = random.Random(6)
    edges_by_team = {
        1: [tuple(rng.sample(range(1, 9), 2)) for _ in range(300)] + [(1, 99)],
        2: [(1, 2), (2, 1), (2, 3)],
    }
    passes = [
        make_event("Pass", src, pass_recipient_id=dst, team_id=team)
        for team, edges in edges_by_team.items()
        for src, dst in edges
    ]
    centrality = networks.compute_pass_centrality(
        networks.build_pass_edges(make_events_df(limited(10), make_match(1, passes))),
        tolerance=1e-3,
    )
    expected = [
        (1, 1, team, *node)
        for team, edges in edges_by_team.items()
        for node in brute_force.compute_page_rank(edges)
    ]
    assert_same_rows(centrality.collect(), expected, tolerance=1e-3)


def test_odds_for_oversized_match_are_combined_across_chunks(spark):
    rng = random.Random(8)
    xg_values = [0.0, 1.0, 1.0, *(rng.random() / 4 for _ in range(400))]
    shots = [
        make_event(
            "Shot", 1, shot_xg=xg, team_id=1 + n % 2, event_seq=2_000 * n - 9_000
        )
        for n, xg in enumerate(xg_values)
    ]
    tables = {
        "match_events": make_match(1, shots) + make_match(2, [make_event("Pass", 1)]),
        "match_list": [make_fixture(1), make_fixture(2)],
    }
    result = odds.compute_expected_points(
        make_df(spark, tables["match_list"], schemas.MATCH_LIST),
        make_events_df(spark, tables["match_events"]),
    )
    assert_same_rows(
        result.collect(),
        brute_force.expected_points(SimpleNamespace(table=tables.get)),
        tolerance=1e-12,
    )


def test_threat_is_zero_for_cycles_that_never_reach_a_shot(spark):
    def make_carry(start_x, end_x):
        return make_event(
            "Carry", 1, location=[start_x, 5], carry_end_location=[end_x, 5]
        )

    shots = [
        make_event("Shot", 1, location=[120, 5], shot_outcome=outcome)
        for outcome in ("Goal", "Saved")
    ]
    rows = make_match(
        1,
        [
            make_carry(5, 15),
            make_carry(15, 5),
            make_carry(25, 5),
            make_carry(25, 115),
            *shots,
        ],
    )
    grid = threat.build_threat_grid(threat.count_actions(make_events_df(spark, rows)))
    assert collect_as_dict(grid, "cell_x", "threat") == pytest.approx(
        {0: 0, 1: 0, 2: 0.25, 11: 0.5}
    )

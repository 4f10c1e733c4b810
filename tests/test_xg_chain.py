"""Tests for xG chain edge cases and shuffle behaviour."""

import re

import pytest

from peerpitch import settings
from peerpitch.operators import shots
from tests.builders import collect_as_dict, make_event, make_events_df, make_match
from tests.test_plans import get_physical_plan

ATTACK_EVENTS = [make_event("Pass", 1), make_event("Shot", 2, shot_xg=0.5)]


def compute_xg_chains(spark, *matches):
    return collect_as_dict(
        shots.xg_chain(make_events_df(spark, *matches)),
        "player_id",
        "n_attacks",
        "xg_chain",
        "xg_buildup",
    )


def session_with_setting(spark, setting, value):
    session = spark.newSession()
    session.conf.set(setting.key, str(value))
    return session


def test_actions_are_shuffled_and_sorted_once(spark):
    plan = get_physical_plan(
        shots.xg_chain(make_events_df(spark, make_match(1, ATTACK_EVENTS)))
    )
    assert re.findall(r"Exchange \w+\((\w+)", plan) == ["competition_id", "match_id"]
    assert plan.count("Sort [") == 1


def test_shuffle_partitions_scale_with_action_count(spark):
    session = session_with_setting(spark, settings.RANGE_ROWS, len(ATTACK_EVENTS))
    n_matches = 3 * spark.sparkContext.defaultParallelism
    plan = get_physical_plan(
        shots.xg_chain(
            make_events_df(
                session,
                *(make_match(match_id, ATTACK_EVENTS) for match_id in range(n_matches)),
            )
        )
    )
    assert re.search(rf"hashpartitioning\(match_id\S+ team_id\S+ {n_matches}\)", plan)


@pytest.mark.parametrize("match_id", [1, None])
def test_oversized_match_is_deduplicated_before_sorting(spark, monkeypatch, match_id):
    original_attacks_joined = shots._attacks_joined
    input_row_counts = []

    def spy_attacks_joined(actions_df):
        input_row_counts.append(actions_df.count())
        return original_attacks_joined(actions_df)

    monkeypatch.setattr(shots, "_attacks_joined", spy_attacks_joined)
    actual = compute_xg_chains(
        session_with_setting(spark, settings.GROUP_ROWS, 5),
        make_match(match_id, ATTACK_EVENTS) * 100,
        make_match(2, ATTACK_EVENTS),
    )
    assert (actual, input_row_counts) == ({1: (2, 1, 1), 2: (2, 1, 0)}, [2, 2])


def test_duplicates_count_once_and_null_keys_still_form_an_attack(any_spark):
    rebound_match = make_match(
        1,
        [
            *ATTACK_EVENTS,
            make_event("Carry", 2),
            make_event("Shot", 2, shot_xg=0.5),
            make_event("Shot", shot_xg=0.25),
        ],
    )
    missing_xg_match = make_match(
        2,
        [
            make_event("Shot", 3, shot_xg=float("nan")),
            make_event("Shot", 3),
            make_event("Pass", 3, possession=2),
        ],
    )
    null_keys_match = make_match(
        None,
        [make_event("Pass", 4), make_event("Shot", 5, shot_xg=0.5)],
        team_id=None,
        possession=None,
    )
    null_seq_match = make_match(
        3,
        [make_event("Shot", 6, shot_xg=xg) for xg in (0.5, 0.25, 0.5)],
        event_seq=None,
    )
    null_season_match = make_match(3, [make_event("Pass", 7)], season_id=None)
    assert compute_xg_chains(
        any_spark,
        rebound_match,
        rebound_match,
        missing_xg_match,
        null_keys_match,
        null_seq_match,
        null_season_match,
    ) == {
        1: (1, 1.25, 1.25),
        2: (1, 1.25, 0),
        3: (2, 0, 0),
        4: (1, 0.5, 0.5),
        5: (1, 0.5, 0),
        6: (1, 0.75, 0),
        7: (1, 0.75, 0.75),
    }


def test_returns_no_rows_without_attacking_actions(spark):
    assert (
        compute_xg_chains(spark)
        == compute_xg_chains(
            spark, make_match(1, [make_event("Pressure", 1), make_event(None, 1)])
        )
        == {}
    )

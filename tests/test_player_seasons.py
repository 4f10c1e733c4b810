"""Test totals, rates, positions and the player-season table."""

import math

import pytest

from peerpitch import metrics
from peerpitch.errors import MissingColumnsError
from peerpitch.operators import events, seasons
from peerpitch.sources.schemas import EVENT_TYPES, conform_events, get_nested_columns
from tests.builders import (
    collect_as_dict,
    make_event,
    make_events_df,
    make_df,
    make_half_ends,
    make_match,
)


def season(spark, *matches):
    return {
        row.player_id: row
        for row in seasons.player_seasons(make_events_df(spark, *matches)).collect()
    }


def test_totals_and_rates(spark):
    rows = [
        *make_half_ends(),
        make_event("Shot", 1, shot_outcome="Goal", shot_type="Open Play", shot_xg=0.4),
        make_event("Shot", 1, shot_outcome="Goal", shot_type="Penalty", shot_xg=0.76),
        make_event("Pass", 1, pass_shot_assist=True),
        make_event("Pass", 1, pass_goal_assist=True, pass_shot_assist=True),
        make_event("Pass", 1, pass_outcome="Incomplete"),
        make_event("Pass", 1),
        make_event("pass", 1),
        make_event("Duel", 1, duel_type="Tackle", duel_outcome="Success Out"),
        make_event("Duel", 1, duel_type="Tackle", duel_outcome="Lost Out"),
        make_event("Dribble", 1, dribble_outcome="Complete"),
        make_event("Shot", 2, shot_outcome="Goal"),
        make_event("Shot", 2, shot_xg=math.nan),
    ]
    first, second = (
        season(spark, make_match(1, rows))[player_id] for player_id in (1, 2)
    )
    assert (
        first.np_goals,
        first.shots,
        first.npxg,
        first.assists,
        first.key_passes,
    ) == (1, 2, 0.4, 1, 2)
    assert (first.passes_attempted, first.pass_completion_pct) == (4, 75)
    assert (first.tackles_won, first.successful_dribbles) == (1, 1)
    assert (first.minutes, first.np_goals_per90, first.npxg_per90) == (90, 1, 0.4)
    assert (second.np_goals, second.npxg, second.pass_completion_pct) == (1, 0, None)
    assert len(first) == 33


def test_reproduces_published_rate(spark):
    totals = make_df(spark, [(37, 196_392_172)], "np_goals bigint, played_ms bigint")
    assert totals.selectExpr(metrics.RATES["np_goals_per90"]).first()[
        0
    ] == pytest.approx(1.0173521580076013, rel=1e-15)


def test_progression_boundaries_and_invalid_coordinates(spark):
    cases = [
        ([50, 40], [70, 40], True),
        ([70, 40], [50, 40], False),
        ([50, 40], [55, 40], False),
        ([50, 40], [60, 40], True),
        ([39.9, 40], [100, 40], False),
        ([40, 40, 1], [50, 40, 2], True),
        ([150, 40], [125, 40], True),
        (None, [70, 40], False),
        ([50], [70, 40], False),
        ([math.nan, 40], [70, 40], False),
        ([math.inf, 40], [70, 40], False),
        ([50, 40], [70, None], False),
    ]
    events_df = make_events_df(
        spark,
        make_match(
            1,
            [
                make_event("Carry", 1, location=start, carry_end_location=end)
                for start, end, _ in cases
            ],
        ),
    )
    flags = collect_as_dict(
        events.flag_progressive_actions(events_df), "event_seq", "is_progressive"
    )
    assert flags == {seq: case[2] for seq, case in enumerate(cases, 1)}
    assert (
        seasons.player_seasons(events_df, threshold=5).first().progressive_carries == 5
    )


def test_resolves_player_name_and_position_per_season(spark):
    players = season(
        spark,
        make_match(
            2,
            [
                make_event("Pass", 1, position="Right Wing", player="Later"),
                make_event("Pass", 2, position="Substitute"),
            ],
        ),
        make_match(
            1,
            [
                make_event("Pass", 1, position=None, player=None),
                make_event("Pass", 1, position="Left Wing", player="Sooner "),
            ],
        ),
    )
    assert (players[1].player, players[1].position, players[2].position) == (
        "Sooner ",
        "Left Wing",
        None,
    )


def test_unfinished_match_contributes_events_but_no_minutes(spark):
    player = season(spark, make_match(1, [make_event("Shot", 1), make_half_ends()[0]]))[
        1
    ]
    assert (player.minutes, player.shots, player.shots_per90) == (0, 1, None)


def test_mathematically_equal_rates_are_equal_doubles(spark):
    def make_shots(player_id, *xg_values):
        return [make_event("Shot", player_id, shot_xg=xg) for xg in xg_values]

    half_ends = make_half_ends(45.0171, 46.3337)
    players = season(
        spark,
        make_match(1, [*half_ends, *make_shots(1, 0.3), *make_shots(2, 0.1)]),
        *(
            make_match(match_id, [*half_ends, *make_shots(2, xg)])
            for match_id, xg in [(2, 0.2), (3, 0.6)]
        ),
    )
    assert (players[1].npxg_per90, players[1].shots_per90) == (
        players[2].npxg_per90,
        players[2].shots_per90,
    )


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="dribble_outcome, minute, shot_xg"):
        conform_events(
            make_events_df(spark).drop(
                "shot_xg", "minute", "dribble_outcome", "pass_height"
            )
        )


def test_conform_events_handles_schema_drift(spark):
    drifted = make_events_df(spark, make_match(1, [make_event("Pass", 7)])).selectExpr(
        "* EXCEPT (player_id, pass_height, substitution_replacement_id)",
        "double(player_id) AS player_id",
        "double('nan') AS substitution_replacement_id",
        "struct(433 AS formation) AS tactics",
        "array(map('id', 1)) AS shot_freeze_frame",
        "true AS `counter.press`",
    )
    assert get_nested_columns(drifted.schema) == ["shot_freeze_frame", "tactics"]
    conformed = conform_events(drifted)
    assert conformed.dtypes == [*EVENT_TYPES.items(), ("counter.press", "boolean")]
    assert collect_as_dict(conformed, "player_id", "substitution_replacement_id") == {
        7: None
    }

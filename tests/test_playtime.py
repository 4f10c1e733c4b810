"""Tests for match clock parsing and minutes played."""

from peerpitch.functions.clock import clock_ms
from peerpitch.metrics import TOTALS
from peerpitch.operators import playtime
from tests.builders import (
    collect_as_dict,
    make_event,
    make_events_df,
    make_df,
    make_half_ends,
    make_match,
)

STARTERS = [make_event("Pass", player_id) for player_id in range(1, 12)]


def played(spark, events):
    return playtime.compute_appearances(make_events_df(spark, make_match(1, events)))


def minutes(spark, events):
    return collect_as_dict(played(spark, events), "player_id", "played_ms / 60000")


def make_substitution(player_off_id, player_on_id, at, period=2):
    return make_event(
        "Substitution",
        player_off_id,
        at,
        period,
        substitution_replacement_id=player_on_id,
    )


def test_clock_ms_parses_only_exact_format(spark):
    # The malformed timestamps are synthetic.
    malformed = [
        "",
        "--:--:--",
        "15:57.035",
        "00:18:55,679",
        "00:00:01.000\n",
        " 0:00:01.000",
        "٠٠:00:01.000",
        None,
    ]
    timestamps_df = make_df(
        spark,
        [(text,) for text in ["01:02:03.004", "00:99:99.999", *malformed]],
        "text string",
    )
    expected = {
        "01:02:03.004": 3_723_004,
        "00:99:99.999": 6_039_999,
        **dict.fromkeys(malformed),
    }
    assert collect_as_dict(timestamps_df, "text", clock_ms("text")) == expected


def test_half_time_substitution_uses_actual_half_lengths(spark):
    events = [
        *STARTERS,
        *make_half_ends(47, 49),
        make_substitution(11, 12, at=0),
        make_event("Pass", 12, 5, 2),
    ]
    assert minutes(spark, events) == {**dict.fromkeys(range(1, 11), 96), 11: 47, 12: 49}
    audit = playtime.audit_team_minutes(played(spark, events)).first()
    assert (audit.actual_minutes, audit.gap_ms, audit.status) == (11 * 96, 0, "ok")


def test_sending_off_ends_appearance_but_yellow_card_does_not(spark):
    events = [
        *STARTERS,
        *make_half_ends(),
        make_event("Foul Committed", 1, 30, foul_committed_card="Red Card"),
        make_event("Foul Committed", 2, 20, foul_committed_card="Yellow Card"),
        make_event("Bad Behaviour", 3, 10, 2, bad_behaviour_card="Second Yellow"),
    ]
    assert minutes(spark, events) == {**dict.fromkeys(range(1, 12), 90), 1: 30, 3: 55}
    audit = playtime.audit_team_minutes(played(spark, events)).first()
    assert (
        audit.n_sent_off,
        audit.actual_minutes,
        audit.expected_minutes,
        audit.status,
    ) == (2, 895, 895, "ok")


def test_red_card_at_or_after_substitution_is_not_a_sending_off(spark):
    cards = [
        make_event("Bad Behaviour", player_id, minute, 2, bad_behaviour_card="Red Card")
        for player_id, minute in [(1, 25), (2, 15)]
    ]
    appearances_df = played(
        spark,
        [
            *make_half_ends(),
            make_substitution(1, 12, 15),
            make_substitution(2, 13, 15),
            *cards,
        ],
    )
    assert collect_as_dict(
        appearances_df, "player_id", "played_ms / 60000", "sent_off"
    ) == {1: (60, False), 2: (60, False)}


def test_substitute_without_events_is_omitted_and_audit_reports_shortfall(spark):
    events = [*STARTERS, *make_half_ends(), make_substitution(11, 12, 35)]
    assert 12 not in minutes(spark, events)
    audit = playtime.audit_team_minutes(played(spark, events)).first()
    assert (audit.gap_ms, audit.status) == (-600_000, "short")


def test_missing_match_end_gives_null_minutes_unless_player_left_early(spark):
    events = [
        make_event("Pass", 1),
        make_half_ends()[0],
        make_substitution(2, None, 15),
        make_event("Duel", 3, 5, 2, foul_committed_card="Red Card"),
    ]
    assert minutes(spark, events) == {1: None, 2: 60, 3: 50}
    assert (
        playtime.audit_team_minutes(played(spark, events)).first().status == "unknown"
    )


def test_handles_malformed_and_inconsistent_substitution_times(spark):
    malformed_event = make_substitution(1, 2, 10) | {"timestamp": "--:--:--"}
    events = [
        *make_half_ends(),
        malformed_event,
        make_event("Pass", 2),
        make_substitution(3, 4, 30),
        make_substitution(4, 5, 20),
        make_substitution(6, 7, 10, period=3),
    ]
    assert minutes(spark, events) == {1: 90, 2: 90, 3: 75, 4: 0, 6: 55}


def test_merged_partial_aggregates_match_single_batch_appearances(spark):
    events = make_match(
        1,
        [
            make_event("Pass", 1, player=None),
            *STARTERS,
            make_substitution(11, 12, 10),
            make_event("Shot", 12, 20, 2),
            *make_half_ends(46, 48),
        ],
    )
    first_df, second_df = (
        playtime.pre_aggregate_events(make_events_df(spark, events[start::2]), **TOTALS)
        for start in range(2)
    )
    columns = ["player", "on_ms", "off_ms", "n_events", *TOTALS]
    merged_df = playtime.appearances_from_aggregates(first_df.union(second_df), *TOTALS)
    expected_df = playtime.compute_appearances(make_events_df(spark, events), **TOTALS)
    assert collect_as_dict(merged_df, "player_id", *columns) == collect_as_dict(
        expected_df, "player_id", *columns
    )

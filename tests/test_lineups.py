"""Test starting line-ups and derived minutes on a synthetic match with hand-calculated results."""

from peerpitch.jobs import lineups
from peerpitch.sources import schemas
from peerpitch.sources.warehouse import Warehouse
from tests.builders import (
    collect_as_dict,
    make_delivery,
    make_event,
    make_df,
    make_half_ends,
)


def make_starting_xi(team_id, formation, *entries, **columns):
    return make_event(
        "Starting XI",
        team_id=team_id,
        tactics={"formation": formation, "lineup": list(entries)},
        **columns
    )


def entry(player_id, position):
    return {"player": {"id": player_id}, "position": {"name": position}}


def test_roles_and_minutes(any_spark):
    home_xi = make_starting_xi(
        1,
        442.0,
        entry(1, "Goalkeeper"),
        entry(2.0, "Left Back"),
        entry(1, "Again"),
        event_seq=1,
    )
    # The malformed line-up entries and file bodies are synthetic.
    events = [
        home_xi,
        make_starting_xi(
            2,
            "4-3-3",
            entry(3, {"id": 1}),
            entry(2, "Later"),
            entry("x", "Nobody"),
            None,
            7,
            {"player": 4},
        ),
        home_xi,
        make_event("Starting XI", tactics="none"),
        make_event(
            "Tactical Shift",
            tactics={"formation": 352, "lineup": [entry(9, "Left Wing")]},
        ),
        *make_half_ends(46, 47),
        make_event("Substitution", 2, at=10, period=2, substitution_replacement_id=5),
        make_event("Substitution", 3, at=20, team_id=2, substitution_replacement_id=6),
        make_event("Foul Committed", 6, at=30, foul_committed_card="Red Card"),
        make_event("Bad Behaviour", 7, bad_behaviour_card="Yellow Card"),
        make_event("Substitution", at=5, substitution_replacement_id=3),
    ]
    unfinished_match = [make_starting_xi(1, 442, entry(8, "Left Wing"))]
    files = [
        (1, unfinished_match),
        (1, events),
        (1, "[{"),
        (2, unfinished_match),
        (3, None),
        (3, "[]"),
    ]
    warehouse = Warehouse.scratch(any_spark)
    match_files = make_df(
        any_spark,
        [make_delivery(n, *file) for n, file in enumerate(files)],
        schemas.MATCH_FILES,
    )
    audit = lineups.audit_lineups(match_files, warehouse)
    assert collect_as_dict(audit, "player_id", *audit.columns[2:]) == {
        1: (1, 1, "starter", 442, "Goalkeeper", 93, 0),
        2: (1, 1, "starter", 442, "Left Back", 56, 56),
        3: (1, 2, "starter", None, None, 20, 15),
        5: (1, 1, "substitute", None, None, 37, 0),
        6: (1, 2, "substitute", None, None, 10, 10),
        7: (1, 1, "other", None, None, None, 93),
        8: (3, 1, "starter", 442, "Left Wing", None, 0),
    }
    assert warehouse.read(lineups.UNREADABLE_TABLE).collect() == [(3, 2, "no_events")]
    lineup_entries = warehouse.read(lineups.LINEUPS_TABLE).filter(
        "match_id = 1 AND team_id = 1"
    )
    assert collect_as_dict(lineup_entries, "entry_no", "player_id", "position") == {
        1: (1, "Goalkeeper"),
        2: (2, "Left Back"),
        3: (1, "Again"),
    }

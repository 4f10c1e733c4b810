"""Test identity resolution on synthetic squads with known ground truth."""

from collections import defaultdict

from peerpitch.operators import identity
from peerpitch.sources import schemas
from tests.builders import (
    KICK_OFF,
    make_event,
    make_events_df,
    make_fixture,
    make_df,
    make_half_ends,
    make_match,
)

XG_PLAYERS_SCHEMA = "xg_player_id bigint, league string, season string, team string, player string, position string, minutes int"

EVENT_PLAYERS = {
    1: ("Álvun Álvirßen", "Center Forward"),
    2: ("Mirvún Voraßen da Tavelo", "Left Back"),
    3: ("Dovek Voruñez", "Goalkeeper"),
    4: ("Dovek Voruñez", "Left Midfield"),
    5: ("Wendiro Tavozo", "Right Wing"),
    6: ("Wenzel Tavozo", "Right Wing"),
    7: ("Álvian Oskelund", "Left Wing"),
    8: ("Alvian Oskelund", "Left Wing"),
}
# Provider ID -> ground-truth identity, followed by the provider's season, team, name and position.
XG_PROVIDER_PLAYERS = {
    11: (1, "2324", "Lomanega", "ÁLVUN ÁLVIRSSEN ", "F"),
    12: (2, "2324", "Lomanega", "Mirvun Voraßen", "D"),
    13: (3, "2324", "Lomanega", "Dovek Vorunez", "GK"),
    14: (4, "2324", "Lomanega", "Dovek Vorunez", "M S"),
    15: (5, "2324", "Lomanega", "Wndiro Tavozo", "F"),
    16: (5, "2223", "Lomanega Unitd", "Wendiro Tavozo", None),
    17: (1, "2324", "Lomanega", "Á. Álvirßen", "F"),
    18: ("either Tavozo", "2324", "Lomanega", "W. Tavozo", "F"),
    19: ("reserve", "2324", "Lomanega", "Quorax Falvétharn", "D"),
    20: ("reserve", "2324", "Lomanega", "Quorax Falvetharn", "D"),
    21: ("stranger", "2223", "Elsewhere Town", "Álvun Álvirßen", "F"),
    22: (7, "2324", "Lomanega", "Álvian Oskelund", "F"),
    23: (3, "2324", "Lomanega", "D. Voruñez", "GK"),
}
SHEET_PLAYERS = {
    "M. Tavelo": 2,
    "WenzelTavozo": 6,
    "Quorax Falvéthran": "reserve",
    "Oskax Hulutharn": "trialist",
}


def test_links_name_variants_and_separates_players_with_same_name(spark):
    fixtures = make_df(
        spark,
        [make_fixture(1, home_team="Lomanega United", away_team="Todoruto Rovers")],
        schemas.MATCH_LIST,
    )
    passes = [
        make_event("Pass", player_id, player=name, position=position)
        for player_id, (name, position) in EVENT_PLAYERS.items()
    ]
    events = make_events_df(
        spark, make_match(1, [*make_half_ends(), *passes], team="Lomanega United")
    )
    xg_players = make_df(
        spark,
        [
            (player_id, "Lígue 1", *row[1:], 90)
            for player_id, row in XG_PROVIDER_PLAYERS.items()
        ],
        XG_PLAYERS_SCHEMA,
    )
    body = ",\nPlayer,Pos\n" + "\n".join(f"{name}," for name in SHEET_PLAYERS)
    stat_files = make_df(
        spark,
        [(1, "Lígue 1", "2324", "LOMANEGA UNITED", "standard", KICK_OFF, body)],
        schemas.STAT_FILES,
    )

    records = identity.resolve_identities(
        events, fixtures, xg_players, stat_files
    ).collect()
    assert {
        row.team: row.canonical_name for row in records if row.entity == "club"
    } == {
        **dict.fromkeys(
            ["Lomanega United", "Lomanega", "Lomanega Unitd", "LOMANEGA UNITED"],
            "Lomanega United",
        ),
        "Todoruto Rovers": "Todoruto Rovers",
        "Elsewhere Town": "Elsewhere Town",
    }

    resolved = [row for row in records if row.entity == "player"]
    ground_truth = {str(player_id): player_id for player_id in EVENT_PLAYERS} | {
        str(player_id): row[0] for player_id, row in XG_PROVIDER_PLAYERS.items()
    }
    clusters = defaultdict(set)
    for row in resolved:
        clusters[row.identity_id].add(
            SHEET_PLAYERS[row.name]
            if row.provider == identity.STATS
            else ground_truth[row.source_id]
        )
    assert len(resolved) == len(EVENT_PLAYERS) + len(XG_PROVIDER_PLAYERS) + len(
        SHEET_PLAYERS
    )
    assert sorted(map(list, clusters.values()), key=str) == sorted(
        ([true_id] for true_id in {*ground_truth.values(), *SHEET_PLAYERS.values()}),
        key=str,
    )
    assert {row.method for row in resolved} == {
        "own_id",
        "second_id",
        *identity.MATCH_METHODS,
    }

"""Tests for profiles built from external provider tables, using a hand-calculated synthetic squad and the sample data."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import product
from math import isfinite

import pytest

from peerpitch import settings
from peerpitch.jobs.providers import profile_provider_players
from peerpitch.operators import sheet_partners, stat_tables
from peerpitch.operators.provider_profiles import (
    ATTACKING_METRICS,
    DEFENDING_METRICS,
    POSITION_GROUPS,
    build_provider_seasons,
)
from peerpitch.plans.providers import provider_table_profiles
from peerpitch.sources import schemas
from peerpitch.sources.sheets import parse_sheets
from peerpitch.sources.warehouse import Warehouse
from tests.brute_force import (
    current_sheets,
    flatten_headers,
    normalize_text,
    get_fields,
    parse_sheet_lines,
)
from tests.builders import KICK_OFF, collect_as_dict, make_df
from tests.comparing import assert_same_rows

XG_PLAYERS_SCHEMA = """xg_player_id bigint, league string, season string, team string, player string, position string,
    minutes int, np_goals int, np_xg double, shots int, assists int, key_passes int"""

SHEET_HEADER = ",,,Performance,Performance\nPlayer,Born,90s,TklW,Int\n"
SHEET_LINES = """Alvun Oskelund,1999,10.0,20,
Alvun Oskelund,1999,10.0,99,99
Wendiro Tavozo,2001,12.3,41,123
Dovek Vorunez,1990,10.0,1,1
Dovek Vorunez,2002,10.0,2,2
"""


def make_spell(player_id, player, position, minutes, team="Lomanega", **stats):
    base_fields = {
        "xg_player_id": player_id,
        "league": "Lígue 1",
        "season": "2324",
        "team": team,
        "player": player,
    }
    return {**base_fields, "position": position, "minutes": minutes, **stats}


def make_sheet(sheet_id, team, body):
    return (
        sheet_id,
        "Lígue 1",
        "2324",
        team,
        "misc",
        KICK_OFF + timedelta(hours=sheet_id),
        body,
    )


SPELLS = [
    *[make_spell(1, "Álvun Oskelund", "F S", 600, np_xg=1.1, shots=10)] * 2,
    make_spell(
        1, "Álvun Oskelund", "M", 600, "Todoruto Rovers", np_xg=float("nan"), shots=30
    ),
    make_spell(2, "Wndiro Tavozo", "F", 1800, np_xg=3.3, shots=20),
    make_spell(3, "Dovek Voruñez", "F", 900, np_xg=9.0),
    make_spell(4, "A. Oskelund", "D", 900),
    make_spell(5, "Quorax Falvetharn", "F", 899),
    make_spell(6, "Oskax Hulutharn", "S", 2000),
]
SHEETS = [
    make_sheet(1, "Lomanega United", SHEET_HEADER + "Alvun Oskelund,1999,1.0,50,50"),
    make_sheet(2, "Lomanega United", SHEET_HEADER + SHEET_LINES),
    make_sheet(3, "Lomanega United", None),
    make_sheet(4, "Todoruto Rovers", SHEET_HEADER + "Alvun Oskelund,1999,5.0,25,10"),
]


def test_computes_per90_rates_and_percentiles(any_spark):
    warehouse = Warehouse.scratch(any_spark)
    spells_df = make_df(any_spark, SPELLS, XG_PLAYERS_SCHEMA)
    sheets_df = make_df(any_spark, SHEETS, schemas.STAT_FILES)
    profiles = profile_provider_players(spells_df, sheets_df, warehouse).collect()

    def get_rankings(metric):
        return {
            row.xg_player_id: (row.value, row.percentile, row.n_ranked)
            for row in profiles
            if row.metric == metric
        }

    assert len(profiles) == 4 * 7
    assert {
        row.xg_player_id: (row.position_group, row.minutes) for row in profiles
    } == {
        1: ("Forward", 1200),
        2: ("Forward", 1800),
        3: ("Forward", 900),
        4: ("Defender", 900),
    }
    unranked = {3: (None, None, 2), 4: (None, None, 0)}
    assert get_rankings("shots_per90") == {1: (3, 100, 2), 2: (1, 50, 2), **unranked}
    # 1.1 in 600 minutes ties with 3.3 in 1,800. The spell with NaN npxG is excluded from the denominator.
    assert get_rankings("npxg_per90") == {
        1: (0.165, 50, 3),
        2: (0.165, 50, 3),
        3: (0.9, 100, 3),
        4: (None, None, 0),
    }
    # Player 3's name is ambiguous on the sheet, and player 4's only candidate row is a better match for player 1.
    assert get_rankings("tackles_won_per90") == {
        1: (3, 50, 2),
        2: (pytest.approx(10 / 3), 100, 2),
        **unranked,
    }
    assert get_rankings("interceptions_per90") == {
        1: (2, 50, 2),
        2: (10, 100, 2),
        **unranked,
    }
    assert collect_as_dict(
        warehouse.table("sheet_errors").read(), "sheet_id", "error"
    ) == {3: "no_body"}


def compute_tackle_rates(spark, spells, sheets):
    latest_sheets_df = stat_tables.get_latest_sheets(
        parse_sheets(make_df(spark, sheets, schemas.STAT_FILES))
    )
    return collect_as_dict(
        build_provider_seasons(
            make_df(spark, spells, XG_PLAYERS_SCHEMA), latest_sheets_df
        ),
        "xg_player_id",
        "tackles_won_per90",
    )


def test_name_variants_are_generated_only_for_large_sheets(spark, monkeypatch):
    low_threshold_session = spark.newSession()
    original_forms = sheet_partners._forms
    captured_dfs = {}
    low_threshold_session.conf.set(settings.GROUP_ROWS.key, "5")

    def spy_forms(df, name_col, *args):
        captured_dfs[name_col] = df
        return original_forms(df, name_col, *args)

    monkeypatch.setattr(sheet_partners, "_forms", spy_forms)
    for session, expected_teams in (
        (spark, set()),
        (low_threshold_session, {"Lomanega United"}),
    ):
        assert compute_tackle_rates(session, SPELLS, SHEETS)[1] == 3
        for name_col in ("player", "sheet_player"):
            assert {
                row.sheet_team for row in captured_dfs[name_col].collect()
            } == expected_teams


@pytest.fixture(
    params=[settings.GROUP_ROWS.default, 0], ids=["small_sheets", "large_sheets"]
)
def sheet_spark(spark, request):
    session = spark.newSession()
    session.conf.set(settings.GROUP_ROWS.key, str(request.param))
    return session


def test_name_matching_is_independent_of_sheet_size(sheet_spark):
    names = [
        "",
        " ",
        "a",
        "a b",
        "A. B",
        "ab",
        "ba",
        "Áb Cø",
        "abcø",
        "b cø",
        "ab c",
        "a. cø",
        "ab d cø",
        "a. ab",
    ]
    pairs = dict(enumerate(product(names, repeat=2), 100))
    spells = [
        make_spell(pair_id, name, "F", 900, f"Club{pair_id}")
        for pair_id, (name, _) in pairs.items()
    ]
    sheets = [
        make_sheet(pair_id, f"Club{pair_id}", f"{SHEET_HEADER}{name},1999,1,1,1")
        for pair_id, (_, name) in pairs.items()
    ]
    expected = {pair_id: 1 if fit(*pair) else None for pair_id, pair in pairs.items()}
    assert compute_tackle_rates(sheet_spark, spells, sheets) == expected


def test_nulls_never_match_and_duplicate_spells_are_ambiguous_only_if_spellings_differ(
    sheet_spark,
):
    spells = [
        *[make_spell(1, "Alvun", "F", 900)] * 3,
        *(make_spell(2, "Wendiro", "F", minutes) for minutes in (900, None)),
        *(make_spell(3, name, "F", 900) for name in ("Dovek", "Dóvek")),
        make_spell(4, None, "F", 900),
        make_spell(5, "Oskax", "F", 900, None),
        *(make_spell(player_id, "Quorax", "F", 900) for player_id in (6, None)),
    ]
    body = SHEET_HEADER + "".join(
        f"{name},1999,1,2,3\n"
        for name in ("Alvun", "Wendiro", "Dovek", "", "Oskax", "Quorax")
    )
    sheets = [make_sheet(1, "Lomanega", body), make_sheet(2, None, body)]
    assert compute_tackle_rates(sheet_spark, spells, sheets) == {
        1: 2,
        2: 2,
        **dict.fromkeys([3, 4, 5, 6, None]),
    }
    assert compute_tackle_rates(sheet_spark, spells[:1], []) == {1: None}
    assert compute_tackle_rates(sheet_spark, [], sheets) == {}


def compute_exact_rate(spells, stat_col):
    minutes_col = (
        "sheet_minutes" if stat_col in DEFENDING_METRICS.values() else "minutes"
    )
    valid_spells = [
        row
        for row in spells
        if None not in (row.get(stat_col), row.get(minutes_col))
        and isfinite(row[stat_col])
    ]
    minutes = sum(row[minutes_col] for row in valid_spells)
    return (
        90 * sum(Fraction(str(row[stat_col])) for row in valid_spells) / minutes
        if minutes > 0
        else None
    )


def fit(left, right):
    """Score a name match: 2 if the normalized names are equal, 1 if one abbreviates the other, otherwise 0."""
    keys = [" ".join(normalize_text(text or "").split()) for text in (left, right)]
    if not all(keys) or keys[0] == keys[1]:
        return 2 * all(keys)
    for short, full in (keys, keys[::-1]):
        is_initial = " " in full and short == f"{full[0]}. {full.split()[-1]}"
        if (
            full.startswith(f"{short} ")
            or is_initial
            or short in (full[:n] + full[n + 1 :] for n in range(len(full)))
        ):
            return 1
    return 0


def join_sheet_stats(sample):
    """Left-join sheet stats to each spell by comparing it with every player name on the matching teams' sheets."""
    spells = {
        get_fields(row, "league season team xg_player_id"): dict(row)
        for row in sample.table("xg_players")
    }
    sheet_rows = defaultdict(list)
    match_scores = defaultdict(dict)
    for (*team_key, stat_type), sheet in current_sheets(sample).items():
        cells = parse_sheet_lines(sheet)
        for line in cells[2:] if stat_type == "misc" else []:
            sheet_rows[(*team_key, line[0])].append(
                dict(reversed(list(zip(flatten_headers(cells), line))))
            )
    for spell_key, row in spells.items():
        for sheet_key in sheet_rows:
            if (
                sheet_key[:2] == spell_key[:2]
                and fit(sheet_key[2], row["team"])
                and (score := fit(sheet_key[3], row["player"]))
            ):
                match_scores[spell_key][sheet_key] = match_scores[sheet_key][
                    spell_key
                ] = score
    best_matches = {
        key: [
            candidate
            for candidate in scores
            if scores[candidate] == max(scores.values())
        ]
        for key, scores in match_scores.items()
    }
    for spell_key in spells.keys() & best_matches.keys():
        sheet_key, *ties = best_matches[spell_key]
        if (
            not ties
            and best_matches[sheet_key] == [spell_key]
            and len({line.get("born") for line in sheet_rows[sheet_key]} - {""}) < 2
        ):
            for column in ("90s", *DEFENDING_METRICS.values()):
                if cell := sheet_rows[sheet_key][0].get(column):
                    stat = (
                        {"sheet_minutes": 90 * Fraction(cell)}
                        if column == "90s"
                        else {column: int(cell)}
                    )
                    spells[spell_key] |= stat
    return spells.values()


def brute_force_ranks(xg_players):
    players = defaultdict(dict)
    pools = defaultdict(list)
    for row in xg_players:
        players[row["league"], row["season"], row["xg_player_id"]][row["team"]] = row
    for (league, season, player_id), by_team in players.items():
        spells = by_team.values()
        longest_spell = min(
            spells,
            key=lambda row: (
                row["minutes"] is None,
                -(row["minutes"] or 0),
                row["team"],
            ),
        )
        group = POSITION_GROUPS.get((longest_spell["position"] or "")[:1])
        minutes = sum(row["minutes"] or 0 for row in spells)
        if group and minutes >= 900:
            for metric, stat_col in (ATTACKING_METRICS | DEFENDING_METRICS).items():
                pools[league, season, metric, group].append(
                    (player_id, minutes, compute_exact_rate(spells, stat_col))
                )
    for (league, season, metric, group), members in pools.items():
        non_null_rates = [rate for _, _, rate in members if rate is not None]
        for player_id, minutes, rate in members:
            value = percentile = None
            if rate is not None:
                rank = (
                    sum(other < rate for other in non_null_rates)
                    + (non_null_rates.count(rate) + 1) / 2
                )
                value = float(rate)
                percentile = 100 * rank / len(non_null_rates)
            yield league, season, player_id, metric, group, minutes, value, percentile, len(
                non_null_rates
            )


def test_ranks_match_brute_force(sample):
    rows = sample.rows(provider_table_profiles)
    assert rows
    assert_same_rows(rows, list(brute_force_ranks(join_sheet_stats(sample))))


def test_most_eligible_players_match_a_sheet_row(plain_sample):
    rates = [
        row.value
        for row in plain_sample.rows(provider_table_profiles)
        if row.metric in DEFENDING_METRICS
    ]
    assert rates.count(None) < len(rates) / 4

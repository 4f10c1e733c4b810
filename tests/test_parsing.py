"""Test parsing of match files, stat sheets and published profiles. All malformed inputs are synthetic."""

import json

from peerpitch.chart import STANDARD_CATEGORIES
from peerpitch.functions import captions
from peerpitch.operators import quality, search, site_review, stat_tables
from peerpitch.sources import schemas
from peerpitch.sources.sheets import parse_sheets
from tests.builders import KICK_OFF, collect_as_dict, make_delivery, make_df

ADVANCED_STAT_CELLS = ",,,,,,", ",xG,npxG,xAG,PrgC,PrgP,PrgR", ",0,0,0,0,0,0"


def files(spark, *bodies):
    return make_df(
        spark,
        [make_delivery(i, 1, body) for i, body in enumerate(bodies)],
        schemas.MATCH_FILES,
    )


def make_parsed_sheets(spark, *kinds_and_bodies):
    rows = [
        (sheet_id, "L", "2324", "T", kind, KICK_OFF, body)
        for sheet_id, (kind, body) in enumerate(kinds_and_bodies)
    ]
    return parse_sheets(make_df(spark, rows, schemas.STAT_FILES))


def site(spark, bodies_by_path: dict):
    return make_df(spark, bodies_by_path.items(), schemas.PUBLISHED_FILES)


def test_only_objects_and_lists_of_objects_are_nested(spark):
    first_event = {
        "object": {},
        "objects": [{"a": 1}],
        "late": [1, {}],
        "text": '{"a": 1}',
        "lists": [[{}]],
        "unset": None,
    }
    column_stats = quality.list_delivered_columns(
        files(
            spark,
            json.dumps([first_event, {"objects": []}]),
            '[{"objects": 1}]',
            '[{"cut": {',
        )
    )
    assert collect_as_dict(
        column_stats, "column_name", "n_files", "n_values", "n_nested", "dropped"
    ) == {
        "object": (1, 1, 1, True),
        "objects": (2, 3, 1, True),
        **dict.fromkeys(["late", "text", "lists"], (1, 1, 0, False)),
    }


def test_parses_sheet_cells_and_reports_errors(any_spark):
    expected_errors = {
        ',G\r\n\r\nPlayer,"M,in"\n"O""Tav, Jr.","1,157"\n,\n': None,
        None: "no_body",
        "<html>503</html>\n": "no_header",
        'a,b\nc,"d': "unclosed_quote",
        'a,b\nc,"d""': "unclosed_quote",
        "a,b\nc,d\ne": "uneven_lines",
        "a\nb": "single_column",
    }
    parsed = make_parsed_sheets(
        any_spark, *(("standard", body) for body in expected_errors)
    )
    assert collect_as_dict(parsed, "sheet_id", "error") == dict(
        enumerate(expected_errors.values())
    )
    assert collect_as_dict(parsed, "sheet_id", "players")[0] == [
        ['O"Tav, Jr.', "1,157"],
        ["", ""],
    ]
    assert collect_as_dict(
        stat_tables.get_sheet_status(parsed).filter("is_current"),
        "sheet_id",
        "n_columns",
        "n_rows",
    ) == {0: (2, 2)}


def test_flattens_multi_level_headers(spark):
    body = "Unnamed: 0,Total ,Per 90 Minutes,Total,UNNAMED: 4,\nPos,Cmp%,G+A-PK,Cmp pct, Unnamed: 4/1,"
    assert collect_as_dict(
        stat_tables.flatten_headers(make_parsed_sheets(spark, ("misc", body))),
        "column_no",
        "flat_name",
        "kept",
    ) == {
        1: ("pos", True),
        2: ("total_cmp_pct", True),
        3: ("per_90_minutes_g_plus_a_pk", True),
        4: ("total_cmp_pct", False),
        5: ("unnamed:_4_unnamed:_4_1", True),
        6: ("", True),
    }


def test_later_sheets_add_columns_without_filling_existing_ones(spark):
    standard = (
        ',,Playing Time{0}\nPlayer,Pos,Min{1}\nAnn,FW,"1,157"{2}\nAnn,DF,n/a{2}'.format(
            *ADVANCED_STAT_CELLS
        )
    )
    shooting = ",,Standard,Odd.\nPlayer,Pos,Sh,`x`\nAnn,GK,1,a\nAnn,GK,2,b\nZed,MF,3,"
    latest_sheets = stat_tables.get_latest_sheets(
        make_parsed_sheets(spark, ("shooting", shooting), ("standard", standard))
    )
    merged = stat_tables.cells_to_columns(
        stat_tables.merge_sheets(latest_sheets), ["odd._`x`"]
    )
    columns = ["player", "pos", "playing_time_min", "standard_sh", "odd._`x`"]
    assert {tuple(row[name] for name in columns) for row in merged.collect()} == {
        ("Ann", "FW", 1157, 1, "a"),
        ("Ann", "FW", 1157, 2, "b"),
        ("Ann", "DF", None, 1, "a"),
        ("Ann", "DF", None, 2, "b"),
        ("Zed", None, None, 3, None),
    }


def test_club_missing_advanced_stats_is_reported_and_not_merged(spark):
    parsed = make_parsed_sheets(
        spark,
        ("standard", "{0}\nPlayer{1}\nAnn{2}".format(*ADVANCED_STAT_CELLS)),
        ("standard", ",,,,\nPlayer,xG,npxG,xAG,PrgC \nAnn,0,0,0,0"),
    )
    assert stat_tables.clubs_lacking_stats(parsed).first().missing_stats == [
        "PrgC",
        "PrgP",
        "PrgR",
    ]
    assert stat_tables.merge_sheets(stat_tables.get_latest_sheets(parsed)).isEmpty()


def test_text_formatting_rounds_half_up(spark):
    values = [
        ("pass_completion_pct", 72.65, 62.5),
        ("shots_per90", 0.125, 0.4),
        ("blocks_per90", 1234.5, 100),
    ]
    metrics = [
        {
            "metric": name,
            "label": "L",
            "category": "C",
            "value_per90": v,
            "percentile": p,
        }
        for name, v, p in values
    ]
    document = {
        "player": {"name": "Ann", "position_group": "Forward", "minutes": 1234.5},
        "competition": {"league": "Liga", "season": "2023/24"},
        "peer_group": {"position_group": "Wings", "n_players": 86, "min_minutes": 900},
        "metrics": [*metrics[:2], {**metrics[2], "label": None}],
    }
    published_files = site(spark, {"a/ann.json": json.dumps(document)})
    assert collect_as_dict(
        site_review.build_report_lines(published_files), "value_text", "summary"
    ) == {
        "72.7%": "L, C, 72.7%, 63rd percentile",
        "0.13 per 90": "L, C, 0.13 per 90, 0th percentile",
        "1234.50 per 90": None,
    }
    assert collect_as_dict(
        search.build_profile_captions(published_files), "title", "subtitle", "peer_line"
    ) == {
        "Ann": (
            "Liga 2023/24  ·  Forward  ·  1,235 minutes",
            "Percentile rank vs 86 Wings with ≥ 900 minutes",
        )
    }
    ordinals = collect_as_dict(spark.range(114), "id", captions.ordinal("id"))
    for ordinal in "1st 2nd 3rd 4th 11th 12th 13th 21st 100th 112th".split():
        assert ordinals[int(ordinal[:-2])] == ordinal


def test_schema_upgrade_preserves_numbers_and_unknown_fields(spark):
    v1_body = """{"schema_version": 1, "note": "é",
        "metrics": [{"category": "Defending", "percentile": NaN, "value_per90": 0.1234567890123}]}"""
    v2_body = """{"schema_version": 2, "generated_at": "then",
        "metrics": [{"category": "Attacking", "higher_is_better": false},
            {"category": "Attacking", "higher_is_better": null}]}"""
    bodies_by_path = {
        "v1/l/a.json": v1_body,
        "v1/l/b.json": v1_body,
        "v2/l/b.json": v2_body,
        "v1/l/c.json": v1_body.replace("Defending", "Old"),
    }
    plans = site_review.plan_upgrades(
        site(spark, bodies_by_path), STANDARD_CATEGORIES, "now"
    )
    documents = collect_as_dict(
        site_review.build_upgraded_documents(plans, STANDARD_CATEGORIES, "now"),
        "file_path",
        "document",
    )
    assert set(documents) == {"v3/l/a.json", "v3/l/b.json"}
    assert json.loads(documents["v3/l/a.json"]) == {
        "schema_version": 3,
        "generated_at": "now",
        "data_source": None,
        "note": "é",
        "categories": [vars(category) for category in STANDARD_CATEGORIES],
        "metrics": [
            {
                "category": "Defending",
                "category_key": "defending",
                "percentile": None,
                "value_per90": 0.1234567890123,
                "higher_is_better": True,
            }
        ],
    }
    upgraded_from_v2 = json.loads(documents["v3/l/b.json"])
    assert (
        upgraded_from_v2["generated_at"],
        upgraded_from_v2["metrics"][0]["higher_is_better"],
    ) == ("then", False)
    assert upgraded_from_v2["metrics"][1]["higher_is_better"] is None

"""Tests for the auxiliary tables that jobs write to the warehouse alongside their results. Malformed bodies are synthetic."""

import pytest

from peerpitch.jobs import providers, train
from peerpitch.sources import schemas
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse
from tests.builders import (
    KICK_OFF,
    collect_as_dict,
    make_event,
    make_events_df,
    make_fixture,
    make_df,
    make_match,
)
from tests.test_iterative import PROFILES_SCHEMA


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "out")


def test_inspect_events_reports_stored_types_after_schema_drift(spark, warehouse):
    drifted_df = make_events_df(
        spark, make_match(1, [make_event("Pass", 1)])
    ).selectExpr(
        "* EXCEPT (player_id, pass_height)",
        "double(player_id) AS player_id",
        "struct(1 AS a) AS tactics",
    )
    assert collect_as_dict(
        providers.inspect_events(drifted_df, warehouse), "type", "example_player"
    ) == {"Pass": "Player 1"}
    column_types = collect_as_dict(
        warehouse.table("event_columns").read(), "column_name", "data_type"
    )
    assert (
        column_types == dict(drifted_df.dtypes)
        and column_types["player_id"] == "double"
    )


def test_expected_xg_columns_are_flagged_present_or_missing(spark, data_dir, warehouse):
    providers.inspect_xg_table(
        Tables(spark, data_dir / "sf0.001").xg_players.drop("xg_chain"), warehouse
    )
    column_report = collect_as_dict(
        warehouse.table("xg_columns").read(),
        "column_name",
        "data_type",
        "present",
        "wanted",
    )
    assert (column_report["xg"], column_report["xg_chain"]) == (
        ("double", True, True),
        (None, False, True),
    )


def test_merged_sheets_have_fixed_schema_and_report_errors_and_counts(spark, warehouse):
    headers = [
        "Player",
        "Pos",
        "xG",
        "npxG",
        "xAG",
        "PrgC",
        "PrgP",
        "PrgR",
        *(f"s{index}" for index in range(600)),
    ]
    lines = [
        [""] * len(headers),
        headers,
        ["Ann", "FW", *headers[2:]],
        ["Zed", "", *headers[2:]],
    ]
    bodies = {"standard": "\n".join(map(",".join, lines)), "misc": None}
    sheets = [
        (sheet_id, "L", "2324", "T", stat_type, KICK_OFF, bodies[stat_type])
        for sheet_id, stat_type in enumerate(bodies)
    ]
    merged_df = providers.merge_stat_sheets(
        make_df(spark, sheets, schemas.STAT_FILES), warehouse
    )
    assert merged_df.first().other_cells == {
        header.lower(): header for header in headers[2:]
    }
    assert collect_as_dict(
        warehouse.table("sheet_errors").read(), "stat_type", "error"
    ) == {"misc": "no_body"}
    assert collect_as_dict(
        warehouse.table("stat_player_counts").read(), "value", "n_rows"
    ) == {"L": 2, "FW": 1, None: 1}


def test_style_clusters_are_saved_with_centroid_and_size(spark, warehouse):
    profiles = [
        (1, 1, "Forward", player_id, [10.0 * (player_id > 2), 5.0])
        for player_id in range(5)
    ]
    train.cluster_playing_styles(make_df(spark, profiles, PROFILES_SCHEMA), warehouse)
    clusters = collect_as_dict(
        warehouse.table("playing_styles").read(), "style", "centre", "n_players"
    )
    assert clusters == {1: ([0, 5], 3), 2: ([10, 5], 2)}


def test_player_passing_reports_actual_and_expected_completion(spark, warehouse):
    locations = {"location": [50, 40], "pass_end_location": [60, 40]}
    passes = [make_event("Pass", 1, **locations)] * 4 + [
        make_event("Pass", 2, pass_outcome="Out", **locations)
    ] * 4
    train.train_passing(make_events_df(spark, make_match(1, passes)), warehouse)
    completion_rates = collect_as_dict(
        warehouse.table("player_passing").read(),
        "player_id",
        "actual_pct",
        "round(expected_pct)",
    )
    assert completion_rates == {1: (100, 50), 2: (0, 50)}

"""Check the physical plans of the queries that process the most data."""

import re

import pytest

from peerpitch import metrics
from peerpitch.operators import events, quality, ranking, seasons
from peerpitch.operators.substrings import join_on_substring
from peerpitch.sources.tables import Tables
from peerpitch.staging import lookup


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return Tables(session, data_dir / "sf0.001")


def test_player_seasons_rescans_only_key_columns_and_aggregates_before_shuffle(tables):
    plan = get_physical_plan(seasons.player_seasons(tables.match_events))
    totals_columns, minutes_columns = (
        set(re.findall(r"(\w+):", read_schema))
        for read_schema in re.findall("ReadSchema: (.*)", plan)
    )
    assert totals_columns & minutes_columns == {
        "competition_id",
        "season_id",
        "player_id",
        "type",
    }
    for above_scan in plan.split("FileScan")[:-1]:
        before_shuffle = above_scan[above_scan.rindex("Exchange") :]
        assert "HashAggregate" in before_shuffle
        assert not re.search("Sort|Window", before_shuffle)
    assert not re.search(
        "Python|SinglePartition|Join|ObjectHash|related_events|event_id", plan
    )


def test_event_types_are_counted_without_a_sort(tables, monkeypatch):
    monkeypatch.setattr(quality, "lookup", lambda df: df.hint("broadcast"))
    for above_scan in get_physical_plan(
        quality.summarize_event_types(tables.match_events)
    ).split("FileScan")[:-1]:
        assert "Sort" not in above_scan[above_scan.rindex("Exchange") :]


def test_leaderboards_apply_window_group_limit_before_shuffle(tables):
    plan = get_physical_plan(
        ranking.build_leaderboards(
            seasons.player_seasons(tables.match_events), tables.metrics
        )
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_lookup_is_broadcast_only_within_threshold(spark, splitting_spark):
    for session, join_strategy in (
        (spark, "BroadcastHashJoin"),
        (splitting_spark, "SortMergeJoin"),
    ):
        assert join_strategy in get_physical_plan(
            session.range(100).join(lookup(session.range(10)), "id")
        )


def test_substring_search_is_an_equi_join(tables):
    plan = get_physical_plan(
        join_on_substring(tables.xg_players, "player", tables.watchlist, "player_text")
    )
    assert not re.search("NestedLoop|Cartesian", plan)

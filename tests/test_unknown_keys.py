"""Tests that every ingestion path preserves unknown flat fields added by a provider."""

import json

import pytest

from peerpitch.jobs import corrections
from peerpitch.sources import schemas
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import LIVE_EVENTS_TABLE, Warehouse
from peerpitch.streaming import feed, runner
from tests.builders import (
    add_file,
    make_delivery,
    make_event,
    make_events_df,
    make_fixture,
    make_match,
)

UNKNOWN_FIELDS = {
    **{f"key_{index}": index for index in range(600)},
    **{
        "Type": "case",
        "Duration": "long",
        "duration": 2.5,
        "batch": True,
        "extras": "",
        "a.`b`": "é",
    },
    "shot_end_location": [120, 38.5, None],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "out")


@pytest.fixture
def tables(spark, tmp_path):
    add_file(tmp_path, "match_list", [make_fixture(1)])
    add_file(
        tmp_path,
        "match_files",
        [
            make_delivery(
                1,
                1,
                [make_event("Shot", 1, **UNKNOWN_FIELDS, tactics={"a": 1}, unset=None)],
            )
        ],
    )
    return Tables(spark, tmp_path)


def collect_extras(events_df):
    assert dict(events_df.dtypes)["extras"] == "variant"
    return [
        json.loads(extras_json)
        for (extras_json,) in events_df.selectExpr("to_json(extras)").collect()
    ]


def test_stream_preserves_unknown_fields(spark, tables, warehouse):
    stream_df = runner.read_parquet_stream(
        spark, tables.path("match_files"), schemas.MATCH_FILES
    )
    feed.start_deliveries_stream(
        stream_df, tables.match_list, warehouse
    ).awaitTermination()
    assert collect_extras(warehouse.table(LIVE_EVENTS_TABLE).read()) == [UNKNOWN_FIELDS]


def test_correction_updates_unknown_fields(spark, tables, warehouse):
    cached_events_df = make_events_df(
        spark, make_match(1, [make_event("Shot", 1)])
    ).selectExpr("*", "1.5D AS duration", "7 AS batch")
    corrections.import_cached_matches(cached_events_df, warehouse)
    assert collect_extras(warehouse.events.read()) == [{"duration": 1.5, "batch": 7}]
    corrections.merge_corrections(tables.match_files, warehouse)
    assert collect_extras(warehouse.events.read()) == [UNKNOWN_FIELDS]

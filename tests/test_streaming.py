"""Tests that streaming results match batch results regardless of micro-batch boundaries or mid-batch failures."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from peerpitch.plans import live_sql
from peerpitch.sources import schemas
from peerpitch.sources.stored import WarehouseTable
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse
from peerpitch.streaming import feed, players, runner
from tests.builders import (
    KICK_OFF,
    add_file,
    collect_as_dict,
    make_delivery,
    make_event,
    make_fixture,
    make_df,
    make_half_ends,
    make_match,
    inject_failure,
)
from tests.comparing import assert_same_rows

STREAMS = {
    players.TOTALS_TABLE: (
        live_sql.STREAM_PLAYER_TOTALS,
        lambda stream_df, _, warehouse: players.start_player_totals_stream(
            stream_df, warehouse
        ),
    ),
    players.MINUTES_TABLE: (
        live_sql.STREAM_MATCH_MINUTES,
        lambda stream_df, _, warehouse: players.start_match_minutes_stream(
            stream_df, warehouse
        ),
    ),
    players.PERCENTILES_TABLE: (
        live_sql.STREAM_PERCENTILE_REFRESH,
        lambda stream_df, tables, warehouse: players.start_percentiles_stream(
            stream_df, tables.position_map, tables.metrics, warehouse
        ),
    ),
    feed.VOLUME_TABLE: (
        live_sql.STREAM_FEED_MONITOR,
        lambda stream_df, tables, warehouse: feed.start_volume_stream(
            stream_df, tables.match_list, warehouse
        ),
    ),
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


def write_and_stream_files(spark, input_dir, table_name, *batches):
    """Write each batch to a file and return a streaming DataFrame that reads one file per micro-batch."""
    for rows in batches:
        add_file(input_dir, table_name, rows)
    return runner.read_parquet_stream(
        spark,
        f"{input_dir}/{table_name}.parquet",
        getattr(schemas, table_name.upper()),
        files_per_batch=1,
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_events_and_replay(
    spark, plain_sample, warehouse, tmp_path, monkeypatch, name
):
    (reference_sql, start_stream), tables = STREAMS[name], Tables(
        spark, plain_sample.folder
    )
    events = random.Random(1).sample(
        plain_sample.table("match_events"), len(plain_sample.table("match_events"))
    )
    # The second micro-batch is written to the table, but the query fails before Spark commits it to the checkpoint.
    inject_failure(
        monkeypatch, runner.log, "info", lambda _, path, __: path.endswith(name), call=2
    )
    stream_df = write_and_stream_files(
        spark, tmp_path, "match_events", events[0::3], events[1::3]
    )
    with pytest.raises(StreamingQueryException, match="builders.Stop"):
        start_stream(stream_df, tables, warehouse).awaitTermination()
    warehouse.table(name).compact()
    start_stream(
        write_and_stream_files(spark, tmp_path, "match_events", events[2::3]),
        tables,
        warehouse,
    ).awaitTermination()
    result_df = (
        players.read_live_totals(warehouse)
        if name == players.TOTALS_TABLE
        else warehouse.read(name)
    )
    assert_same_rows(
        result_df.collect(), [row.values() for row in plain_sample.query(reference_sql)]
    )


def test_late_events_remove_players_from_live_pool(spark, warehouse, tmp_path):
    tables = Tables(spark, tmp_path)
    position_change_events = [make_event("Pass", 2, position="Left Back")] * 2
    events = make_match(
        1,
        [
            *make_half_ends(),
            make_event("Shot", 1),
            make_event("Pass", 2),
            make_event("Pass", 3),
            *position_change_events,
            *(make_event("Substitution", player_id, 30) for player_id in (1, 3)),
        ],
    )
    expected = [{1: 100, 2: 50, 3: 50}, {1: 100, 3: 50}, {}]
    for batch, percentiles in zip([events[:5], events[5:7], events[7:]], expected):
        stream_df = write_and_stream_files(spark, tmp_path, "match_events", batch)
        query = players.start_percentiles_stream(
            stream_df, tables.position_map, tables.metrics, warehouse, min_minutes=90
        )
        query.awaitTermination()
        result_df = warehouse.read(players.PERCENTILES_TABLE)
        assert (
            collect_as_dict(
                result_df.filter("metric = 'shots_per90'"), "player_id", "percentile"
            )
            == percentiles
        )


def test_keeps_earliest_valid_delivery_even_if_it_arrives_late(
    spark, warehouse, tmp_path, monkeypatch
):
    match_list_df = make_df(
        spark, [make_fixture(1), make_fixture(2)], schemas.MATCH_LIST
    )
    # The malformed bodies are synthetic.
    first_batch = [
        make_delivery(5, 1, make_half_ends() * 2),
        make_delivery(6, 2, "[{"),
        make_delivery(7, 3, make_half_ends()),
    ]
    second_batch = [
        make_delivery(1, 1, None),
        make_delivery(2, 1, make_half_ends()),
        make_delivery(9, 1, make_half_ends() * 3),
    ]
    inject_failure(monkeypatch, WarehouseTable, "replace", call=2)
    stream_df = write_and_stream_files(
        spark, tmp_path, "match_files", first_batch, second_batch
    )
    with pytest.raises(StreamingQueryException, match="builders.Stop"):
        feed.start_deliveries_stream(
            stream_df, match_list_df, warehouse
        ).awaitTermination()
    feed.start_deliveries_stream(stream_df, match_list_df, warehouse).awaitTermination()

    expected = [
        (1, "stored", 4, 1, 2, 2),
        (2, "waiting", 1, 1, None, 0),
        (3, "unlisted", 1, 0, None, 0),
    ]
    assert_same_rows(feed.get_delivery_status(warehouse).collect(), expected)
    assert collect_as_dict(
        warehouse.table(feed.QUARANTINE_TABLE).read(), "file_id", "reason"
    ) == {
        1: "no_body",
        6: "malformed",
        7: "unlisted",
    }


def test_shot_joins_key_pass_exactly_once_across_restarts_and_out_of_order_files(
    spark, warehouse, tmp_path
):
    def received_after(seconds):
        return {"received_at": KICK_OFF + timedelta(seconds=seconds)}

    events = make_match(
        1,
        [
            make_event("Pass", 1, **received_after(0)),
            make_event("Shot", 2, shot_key_pass_id="e5", **received_after(10)),
            make_event("Shot", 3, shot_key_pass_id="e1", **received_after(600)),
            make_event("Shot", 4, shot_key_pass_id="e1", **received_after(601)),
            make_event("Pass", 5, **received_after(602)),
        ],
    )
    next_week_events = make_match(
        2,
        [make_event("Pass", 6), make_event("Shot", 7, shot_key_pass_id="e1")],
        **received_after(7 * 86_400),
    )
    for batch in (next_week_events + events[:2] * 2, events[2:], events[2:]):
        feed.start_assisted_shots_stream(
            write_and_stream_files(spark, tmp_path, "match_events", batch), warehouse
        ).awaitTermination()
    assert collect_as_dict(
        warehouse.table(feed.ASSISTS_TABLE).read(), "shooter_id", "passer_id"
    ) == {2: 5, 3: 1, 7: 6}

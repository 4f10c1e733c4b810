"""Check that rows per task stay bounded when events are copied, loaded or corrected."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from peerpitch.jobs import corrections, repair
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse, repartition_if_fragmented
from tests.builders import (
    add_file,
    collect_as_dict,
    make_delivery,
    make_event,
    make_fixture,
    make_match,
)

N_EVENTS = 20


@pytest.fixture
def match_ids(spark):
    return range(1, 4 * spark.sparkContext.defaultParallelism + 1)


@pytest.fixture
def tables(spark, tmp_path, match_ids):
    """Input tables with one cached file per match. Spark would pack four per task; the split limit allows one."""
    session = spark.newSession()
    session.conf.set("spark.peerpitch.splitBytes", 2**20)
    for match_id in match_ids:
        add_file(
            tmp_path,
            "match_events",
            make_match(match_id, [make_event(player_id=1)] * N_EVENTS),
        )
    add_file(
        tmp_path,
        "match_list",
        [make_fixture(match_id) for match_id in [0, *match_ids[:-1]]],
    )
    add_file(
        tmp_path,
        "match_files",
        [
            make_delivery(match_id, match_id, [make_event(player_id=1)])
            for match_id in (0, 1)
        ],
    )
    return Tables(session, tmp_path)


@pytest.fixture
def warehouse(tables, tmp_path):
    return Warehouse(tables.spark, tmp_path / "out")


@pytest.fixture
def new_ids(tables, tmp_path):
    """IDs of listed matches whose events exist only in match files.

    There are more matches than shuffle partitions, and the range limit allows one match per partition.
    """
    tables.spark.conf.set("spark.sql.shuffle.partitions", 2)
    tables.spark.conf.set("spark.peerpitch.rangeRows", N_EVENTS // 2)
    ids = range(9001, 9009)
    add_file(tmp_path, "match_list", [make_fixture(match_id) for match_id in ids])
    add_file(
        tmp_path,
        "match_files",
        [
            make_delivery(match_id, match_id, [make_event(player_id=1)] * N_EVENTS)
            for match_id in ids
        ],
    )
    return ids


def max_rows_per_task(tmp_path, run=0):
    rows_per_task = Counter()
    for file in (tmp_path / f"out/events/rows/run={run:010d}").rglob("part-*.parquet"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return max(rows_per_task.values())


@pytest.mark.parametrize(
    "scope", ["id div 100", "id div 4000"], ids=["small scopes", "large scopes"]
)
def test_oversized_split_is_repartitioned_before_write(spark, scope):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.peerpitch.writeRows", 2000)
    session.conf.set("spark.sql.shuffle.partitions", 50 * cores)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    columns = "id AS match_id", f"{scope} AS competition_id", "1 AS season_id"
    events = session.range(0, 4000 * cores, 1, cores).selectExpr(*columns)
    rows = (
        repartition_if_fragmented(events)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:-1] for row in rows) == events.collect()
    assert max(Counter(row.task for row in rows).values()) <= 2000


def test_corrections_merge_into_cache_imported_in_small_tasks(
    tables, warehouse, tmp_path
):
    corrections.import_cached_matches(tables.match_events, warehouse)
    report = corrections.merge_corrections(tables.match_files, warehouse)
    assert collect_as_dict(report, "match_id", "n_deleted", "n_events") == {
        1: (N_EVENTS - 1, 1)
    }
    assert max_rows_per_task(tmp_path) == N_EVENTS


def test_cache_imported_in_small_tasks_passes_audit(
    tables, warehouse, tmp_path, match_ids
):
    corrections.import_cached_matches(tables.match_events, warehouse)
    report = repair.audit_store(warehouse)
    assert collect_as_dict(report, "match_id", "n_found", "state") == dict.fromkeys(
        match_ids, (N_EVENTS, "intact")
    )
    assert max_rows_per_task(tmp_path) == N_EVENTS


@pytest.mark.parametrize("step", ["each_event_once", "_compare"])
def test_corrections_are_sorted_and_compared_in_small_tasks(
    tables, warehouse, tmp_path, match_ids, monkeypatch, step
):
    rows_per_task = Counter()
    original = getattr(corrections, step)

    def record_partition_sizes(events, *args):
        rows_per_task.update(
            row.task
            for row in events.selectExpr("spark_partition_id() AS task").collect()
        )
        return original(events, *args)

    for match_id in match_ids:
        add_file(
            tmp_path,
            "match_files",
            [
                make_delivery(
                    match_id + 1, match_id, [make_event(player_id=2)] * N_EVENTS
                )
            ],
        )
    corrections.import_cached_matches(tables.match_events, warehouse)
    monkeypatch.setattr(corrections, step, record_partition_sizes)
    report = corrections.merge_corrections(tables.match_files, warehouse)
    assert collect_as_dict(
        report, "match_id", "n_updated", "n_events"
    ) == dict.fromkeys(match_ids, (N_EVENTS, N_EVENTS))
    assert max(rows_per_task.values()) == N_EVENTS


def test_many_corrections_are_written_in_small_tasks(
    tables, warehouse, tmp_path, new_ids
):
    add_file(
        tmp_path,
        "match_events",
        [
            row
            for match_id in new_ids
            for row in make_match(match_id, [make_event(player_id=1)])
        ],
    )
    corrections.import_cached_matches(tables.match_events, warehouse)
    report = corrections.merge_corrections(tables.match_files, warehouse)
    assert collect_as_dict(report, "match_id", "n_events") == {1: 1} | dict.fromkeys(
        new_ids, N_EVENTS
    )
    assert max_rows_per_task(tmp_path, run=1) <= N_EVENTS + 1

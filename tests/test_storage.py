"""Tests for warehouse tables, the site output directory and raw input directories."""

import json

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import DataFrameReader, DataFrameWriter

from peerpitch.errors import MissingTableError, RoundTripError, UnwritableColumnError
from peerpitch.sources.paths import HadoopPath
from peerpitch.sources.scoped import ScopePartitionedTable
from peerpitch.sources.site import Site
from peerpitch.sources.stored import WarehouseTable
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import repartition_if_fragmented
from tests.builders import (
    KICK_OFF,
    Stop,
    collect_as_dict,
    make_fixture,
    make_df,
    inject_failure,
)

ROW_SCHEMA = "key bigint, value string"


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(params=[(), ("key",)], ids=["flat", "partitioned"])
def table(request, spark, tmp_path):
    return WarehouseTable(
        spark, str(tmp_path / "a table"), partition_by=request.param, verify=True
    )


def test_append_replace_and_compact(spark, table):
    with pytest.raises(MissingTableError):
        table.read()
    table.append(
        make_df(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], ROW_SCHEMA), progress=7
    )
    snapshot_df = table.read()
    version = table.version()
    table.replace(
        make_df(spark, [(1, "e")], ROW_SCHEMA),
        make_df(spark, [(1,), (2,)], "key bigint"),
    )
    table.append(make_df(spark, [(2, "f", True)], f"{ROW_SCHEMA}, added boolean"))
    table.append(make_df(spark, [], ROW_SCHEMA))

    expected = [(1, "e", None), (2, "f", True), (3, "d", None)]
    assert collect_sorted(table.read()) == expected
    assert collect_sorted(table.read(after=version)) == expected[:2]
    table.compact()
    assert (collect_sorted(table.read()), table.progress(), snapshot_df.count()) == (
        expected,
        7,
        4,
    )


def test_superseded_batch_is_pruned_but_its_deletes_still_apply(spark, table):
    table.append(make_df(spark, [(1, "a"), (2, "b"), (3, "c")], ROW_SCHEMA))
    table.replace(
        make_df(spark, [(1, "d")], ROW_SCHEMA),
        make_df(spark, [(1,), (2,)], "key bigint"),
        prune=True,
    )
    table.replace(
        make_df(spark, [(1, "e")], ROW_SCHEMA),
        make_df(spark, [(1,)], "key bigint"),
        prune=True,
    )
    assert collect_sorted(table.read()) == [(1, "e"), (3, "c")]
    assert not any(
        "rows/batch=0000000001" in path for path in table.read().inputFiles()
    )


def test_interrupted_write_leaves_table_unchanged(spark, table, monkeypatch):
    table.append(make_df(spark, [(1, "old")], ROW_SCHEMA))
    updates_df = make_df(spark, [(1, "new")], ROW_SCHEMA)
    inject_failure(monkeypatch, HadoopPath, "create_text")
    with pytest.raises(Stop):
        table.replace(updates_df, updates_df.select("key"))
    assert collect_sorted(table.read()) == [(1, "old")]
    table.replace(updates_df, updates_df.select("key"))
    assert collect_sorted(table.read()) == [(1, "new")]


def fail_first_task_attempt(df):
    """Return the same rows, with each task failing on its first attempt after emitting output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retry_does_not_lose_or_duplicate_rows(spark, table):
    table.append(
        fail_first_task_attempt(
            spark.range(0, 30_000, 1, 2).selectExpr(
                "id % 3 AS key", "string(id) AS value"
            )
        )
    )
    assert table.read().count() == table.read().distinct().count() == 30_000


def test_write_error_reports_unwritable_column(spark, table):
    with pytest.raises(UnwritableColumnError, match="'stoppage'"):
        table.append(
            spark.range(1).selectExpr(
                "id AS key", "make_interval(0, 1, 0, 1) AS stoppage"
            )
        )
    assert not table.exists()


def test_write_with_missing_rows_is_not_committed(spark, table, tmp_path, monkeypatch):
    original_write = DataFrameWriter.parquet

    def lossy_write(writer, path, **options):
        original_write(writer, str(tmp_path / "elsewhere"), **options)
        original_write(make_df(spark, [(1, "a")], ROW_SCHEMA).write, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", lossy_write)
    with pytest.raises(RoundTripError):
        table.append(make_df(spark, [(1, "a"), (2, "b")], ROW_SCHEMA))
    assert not table.exists()


def test_scope_partitioned_table_caches_file_listing_per_version(
    spark, tmp_path, monkeypatch
):
    reader, writer = (
        ScopePartitionedTable(spark, str(tmp_path), "key") for _ in range(2)
    )
    for key in (1, 2):
        df = make_df(
            spark, [(7, 8, key)], "competition_id bigint, season_id bigint, key bigint"
        )
        writer.replace(df, df)
        assert collect_sorted(reader.read()) == [(7, 8, key)]
    inject_failure(monkeypatch, DataFrameReader, "load")
    assert (collect_sorted(reader.read()), collect_sorted(reader.scopes())) == (
        [(7, 8, 2)],
        [(7, 8)],
    )


def test_events_are_repartitioned_for_write_only_if_scopes_are_fragmented(spark):
    clustered_df, fragmented_df = (
        spark.range(0, 1600, 1, 16).selectExpr(
            f"{scope_expr} AS competition_id", "1 AS season_id"
        )
        for scope_expr in ("id div 40", "id % 40")
    )
    assert repartition_if_fragmented(clustered_df) is clustered_df
    assert repartition_if_fragmented(fragmented_df) is not fragmented_df


def test_site_files_are_indented_utf8_with_trailing_newline(spark, tmp_path):
    site_dir = tmp_path / "the sité 100%"
    site = Site(spark, str(site_dir))
    items = [{"name": "Zoë []", "minutes": 0.0001}, {"name": None, "minutes": 900.0}]
    expected = {
        "v3/a/zoe.json": items[0],
        "v3/a/index.json": {"n": "[]", "players": items},
        "v3/b/index.json": {"n": "[]", "players": []},
    }
    site.write_documents(
        make_df(
            spark,
            [("v3/a/zoe.json", json.dumps(items[0]))],
            "file_path string, document string",
        )
    )
    listing = [
        ("v3/a/index.json", sort_key, json.dumps(item))
        for sort_key, item in enumerate(items, 1)
    ][::-1]
    listing += [
        (f"v3/{name}/index.json", None, '{"n":"[]","players":[]}') for name in "ab"
    ]
    site.write_listings(
        make_df(spark, listing, "file_path string, sort_key int, item string")
    )

    expected_bodies = {
        path: json.dumps(document, indent=2, ensure_ascii=False) + "\n"
        for path, document in expected.items()
    }
    written_paths = (path for path in site_dir.rglob("*") if path.is_file())
    assert {
        str(path.relative_to(site_dir)): path.read_text("utf-8")
        for path in written_paths
    } == expected_bodies
    assert collect_as_dict(site.scan(), "file_path", "body") == expected_bodies
    requested_df = make_df(
        spark, [("v3/a/zoe.json",), ("v3/none.json",)], "file_path string"
    )
    assert collect_as_dict(site.with_bodies(requested_df), "file_path", "body") == {
        "v3/a/zoe.json": expected_bodies["v3/a/zoe.json"],
        "v3/none.json": None,
    }


def test_partial_write_failure_preserves_existing_file(spark, tmp_path):
    (tmp_path / "index.json").write_text("old")
    # The last item is intentionally malformed JSON.
    items = [
        ("index.json", None, '{"players": []}'),
        ("index.json", 1, "{}"),
        ("index.json", 2, "{"),
    ]
    with pytest.raises(PythonException):
        Site(spark, str(tmp_path)).write_listings(
            make_df(spark, items, "file_path string, sort_key int, item string")
        )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "index.json": "old"
    }


def test_site_prevents_path_traversal(spark, tmp_path):
    site = Site(spark, str(tmp_path / "site"))
    files_df = make_df(
        spark,
        [("../out.json", "{}"), (f"{tmp_path}/out.json", "{}"), ("v3/in.json", "{}")],
        "file_path string, body string",
    )
    site.restore(files_df)
    with pytest.raises(PythonException, match="not a path inside the site"):
        site.write_documents(
            files_df.withColumnRenamed("body", "document").filter(
                "file_path LIKE '%out%'"
            )
        )
    assert [path.name for path in tmp_path.rglob("*.json")] == ["in.json"]


def test_input_tables_fall_back_to_raw_directories(spark, tmp_path):
    raw_files = {
        "match_files/2023/17.json": "[]",
        "match_files/2023/18.retry.json": '[{"player": "Zoë"}]',
        "match_files/notes.json": "{}",
        "stat_files/Liga Uno/2324/Réal Town/standard.2.csv": "a,b\r\nc,d",
        "match_list/1/1.json": json.dumps(
            [make_fixture(17)], default=lambda timestamp: timestamp.isoformat()
        ),
    }
    for path, body in raw_files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(body.encode())
    tables = Tables(spark, str(tmp_path))
    assert collect_as_dict(tables.match_files, "match_id", "body") == {
        17: "[]",
        18: '[{"player": "Zoë"}]',
    }
    assert collect_as_dict(
        tables.stat_files, "team", "league", "season", "stat_type", "body"
    ) == {"Réal Town": ("Liga Uno", "2324", "standard", "a,b\r\nc,d")}
    assert collect_as_dict(tables.match_list, "match_id", "kick_off") == {17: KICK_OFF}
    assert (len(tables.chart.metrics), tables.match_events_or_empty.count()) == (12, 0)

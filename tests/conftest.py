"""Spark session and sample data fixtures. ``TEST_DATA_DIR`` points to the folder containing the sample datasets."""

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row, SparkSession

from peerpitch import settings
from peerpitch.session import build_session
from tests.comparing import connect_duckdb, records
from tests.roughen import write_perturbed_tables

# Disable the optimising (C2) JIT compiler: thousands of tiny jobs run faster without it.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

TABLE_NAMES = [
    "match_events",
    "match_list",
    "match_files",
    "aerial_duels",
    "published_files",
    "stat_files",
    "xg_players",
    "search_requests",
    "watchlist",
    "position_map",
    "metric_defs",
    "category_defs",
]


class SampleDataset:
    """An input dataset that caches each report's rows. Reports run concurrently to save time."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self.duckdb = connect_duckdb(folder)
        self.table = cache(
            lambda name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        )
        self.query = cache(lambda statement: records(self.duckdb, statement))
        self._threads = ThreadPoolExecutor(6)
        self._running = cache(
            lambda report: self._threads.submit(
                lambda: report(spark, str(folder)).collect()
            )
        )

    def start(self, reports: Iterable[Callable]) -> None:
        for report in reports:
            self._running(report)

    def rows(self, report: Callable) -> list[Row]:
        return self._running(report).result()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "peerpitch-tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark) -> SparkSession:
    """Return a session that simulates large data: nearly every group is oversized and broadcasts are disabled.

    It also uses a different time zone and ANSI mode, neither of which should affect results.
    """
    session = spark.newSession()
    for key, value in {
        settings.GROUP_ROWS.key: 5,
        settings.CELL_ROWS.key: 7,
        settings.BROADCAST_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.sql.ansi.enabled": "false",
    }.items():
        session.conf.set(key, str(value))
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def plain_sample(spark, data_dir) -> SampleDataset:
    return SampleDataset(spark, data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(spark, data_dir) -> SampleDataset:
    return SampleDataset(spark, data_dir / "sf0.1")


@pytest.fixture(scope="session")
def rough_sample(splitting_spark, data_dir, tmp_path_factory) -> SampleDataset:
    folder = tmp_path_factory.mktemp("rough")
    write_perturbed_tables(data_dir / "sf0.01", folder, TABLE_NAMES)
    return SampleDataset(splitting_spark, folder)


@pytest.fixture(params=["plain_sample", "rough_sample"])
def sample(request) -> SampleDataset:
    """Return the plain or perturbed dataset, with the test module's ``REPORTS`` started in the background."""
    dataset = request.getfixturevalue(request.param)
    dataset.start(getattr(request.module, "REPORTS", ()))
    return dataset

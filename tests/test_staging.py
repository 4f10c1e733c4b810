"""Tests that intermediate results are materialized to shared storage, never to executor-local storage."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from peerpitch import staging
from peerpitch.errors import PeerpitchError


class FakeClusterContext:
    """Stub of a cluster SparkContext that only tracks the checkpoint directory."""

    master, folder = "yarn", None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(PeerpitchError, match="spark.checkpoint.dir"):
        staging.get_shared_dir(
            SimpleNamespace(sparkContext=FakeClusterContext(), conf={})
        )
    configured_session = SimpleNamespace(
        sparkContext=FakeClusterContext(),
        conf={"spark.checkpoint.dir": "hdfs:///scratch"},
    )
    assert staging.new_scratch_path(configured_session, "step").startswith(
        "hdfs:///scratch/step-"
    )


@pytest.mark.parametrize("stage", [staging.materialize, staging.lookup, staging.spill])
def test_staging_writes_to_shared_dir_without_caching(spark, stage):
    def get_storage_state():
        shared_dir = Path(staging.get_shared_dir(spark).removeprefix("file:"))
        return set(shared_dir.iterdir()), set(
            spark.sparkContext._jsc.getPersistentRDDs()
        )

    paths_before, cached_before = get_storage_state()
    staged_df = stage(
        spark.range(100).selectExpr("java_method('java.lang.Math', 'random') AS drawn")
    )
    assert get_storage_state()[0] - paths_before
    assert not get_storage_state()[1] - cached_before
    assert sorted(staged_df.collect()) == sorted(
        staged_df.filter("drawn IS NOT NULL").collect()
    )


@pytest.mark.parametrize(
    "own, narrowed", [(None, "16777216"), ("1g", "16777216"), ("2m", "2m")]
)
def test_max_partition_bytes_is_restored_after_last_overlapping_context_exits(
    spark, own, narrowed
):
    session = spark.newSession()
    key = "spark.sql.files.maxPartitionBytes"
    if own:
        session.conf.set(key, own)
    with ExitStack() as first_context:
        first_context.enter_context(staging.narrow_scans(session))
        with staging.narrow_scans(session):
            first_context.close()
            assert session.conf.get(key) == narrowed
    assert session.conf.get(key, None) == own


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        staging.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(10).count())
        )
    assert results == [10]

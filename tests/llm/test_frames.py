"""Tests for the salted join shared by passage, near-duplicate and line deduplication."""

from collections import Counter
from statistics import median

import pytest

from peerpitch.llm.frames import HotKeys


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    """Return a session that shuffles every join across eight partitions, with AQE skew handling disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_skewed_key_and_preserves_rows(shuffling_spark, how):
    skewed_df = shuffling_spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS pivot"
    )
    lookup_df = shuffling_spark.range(900).selectExpr(
        "id AS pivot", "id * 7 AS payload"
    )
    unsalted, salted = (
        joined_df.selectExpr(
            "spark_partition_id() AS task", "id", "pivot", "payload"
        ).collect()
        for joined_df in (
            skewed_df.join(lookup_df, "pivot", how),
            HotKeys.of(skewed_df, ["pivot"]).join(skewed_df, lookup_df, "id", how),
        )
    )
    assert Counter(row[1:] for row in salted) == Counter(row[1:] for row in unsalted)
    unsalted_sizes, salted_sizes = (
        Counter(row.task for row in rows).values() for rows in (unsalted, salted)
    )
    assert max(unsalted_sizes) > 4 * median(unsalted_sizes)
    assert max(salted_sizes) < 1.5 * median(salted_sizes)

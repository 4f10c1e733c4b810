"""Tests for peer pools, percentiles and the underlying window operations, with and without splitting skewed groups."""

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from peerpitch.chart import STANDARD_CATEGORIES, STANDARD_METRICS, Chart, Metric
from peerpitch.errors import ChartError
from peerpitch.operators import ranking
from peerpitch.operators.groups import Groups
from peerpitch.sources.tables import standard_position_map
from tests.builders import collect_as_dict, make_df

few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def percentiles(spark, pools: dict[str, list]) -> dict[str, list]:
    rows = [
        (pool, index, value)
        for pool, values in pools.items()
        for index, value in enumerate(values)
    ]
    ranked_df = ranking.with_percentile(
        Groups.measure(
            make_df(spark, rows, "pool string, n int, value double"), ["pool"]
        )
    )
    percentile_by_key = {
        (row.pool, row.n): row.percentile for row in ranked_df.collect()
    }
    return {
        pool: [percentile_by_key[pool, index] for index in range(len(values))]
        for pool, values in pools.items()
    }


def test_ties_get_average_rank_and_nulls_are_unranked(any_spark):
    pools = {
        "ties": [1, 2, 2, 3, None],
        "top": [1, 2, 2],
        "lone": [0],
        "empty": [None, None],
        "86": [0] * 9 + list(range(1, 78)),
    }
    actual = percentiles(any_spark, pools)
    assert actual["ties"] == [25, 62.5, 62.5, 100, None]
    assert actual["top"] == pytest.approx([100 / 3, 250 / 3, 250 / 3])
    assert (actual["lone"], actual["empty"]) == ([100], [None, None])
    assert [actual["86"][0], actual["86"][-2]] == pytest.approx(
        [5.813953488372093, 98.83720930232558], rel=1e-15
    )


@few_examples
@given(
    st.lists(
        st.none() | st.sampled_from([0.0, 1.5]) | st.floats(-1e9, 1e9),
        min_size=8,
        max_size=80,
    )
)
def test_percentiles_match_pandas_average_rank(any_spark, values):
    expected = pd.Series(values, dtype=float).rank(pct=True) * 100
    actual = pd.Series(
        percentiles(any_spark, {"hot": values, "other": [1.0, 2.0]})["hot"], dtype=float
    )
    pd.testing.assert_series_equal(actual, expected)


def test_skewed_group_is_split_and_preserves_order(splitting_spark):
    rows = [("hot", n, n % 7) for n in range(400)] + [
        (f"small {n}", n, 1) for n in range(20)
    ]
    groups = Groups.measure(
        make_df(splitting_spark, rows, "key string, n int, weight int"), ["key"]
    )
    assert groups.oversized
    running_sums = collect_as_dict(
        groups.running(["-n"], seen="weight").where("key = 'hot'"),
        "n",
        "seen",
        "seen_total",
    )
    assert running_sums == {
        n: (sum(m % 7 for m in range(n, 400)), sum(m % 7 for m in range(400)))
        for n in range(400)
    }
    assert collect_as_dict(
        groups.numbered(["n"], "place").where("key = 'hot'"), "n", "place"
    ) == {n: n + 1 for n in range(400)}
    assert set(groups.totals(size="1").select("size").toPandas()["size"]) == {1, 400}


@pytest.mark.parametrize(
    "operation",
    [
        lambda groups: groups.totals(size="1"),
        lambda groups: groups.running(["n"], seen="weight", rows="1"),
        lambda groups: groups.numbered(["weight", "-n"], "place"),
        lambda groups: groups.trailing(["n"], 3, recent="sum(weight)"),
        lambda groups: groups.standings("weight"),
    ],
    ids=["totals", "running", "numbered", "trailing", "standings"],
)
def test_splitting_preserves_rows_and_schema(splitting_spark, operation):
    df = make_df(
        splitting_spark,
        [(n, n % 7, min(n % 5, 2)) for n in range(90)],
        "n int, weight int, key int",
    )
    direct_df, split_df = (
        operation(Groups(df, ["key"], oversized)) for oversized in (False, True)
    )
    assert direct_df.dtypes == split_df.dtypes
    assert sorted(direct_df.collect()) == sorted(split_df.collect())


def test_many_small_groups_are_not_split(splitting_spark):
    assert not Groups.measure(
        make_df(splitting_spark, [(n // 2,) for n in range(50)], "key int"), ["key"]
    ).oversized


def test_min_minutes_is_inclusive_and_unmapped_positions_are_excluded(spark):
    players_df = make_df(
        spark,
        [
            ("A", "Left Wing", 900),
            ("B", "Center Forward", 899.999),
            ("C", "Left Back", 3000),
            ("D", "Sweeper", 3000),
            ("E", None, 3000),
        ],
        "player string, position string, minutes double",
    )
    positions_df = standard_position_map(spark)
    assert positions_df.count() == 18
    assert collect_as_dict(
        ranking.pool_members(players_df, positions_df), "player", "position_group"
    ) == {"A": "Forward", "C": "Defender"}
    assert set(
        collect_as_dict(
            ranking.pool_members(players_df, positions_df, 450, "Forward"),
            "player",
            "minutes",
        )
    ) == {"A", "B"}


def test_chart_rejects_unknown_metrics_and_categories():
    with pytest.raises(ChartError, match="touches"):
        Metric("touches", 1, "Touches", "attacking")
    with pytest.raises(ChartError, match=r"shots_per90 \(finishing\)"):
        Chart(
            (*STANDARD_METRICS, Metric("shots_per90", 13, "Shots", "finishing")),
            STANDARD_CATEGORIES,
        )


def test_labels_with_sql_syntax_are_treated_as_literals(spark):
    label = 'it\'s a \\ ${spark.master} "label" -- ;'
    result_df = ranking.with_metric_details(
        make_df(spark, [("shots_per90",)], "metric string"),
        [Metric("shots_per90", 1, label, "x")],
    )
    assert result_df.first().label == label

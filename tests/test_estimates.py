"""Evaluate models on holdout data and check approximate aggregates against exact results."""

import numpy as np
import pandas as pd
import pytest

from peerpitch.jobs import train
from peerpitch.models import players, reliability, styles
from peerpitch.models.actions import EXPECTED_GOALS
from peerpitch.operators import seasons
from peerpitch.operators.events import get_adjacent_seasons
from peerpitch.plans import learning, peers, peers_sql, players_sql, teams
from peerpitch.sources.tables import Tables, standard_position_map
from peerpitch.sources.warehouse import Warehouse
from tests import brute_force
from tests.builders import (
    collect_as_dict,
    make_event,
    make_events_df,
    make_df,
    make_half_ends,
    make_match,
)
from tests.comparing import assert_same_rows
from tests.test_iterative import PROFILES_SCHEMA

PLAYER_KEY = ["competition_id", "season_id", "player_id"]


@pytest.fixture(scope="module")
def report(large_sample):
    large_sample.start(
        [
            learning.xg_model,
            learning.pass_completion_model,
            learning.position_group_classifier,
            learning.next_season_forecast,
            learning.player_style_clusters,
            learning.rate_uncertainty,
            learning.position_metric_templates,
        ]
    )
    return lambda function: pd.DataFrame(
        row.asDict() for row in large_sample.rows(function)
    )


@pytest.mark.parametrize(
    "function, label, probability, gain",
    [
        (learning.xg_model, "is_goal", "goal_probability", 0.08),
        (learning.pass_completion_model, "completed", "completion_probability", 0.04),
    ],
    ids=["shots", "passes"],
)
def test_action_models_beat_base_rate_on_holdout_matches(
    report, function, label, probability, gain
):
    scored = report(function)
    holdout = scored[scored.holdout]

    def log_loss(predicted):
        return -np.log(np.where(holdout[label], predicted, 1 - predicted)).mean()

    assert not scored.duplicated(["match_id", "event_seq"]).any()
    assert scored[probability].between(0, 1, inclusive="neither").all()
    assert log_loss(holdout[probability]) < (1 - gain) * log_loss(
        scored[~scored.holdout][label].mean()
    )
    assert holdout[probability].mean() == pytest.approx(holdout[label].mean(), abs=0.03)


def test_saved_model_reproduces_scores_without_holdout_leakage(
    spark, data_dir, tmp_path
):
    events = Tables(spark, data_dir / "sf0.01").match_events
    warehouse = Warehouse(spark, tmp_path)
    columns = ["match_id", "event_seq", "goal_probability"]
    expected = train.train(EXPECTED_GOALS, events, warehouse).select(*columns).collect()
    evaluation = warehouse.table("xg_model_evaluation").read().first()
    assert evaluation.log_loss < evaluation.baseline_log_loss
    assert_same_rows(
        train.score(EXPECTED_GOALS, events, warehouse).select(*columns).collect(),
        expected,
        0,
    )

    modified_events = events.selectExpr(
        "* EXCEPT (shot_xg, shot_outcome)",
        "0.5D AS shot_xg",
        "if(match_id % 5 = 0, 'Goal', shot_outcome) AS shot_outcome",
    )
    assert_same_rows(
        train.train(EXPECTED_GOALS, modified_events, warehouse)
        .select(*columns)
        .collect(),
        expected,
    )


def test_models_handle_empty_training_data(spark, tmp_path):
    events = make_events_df(
        spark,
        make_match(
            5,
            [
                *make_half_ends(),
                make_event("Shot", 5, location=[1e300, -3], shot_xg=0.5),
            ],
        ),
    )
    assert (
        train.train(EXPECTED_GOALS, events, Warehouse(spark, tmp_path))
        .first()
        .goal_probability
        == 0.5
    )
    predictions = players.predict_position_groups(
        events, standard_position_map(spark), min_minutes=90
    )
    assert collect_as_dict(
        predictions, "known_group", "predicted_group", "confidence"
    ) == {"Forward": (None, None)}
    forecast = players.forecast_npxg(
        seasons.player_seasons(events), get_adjacent_seasons(events), min_minutes=90
    )
    assert forecast.first().forecast == 0.5
    assert styles.cluster_styles(make_df(spark, [], PROFILES_SCHEMA)).isEmpty()


def test_position_group_classifier_beats_majority_class_baseline(report):
    predictions = report(learning.position_group_classifier)
    holdout = predictions[predictions.holdout & predictions.known_group.notna()]
    baseline_accuracy = holdout.known_group.value_counts(normalize=True).max()
    assert (
        holdout.known_group == holdout.predicted_group
    ).mean() > baseline_accuracy + 0.35
    assert predictions[predictions.known_group.isna()].confidence.between(0.25, 1).all()


def test_forecast_beats_naive_and_mean_baselines(report):
    labelled = report(learning.next_season_forecast).dropna()
    holdout = labelled[labelled.holdout]
    errors = [
        ((holdout.next_npxg_per90 - prediction) ** 2).mean()
        for prediction in (
            holdout.forecast,
            holdout.npxg_per90,
            labelled[~labelled.holdout].next_npxg_per90.mean(),
        )
    ]
    assert errors[0] < min(errors[1:])
    assert labelled.forecast.min() >= 0


def test_style_clusters_converge(report, large_sample):
    profiles = {
        key: [50 if row["percentile"] is None else row["percentile"] for row in rows]
        for key, rows in brute_force.standings(large_sample).items()
    }
    clustered = report(learning.player_style_clusters)
    assert len(clustered) == len(profiles)
    for _, group in clustered.groupby("position_group"):
        points, labels = (
            np.array([profiles[tuple(key)] for key in group[PLAYER_KEY].to_numpy()]),
            group["style"].to_numpy() - 1,
        )
        distances = np.linalg.norm(
            points[:, None]
            - [points[labels == style].mean(axis=0) for style in range(4)],
            axis=2,
        )
        assert list(np.bincount(labels)) == sorted(np.bincount(labels), reverse=True)
        assert group.distance.to_numpy() == pytest.approx(
            distances[np.arange(len(labels)), labels]
        )
        assert (distances.argmin(axis=1) == labels).mean() >= 0.98
        assert (group.distance**2).sum() < 0.9 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


def test_style_clusters_converge_deterministically_and_separate_distinct_profiles(
    spark,
):
    points = np.random.default_rng(1).uniform(0, 100, (6000, 6))
    rows = [
        (1, 1, "Many", player, point) for player, point in enumerate(points.tolist())
    ]
    rows += [(1, 1, "Two", -player, [float(player > 3)] * 6) for player in range(1, 6)]
    assignments = collect_as_dict(
        styles.cluster_styles(make_df(spark, rows, PROFILES_SCHEMA)),
        "player_id",
        "style",
    )
    assert [assignments[-player] for player in range(1, 6)] == [1, 1, 1, 2, 2]
    labels = np.array([assignments[player] for player in range(len(points))]) - 1
    centroids = [points[labels == style].mean(axis=0) for style in range(4)]
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert (
        collect_as_dict(
            styles.cluster_styles(
                make_df(spark, rows[::-1], PROFILES_SCHEMA).repartition(3)
            ),
            "player_id",
            "style",
        )
        == assignments
    )


def test_intervals_match_reference_bootstrap_with_more_resamples(report, large_sample):
    matches = (
        pd.DataFrame(large_sample.query(players_sql.PLAYER_MATCH_LOG))
        .fillna({"minutes": 0})
        .groupby(PLAYER_KEY)
    )
    rng, within_bounds = np.random.default_rng(0), []
    for row in report(learning.rate_uncertainty).itertuples():
        player_matches = matches.get_group(
            (row.competition_id, row.season_id, row.player_id)
        )
        indices = rng.integers(len(player_matches), size=(10_000, len(player_matches)))
        rates = (
            90
            * player_matches.npxg.to_numpy()[indices].sum(axis=1)
            / player_matches.minutes.to_numpy()[indices].sum(axis=1)
        )
        bounds = np.quantile(rates, [0.02, 0.08, 0.92, 0.98])
        assert row.n_matches == len(player_matches)
        within_bounds.append(
            bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]
        )
    assert np.mean(within_bounds) > 0.99


def test_interval_excludes_resamples_without_minutes(spark):
    key_schema = "competition_id bigint, season_id bigint, player_id bigint"
    player_matches = make_df(
        spark,
        [(1, 1, 1, 1, 1.0, 5_400_000), (1, 1, 1, 2, 2.0, None)],
        f"{key_schema}, match_id bigint, npxg double, played_ms bigint",
    )
    interval = reliability.bootstrap_npxg_intervals(
        player_matches,
        make_df(spark, [(1, 1, 1, 3.0)], f"{key_schema}, npxg_per90 double"),
    ).first()
    assert (interval.n_matches, interval.low, interval.high) == (2, 1, 3)


def test_interval_for_skewed_player_id_is_computed_without_collecting_matches(
    splitting_spark,
):
    rng = np.random.default_rng(5)
    key_schema = "competition_id bigint, season_id bigint, player_id bigint"
    npxg = rng.exponential(0.3, 2_001)
    rows = [
        (1, 1, 1, match_id, value, 5_400_000) for match_id, value in enumerate(npxg)
    ]
    player_matches = make_df(
        splitting_spark,
        rows,
        f"{key_schema}, match_id bigint, npxg double, played_ms bigint",
    )
    player_season = make_df(
        splitting_spark, [(1, 1, 1, npxg.mean())], f"{key_schema}, npxg_per90 double"
    )
    interval = reliability.bootstrap_npxg_intervals(
        player_matches, player_season
    ).first()
    rates = rng.choice(npxg, (5_000, len(npxg))).mean(axis=1)
    assert [
        (rates < interval.low).mean(),
        (rates < interval.high).mean(),
    ] == pytest.approx([0.05, 0.95], abs=0.01)


def test_single_outlier_in_thousands_of_matches_gives_asymmetric_interval(spark):
    key_schema = "competition_id bigint, season_id bigint, player_id bigint"
    rows = [
        (1, 1, 1, match_id, 0.05 if match_id else 0.9, 5_400_000)
        for match_id in range(2_001)
    ]
    player_matches = make_df(
        spark, rows, f"{key_schema}, match_id bigint, npxg double, played_ms bigint"
    )
    interval = reliability.bootstrap_npxg_intervals(
        player_matches,
        make_df(spark, [(1, 1, 1, 0.05)], f"{key_schema}, npxg_per90 double"),
    ).first()
    # The outlier is absent from 37% of resamples, and appears at most twice in 92% and at most three times in 98%.
    assert (interval.low, interval.high) == pytest.approx(
        (0.05, 0.05 + 3 * 0.85 / 2_001)
    )


def test_templates_differ_by_group_and_skip_metrics_without_signal(report):
    templates = report(learning.position_metric_templates)
    selected_metrics = (
        templates[templates.in_template].groupby("position_group").metric.agg(set)
    )
    assert (
        templates.groupby("position_group").template_order.agg(sorted).map(tuple)
        == tuple(range(1, 13))
    ).all()
    assert "shots_per90" in selected_metrics["Forward"] - selected_metrics["Goalkeeper"]
    assert selected_metrics["Defender"] != selected_metrics["Forward"]
    assert len(selected_metrics["Defender"]) == 6


def assert_approx_quantile(values, percentile, estimate, relative_error):
    quantile = percentile / 100
    assert (values < estimate - 1e-9).sum() <= (quantile + relative_error) * len(
        values
    ) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - relative_error) * len(
        values
    ) - 1


def test_approximate_quantiles_are_within_rank_error(report, large_sample):
    ranked = pd.DataFrame(large_sample.query(peers_sql.PEER_PERCENTILES)).dropna()
    values = ranked.groupby(["season_id", "position_group", "metric"]).value
    cutoffs = report(peers.approx_metric_cutoffs)
    assert len(cutoffs) == 5 * values.ngroups
    for row in cutoffs.itertuples(index=False):
        assert row.n == len(values.get_group(row[:3]))
        assert_approx_quantile(values.get_group(row[:3]), row.level, row.cutoff, 0.001)

    gains_sql = f"SELECT competition_id, type, gain FROM ({players_sql.MEASURED_EVENTS}) WHERE is_completed OR type = 'Carry'"
    gains = (
        pd.DataFrame(large_sample.query(gains_sql))
        .dropna()
        .groupby(["competition_id", "type"])
        .gain
    )
    quantiles = report(teams.approx_gain_quantiles)
    assert len(quantiles) == 6 * gains.ngroups
    for row in quantiles.itertuples(index=False):
        assert (row.n, row.n_progressive) == (
            len(gains.get_group(row[:2])),
            (gains.get_group(row[:2]) >= 10).sum(),
        )
        assert_approx_quantile(gains.get_group(row[:2]), row.level, row.gain, 0.001)


def test_approximate_counts_are_close_to_exact_counts(large_sample):
    exact = large_sample.query(
        """SELECT competition_id, season_id, count(*) AS n, count(DISTINCT player_id) AS players,
            count(DISTINCT match_id) AS matches FROM match_events GROUP BY CUBE (competition_id, season_id)"""
    )
    estimates = {
        row[1:3]: row for row in large_sample.rows(teams.approx_coverage_rollup)
    }
    grains = {
        (False, False): "scope",
        (False, True): "competition",
        (True, False): "season",
        (True, True): "all",
    }
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[brute_force.scope(row)]
        assert (estimate.grain, estimate.n_events) == (
            grains[row["competition_id"] is None, row["season_id"] is None],
            row["n"],
        )
        assert estimate[4:] == pytest.approx((row["players"], row["matches"]), rel=0.03)

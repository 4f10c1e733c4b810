"""Expected match results, modelling each shot as an independent Bernoulli trial with probability ``shot_xg``.

A *margin* is the distribution of home goals minus away goals: ``odds`` holds the probabilities from ``lowest`` upwards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch import metrics
from peerpitch.functions.sql import aliased_columns
from peerpitch.keys import TEAM_SEASON_KEYS
from peerpitch.operators.events import deduplicate_events
from peerpitch.operators.teams import (
    DRAW_POINTS,
    WIN_POINTS,
    filter_matches_with_events,
    unpivot_match_sides,
    filter_played_matches,
)
from peerpitch.staging import materialize_with_metrics

# Shots are first convolved in chunks of this many consecutive events; a real match fits in one chunk.
# Longer matches are then tree-reduced, merging this many chunks at a time.
_EVENTS_PER_CHUNK = 8_192
_CHUNKS_PER_MERGE = 64

# Tails below this are lost in a double near 1. Trimming them makes a margin grow only with the square root of its shots.
_MIN_PROBABILITY = 1e-30


def _convolve_margins(margins: pa.Array) -> pa.Array:
    """Convolve each list of distributions, returning the number of values trimmed from the lower tail and the PMF."""
    results = []
    for distributions in margins.to_pylist():
        n_trimmed, pmf = 0, np.ones(1)
        for distribution in distributions:
            pmf = np.convolve(pmf, distribution)
            if min(pmf[0], pmf[-1]) < _MIN_PROBABILITY:
                support = np.flatnonzero(pmf >= _MIN_PROBABILITY)
                n_trimmed = n_trimmed + support[0]
                pmf = pmf[support[0] : support[-1] + 1]
        results.append((n_trimmed, pmf))
    return pa.array(
        results, pa.struct({"n_cut": pa.int64(), "odds": pa.list_(pa.float64())})
    )


def compute_margin_distributions(match_list: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the margin distribution of each played match that has a non-shoot-out shot with ``shot_xg`` in [0, 1]."""
    shots = events.filter(f"{metrics.MATCH_SHOT} AND shot_xg >= 0 AND shot_xg <= 1")
    margins = (
        deduplicate_events(shots, "team_id", "shot_xg")
        .join(
            unpivot_match_sides(filter_played_matches(match_list)),
            ["match_id", "team_id"],
        )
        .selectExpr(
            "match_id",
            "event_seq AS stretch",
            "if(side = 'home', 0, -1) AS lowest",
            "if(side = 'home', array(1 - shot_xg, shot_xg), array(shot_xg, 1 - shot_xg)) AS odds",
        )
    )
    chunk_size = _EVENTS_PER_CHUNK
    convolve_udf = F.arrow_udf(
        _convolve_margins, "struct<n_cut: bigint, odds: array<double>>"
    )
    while True:
        margins, merge_metrics = materialize_with_metrics(
            margins.groupBy(
                "match_id", *aliased_columns(stretch=f"stretch div {chunk_size}")
            )
            .agg(
                *aliased_columns(
                    lowest="sum(lowest)", parts="sort_array(collect_list(odds))"
                )
            )
            .withColumn("added", convolve_udf("parts"))
            .selectExpr(
                "match_id", "stretch", "lowest + added.n_cut AS lowest", "added.odds"
            ),
            n_further="count_if(stretch <> 0)",
        )
        if not merge_metrics["n_further"]:
            return margins.drop("stretch")
        chunk_size = _CHUNKS_PER_MERGE


def compute_expected_points(match_list: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each team's actual and expected points per season, over the matches that have events."""
    goal_diff = "if(side = 'home', 1, -1) * (lowest + i)"
    weighted_points = f"transform(odds, (p, i) -> p * if({goal_diff} > 0, {WIN_POINTS}, if({goal_diff} = 0, {DRAW_POINTS}, 0)))"
    expected_points = f"coalesce(aggregate({weighted_points}, 0D, (total, share) -> total + share), {DRAW_POINTS})"
    return (
        unpivot_match_sides(
            filter_matches_with_events(match_list, events).join(
                compute_margin_distributions(match_list, events), "match_id", "left"
            )
        )
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            *aliased_columns(
                n_matches="count(1)",
                points="sum(points)",
                expected_points=f"sum({expected_points})",
            )
        )
    )

"""Reliability of season rates: bootstrap intervals, and selection of the metrics that best distinguish players."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from peerpitch import metrics as definitions
from peerpitch.chart import Metric
from peerpitch.functions.clock import minutes
from peerpitch.functions.numbers import to_decimal
from peerpitch.functions.sql import aliased_columns, literal_list, sum_exprs
from peerpitch.keys import PLAYER_SEASON_KEYS
from peerpitch.operators.groups import Groups
from peerpitch.operators.ranking import with_metric_details
from peerpitch.staging import share_out

# A player's matches are resampled in blocks of at most this size to bound memory use per task.
_MATCHES_PER_BLOCK = 500

_TEMPLATE_SCHEMA = "position_group string, axis int, template_order int, n_players bigint, reliability double, novelty double"


def _sample_block_counts(
    seed: int, block: int, n_matches: int, n_draws: int
) -> np.ndarray:
    """Return, for each bootstrap draw, how many of its ``n_matches`` samples fall in the given block.

    The block range is bisected repeatedly, with a binomial split at each step. Each split has its own seed, so every
    block reproduces the same splits and the counts across blocks form a single multinomial draw.
    """
    low = 0
    high = -(-n_matches // _MATCHES_PER_BLOCK)
    counts = np.full(n_draws, n_matches)
    while high - low > 1:
        middle = (low + high) // 2
        p_lower = (
            (middle - low)
            * _MATCHES_PER_BLOCK
            / (min(high * _MATCHES_PER_BLOCK, n_matches) - low * _MATCHES_PER_BLOCK)
        )
        lower_counts = np.random.default_rng([seed, low, high]).binomial(
            counts, p_lower
        )
        low, high, counts = (
            (low, middle, lower_counts)
            if block < middle
            else (middle, high, counts - lower_counts)
        )
    return counts


def bootstrap_npxg_intervals(
    appearances: DataFrame,
    members: DataFrame,
    confidence: float = 0.9,
    n_draws: int = 2_000,
) -> DataFrame:
    """Compute a bootstrap confidence interval (``low``, ``high``) for each member's non-penalty expected goals per 90.

    Each draw resamples all of the player's appearances in the scope with replacement. Draws with zero minutes are
    discarded. The random generator is seeded from the player's key, so the intervals are deterministic.
    """
    tail_probability = (1 - confidence) / 2

    def resample_blocks(blocks: pa.Array) -> pa.Array:
        """Return one array per block: the partial expected goals of every draw, followed by the partial minutes."""
        sums = []
        for seed, block, n_matches, npxg, minutes_played in map(
            dict.values, blocks.to_pylist()
        ):
            counts = _sample_block_counts(seed % 2**64, block, n_matches, n_draws)
            rng = np.random.default_rng([seed % 2**64, block, block + 1])
            weights = rng.multinomial(
                counts, np.full(len(minutes_played), 1 / len(minutes_played))
            )
            sums.append(
                np.concatenate(
                    [
                        (weights * npxg).sum(axis=1),
                        (weights * minutes_played).sum(axis=1),
                    ]
                )
            )
        return pa.array(sums, pa.list_(pa.float64()))

    def compute_bounds(all_sums: pa.Array) -> pa.Array:
        intervals = []
        for sums in all_sums:
            npxg, minutes_played = sums.values.to_numpy().reshape(2, -1)
            rates = 90 * npxg[minutes_played > 0] / minutes_played[minutes_played > 0]
            intervals.append(
                np.quantile(
                    rates,
                    [tail_probability, 1 - tail_probability],
                    method="inverted_cdf",
                )
                if len(rates)
                else None
            )
        return pa.array(intervals, pa.list_(pa.float64()))

    matches = appearances.join(
        members.select(*PLAYER_SEASON_KEYS, "npxg_per90"), PLAYER_SEASON_KEYS
    ).selectExpr(
        *PLAYER_SEASON_KEYS,
        "npxg_per90",
        "match_id",
        "double(npxg) AS npxg",
        f"{minutes('coalesce(played_ms, 0)')} AS minutes",
    )
    player_columns = [*PLAYER_SEASON_KEYS, "n_matches", "npxg_per90"]
    block_expr = f"struct(xxhash64({', '.join(PLAYER_SEASON_KEYS)}), block, n_matches, matches.npxg, matches.minutes)"
    block_sums = (
        Groups.measure(matches, PLAYER_SEASON_KEYS)
        .running(["match_id"], match_no="1")
        .selectExpr(
            "*",
            "match_no_total AS n_matches",
            f"(match_no - 1) div {_MATCHES_PER_BLOCK} AS block",
        )
        .groupBy(*player_columns, "block")
        .agg(
            *aliased_columns(
                matches="sort_array(collect_list(struct(match_id, npxg, minutes)))"
            )
        )
        .transform(share_out, "player_id", "block")
        .select(
            *player_columns,
            F.arrow_udf(resample_blocks, ArrayType(DoubleType()))(
                F.expr(block_expr)
            ).alias("sums"),
        )
    )
    multi_block_sums = (
        block_sums.filter(f"n_matches > {_MATCHES_PER_BLOCK}")
        .selectExpr(*player_columns, "posexplode(sums) AS (place, part)")
        .groupBy(*player_columns, "place")
        .agg(*aliased_columns(total=f"double(sum({to_decimal('part')}))"))
        .groupBy(*player_columns)
        .agg(
            *aliased_columns(
                sums="sort_array(collect_list(struct(place, total))).total"
            )
        )
    )
    return (
        block_sums.filter(f"n_matches <= {_MATCHES_PER_BLOCK}")
        .unionByName(multi_block_sums)
        .withColumn(
            "bounds", F.arrow_udf(compute_bounds, ArrayType(DoubleType()))("sums")
        )
        .selectExpr(
            *player_columns,
            "greatest(get(bounds, 0), 0D) AS low",
            "greatest(get(bounds, 1), 0D) AS high",
        )
    )


def _order_metrics(moments: pa.Table) -> pa.Table:
    """Order a group's metrics by greedy forward selection, maximizing reliability times unexplained variance share."""
    moments = moments.sort_by([("axis", "ascending"), ("other_axis", "ascending")])
    n = moments["axis"][-1].as_py() + 1
    residual_cov, split_half_cov = (
        moments[name].to_numpy().reshape(n, n).copy()
        for name in ("covariance", "repeated")
    )
    variance = np.where(
        residual_cov.diagonal() > 1e-12, residual_cov.diagonal(), np.inf
    )
    reliability = np.clip(split_half_cov.diagonal() / variance, 0, 1)
    order, novelties = [], []
    while len(order) < n:
        novelty = np.clip(residual_cov.diagonal() / variance, 0, 1)
        axis = max(
            (a for a in range(n) if a not in order),
            key=lambda a: round(reliability[a] * novelty[a], 9),
        )
        order.append(axis)
        novelties.append(novelty[axis])
        if novelty[axis] > 1e-9:
            residual_cov -= (
                np.outer(residual_cov[axis], residual_cov[axis])
                / residual_cov[axis, axis]
            )
    return pa.table(
        {
            "position_group": moments["position_group"][:n],
            "axis": pa.array(order, pa.int32()),
            "template_order": pa.array(range(1, n + 1), pa.int32()),
            "n_players": moments["n_players"][:n],
            "reliability": reliability[order].round(6),
            "novelty": np.round(novelties, 6),
        }
    )


def build_metric_templates(
    appearances: DataFrame, members: DataFrame, metrics: Sequence[Metric], size: int = 6
) -> DataFrame:
    """Rank the metrics for each position group by how well they distinguish its members.

    High variance alone is not enough, since rare events vary by chance. ``reliability`` is split-half reliability: the
    share of a metric's between-player variance that persists across random halves of each player's matches.
    ``novelty`` is the share of variance not explained by higher-ranked metrics. The top ``size`` metrics are flagged
    ``in_template`` if the product of the two is positive.
    """
    metric_names = [metric.name for metric in metrics]
    split_half_rates = (
        appearances.selectExpr("*", "xxhash64(match_id, player_id) & 1 AS half")
        .groupBy(*PLAYER_SEASON_KEYS, "half")
        .agg(*aliased_columns(**sum_exprs(["played_ms", *definitions.TOTALS])))
        .selectExpr(
            "*",
            f"array({', '.join(definitions.RATES[name] for name in metric_names)}) AS rates",
        )
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(
            *aliased_columns(
                odd="max(if(half = 1, rates, NULL))",
                even="max(if(half = 0, rates, NULL))",
            )
        )
    )
    ordered_metrics = (
        members.selectExpr(
            *PLAYER_SEASON_KEYS,
            "position_group",
            f"array({', '.join(metric_names)}) AS rates",
        )
        .join(split_half_rates, PLAYER_SEASON_KEYS)
        .selectExpr("*", "posexplode(rates) AS (axis, rate)")
        .selectExpr("*", "posexplode(rates) AS (other_axis, other_rate)")
        .groupBy("position_group", "axis", "other_axis")
        .agg(
            *aliased_columns(
                n_players="count(1)",
                covariance="coalesce(covar_pop(rate, other_rate), 0)",
                repeated="coalesce(covar_pop(get(odd, axis), get(even, other_axis)), 0)",
            )
        )
        .groupBy("position_group")
        .applyInArrow(_order_metrics, _TEMPLATE_SCHEMA)
        .selectExpr("*", f"get(array({literal_list(metric_names)}), axis) AS metric")
    )
    return with_metric_details(ordered_metrics, metrics).selectExpr(
        "position_group",
        "template_order",
        "metric",
        "label",
        "category_key",
        "n_players",
        "reliability",
        "novelty",
        f"template_order <= {int(size)} AND reliability * novelty > 0 AS in_template",
    )

"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerpitch.chart import Metric
from peerpitch.functions.sql import aliased_columns, literal_list
from peerpitch.keys import SCOPE_KEYS
from peerpitch.operators.events import flag_progressive_actions
from peerpitch.operators.ranking import unpivot_metrics

# Quantiles are within 1 / 2,000 of the true rank; distinct counts have a standard error of about 0.8%.
QUANTILE_ACCURACY = 2_000
HLL_LOG_REGISTERS = 14


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Sequence[int],
    output_col: str,
    **count_exprs: str,
) -> DataFrame:
    """Return one row per group and percentile ``level``, with group size ``n``, exact ``count_exprs`` and the quantile."""
    fractions = literal_list(level / 100 for level in levels)
    quantiles_expr = (
        f"percentile_approx({value_col}, array({fractions}), {QUANTILE_ACCURACY})"
    )
    return (
        df.groupBy(*keys)
        .agg(*aliased_columns(n="count(1)", **count_exprs, quantiles=quantiles_expr))
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({literal_list(levels)}), quantiles)) AS (level, {output_col})",
        )
        .selectExpr(*keys, "level", "n", *count_exprs, output_col)
    )


def estimate_metric_cutoffs(
    members: DataFrame,
    metrics: Sequence[Metric],
    levels: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate each metric's percentile cutoffs by season and position group, across all competitions."""
    values = unpivot_metrics(members, metrics).filter("value IS NOT NULL")
    return approximate_quantiles(
        values, ["season_id", "position_group", "metric"], "value", levels, "cutoff"
    )


def estimate_gain_quantiles(
    events: DataFrame, levels: Sequence[int] = (5, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of yards gained by each competition's passes and carries from outside the defensive third."""
    actions = flag_progressive_actions(events).filter("gain IS NOT NULL")
    return approximate_quantiles(
        actions,
        ["competition_id", "type"],
        "gain",
        levels,
        "gain",
        n_progressive="count_if(is_progressive)",
    )


def build_coverage_rollup(events: DataFrame) -> DataFrame:
    """Estimate distinct player and match counts by scope, by competition, by season and overall.

    HyperLogLog sketches are built once per scope and merged for the coarser grains, which avoids double counting.
    """
    id_columns = {"approx_players": "player_id", "approx_matches": "match_id"}
    sketches = {
        name: f"hll_sketch_agg({column}, {HLL_LOG_REGISTERS})"
        for name, column in id_columns.items()
    }
    return (
        events.groupBy(*SCOPE_KEYS)
        .agg(*aliased_columns(n_events="count(1)", **sketches))
        .cube(*SCOPE_KEYS)
        .agg(
            *aliased_columns(
                grain="get(array('scope', 'competition', 'season', 'all'), int(grouping_id()))",
                n_events="sum(n_events)",
                **{
                    name: f"hll_sketch_estimate(hll_union_agg({name}))"
                    for name in id_columns
                },
            )
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )

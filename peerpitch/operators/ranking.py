"""Peer pools and exact percentile ranks.

A percentile is 100 times the average rank divided by the number of ranked values, so 1, 2, 2, 3 give 25, 62.5, 62.5,
100. This differs from both ``percent_rank`` and ``cume_dist``. Null values are not ranked and get a null percentile.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerpitch.chart import MIN_MINUTES, Chart, Metric
from peerpitch.functions.sql import aliased_columns, literal, map_lookup
from peerpitch.keys import POOL_KEYS, SCOPE_KEYS
from peerpitch.operators.groups import Groups, top_n_per_group

# Percentile of ``value``, computed from the columns added by Groups.standings.
PERCENTILE_EXPR = "if(value IS NULL, NULL, 50D * (n_below + 1 + n_up_to) / n_ranked)"

# Value imputed for null percentiles when comparing profiles.
NEUTRAL_PERCENTILE = 50


def with_position_group(players: DataFrame, position_map: DataFrame) -> DataFrame:
    """Add ``position_group``, which is null for unmapped positions."""
    return players.join(position_map, "position", "left")


def regulars(player_seasons: DataFrame, min_minutes: float = MIN_MINUTES) -> DataFrame:
    """Filter to players with at least ``min_minutes``, regardless of position."""
    return player_seasons.filter(f"minutes >= {literal(min_minutes)}")


def pool_members(
    player_seasons: DataFrame,
    position_map: DataFrame,
    min_minutes: float = MIN_MINUTES,
    group: str | None = None,
) -> DataFrame:
    """Return players with at least ``min_minutes`` and a position group, optionally restricted to ``group``."""
    selected_positions = (
        position_map
        if group is None
        else position_map.filter(f"position_group = {literal(group)}")
    )
    return regulars(player_seasons, min_minutes).join(selected_positions, "position")


def group_into_pools(
    members: DataFrame,
    metrics: Sequence[Metric],
    *extra_cols: str,
    pool: Sequence[str] = tuple(POOL_KEYS),
) -> Groups:
    """Group members for ranking, selecting only the pool key, the metrics and ``extra_cols``."""
    return Groups.measure(
        members.selectExpr(*pool, *extra_cols, *(metric.name for metric in metrics)),
        pool,
    )


def unpivot_metrics(df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Unpivot the metric columns into ``metric`` and ``value`` rows, keeping nulls."""
    metric_names = [metric.name for metric in metrics]
    stack_args = ", ".join(f"'{name}', {name}" for name in metric_names)
    return df.selectExpr(
        f"* EXCEPT ({', '.join(metric_names)})",
        f"stack({len(metric_names)}, {stack_args}) AS (metric, value)",
    )


def with_percentile(groups: Groups) -> DataFrame:
    """Add the ``percentile`` of each row's ``value`` within its group, along with ``n_ranked`` and ``pool_size``."""
    return groups.standings("value").selectExpr(
        "* EXCEPT (n_below, n_up_to, n_rows)",
        f"{PERCENTILE_EXPR} AS percentile",
        "n_rows AS pool_size",
    )


def percentiles(pools: Groups, metrics: Sequence[Metric]) -> DataFrame:
    """Return one row per member and metric, ranked within its pool. A single sort covers all pools and metrics."""
    return with_percentile(pools.refine(unpivot_metrics(pools.rows, metrics), "metric"))


def compute_peer_percentiles(
    members: DataFrame, metrics: Sequence[Metric], *extra_cols: str
) -> DataFrame:
    """Compute player :func:`percentiles` within each competition, season and position group."""
    return percentiles(
        group_into_pools(members, metrics, "player_id", *extra_cols), metrics
    )


def metric_pivot_expr(metric: Metric, column: str) -> str:
    """Return an aggregate expression that selects ``column`` for one metric from a member's ranked rows."""
    return f"max(if(metric = '{metric.name}', {column}, NULL))"


def pivot_percentiles(
    ranked: DataFrame, metrics: Sequence[Metric], *extra_cols: str
) -> DataFrame:
    """Pivot :func:`compute_peer_percentiles` output to one row per player with ``{metric}_percentile`` columns."""
    pivot_exprs = {
        f"{metric.name}_percentile": metric_pivot_expr(metric, "percentile")
        for metric in metrics
    }
    return ranked.groupBy(*SCOPE_KEYS, "player_id", *extra_cols, "position_group").agg(
        *aliased_columns(**pivot_exprs)
    )


def build_percentile_profiles(
    ranked: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Aggregate :func:`compute_peer_percentiles` output into one ``profile`` array per player, in metric order."""
    percentile_exprs = ", ".join(
        f"coalesce({metric_pivot_expr(metric, 'percentile')}, {NEUTRAL_PERCENTILE}D)"
        for metric in metrics
    )
    return ranked.groupBy(*POOL_KEYS, "player_id").agg(
        *aliased_columns(profile=f"array({percentile_exprs})")
    )


def with_metric_details(df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Add the ``metric_order``, ``label`` and ``category_key`` of each row's ``metric``."""
    return df.selectExpr(
        "*",
        f"{map_lookup('metric', {metric.name: metric.order for metric in metrics})} AS metric_order",
        f"{map_lookup('metric', {metric.name: metric.label for metric in metrics})} AS label",
        f"{map_lookup('metric', {metric.name: metric.category_key for metric in metrics})} AS category_key",
    )


def with_chart_details(df: DataFrame, chart: Chart) -> DataFrame:
    """Add the :func:`with_metric_details` columns, plus the category's label (as ``category``) and ``color``."""
    return with_metric_details(df, chart.metrics).selectExpr(
        "*",
        f"{map_lookup('category_key', {category.key: category.label for category in chart.categories})} AS category",
        f"{map_lookup('category_key', {category.key: category.color for category in chart.categories})} AS color",
    )


def build_leaderboards(
    player_seasons: DataFrame,
    metrics: Sequence[Metric],
    top_n: int = 5,
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Return the ``top_n`` players with at least ``min_minutes`` per scope and metric, breaking ties by lowest player id."""
    metric_values = unpivot_metrics(
        regulars(player_seasons, min_minutes), metrics
    ).filter("value IS NOT NULL")
    return top_n_per_group(
        metric_values,
        [*SCOPE_KEYS, "metric"],
        ["value DESC", "player_id"],
        top_n,
        "place",
    ).selectExpr(
        *SCOPE_KEYS,
        "metric",
        "place",
        "player_id",
        "player",
        "position",
        "minutes",
        "value",
    )

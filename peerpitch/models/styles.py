"""Playing styles: k-means on percentile profiles, fitting all position groups in the same passes over the data."""

import json
from collections import defaultdict

from pyspark.sql import DataFrame

from peerpitch.functions.numbers import to_decimal
from peerpitch.functions.sql import aliased_columns, literal
from peerpitch.keys import PLAYER_SEASON_KEYS
from peerpitch.staging import materialize

N_STYLES = 4

# A group has converged once at most this fraction of its profiles would be reassigned to another cluster.
_CONVERGENCE_THRESHOLD = 0.02

# Squared distances up to this value are treated as rounding error in the mean.
_SQUARED_DISTANCE_EPSILON = 1e-18

Centroids = dict[str, list[list[float]]]


def _group_lookup_expr(values_by_group: dict, data_type: str) -> str:
    return f"from_json({literal(json.dumps(values_by_group))}, 'map<string, {data_type}>')[position_group]"


def _squared_distance_expr(centroid: str) -> str:
    return f"aggregate(zip_with(profile, {centroid}, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"


def _nearest_centroid_expr(centroids: Centroids) -> str:
    distances_expr = f"transform({_group_lookup_expr(centroids, 'array<array<double>>')}, (c, i) -> struct({_squared_distance_expr('c')}, i AS i))"
    return f"array_min({distances_expr}).i"


def _init_centroids(profiles: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Add centroids with k-means++ until each group has ``k``, or every distinct profile in it is a centroid.

    Each pass samples one profile per group from all of its profiles, weighted by squared distance to the nearest
    existing centroid. Every profile gets a hash-derived exponential variate with its weight as the rate, and the
    profile with the smallest variate is selected.
    """
    centroids = {
        group: list(group_centroids) for group, group_centroids in centroids.items()
    }
    for iteration in range(min(map(len, centroids.values()), default=0), k):
        weight_expr = f"array_min(transform({_group_lookup_expr(centroids, 'array<array<double>>')}, c -> {_squared_distance_expr('c')}))"
        uniform_expr = f"(shiftrightunsigned(xxhash64({', '.join(PLAYER_SEASON_KEYS)}, {iteration}), 11) + 0.5D) / pow(2, 53)"
        sampled = (
            profiles.selectExpr("*", f"coalesce({weight_expr}, 1) AS pull")
            .filter(f"pull > {_SQUARED_DISTANCE_EPSILON}")
            .groupBy("position_group")
            .agg(
                *aliased_columns(centre=f"min_by(profile, -ln({uniform_expr}) / pull)")
            )
        )
        for group, centroid in sampled.collect():
            centroids[group] = [*centroids.get(group, []), centroid][:k]
    return centroids


def _run_lloyd_iteration(
    profiles: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> dict[str, list]:
    """Assign profiles to ``centroids`` and return each group's clusters: size, exact mean and reassignment count."""
    n_axes = len(next(iter(centroids.values()))[0])
    mean_exprs = ", ".join(
        f"double(sum({to_decimal(f'get(profile, {axis})')})) / count(1)"
        for axis in range(n_axes)
    )
    clusters = (
        profiles.selectExpr(
            "position_group",
            "profile",
            f"{_nearest_centroid_expr(centroids)} AS cluster",
            f"{_nearest_centroid_expr(previous_centroids)} AS before",
        )
        .groupBy("position_group", "cluster")
        .agg(
            *aliased_columns(
                n_players="count(1)",
                n_moved="count_if(cluster <> before)",
                mean=f"array({mean_exprs})",
            )
        )
    )
    clusters_by_group = defaultdict(list)
    for cluster in sorted(clusters.collect()):
        clusters_by_group[cluster.position_group].append(cluster)
    return clusters_by_group


def cluster_styles(profiles: DataFrame, k: int = N_STYLES) -> DataFrame:
    """Assign each row of ``build_percentile_profiles`` a ``style`` within its position group.

    Styles are numbered from 1 by descending size. ``centre`` is the style's centroid and ``distance`` is the row's
    distance from it. Only ``k`` centroids per position group are collected to the driver, and the result is
    deterministic.
    """
    profiles = materialize(profiles)
    centroids = _init_centroids(profiles, {}, k)
    clusters = _run_lloyd_iteration(profiles, centroids, centroids) if centroids else {}
    # Every iteration that reassigns a profile lowers the sum of squares, so each group eventually converges.
    unconverged_groups = set(centroids)
    while unconverged_groups:
        means = {
            group: [cluster.mean for cluster in group_clusters]
            for group, group_clusters in clusters.items()
        }
        groups_to_reseed = {
            group
            for group in unconverged_groups
            if len(clusters[group]) < len(centroids[group])
        }
        if groups_to_reseed:
            means = _init_centroids(profiles, means, k)
        for group, group_clusters in _run_lloyd_iteration(
            profiles, means, centroids
        ).items():
            reassigned_fraction = sum(
                cluster.n_moved for cluster in group_clusters
            ) / sum(cluster.n_players for cluster in group_clusters)
            if (
                group in groups_to_reseed
                or group in unconverged_groups
                and reassigned_fraction > _CONVERGENCE_THRESHOLD
            ):
                centroids[group], clusters[group] = means[group], group_clusters
            else:
                unconverged_groups.discard(group)

    styles = {}
    for group, group_clusters in clusters.items():
        by_size = sorted(group_clusters, key=lambda cluster: -cluster.n_players)
        styles[group] = [
            {"style": by_size.index(cluster) + 1, "centre": cluster.mean}
            for cluster in group_clusters
        ]
    style_expr = f"get({_group_lookup_expr(styles, 'array<struct<style: int, centre: array<double>>>')}, {_nearest_centroid_expr(centroids)})"
    return profiles.selectExpr("*", f"{style_expr} AS own").selectExpr(
        *PLAYER_SEASON_KEYS,
        "position_group",
        "own.style",
        f"sqrt({_squared_distance_expr('own.centre')}) AS distance",
        "own.centre",
    )


def summarize_styles(style_assignments: DataFrame) -> DataFrame:
    """Return each style's centroid, its size, and its members' mean distance from the centroid."""
    return style_assignments.groupBy("position_group", "style", "centre").agg(
        *aliased_columns(n_players="count(1)", mean_distance="avg(distance)")
    )

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge is stored once, from its ``high`` node to its ``low`` node. Both steps preserve connectivity and never increase
the edge count, and together they reduce every component to a star around its smallest node in O(log^2 n) iterations.
Adjacency lists are never collected: the minimum neighbour is aggregated and joined back, so node degree is unbounded.
"""

from pyspark.sql import DataFrame

from peerpitch.functions.sql import aliased_columns
from peerpitch.staging import lookup, spill


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return lookup(edges.groupBy("high").agg(*aliased_columns(lowest="min(low)")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = edges.join(_min_neighbours(edges), "high")
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. no node with a smaller neighbour has another edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(*aliased_columns(crooked="max(is_high) AND count(1) > 1"))
        .filter("crooked")
        .isEmpty()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` that is connected to a smaller one, with the smallest connected node as its ``component``.

    ``pairs`` is a two-column edge list. Direction, duplicate edges, self-loops and null endpoints are ignored.
    """
    valid_pairs = pairs.toDF("one", "other").filter("one != other")
    edges = spill(
        valid_pairs.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _has_converged(edges):
        edges = spill(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")

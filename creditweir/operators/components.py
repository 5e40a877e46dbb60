"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in few iterations even for long chains and never increases the edge count. It only needs
each node's minimum neighbour, which is aggregated map-side regardless of the node's degree.
"""

from pyspark.sql import DataFrame

from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import lookup_join
from creditweir.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` must have two non-null columns holding the endpoints. Roots have no row of their own.
    """
    parent_edges = scratch.materialize(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    while not _is_forest_of_stars(parent_edges):
        parent_edges = scratch.materialize(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], least_parent="min(parent)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(least_parent, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    return (
        lookup_join(edges, _get_min_parents(edges), ["node"])
        .selectExpr(
            "if(parent = least_parent, node, parent) AS node", "least_parent AS parent"
        )
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    degrees = aggregate(
        endpoints, ["node"], unsettled="any(has_parent) AND count(*) > 1"
    )
    return degrees.filter("unsettled").isEmpty()

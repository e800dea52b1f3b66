"""Compute the connected components of a graph by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the number of iterations is logarithmic in the longest path. Each step
is a min aggregation and a lookup join, so a node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least

from topicweave.operators.joins import lookup_join
from topicweave.storage.versions import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted.

    `edges` is undirected and has two endpoint columns of the same type.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    oriented_edges = materialize(oriented_edges.filter("high > low"), "component-links")
    while True:
        updated_edges = materialize(
            _small_star(_large_star(oriented_edges)), "component-links"
        )
        oriented_edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return oriented_edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if it is lower."""
    return _with_least_neighbour(edges, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    return (
        _with_least_neighbour(edges, "high")
        .selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "moved OR low > least AS moved",
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def _with_least_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return lookup_join(edges, min_neighbours, {endpoint_col: "high"})

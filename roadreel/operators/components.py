"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.
(2014), "Connected Components in MapReduce and Beyond".

The number of iterations is logarithmic in component size, even for a chain. No step collects a
node's adjacency list: each is a min aggregation, partially aggregated before the shuffle, followed
by a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadreel.runtime import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the minimum ID in it.

    The minimum nodes themselves are omitted, and therefore so are isolated nodes.
    """
    oriented = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )
    edges = stage(oriented.where("node != lower").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("lower", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    parents = edges.groupBy("node").agg(F.min("lower")).toDF("lower", "parent")
    return edges.join(parents, "lower", "left").selectExpr(
        "node", "nvl(parent, lower) AS lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    parents = edges.groupBy("node").agg(F.min("lower").alias("parent"))
    return (
        edges.join(parents, "node")
        .selectExpr("IF(lower = parent, node, lower) AS node", "parent AS lower")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether each node points to at most one smaller node, which has no outgoing edge."""
    return (
        edges.selectExpr("stack(2, node, true, lower, false) AS (node, points)")
        .groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )

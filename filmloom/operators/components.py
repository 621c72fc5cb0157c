"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows logarithmically with path length, and no component is ever collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from filmloom.operators.skew import lookup_join
from filmloom.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the minimum node of its ``component``.

    The minimum node itself has no row in the output.
    """
    endpoints = greatest(*edges.columns).alias("child"), least(*edges.columns).alias(
        "parent"
    )
    directed_edges = stage(
        edges.select(*endpoints).filter("child != parent").distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = stage(_small_star(_large_star(directed_edges)))
    return directed_edges.toDF("node", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Rewire each edge from its parent to that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = lookup_join(edges, grandparents, "parent", "left", spread_by=["child"])
    return joined.select(
        "child", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined = lookup_join(edges, _min_parents(edges), "child", spread_by=["parent"])
    rewired = joined.selectExpr(
        "IF(parent = lowest, child, parent) AS child", "lowest AS parent"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one edge, pointing to a root node."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return nodes.filter("is_child = 1 AND n > 1").isEmpty()

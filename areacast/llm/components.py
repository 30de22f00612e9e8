"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node min aggregation and an equi-join, so no task collects an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areacast.llm.tables import aggregate_by_key, stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Duplicate edges, self-loops and edges with a null are ignored.
    """
    edges = edge_list.toDF("a", "b").where("a != b")
    edges = edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root", "true AS moved"
    )
    while not edges.where("moved").isEmpty():
        edges = stored(_small_star(_large_star(edges)))
    return edges.drop("moved")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "node", F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.selectExpr(
        "node", "nvl(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_edges = edges.join(_find_min_neighbours(edges), "node").selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "moved OR root != lowest AS moved",
    )
    return new_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))

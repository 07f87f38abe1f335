"""Connected components using the alternating star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.operators.joins import join_skewed
from epilake.storage.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. The iteration count is logarithmic in the path length, the edge count never
    grows, and no step collects a node's adjacency list, so a giant component is not a bottleneck.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    ).filter("node != root")
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_shortcut_edges(edges))


def _smallest_neighbour(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key)).agg(F.min("root").alias("smallest"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any (pointer jumping)."""
    joined = join_skewed(edges, _smallest_neighbour(edges, "root"), ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other lower neighbours to that neighbour."""
    joined = join_skewed(edges, _smallest_neighbour(edges, "node"), ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("points") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )

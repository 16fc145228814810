"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size, no step increases the edge count, and the edges of a
high-degree node are spread across many tasks. Each iteration is materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from tallyseal.operators.skew import with_group_totals
from tallyseal.sources.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected (node, root) edges, return each ``node`` with its component's smallest node as ``root``.

    Root nodes have no row of their own.
    """
    edges = stored(_orient_edges(edges))
    while not _is_star_forest(edges):
        edges = stored(_small_star(stored(_large_star(edges))))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return oriented.filter("node <> root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, "node", "root", {"least": F.min(least("node", "root"))}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, root)"
    )
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("root > node")
        .selectExpr("root AS node", "least AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _orient_edges(
        _with_min_neighbour(edges).selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )
    )

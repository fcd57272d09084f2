"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a pre-aggregated minimum per node and a join whose skewed partitions Spark can split,
so it handles even a node with a third of all edges. The edge count never grows, and the algorithm
converges in few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from seqfeed.operators import joins
from seqfeed.session import materialize, materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns, in either order. Self-loops and duplicate edges are ignored.
    """
    current_edges = materialize(_canonicalize_edges(edges.toDF("a", "b")))
    while True:
        n_edges, converged = _check_convergence(current_edges)
        if converged:
            return current_edges.toDF("node", "root")
        # A checkpoint would inherit the joins' size estimate, whose digit count doubles each step.
        current_edges = materialize_to_parquet(
            _small_star(materialize(_large_star(current_edges, n_edges)), n_edges),
            "links",
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    return ordered.filter("node != neighbour").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = (
        "struct(node, neighbour), struct(neighbour AS node, node AS neighbour)"
    )
    return edges.selectExpr(f"inline(array({both_directions}))")


def _find_min_neighbours(edges: DataFrame, n_edges: int) -> DataFrame:
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min("neighbour").alias("least")
    )
    # Spark splits a skewed join only if no aggregate shares its stage.
    return (
        broadcast(min_neighbours)
        if n_edges <= joins.MAX_BROADCAST_ROWS
        else materialize(min_neighbours)
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _find_min_neighbours(edges, n_edges), expr("centre = neighbour"), "left"
    )
    return joined.selectExpr("node", "coalesce(least, neighbour) AS neighbour")


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges, n_edges), expr("centre = node"))
    other_endpoint = "IF(neighbour = least, node, neighbour)"
    return _canonicalize_edges(
        joined.selectExpr(f"{other_endpoint} AS a", "least AS b")
    )


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every node with a smaller neighbour has degree one."""
    n_edges, n_unconverged = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"), count_if(expr("neighbour < node")).alias("down")
        )
        .selectExpr("coalesce(sum(down), 0)", "count_if(down > 0 AND degree > 1)")
        .first()
    )
    return n_edges, n_unconverged == 0

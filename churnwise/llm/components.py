"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.min("parent").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.where("parent > node").join(least, "node")
            .select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    moved = (edges.join(least, "node").where("parent > least")
             .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """Return ``(node, component)`` for every node of an edge; a component is its least node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every edge
    points at the least node of its component, in O(log^2 n) rounds. Neighbour minima
    are pre-aggregated before they are shuffled and hub nodes only meet in joins, which
    adaptive execution splits, so a hub with most of the edges is no single task. Each
    round is written to the shared work folder and survives lost executors. Edges with
    a null end and loops add no link (a loop's node is not returned); no edges give an
    empty table.
    """
    current = materialize(
        edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct(), "components")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = materialize(_small_star(_large_star(current)), "components")
    roots = current.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return current.select("node", F.col("parent").alias("component")).union(roots)

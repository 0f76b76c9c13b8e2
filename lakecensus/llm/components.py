"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; the root is the component's least node.

    Alternates two steps that re-hang links on the least neighbour, until
    each node hangs on its root: "large star" moves a node's larger
    neighbours, "small star" its smaller ones. Rounds grow with the logarithm
    of the longest path. Both steps are a minimum per node and a join, so a
    node with very many links is no single task's work. Links to oneself
    count as none.
    """
    tree = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    tree = tree.checkpoint()
    while not _is_star(tree):
        both = tree.union(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        tree = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = tree.groupBy("node").agg(F.min("root").alias("least"))
        moved = tree.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        tree = moved.union(least).distinct().checkpoint()
    roots = tree.select(F.col("root").alias("node"), "root").distinct()
    return tree.union(roots)


def _is_star(tree: DataFrame) -> bool:
    """Whether each node has one parent, and no parent has one itself."""
    parents = tree.select(F.col("root").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).distinct()
    nodes = tree.select("node", F.lit(0).alias("up"), F.lit(1).alias("down"))
    return parents.union(nodes).groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).where(
        "down > 1 or (up > 0 and down > 0)"
    ).isEmpty()

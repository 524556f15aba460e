"""Connected components of large graphs by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (columns a and b, long) with the smallest node it is linked with.

    Returns node and component. Each round moves every node to its smallest
    neighbour and drops the edges within a node; the smallest node of a
    component never moves, so it is the one that is left. A star around its
    smallest node takes one round, other graphs about the logarithm of their
    size. No task needs all edges of a node: minima are combined before they are
    shuffled, and joins on a much linked node can be split.
    """
    edges = stored(edges.filter("a <> b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")), "moves")
        if labels is None:
            labels = moves.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            moved = labels.join(moves, F.col("component") == F.col("a"), "left")
            labels = moved.select("node", F.coalesce("to", "component").alias("component"))
        left, right = moves.toDF("a", "to_a"), moves.toDF("b", "to_b")
        contracted = edges.join(left, "a").join(right, "b").filter("to_a <> to_b")
        ends = contracted.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        edges = stored(ends.distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stored(labels, "components")

"""Users that belong together because they share ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.plans.backfill import materialize
from convfunnel.schema import CLICK, USER


def linked_users(pairs: DataFrame, work: str) -> DataFrame:
    """Group users linked by shared clicks, directly or through others: ``user_id, group_id, users``.

    ``pairs`` holds (user, click) without NULLs. Each click ties its users to
    its smallest user instead of to each other, so a click of many users gives
    as many edges as users. Every round moves the groups to their smallest
    neighbour and drops the edges inside a group; minima combine before they are
    shuffled, and the joined tables are stored, so a much shared click can be split.
    """
    pairs = materialize(pairs.select(USER, CLICK).distinct(), f"{work}/pairs")
    shared = pairs.groupBy(CLICK).agg(F.min(USER).alias("a"), F.max(USER).alias("last")).where("a <> last")
    shared = materialize(shared.select(CLICK, "a"), f"{work}/shared")
    edges = pairs.join(shared, CLICK).select("a", F.col(USER).alias("b")).where("a <> b").distinct()
    edges = materialize(edges, f"{work}/edges-0")
    labels = pairs.select(USER, F.col(USER).alias("group_id")).distinct()
    done = 0
    while not edges.isEmpty():
        done += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        moves = materialize(nearest, f"{work}/moves-{done}")
        moved = labels.join(moves, F.col("group_id") == F.col("a"), "left")
        labels = materialize(moved.select(USER, F.coalesce("to", "group_id").alias("group_id")), f"{work}/labels-{done}")
        ends = edges.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b").where("to_a <> to_b")
        ends = ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        edges = materialize(ends.distinct(), f"{work}/edges-{done}")
    sizes = materialize(labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("users")), f"{work}/sizes")
    return labels.join(sizes, "group_id").select(USER, "group_id", "users")

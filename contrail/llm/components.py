"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.scratch import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("l")).select("l.*")
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them (``a > b`` holds)."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"),
                                          F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _tangled(links: DataFrame) -> bool:
    """Whether some node has two parents, or is a parent and a child."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
                        .alias("e")).select("e.*")
    return not (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                .where("up > 1 or (up = 1 and down = 1)").isEmpty())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the least node reachable.

    Links are undirected; repeated links, links of a node to itself and nulls
    are allowed and change nothing (a node that has only those is left out).
    Each round is two grouped minimums and joins, so a node with very many
    links is summed before the shuffle and its join can be split. Rounds grow
    with the logarithm of the longest path.
    """
    now = scratch.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                    F.least("a", "b").alias("b")).distinct())
    while _tangled(now):
        after = scratch.save(_small_star(_large_star(now)))
        scratch.discard(now)
        now = after
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))

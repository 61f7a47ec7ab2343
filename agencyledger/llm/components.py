"""Connected components of a link table, as joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.session import checkpoint_root


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang larger neighbours, then smaller ones, on the least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    up = both.where("b > a").join(least, "a").where("b != root") \
        .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    down = up.groupBy("a").agg(F.min("b").alias("root"))
    return up.join(down, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b")) \
        .unionByName(down.select("a", F.col("root").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two bigint columns ``a`` and ``b``; direction and repeats do
    not matter.  Returns ``node`` and ``root``, the smallest node of its
    component, for every node but the roots.  Rounds repeat until the links
    stop changing; each round's links are written to the checkpoint folder, so
    a lost executor never replays earlier rounds.  A node with very many links
    only meets minimum aggregates and joins whose skewed side Spark splits.
    """
    checkpoint_root(links.sparkSession)
    current = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        current = _stars(current).checkpoint()

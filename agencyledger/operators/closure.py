"""Everything that can be reached over links, with the fewest steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.session import checkpoint_root


def reachable(links: DataFrame) -> DataFrame:
    """Every pair (``lower``, ``upper``) joined by links of these columns, and its least number of ``steps``.

    Paths double in length each round, so a chain of a thousand links takes
    ten rounds.  Loops do no harm: a node in one reaches itself.  Each round is
    written to the checkpoint folder, so a lost executor repeats one round at
    most and Spark can split the join of a node that very many others reach.
    """
    checkpoint_root(links.sparkSession)
    paths = links.select("lower", "upper").dropna().distinct().withColumn("steps", F.lit(1)).checkpoint()
    seen = None
    while True:
        # A round only adds pairs or shortens them, so equal totals mean no change.
        total = paths.agg(F.count("*"), F.sum("steps")).first()
        if total == seen:
            return paths
        seen = total
        onward = paths.select(F.col("lower").alias("upper"), F.col("upper").alias("top"), F.col("steps").alias("more"))
        longer = paths.join(onward, "upper").select("lower", F.col("top").alias("upper"),
                                                    (F.col("steps") + F.col("more")).alias("steps"))
        paths = paths.unionByName(longer).groupBy("lower", "upper").agg(F.min("steps").alias("steps")).checkpoint()

"""Dense, stable row numbers over a whole table without a one-task window.

A global ``row_number().over(orderBy(...))`` moves every row to one task, and
``monotonically_increasing_id`` is neither dense nor stable.  Instead the
table is range-partitioned on the ordering key (Spark samples balanced
bounds), the range of every row is written once to the shared checkpoint
folder, rows are numbered inside each range, and each range adds the number
of rows in all earlier ranges.  The per-range counts have one row per
partition, so broadcasting them has a proven size bound.  Numbers depend only
on the ordering, not on how the input happened to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agencyledger.session import checkpoint_root


def _default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "row_no",
                start: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N (plus ``start``) in ``order``, which must be a total
    order (end it with a unique column).

    The range tags are always checkpointed: Spark seeds the range sampler
    with the id of the shuffled RDD, so two evaluations of the same range
    partitioning may choose different bounds even over the same file scan.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or _default_partitions(df)
    # The counts and the numbering must see the same ranges, so the tagged
    # rows are checkpointed once and both read that copy.
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *order_cols).withColumn("__range", F.spark_partition_id()) \
        .checkpoint(eager=True)
    counts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__range",
        F.coalesce(F.sum("__n").over(Window.orderBy("__range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    local = F.row_number().over(Window.partitionBy("__range").orderBy(*order_cols))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.withColumn("__local", local).join(F.broadcast(offsets), "__range")
    return numbered.withColumn(name, (start_col + F.col("__offset") + F.col("__local")).cast("bigint")) \
        .drop("__range", "__local", "__offset")

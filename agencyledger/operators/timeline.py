"""Which version holds on each day when versions of one key overlap.

Comparing every version of a key with every other, or walking through them in
one task, fails for a key with very many versions.  Here days are arranged in
blocks of one, two, four ... days.  Each version is put on the few largest
blocks that make up its interval, and each block keeps only its best version.
A day lies in one block of every size, so the version that holds on it is the
best one of these few blocks.  Both steps are equi-joins and aggregates that
combine before the shuffle; a key never holds more rows than there are days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agencyledger.operators.joins import join_null_safe

# All days, as text because Python writes the first year without its zeros.
FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"
# Enough doublings for every day between these two.
SIZES = 22


def _day(text: str) -> Column:
    return F.lit(text).cast("date")


def _number(day: str) -> Column:
    return F.datediff(F.col(day), _day(FIRST_DAY))


def _date(number: Column) -> Column:
    return F.date_add(_day(FIRST_DAY), number)


def _blocks_of(start: Column, end: Column) -> Column:
    """The fewest blocks that make up the days from ``start`` to before ``end``."""
    def of_size(size: Column) -> Column:
        scale = F.call_function("shiftleft", F.lit(1), size)
        first, last = F.call_function("shiftright", start + scale - 1, size), F.call_function("shiftright", end, size)
        return F.array(F.when((first < last) & (first % 2 == 1), F.struct(size.alias("size"), first.alias("block"))),
                       F.when((first < last) & (last % 2 == 1), F.struct(size.alias("size"), (last - 1).alias("block"))))
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(SIZES - 1)), of_size)))


def holding_periods(versions: DataFrame, keys: Sequence[str], start: str, end: str, order: Sequence[str],
                    values: Sequence[str]) -> DataFrame:
    """The periods in which one version, or equal ``values``, hold for a key.

    Versions are valid from ``start`` to the day before ``end``; of several
    the one with the greatest ``order`` holds.  Returns ``keys``, ``from_day``,
    ``to_day`` (the day after the last), ``values`` and ``valid_at_once`` (the
    most versions valid on one of the days).  Periods are as long as possible
    and never overlap; days without a version are in none.  Null keys count as
    equal.
    """
    keys = list(keys)
    spans = versions.select(*keys, _number(start).alias("__start"), _number(end).alias("__end"), F.struct(
        F.struct(*order).alias("order"), F.struct(*values).alias("values")).alias("__version")).where("__start < __end")
    best = spans.select(*keys, "__version", F.explode(_blocks_of(F.col("__start"), F.col("__end"))).alias("b")) \
        .groupBy(*keys, F.col("b.size").alias("__size"), F.col("b.block").alias("__block")) \
        .agg(F.max("__version").alias("__best"), F.count("*").alias("__count"))
    # Only where a version starts or ends can another one take over.
    turns = spans.select(*keys, F.explode(F.array("__start", "__end")).alias("__at")).distinct()
    blocks = turns.withColumn("__size", F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1)))) \
        .withColumn("__block", F.call_function("shiftright", F.col("__at"), F.col("__size")))
    held = join_null_safe(blocks, best, [*keys, "__size", "__block"]).groupBy(*keys, "__at") \
        .agg(F.max("__best").alias("__best"), F.sum("__count").alias("__count"))

    in_order = Window.partitionBy(*keys).orderBy("__at")
    same = F.lag("__best.values").over(in_order).eqNullSafe(F.col("__best.values")) \
        & F.lag(F.col("__best").isNotNull()).over(in_order).eqNullSafe(F.col("__best").isNotNull())
    return held.withColumn("__next", F.lead("__at").over(in_order)).withColumn("__new", (~same).cast("int")) \
        .withColumn("__run", F.sum("__new").over(in_order)).where("__best IS NOT NULL") \
        .groupBy(*keys, "__run").agg(
            F.min("__at").alias("__from"), F.max("__next").alias("__to"), F.first("__best.values").alias("__values"),
            F.max("__count").alias("valid_at_once")) \
        .select(*keys, _date(F.col("__from")).alias("from_day"), _date(F.col("__to")).alias("to_day"), "__values.*",
                "valid_at_once")

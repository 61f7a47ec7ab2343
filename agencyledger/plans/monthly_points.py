"""Rolling points of one more month, from sums kept between runs.

Points of a month end look back up to eighteen months.  Instead of reading all
credits again, each load adds its credits' sums to a table kept by month, and
a month end reads the months of its window only.  Sums of several loads simply
add up, so credits that arrive late for an earlier month need no rewrite.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.functions.temporal import is_live
from agencyledger.operators.store import APPEND, TableStore
from agencyledger.plans.points import earns_points, rolling_points

SUMS = "credit_sums"


def add_credits(store: TableStore, credits: DataFrame, periods: DataFrame, batch: str) -> bool:
    """Keep the sums of newly loaded ``credits``; a ``batch`` seen before changes nothing and gives False."""
    if store.paths(SUMS, batch):
        return False
    live = periods.where(is_live()).select("period_id", F.col("starts_on").alias("month"))
    sums = credits.where(earns_points(F.col("product"))).join(live, "period_id") \
        .groupBy("month", "position_id", "period_id", "product", "policy") \
        .agg(F.sum("value").cast(credits.schema["value"].dataType).alias("value"))
    store.write_together({SUMS: sums}, batch, {SUMS: ["month"]}, {SUMS: ["position_id"]}, APPEND)
    return True


def points_at(store: TableStore, month_end: dt.date, periods: DataFrame, brokers: DataFrame, policy_moves: DataFrame,
              legacy: DataFrame | None = None, windows: Sequence[int] = (6, 18)) -> DataFrame:
    """What :func:`rolling_points` gives for ``month_end``, from the kept sums."""
    first = F.add_months(F.lit(month_end), -max(windows))
    sums = store.read(SUMS).where((F.col("month") >= first) & (F.col("month") <= F.lit(month_end))).drop("month")
    if legacy is not None:
        legacy = legacy.where((F.col("compensation_on") >= first) & (F.col("compensation_on") < F.lit(month_end)))
    return rolling_points(sums, periods, brokers, policy_moves, legacy, windows, month_end=month_end)

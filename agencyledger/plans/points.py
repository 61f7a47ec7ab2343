"""Rolling commission points per position and period end.

For a position, period end ``E`` and window ``N`` months:

* current points: credits of live periods starting in ``[E - N months, E)``
  for the position's live version valid at ``E``, rounded to 2 places;
* both current and legacy points leave out excluded products and policies
  with a planned cancellation or reduction starting on or before the close
  date of ``E``'s month (actual close, else planned);
* legacy points (negated for concept ``NMPRODUC``) dated in
  ``[E - N months, E + dif months)``, where ``dif`` is the whole months
  (rounded down) from ``E`` back to the earliest credited period, so legacy
  points end where the new credits begin; with no credits there is no
  ``dif`` and no legacy points, so such a position scores 0;
* points = legacy + current, each missing part counting 0.

Credits are pre-aggregated per (position, period, line, policy) and each
aggregate is exploded into the ``N`` month ends it contributes to, so the
join to the period calendar is an equi-join; no pairing of every position
with every period end is ever built.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agencyledger.functions.temporal import is_live
from agencyledger.plans.common import broker_versions_at

# Products whose credits never earn points: single codes, then code patterns
# (SQL LIKE, where '_' matches any one character).
EXCLUDED_PRODUCTS = ("04_47", "04_72", "04_86", "04_80", "04_81", "04_82", "04_83", "04_84", "04_85")
EXCLUDED_PRODUCT_PATTERNS = ("37_%", "92_%", "93_%", "94_%")
# Legacy-point concept that counts negatively.
NEGATIVE_CONCEPT = "NMPRODUC"
# Movement types of planned cancellations and reductions.
CANCELLATION, REDUCTION = 3, 4

LEGACY_POINTS = T.StructType([
    T.StructField("position", T.StringType()), T.StructField("product", T.StringType()),
    T.StructField("policy", T.StringType()), T.StructField("concept", T.StringType()),
    T.StructField("points", T.DecimalType(25, 10)), T.StructField("compensation_on", T.DateType()),
])


def earns_points(product: Column) -> Column:
    """False for excluded products; NULL products are excluded too."""
    ok = ~product.isin(*EXCLUDED_PRODUCTS)
    for pattern in EXCLUDED_PRODUCT_PATTERNS:
        ok = ok & ~product.like(pattern)
    return F.coalesce(ok, F.lit(False))


def line_of(product: Column) -> Column:
    """Line code of a product: its text before ``_`` (``''`` without one)."""
    return F.when(F.instr(product, "_") > 0, F.substring_index(product, "_", 1)).otherwise(F.lit(""))


def period_ends(periods: DataFrame) -> DataFrame:
    """Month ends of the live calendar with their close date."""
    return periods.filter(is_live()).select(
        F.date_sub("ends_on", 1).alias("period_end"),
        F.coalesce("actual_close", "planned_close").alias("close_on")).distinct()


def cancelled_policies(policy_moves: DataFrame) -> DataFrame:
    """Earliest start of a planned cancellation or reduction per (line, policy).

    Lines are written as in product codes: two digits for credit, three for
    surety."""
    planned = policy_moves.filter(F.col("move_type").isin(CANCELLATION, REDUCTION) & F.col("ends_on").isNotNull())
    digits = F.when(F.col("line") == "CAUCION", 3).otherwise(2)
    return planned.groupBy(F.lpad(F.col("modality").cast("string"), digits, F.lit("0")).alias("line"),
                           F.col("policy").cast("string").alias("policy")) \
        .agg(F.min("effect_on").alias("cancel_from"))


def _with_cancellation(rows: DataFrame, cancelled: DataFrame) -> DataFrame:
    """``cancel_from`` of each row's (line, policy); of its whole line where
    the policy is NULL, as a SQL ``NOT IN`` on the pair would read it."""
    by_line = cancelled.groupBy("line").agg(F.min("cancel_from").alias("__line_from"))
    return rows.join(cancelled, ["line", "policy"], "left").join(by_line, "line", "left") \
        .withColumn("cancel_from", F.when(F.col("policy").isNull(), F.col("__line_from")).otherwise(F.col("cancel_from"))) \
        .drop("__line_from")


def _drop_cancelled(rows: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Rows without a cancellation starting by ``close_on``."""
    return _with_cancellation(rows, cancelled) \
        .filter(F.col("cancel_from").isNull() | (F.col("cancel_from") > F.col("close_on"))).drop("cancel_from")


def rolling_points(credits: DataFrame, periods: DataFrame, brokers: DataFrame, policy_moves: DataFrame,
                   legacy: DataFrame | None = None, windows: Sequence[int] = (6, 18),
                   legacy_offset: str = "before_credits", month_end: dt.date | None = None) -> DataFrame:
    """Points per (position, period end, window); of ``month_end`` alone where it is given.

    ``legacy_offset`` places the end of the legacy window: ``before_credits``
    (default) ends it where the earliest credited period begins;
    ``after_end`` reads the month distance the other way round and extends
    the window past the period end by that many months.
    """
    if legacy_offset not in ("before_credits", "after_end"):
        raise ValueError("legacy_offset is 'before_credits' or 'after_end'")
    ends = period_ends(periods)
    if month_end is not None:
        ends = ends.where(F.col("period_end") == F.lit(month_end))
    live = periods.filter(is_live()).select("period_id", F.col("starts_on").alias("period_start"))
    c = credits.filter(earns_points(F.col("product"))).join(live, "period_id") \
        .groupBy("position_id", "period_start", line_of(F.col("product")).alias("line"), "policy") \
        .agg(F.sum("value").alias("value"))
    # Policies cancelled from the same day are summed before the rows multiply
    # by the month ends they count for.
    c = _with_cancellation(c, cancelled_policies(policy_moves)).groupBy("position_id", "period_start", "cancel_from") \
        .agg(F.sum("value").alias("value"))
    widest = max(windows)
    c = c.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(widest - 1)))) \
        .withColumn("period_end", F.last_day(F.add_months("period_start", F.col("k")))).drop("k")
    c = c.join(ends, "period_end").filter(F.col("cancel_from").isNull() | (F.col("cancel_from") > F.col("close_on")))
    # The position's live version valid at the period end names it (the
    # latest one when versions overlap, so credits are never counted twice).
    named = broker_versions_at(c.select("position_id", "period_end"), brokers, "position_id", "period_end",
                               ["position"])
    c = c.join(named.filter(F.col("match_count") > 0).drop("match_count"), ["position_id", "period_end"])
    # Windows are data, not separate plans: one row per (aggregate, window).
    c = c.withColumn("months", F.explode(F.array(*[F.lit(n) for n in windows])))
    in_window = (F.col("period_start") >= F.add_months("period_end", -F.col("months"))) \
        & (F.col("period_start") < F.col("period_end"))
    per_window = c.filter(in_window).groupBy("position", "period_end", "months").agg(
        F.round(F.sum("value"), 2).alias("current_points"), F.min("period_start").alias("first_start"))
    if legacy is None:
        total = F.coalesce("current_points", F.lit(0)).cast(T.DecimalType(25, 4))
        return per_window.select("position", "period_end", "months", "current_points",
                                 F.lit(None).cast(T.DecimalType(38, 10)).alias("legacy_points"),
                                 total.alias("points"))
    lg = legacy.filter(earns_points(F.col("product"))).select(
        "position", line_of(F.col("product")).alias("line"),
        F.col("policy").cast("string").alias("policy"), "compensation_on",
        F.when(F.col("concept") == NEGATIVE_CONCEPT, -F.col("points")).otherwise(F.col("points")).alias("points"))
    dif = F.floor(F.months_between("first_start", "period_end")).cast("int")
    if legacy_offset == "after_end":
        dif = -dif
    windows_df = per_window.withColumn("legacy_until", F.add_months("period_end", dif)).join(ends, "period_end")
    lg = lg.join(windows_df.select("position", "period_end", "months", "first_start", "legacy_until", "close_on"),
                 "position")
    lg = lg.filter((F.col("compensation_on") >= F.add_months("period_end", -F.col("months")))
                   & (F.col("compensation_on") < F.col("legacy_until")))
    lg = _drop_cancelled(lg, cancelled_policies(policy_moves)).groupBy("position", "period_end", "months") \
        .agg(F.round(F.sum("points"), 2).alias("legacy_points"))
    # Positions with legacy points but no credits in a window still get a
    # row, worth 0: without credits there is no legacy window either.
    keys = ["position", "period_end", "months"]
    legacy_keys = legacy.filter(earns_points(F.col("product"))).select("position", "compensation_on").distinct() \
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(widest)))) \
        .withColumn("period_end", F.last_day(F.add_months("compensation_on", F.col("k")))) \
        .join(ends.select("period_end"), "period_end") \
        .withColumn("months", F.explode(F.array(*[F.lit(n) for n in windows]))) \
        .filter((F.col("compensation_on") >= F.add_months("period_end", -F.col("months")))
                & (F.col("compensation_on") < F.col("period_end"))).select(*keys)
    every = per_window.select(*keys).unionByName(legacy_keys).distinct()
    out = every.join(per_window, keys, "left").join(lg, keys, "left")
    total = (F.coalesce("legacy_points", F.lit(0)) + F.coalesce("current_points", F.lit(0))).cast(T.DecimalType(25, 4))
    return out.select("position", "period_end", "months", "current_points", "legacy_points", total.alias("points"))

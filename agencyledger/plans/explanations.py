"""Why amounts differ: settlements from their lines, a month's commission from the last one's."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.functions.temporal import is_live
from agencyledger.plans.audits import reconcile_totals
from agencyledger.session import ship_package

EXPLAINED, UNEXPLAINED, OPEN = "explained", "unexplained", "open"
# Up to this many lines every set of them is considered.
ALL_SETS = 30


def _sums(amounts: Sequence[tuple[int, int]]) -> dict[int, tuple[int, ...]]:
    """Every sum of some of the (line number, amount) pairs, with the fewest lines that give it."""
    found = {0: ()}
    for line, amount in amounts:
        for total, lines in list(found.items()):
            known = found.get(total + amount)
            if known is None or len(known) > len(lines) + 1:
                found[total + amount] = (*lines, line)
    return found


def lines_adding_up(amounts: Sequence[tuple[int, int]], target: int) -> list[int] | None:
    """The fewest lines whose amounts add up to ``target``, or None.

    Half of the lines give at most 2**15 sums, and each is looked up among
    those of the other half.  Beyond ``ALL_SETS`` lines only single lines and
    pairs are tried.
    """
    if len(amounts) <= ALL_SETS:
        half = len(amounts) // 2
        left, right = _sums(amounts[:half]), _sums(amounts[half:])
        sets = [lines + right[target - total] for total, lines in left.items() if target - total in right]
        return sorted(min(sets, key=len)) if sets else None
    seen: dict[int, int] = {}
    pair = None
    for line, amount in amounts:
        if amount == target:
            return [line]
        if pair is None and target - amount in seen:
            pair = sorted([seen[target - amount], line])
        seen.setdefault(amount, line)
    return pair


def _explain(batches):
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            amounts = [(line["line_no"], int(line["amount"].scaleb(10))) for line in row["lines"]]
            found = lines_adding_up(amounts, -int(row["difference"].scaleb(10)))
            missing = OPEN if len(amounts) > ALL_SETS else UNEXPLAINED
            rows.append((EXPLAINED if found else missing, len(found) if found else None, found))
        outcome, count, lines = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("settlement_id"), batch.column("difference"), pa.array(outcome, pa.string()),
             pa.array(count, pa.int32()), pa.array(lines, pa.list_(pa.int64()))],
            ["settlement_id", "difference", "outcome", "line_count", "line_nos"])


def explain_settlement_gaps(settlements: DataFrame) -> DataFrame:
    """The fewest lines that account for the difference between a settlement and its lines.

    One row per settlement whose amount is not the sum of its lines.  Without
    the lines in ``line_nos`` both agree exactly.  Lines without an amount play
    no part.  ``outcome`` is ``explained``, ``unexplained`` or, beyond
    ``ALL_SETS`` lines, ``open`` when no line or pair of lines explains it.
    """
    ship_package(settlements.sparkSession)
    used = F.transform(F.filter(F.coalesce("lines", F.array()), lambda line: line["amount"] != 0), lambda line: F.struct(
        line["line_no"].cast("bigint").alias("line_no"), line["amount"].cast("decimal(25,10)").alias("amount")))
    totals = reconcile_totals(settlements.withColumn("used", used), keep=["used"])
    return totals.where("difference != 0").select("settlement_id", "difference", F.col("used").alias("lines")) \
        .mapInArrow(_explain, "settlement_id bigint, difference decimal(25,10), outcome string, line_count int, "
                              "line_nos array<bigint>")


def explain_commission_changes(credits: DataFrame, periods: DataFrame) -> DataFrame:
    """How each position's monthly commission came to differ from the month before.

    One row per month, position and currency with credits in the month or the
    one before, up to the last month with credits.  ``gained`` is what policies
    new this month bring, ``lost`` what those gone since brought, ``kept`` the
    change in policies present in both, ``other`` that in credits without a
    policy; the four add up to ``current - previous``.
    """
    months = periods.where(is_live()).select("period_id", F.trunc("starts_on", "month").alias("month"))
    who = ["month", "position_id", "currency"]
    amounts = credits.join(months, "period_id").groupBy(*who, "policy").agg(F.sum("commission").alias("amount"))
    none = F.lit(None).cast("decimal(35,10)")
    both = amounts.select(*who, "policy", F.col("amount").alias("now"), none.alias("before")).unionByName(
        amounts.select(F.add_months("month", 1).alias("month"), *who[1:], "policy", none.alias("now"),
                       F.col("amount").alias("before")))
    policies = both.groupBy(*who, "policy").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    now, before, named = F.col("now"), F.col("before"), F.col("policy").isNotNull()
    change = F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))
    parts = {"current": now, "previous": before, "gained": F.when(named & before.isNull(), now),
             "lost": F.when(named & now.isNull(), -before),
             "kept": F.when(named & now.isNotNull() & before.isNotNull(), change), "other": F.when(~named, change)}
    last = amounts.select(F.max("month")).scalar()
    return policies.where(F.col("month") <= last).groupBy(*who).agg(
        *[F.coalesce(F.sum(part), F.lit(0)).cast("decimal(38,10)").alias(name) for name, part in parts.items()])

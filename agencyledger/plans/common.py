"""Lookups shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agencyledger.functions.temporal import is_live
from agencyledger.operators.asof import resolve_requests

# Credit-name patterns of the commission statement: new business and renewal.
NEW_BUSINESS_PATTERN = "CD_%_Comision_Emision%"
RENEWAL_PATTERN = "CD_%_Comision_Renovacion%"


def live_periods(periods: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Live period rows, optionally restricted to the given names."""
    live = periods.filter(is_live())
    if names:
        live = live.filter(F.col("name").isin(list(names)))
    return live


def credits_in_periods(credits: DataFrame, periods: DataFrame,
                       names: Sequence[str] | None = None) -> DataFrame:
    """Credits of live periods (chosen names), with ``period_name`` and
    ``period_start``.  The period calendar is a small fixed dimension."""
    p = live_periods(periods, names).select(
        F.col("period_id"), F.col("name").alias("period_name"), F.col("starts_on").alias("period_start"))
    return credits.join(p, "period_id")


def version_condition(day: Column, p: str) -> Column:
    """A live dimension row valid on ``day``; ``p`` prefixes its columns."""
    return is_live(F.col(p + "removed_on")) & (F.col(p + "valid_from") <= day) & (day < F.col(p + "valid_to"))


def broker_versions_at(requests: DataFrame, brokers: DataFrame, key: str, day: str,
                       values: Sequence[str], dim_key: str = "position_id") -> DataFrame:
    """The live broker version of each ``(key, day)`` request valid on that day;
    several valid versions resolve to the latest ``valid_from``, then the
    highest ``version_id``.  One row per distinct request."""
    return resolve_requests(requests, brokers, [(key, dim_key)], day,
                            values=list(values), order=["valid_from", "version_id"],
                            condition=version_condition)


def latest_share(assignments: DataFrame) -> DataFrame:
    """Per ``(txn_id, position)`` the share of the highest ``set_no``; equal
    set numbers resolve to the larger share so the pick is deterministic."""
    return assignments.groupBy("txn_id", "position").agg(
        F.max_by(F.col("share"), F.struct(F.col("set_no"), F.col("share"))).alias("share"))

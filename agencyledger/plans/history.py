"""Positions and special rates through time, and the sales hierarchy at any depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agencyledger.functions.temporal import is_live, role_active_on
from agencyledger.operators.closure import reachable
from agencyledger.operators.timeline import FIRST_DAY, LAST_DAY, holding_periods
from agencyledger.plans.lookups import versions_at
from agencyledger.session import checkpoint_root

RATE_KEY = ["modality", "policy", "broker", "subcode"]
LINE = ["modality", "policy", "bond", "policy_year", "broker", "subcode", "starts_on", "ends_on"]
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def broker_timeline(brokers: DataFrame) -> DataFrame:
    """Live versions of every position, cut so that one version holds on each day.

    The latest start holds, then the highest version id.  ``overlapped`` marks
    periods with a day on which another live version was valid too.
    """
    live = brokers.where(is_live())
    found = holding_periods(live, ["position_id"], "valid_from", "valid_to", ["valid_from", "version_id"],
                            ["version_id"])
    return found.select("position_id", F.col("from_day").alias("valid_from"), F.col("to_day").alias("valid_to"),
                        "version_id", (F.col("valid_at_once") > 1).alias("overlapped"))


def sales_tree(brokers: DataFrame, relations: DataFrame, day) -> DataFrame:
    """Everyone above each position on ``day``, however many levels up.

    Directly above a position are its manager, while the manager's role is
    active, and its superiors in ``relations`` (``position_id``,
    ``superior_id``).  Only positions with a version on ``day`` take part.
    ``level`` is the least number of steps.  A position in a loop has itself
    above it; ``in_loop`` says whether the superior is one.
    """
    current = versions_at(brokers, day)
    managers = current.where(role_active_on(day)).select(F.col("position_id").alias("manager_id"))
    managed = current.join(managers, "manager_id").select("position_id", F.col("manager_id").alias("superior_id"))
    known = current.select("position_id")
    related = relations.join(known, "position_id", "left_semi") \
        .join(known.select(F.col("position_id").alias("superior_id")), "superior_id", "left_semi")
    links = managed.unionByName(related.select("position_id", "superior_id"))
    paths = reachable(links.toDF("lower", "upper"))
    loops = paths.where("lower = upper").select("upper", F.lit(True).alias("looped"))
    titles = current.select(F.col("position_id").alias("upper"), F.col("title").alias("superior_title"))
    return paths.join(titles, "upper").join(loops, "upper", "left").select(
        F.col("lower").alias("position_id"), F.col("upper").alias("superior_id"), F.col("steps").alias("level"),
        "superior_title", F.coalesce("looped", F.lit(False)).alias("in_loop"))


def read_dated_rates(rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Special rates whose dates can be read, and those kept apart with a ``reason``.

    ``starts_on`` and ``ends_on`` are text, YYYY-MM-DD.  A blank end means
    none; anything else that is no date is an error, never read as blank.
    """
    def day(name: str) -> Column:
        return F.when(F.col(name).rlike(ISO_DAY), F.col(name).try_cast("date"))
    blank = F.trim(F.coalesce("ends_on", F.lit(""))) == ""
    reason = F.when(day("starts_on").isNull(), "unreadable start") \
        .when(~blank & day("ends_on").isNull(), "unreadable end")
    judged = rates.withColumn("reason", reason)
    good = judged.where("reason IS NULL").drop("reason") \
        .withColumns({"starts_on": day("starts_on"), "ends_on": F.when(blank, F.lit(LAST_DAY).cast("date")).otherwise(day("ends_on"))})
    return good, judged.where("reason IS NOT NULL")


def special_rates_over_time(portfolio: DataFrame, rates: DataFrame) -> DataFrame:
    """Active lines of ``portfolio`` cut into periods with the special rates valid in each.

    ``rates`` are dated rates as :func:`read_dated_rates` returns them.  A line
    stays as it was outside the dates of a rate.  Of several rates the latest
    start holds, then the highest rates.  Rates are null where none applies;
    the periods of a line cover it without gap or overlap.
    """
    checkpoint_root(portfolio.sparkSession)
    lines = portfolio.where((F.col("active") == 1) & (F.col("starts_on") < F.col("ends_on"))).select(*LINE).distinct()
    # Under all dated rates lies one without rates that is always valid.
    always = rates.select(*RATE_KEY).distinct().select(
        *RATE_KEY, F.lit(FIRST_DAY).cast("date").alias("begins"), F.lit(LAST_DAY).cast("date").alias("ends"), F.lit(False).alias("dated"),
        *[F.lit(None).cast(rates.schema[name].dataType).alias(name) for name in ("new_rate", "renewal_rate")])
    dated = rates.select(*RATE_KEY, F.col("starts_on").alias("begins"), F.col("ends_on").alias("ends"),
                         F.lit(True).alias("dated"), "new_rate", "renewal_rate")
    periods = holding_periods(dated.unionByName(always), RATE_KEY, "begins", "ends",
                              ["dated", "begins", "new_rate", "renewal_rate"], ["new_rate", "renewal_rate"]) \
        .select(*[F.col(k).alias("rate_" + k) for k in RATE_KEY], "from_day", "to_day", "new_rate", "renewal_rate") \
        .checkpoint()  # a written table, so that Spark can split a policy with very many lines
    applies = (F.col("from_day") < F.col("ends_on")) & (F.col("to_day") > F.col("starts_on"))
    for key in RATE_KEY:
        applies = applies & (F.col(key) == F.col("rate_" + key))
    return lines.join(periods, applies, "left").select(
        *LINE, F.greatest("starts_on", "from_day").alias("from_day"), F.least("ends_on", "to_day").alias("to_day"),
        F.col("new_rate").cast("decimal(25,10)"), F.col("renewal_rate").cast("decimal(25,10)"))

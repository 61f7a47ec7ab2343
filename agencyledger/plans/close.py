"""The month-end close as one job.

Check the loads, diagnose the receipts that found no portfolio line, repair
the portfolio, replay those receipts against the repaired portfolio, then
report and keep the month's commission statement.  The repaired portfolio
and the statement partition are written; the job returns a summary with one
row per (step, item) and its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.functions.temporal import is_live
from agencyledger.operators.store import TableStore
from agencyledger.plans import audits, maintenance, reports
from agencyledger.plans.repair import repair_portfolio
from agencyledger.session import checkpoint_root
from agencyledger.streaming.load_control import LOAD_ERROR, LOADING, load_readiness


def replay_matches(receipts: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Each replayed receipt with ``matched``: an active portfolio line with
    its key (policy and year for credit, policy and bond for surety) and
    its effect date exists."""
    active = portfolio.filter(F.col("active") == 1)
    credit_keys = active.select("policy", "policy_year", "effect_on").distinct().withColumn("__c", F.lit(True))
    surety_keys = active.select("policy", "bond", "effect_on").distinct().withColumn("__s", F.lit(True))
    r = receipts.join(credit_keys, ["policy", "policy_year", "effect_on"], "left") \
        .join(surety_keys, ["policy", "bond", "effect_on"], "left")
    matched = F.when(F.col("is_surety"), F.coalesce(F.col("__s"), F.lit(False))) \
        .otherwise(F.coalesce(F.col("__c"), F.lit(False)))
    return r.select("id", matched.alias("matched"))


def month_end_close(store: TableStore, statements: TableStore, receipt_moves: DataFrame, portfolio: DataFrame,
                    portfolio_moves: DataFrame, credits: DataFrame, periods: DataFrame,
                    transactions: DataFrame, brokers: DataFrame, assignments: DataFrame,
                    period_name: str, file_arrivals: DataFrame, start=None, end=None) -> DataFrame:
    """Run the close of ``period_name`` and return its summary.

    Only receipts with a data date from ``start`` to ``end`` are diagnosed and
    repaired; by default the period's own first and last day.
    """
    if start is None and end is None:
        start, end = periods.filter(is_live() & (F.col("name") == period_name)) \
            .agg(F.min("starts_on"), F.date_sub(F.max("ends_on"), 1)).first()
    days = load_readiness(file_arrivals)
    days = days.filter(F.col("day") >= F.lit(start)) if start is not None else days
    days = days.filter(F.col("day") <= F.lit(end)) if end is not None else days
    # The diagnosis feeds the repair, the replay and the summary: compute it
    # once and cut its lineage in the shared checkpoint folder.
    checkpoint_root(store.spark)
    diagnosis = audits.diagnose_unmatched_detail(receipt_moves, portfolio, start, end).checkpoint()
    repaired, changes = repair_portfolio(portfolio, diagnosis, portfolio_moves)
    store.write_together({"portfolio": repaired, "portfolio_changes": changes}, tag=period_name)
    repaired = store.read("portfolio", period_name)
    replay = replay_matches(diagnosis, repaired)
    rows = reports.commission_statement_lineage(credits, periods, transactions, brokers, assignments, [period_name])
    kept = maintenance.materialize_period(statements, rows, period_name)

    def step(name: str, df: DataFrame, item) -> DataFrame:
        return df.groupBy(item.alias("item")).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("step"), "item", "rows")

    return step("load_days", days, F.when(~F.col("state").isin(LOADING, LOAD_ERROR), "complete").otherwise("incomplete")) \
        .unionByName(step("diagnosis", diagnosis, F.col("reason"))) \
        .unionByName(step("repair", store.read("portfolio_changes", period_name), F.col("action"))) \
        .unionByName(step("replay", replay, F.when(F.col("matched"), "matched").otherwise("unmatched"))) \
        .unionByName(step("statement", kept, F.col("commission_type")))

"""Diagnose, repair and replay: the repairable receipts match afterwards."""

from __future__ import annotations

from pyspark.sql import functions as F

from agencyledger.plans import audits
from agencyledger.plans.close import replay_matches
from agencyledger.plans.repair import repair_portfolio
from agencyledger.sources.tables import Tables


def test_repair_clears_repairable_receipts(spark, sf001):
    t = Tables(spark, sf001)
    diagnosis = audits.diagnose_unmatched_detail(t.receipt_moves, t.portfolio).cache()
    repaired, changes = repair_portfolio(t.portfolio, diagnosis, t.portfolio_moves)
    replay = replay_matches(diagnosis, repaired)
    inserted = changes.filter(F.col("action") == "insert").select("policy", "policy_year", "effect_on").distinct()
    credit = diagnosis.filter(~F.col("is_surety"))
    cancelled = credit.filter(F.col("reason") == audits.CANCELLED).select("id")
    fixable = credit.filter(F.col("reason").isin(audits.NO_POLICY, audits.DATE_MISMATCH)) \
        .join(inserted, ["policy", "policy_year", "effect_on"], "left_semi").select("id")
    repairable = cancelled.unionByName(fixable).distinct()
    assert repairable.count() > 0
    unmatched = repairable.join(replay.filter(~F.col("matched")), "id", "left_semi")
    assert unmatched.count() == 0
    # Repairs never lose a portfolio row: inserts are added, others updated.
    assert repaired.count() == t.portfolio.count() + changes.filter(F.col("action") == "insert").count()
    diagnosis.unpersist()


def test_lookups_keep_the_fact_count(spark, odd):
    from agencyledger.plans import lookups, reports
    t = Tables(spark, odd)
    assert lookups.as_of_position(t.credits, t.periods, t.brokers).count() == t.credits.count()
    assert lookups.position_by_code(t.assignments, t.transactions, t.brokers).count() == t.assignments.count()
    assert lookups.business_unit_of(t.assignments, t.brokers, "2024-06-30").count() == \
        t.assignments.select("position").distinct().count()
    statement = reports.commission_statement(t.credits, t.periods, t.transactions, t.brokers, t.assignments)
    assert statement.count() == statement.select("credit_id").distinct().count()

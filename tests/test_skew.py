"""A key holding a third of all rows: results stay exact and the heavy
aggregations combine map-side before the shuffle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import oracle
from agencyledger.plans import audits, reports
from agencyledger.plans.sql import statement
from agencyledger.sources.tables import Tables, table_path

HOT_OPERATION = "01299000001"


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    """A copy of the tables whose receipt feed gives one policy a third of its
    rows (the added rows are copies of real receipts under new ids, moved to
    that policy); the other tables are the same files."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    moves = Tables(spark, sf001).receipt_moves
    top = moves.agg(F.max("id")).first()[0]
    extra = moves.filter(F.col("operation_code").isNotNull()).limit(moves.count() // 2) \
        .withColumn("id", F.col("id") + top) \
        .withColumn("operation_code", F.lit(HOT_OPERATION)) \
        .withColumn("receipt_no", F.concat(F.lit("H"), F.col("receipt_no")))
    moves.unionByName(extra).write.parquet(table_path(folder, "receipt_moves"))
    for name in ("portfolio", "brokers", "periods", "credits", "transactions", "assignments"):
        os.symlink(table_path(sf001, name), table_path(folder, name))
    return folder


def test_hot_policy_holds_a_third(spark, skewed):
    moves = Tables(spark, skewed).receipt_moves
    hot = moves.filter(F.col("operation_code") == HOT_OPERATION).count()
    assert hot * 3 >= moves.count()


@pytest.mark.parametrize("name", ["policy_receipt_balance", "diagnose_unmatched_receipts", "movement_mix"])
def test_results_stay_exact(spark, skewed, name):
    from agencyledger.plans import runs
    df = getattr(runs, "run_" + name)(spark, skewed)
    oracle.assert_same(df, oracle.duck(skewed), statement(name))


def test_heavy_aggregations_combine_before_the_shuffle(spark, skewed):
    t = Tables(spark, skewed)
    plans = [
        reports.policy_receipt_balance(reports.current_receipts(
            t.receipt_moves.select("operation_code", "bond", "receipt_no", "move_no", "levy_code", "risk_code",
                                   "move_type", "id", "amount", "data_date"))),
        audits.diagnose_unmatched(t.receipt_moves, t.portfolio),
        reports.movement_mix(t.receipt_moves),
    ]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan
        assert "Window" not in plan


@pytest.fixture()
def large_tables(spark):
    """Settings under which small tables are joined like large ones: nothing is broadcast, little is skewed."""
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    for key, value in small.items():
        spark.conf.set(key, value)
    yield
    for key in small:
        spark.conf.unset(key)


def test_a_hot_policy_is_split_over_tasks(spark, sf001, large_tables):
    """Every portfolio audit and the diagnosis, with one policy holding half of the portfolio, moves and receipts."""
    t = Tables(spark, sf001)

    def half_hot(rows, **values):
        hot = rows
        for name, value in values.items():
            hot = hot.withColumn(name, F.lit(value).cast(rows.schema[name].dataType))
        return spark.createDataFrame(rows.unionByName(hot).repartition(4).toPandas(), rows.schema).repartition(4)
    portfolio = half_hot(t.portfolio.drop("holder_name"), policy=99000001, policy_year=2024, line="CREDITO", bond=0)
    moves = half_hot(t.portfolio_moves.drop("holder_name"), policy=98000001, line="CREDITO", move_type=2)
    receipts = half_hot(t.receipt_moves.drop("holder_name"), operation_code=HOT_OPERATION, policy_year=2024,
                        status="NO_CARTERA")
    for audit in (audits.duplicate_portfolio(portfolio), audits.subcode_conflicts(portfolio),
                  audits.sole_broker_not_principal(portfolio), audits.orphan_renewals(moves, portfolio, "2023-01-01"),
                  audits.diagnose_unmatched(receipts, portfolio)):
        audit.collect()
        assert "skew=true" in audit._jdf.queryExecution().executedPlan().toString()

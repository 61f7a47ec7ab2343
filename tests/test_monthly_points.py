"""Points from sums kept month by month equal those computed from all credits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from agencyledger.operators.store import TableStore
from agencyledger.plans import monthly_points, points, runs
from agencyledger.sources.tables import Tables


def test_every_month_equals_the_whole_computation(spark, sf0001, tmp_path):
    """Some credits arrive a month late, and one load is repeated."""
    t = Tables(spark, sf0001)
    whole = points.rolling_points(t.credits, t.periods, t.brokers, t.portfolio_moves, t.legacy_points).collect()
    month = t.credits.join(t.periods.select("period_id", "starts_on"), "period_id")
    late = F.col("credit_id") % 10 == 0
    loaded = month.withColumn("loaded_on", F.when(late, F.add_months("starts_on", 1)).otherwise(F.col("starts_on"))).drop("starts_on")
    store = TableStore(spark, str(tmp_path / "kept"))
    assert monthly_points.add_credits(store, loaded.where("loaded_on < '2024-10-01'"), t.periods, "start")
    for number in (10, 11, 12):
        new = loaded.where(F.col("loaded_on") == F.lit(dt.date(2024, number, 1)))
        assert monthly_points.add_credits(store, new, t.periods, f"load {number}")
        assert not monthly_points.add_credits(store, new, t.periods, f"load {number}")
        # The month before is complete now that its late credits are in.
        end = dt.date(2024, number, 1) - dt.timedelta(days=1)
        found = monthly_points.points_at(store, end, t.periods, t.brokers, t.portfolio_moves, t.legacy_points).collect()
        want = [row for row in whole if row["period_end"] == end]
        assert want and sorted(found, key=str) == sorted(want, key=str)


def test_job_gives_the_latest_month(spark, sf0001):
    found = runs.run_rolling_points_update(spark, sf0001)
    whole = runs.run_rolling_points(spark, sf0001).where("period_end = '2024-12-31'")
    assert found.schema == whole.schema and sorted(found.collect(), key=str) == sorted(whole.collect(), key=str)

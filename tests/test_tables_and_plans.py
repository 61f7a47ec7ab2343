"""Versioned writes, the stream across a restart, and the shape of the plans."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from agencyledger.functions.temporal import LIVE_UNTIL
from agencyledger.operators.store import TableStore
from agencyledger.plans import loading, maintenance, runs
from agencyledger.sources.tables import Tables
from agencyledger.streaming import load_control


def multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_snapshot_is_kept_once_per_day(spark, sf0001, workdir):
    store = TableStore(spark, workdir)
    portfolio = Tables(spark, sf0001).portfolio
    cols = ["policy", "bond", "policy_year", "broker", "subcode", "active"]
    first = maintenance.snapshot_table(store, "portfolio", portfolio, "2024-12-31")
    changed = portfolio.filter(F.col("active") == 1)
    again = maintenance.snapshot_table(store, "portfolio", changed, "2024-12-31")
    assert multiset(again, cols) == multiset(portfolio, cols) == multiset(first, cols)


def test_restore_from_missing_copy_changes_nothing(spark, sf0001, workdir):
    store = TableStore(spark, workdir)
    portfolio = Tables(spark, sf0001).portfolio
    store.write("portfolio", portfolio)
    before = store.find("portfolio")
    with pytest.raises(FileNotFoundError):
        maintenance.restore_snapshot(store, "portfolio", "1999-01-01")
    assert store.find("portfolio") == before


def test_archive_conserves_rows(spark, sf0001, workdir):
    moves = Tables(spark, sf0001).receipt_moves
    out = loading.archive_receipt_versions(TableStore(spark, workdir), moves, 7)
    assert out.count() == moves.count() == out.select("id").distinct().count()
    assert out.filter((F.col("place") == "history") & (F.col("archived_by") != 7)).count() == 0


def test_receipt_ingest_is_idempotent(spark, sf0001, workdir):
    feed = Tables(spark, sf0001).receipt_moves
    store = TableStore(spark, workdir)
    once = loading.ingest_receipt_feed(store, feed)
    cols = ["id", "amount", "status"]
    first = multiset(once["receipts_current"], cols)
    twice = loading.ingest_receipt_feed(store, feed)
    assert multiset(twice["receipts_current"], cols) == first
    total = sum(t.count() for t in twice.values())
    assert total == feed.count()


def test_stream_equals_batch_across_restart(spark, sf0001, workdir):
    events = Tables(spark, sf0001).file_arrivals
    ids = sorted(r[0] for r in events.select("arrival_id").collect())
    middle = ids[len(ids) // 2]
    source, state, out = (os.path.join(workdir, x) for x in ("source", "state", "out"))
    events.filter(F.col("arrival_id") <= middle).coalesce(1).write.mode("append").parquet(source)
    load_control.load_readiness_stream(spark, source, state, out)
    time.sleep(1.1)
    events.filter(F.col("arrival_id") > middle).coalesce(1).write.mode("append").parquet(source)
    time.sleep(1.1)
    events.filter(F.col("arrival_id") <= ids[3]).coalesce(1).write.mode("append").parquet(source)
    load_control.load_readiness_stream(spark, source, state, out)
    cols = ["unit", "day", "state", "file_count", "files", "last_arrival_id"]
    streamed = sorted((r.unit, r.day, r.state, r.file_count, tuple(r.files), r.last_arrival_id)
                      for r in load_control.read_day_states(spark, out).select(*cols).collect())
    batch = sorted((r.unit, r.day, r.state, r.file_count, tuple(r.files), r.last_arrival_id)
                   for r in load_control.load_readiness(events).select(*cols).collect())
    assert streamed == batch
    assert load_control.read_out_of_order(spark, out).count() == 4


BATCH_JOBS = [
    "commission_statement", "service_income_report", "other_concepts_report", "direct_channel_report",
    "uncredited_transactions", "policy_receipt_balance", "diagnose_unmatched_receipts", "duplicate_portfolio",
    "orphan_renewals", "brokers_without_plan", "as_of_position", "position_by_code", "resolve_rate",
    "manager_chain", "run_cutoff", "audit_company_ids", "load_readiness", "rolling_points", "table_diff",
    "participant_directory", "settlement_detail",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_stay_in_the_jvm_without_cartesian_joins(spark, sf0001, name):
    df = getattr(runs, "run_" + name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_statement_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    df = runs.run_commission_statement(spark, sf0001, ["Junio 2024"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    credits_scan = [line for line in plan.splitlines() if "credits.parquet" in line or "ReadSchema: struct<credit_id" in line]
    assert "PushedFilters" in plan
    assert "ReadSchema: struct<credit_id:bigint,txn_id:bigint,period_id:bigint,position_id:bigint" in plan \
        or any("credit_id" in line for line in credits_scan)
    # The period name filter reaches the calendar scan.
    assert "EqualTo(name,Junio 2024)" in plan or "In(name, [Junio 2024])" in plan


def test_append_adds_a_folder_without_rewriting(spark, workdir):
    store = TableStore(spark, workdir)
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    store.write("t", first)
    base_path = store.find("t")
    after = maintenance.append_rows(store, "t", spark.createDataFrame([("b", 2)], "v string, id long"), first.schema)
    assert sorted(tuple(r) for r in after.collect()) == [(1, "a"), (2, "b")]
    assert store.find("t") == base_path and len(store.paths("t")) == 2
    store.write("t", first)
    assert store.read("t").count() == 1


def test_replace_by_key_and_migrate(spark):
    df = spark.createDataFrame([(1, "a", 10), (1, "b", 11), (2, "a", 12)], "k long, s string, v int")
    incoming = spark.createDataFrame([(1, "a", 99)], "k long, s string, v int")
    out = sorted(tuple(r) for r in maintenance.replace_by_key(df, incoming, ["k", "s"]).collect())
    assert out == [(1, "a", 99), (1, "b", 11), (2, "a", 12)]
    from pyspark.sql import types as T
    moved = maintenance.migrate_schema(df, add={"w": T.StringType()}, drop=["v"], rename={"s": "code"})
    assert moved.columns == ["k", "code", "w"]


def test_route_rejects_and_allocate_ids(spark):
    rows_df = spark.createDataFrame([(1, "x"), (2, None), (3, "")], "n long, code string")
    ok, bad = loading.route_rejects(rows_df, {"no_code": F.col("code").isNull(), "blank": F.col("code") == ""})
    assert [r["n"] for r in ok.collect()] == [1]
    assert sorted((r["n"], tuple(r["reasons"]), r["prestage_status"], r["stage_status"]) for r in bad.collect()) \
        == [(2, ("no_code",), 3, 1), (3, ("blank",), 3, 1)]
    existing = spark.createDataFrame([(41,), (7,)], "stage_id long")
    got = sorted((r["n"], r["stage_id"]) for r in loading.allocate_ids(rows_df, ["n"], "stage_id", existing).collect())
    assert got == [(1, 42), (2, 43), (3, 44)]


def test_movement_ingest_appends_new_and_merges_earlier_copies(spark, workdir):
    import datetime as dt
    from agencyledger.sources.schemas import PORTFOLIO_MOVES

    def move(policy, batch, created):
        values = dict(policy=policy, line="CREDITO", data_date=dt.date(2024, 1, 1), move_type=1, modality=4,
                      broker="7", country=1, effect_on=dt.date(2024, 1, 1), batch_name=batch,
                      created_at=dt.datetime(2024, 1, 1, created), status="OK")
        return tuple(values.get(f.name) for f in PORTFOLIO_MOVES.fields)

    store = TableStore(spark, workdir)
    loading.ingest_portfolio_moves(store, spark.createDataFrame([move(1, "B1", 5), move(2, "B1", 5)], PORTFOLIO_MOVES))
    again = loading.ingest_portfolio_moves(store, spark.createDataFrame([move(1, "B1", 5)], PORTFOLIO_MOVES))
    assert again.count() == 2 and len(store.paths("policy_moves")) == 1
    grown = loading.ingest_portfolio_moves(store, spark.createDataFrame([move(3, "B2", 6), move(1, "B2", 7)],
                                                                        PORTFOLIO_MOVES))
    assert sorted(r["policy"] for r in grown.collect()) == [1, 2, 3] and len(store.paths("policy_moves")) == 2
    merged = loading.ingest_portfolio_moves(store, spark.createDataFrame([move(2, "B0", 1)], PORTFOLIO_MOVES))
    kept = {r["policy"]: r["batch_name"] for r in merged.collect()}
    assert kept == {1: "B1", 2: "B0", 3: "B2"} and len(store.paths("policy_moves")) == 1


def test_receipt_ingest_appends_and_compacts(spark, sf0001, workdir):
    feed = Tables(spark, sf0001).receipt_moves
    store = TableStore(spark, workdir)
    middle = sorted(r[0] for r in feed.select("data_date").distinct().collect())[10]
    loading.ingest_receipt_feed(store, feed.filter(F.col("data_date") <= middle))
    out = loading.ingest_receipt_feed(store, feed)
    assert len(store.paths("receipts_current")) == 2
    view = multiset(out["receipts_current"], ["id"])
    latest = multiset(loading.latest_per_key(feed.filter(F.col("operation_code").isNotNull()), loading.RECEIPT_KEY,
                                             ["data_date", "id"]), ["id"])
    assert view == latest
    compacted = loading.compact_receipts(store)
    assert multiset(compacted, ["id"]) == view and len(store.paths("receipts_current")) == 1


def test_materialized_month_is_replaced_alone(spark, sf0001, workdir):
    from agencyledger.plans import reports
    t = Tables(spark, sf0001)
    names = [r["name"] for r in t.periods.filter(F.col("removed_on") == F.lit(LIVE_UNTIL))
             .orderBy("starts_on").select("name").collect()][-2:]
    store = TableStore(spark, os.path.join(workdir, "monthly"))

    def rows_of(name):
        return reports.commission_statement_lineage(t.credits, t.periods, t.transactions, t.brokers, t.assignments,
                                                    [name])

    def kept(name):
        return multiset(store.read(maintenance.STATEMENT, name), ["period_name", "credit_id", "premium", "commission"])

    for name in names:
        maintenance.materialize_period(store, rows_of(name), name)
    before = [kept(name) for name in names]
    assert all(before)
    maintenance.materialize_period(store, rows_of(names[1]), names[1])
    assert [kept(name) for name in names] == before
    maintenance.materialize_period(store, rows_of(names[1]).limit(0), names[1])
    assert not kept(names[1]) and kept(names[0]) == before[0]

"""Tables that jobs keep between runs lose nothing and repeat nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from agencyledger.functions.temporal import LIVE_UNTIL
from agencyledger.operators.store import TableStore
from agencyledger.plans import loading, runs
from agencyledger.plans.loading import flag_existing
from agencyledger.sources.tables import Tables
from agencyledger.streaming import load_control


def test_second_archive_keeps_history(spark, sf0001, workdir):
    store = TableStore(spark, workdir)
    moves = Tables(spark, sf0001).receipt_moves
    first = loading.archive_receipt_versions(store, moves, 1)
    archived = first.filter("place = 'history'").count()
    assert archived > 0
    loading.archive_receipt_versions(store, store.read("receipts_live"), 2)
    assert store.read("receipts_history").count() == archived
    again = loading.archive_receipt_versions(store, moves, 3)
    assert again.count() == moves.count() == again.select("id").distinct().count()


def test_batch_delivered_in_two_parts_arrives_whole(spark, sf0001, workdir):
    store = TableStore(spark, workdir)
    feed = Tables(spark, sf0001).receipt_moves
    odd = F.pmod("id", F.lit(2)) == 1
    loading.ingest_receipt_feed(store, feed.filter(odd))
    out = loading.ingest_receipt_feed(store, feed.filter(~odd))
    assert sum(table.count() for table in out.values()) == feed.count()


def test_tagged_append_keeps_untagged_rows(spark, workdir):
    store = TableStore(spark, workdir)
    store.append("t", spark.range(3))
    store.append("t", spark.range(3, 5), tag="later")
    assert store.read("t").count() == 5
    assert store.read("t", "later").count() == 2


def test_second_snapshot_of_a_day_returns_the_first(spark, sf0001, workdir):
    from agencyledger.plans.maintenance import restore_snapshot, snapshot_table
    store = TableStore(spark, workdir)
    portfolio = Tables(spark, sf0001).portfolio
    first = snapshot_table(store, "portfolio", portfolio, "2024-06-30").count()
    assert snapshot_table(store, "portfolio", portfolio.limit(1), "2024-06-30").count() == first
    store.write("portfolio", portfolio.limit(1))
    assert restore_snapshot(store, "portfolio", "2024-06-30").count() == first
    assert store.read("portfolio").count() == first


def test_staged_keys_are_flagged(spark):
    columns = ["order_id", "line_no", "subline", "event_type"]
    staged = spark.createDataFrame([("a", 1, 1, "PRIMA_EMISION")], columns)
    new = spark.createDataFrame([("a", 1, 1, "PRIMA_EMISION"), ("b", 1, 1, "PRIMA_EMISION")], columns)
    found = {r["order_id"]: r["exists"] for r in flag_existing(new, staged, columns).collect()}
    assert found == {"a": True, "b": False}


def test_transactions_do_not_depend_on_their_deliveries(spark, sf0001, workdir):
    t = Tables(spark, sf0001)

    def load(name, *parts):
        store = TableStore(spark, os.path.join(workdir, name))
        for part in parts:
            out = loading.load_transactions(store, t.transactions.filter(part), t.assignments.filter(part), 7)
        kept = sum(store.read("assignments_history").count() if place == "history"
                   else loading.current_staged(store, "assignments").count() for place in ("live", "history"))
        assert kept == t.assignments.count()
        return sorted(map(tuple, out.collect()), key=str)
    first, second = t.transactions.approxQuantile("txn_id", [0.3, 0.7], 0.01)
    early, late = f"txn_id <= {int(first)}", f"txn_id > {int(second)}"
    whole = load("whole", "true")
    assert whole == load("parts", early, f"not ({early}) and not ({late})", early, late, late)
    assert len(whole) == t.transactions.count() and any(row[1] == "history" for row in whole)


def test_event_after_ignored_ones_is_applied(spark, workdir):
    day = dt.date(2024, 1, 2)
    schema = load_control.FILE_ARRIVALS
    source, state, out = (os.path.join(workdir, x) for x in ("source", "state", "out"))

    def deliver(*events):
        rows = [tuple({"arrival_id": a, "unit": "U", "day": day, "file_root": name, "file_name": name,
                       "requested_state": asked}.get(f) for f in schema.names) for a, name, asked in events]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        load_control.load_readiness_stream(spark, source, state, out)
        return load_control.read_day_states(spark, out).first()
    assert deliver((5, "one", 1), (7, "", 0))["last_arrival_id"] == 5
    last = deliver((6, "two", 1))
    assert (last["last_arrival_id"], last["file_count"]) == (6, 2)


def test_month_end_close_counts_every_step(spark, sf0001):
    t = Tables(spark, sf0001)
    month = t.periods.join(t.file_arrivals, (F.col("day") >= F.col("starts_on")) & (F.col("day") < F.col("ends_on"))) \
        .filter(F.col("removed_on") == F.lit(LIVE_UNTIL)).groupBy("name").count().orderBy(F.desc("count"), "name").first()
    summary = runs.run_month_end_close(spark, sf0001, month["name"]).collect()
    steps = {(r["step"], r["item"]): r["rows"] for r in summary}
    assert {"load_days", "statement"} <= {step for step, _ in steps}
    assert all(rows > 0 for rows in steps.values())


def test_repaired_lines_have_a_product(spark, sf001):
    from agencyledger.plans import audits
    from agencyledger.plans.repair import repair_portfolio
    t = Tables(spark, sf001)
    diagnosis = audits.diagnose_unmatched_detail(t.receipt_moves, t.portfolio).checkpoint()
    repaired, changes = repair_portfolio(t.portfolio, diagnosis, t.portfolio_moves)
    assert changes.filter("action = 'insert'").count() > 0
    assert repaired.filter(F.col("product").isNull()).count() == 0

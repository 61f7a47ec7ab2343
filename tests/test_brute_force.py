"""Jobs without a SQL statement, checked against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import fnmatch
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from agencyledger.plans import identity_checks, loading, points
from agencyledger.sources.tables import Tables

LIVE = dt.date(2200, 1, 1)


def _like(value, pattern):
    return fnmatch.fnmatchcase(value, pattern.replace("_", "?").replace("%", "*"))


def _add_months(day, n):
    """Spark's add_months: same day of the target month, capped at its end."""
    month = day.month - 1 + n
    year, month = day.year + month // 12, month % 12 + 1
    leap = year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)
    last = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return dt.date(year, month, min(day.day, last))


def test_rolling_points_current_part(spark, sf0001):
    t = Tables(spark, sf0001)
    got = {(r["position"], r["period_end"], r["months"]): r["current_points"]
           for r in points.rolling_points(t.credits, t.periods, t.brokers, t.portfolio_moves).collect()}
    periods = [r.asDict() for r in t.periods.collect() if r["removed_on"] == LIVE]
    start_of = {p["period_id"]: p["starts_on"] for p in periods}
    ends = {p["ends_on"] - dt.timedelta(days=1): p["actual_close"] or p["planned_close"] for p in periods}
    brokers = [r.asDict() for r in t.brokers.collect() if r["removed_on"] == LIVE]
    codes = {r["product"].split("_")[0] for r in t.credits.select("product").distinct().collect() if r["product"]}
    cancels = defaultdict(list)
    for m in t.portfolio_moves.collect():
        if m["move_type"] in (3, 4) and m["ends_on"] is not None:
            # The line code is the one that products of this modality start with.
            for line in codes:
                if line.isdigit() and int(line) == m["modality"]:
                    cancels[(line, str(m["policy"]))].append(m["effect_on"])

    def earns(product):
        return product is not None and product not in points.EXCLUDED_PRODUCTS and \
            not any(_like(product, p) for p in points.EXCLUDED_PRODUCT_PATTERNS)

    want = defaultdict(Decimal)
    seen = set()
    for c in t.credits.collect():
        if c["period_id"] not in start_of or not earns(c["product"]):
            continue
        start = start_of[c["period_id"]]
        line = c["product"].split("_")[0] if "_" in c["product"] else ""
        for end, close in ends.items():
            versions = [b for b in brokers if b["position_id"] == c["position_id"]
                        and b["valid_from"] <= end < b["valid_to"]]
            if not versions:
                continue
            name = max(versions, key=lambda b: (b["valid_from"], b["version_id"]))["position"]
            starts = cancels.get((line, c["policy"]), []) if c["policy"] is not None else \
                [d for (ln, _), ds in cancels.items() if ln == line for d in ds]
            if any(d <= close for d in starts):
                continue
            for months in (6, 18):
                if _add_months(end, -months) <= start < end:
                    want[(name, end, months)] += c["value"]
                    seen.add((name, end, months))
    want = {k: v.quantize(Decimal("0.01"), ROUND_HALF_UP) for k, v in want.items() if k in seen}
    assert {k: Decimal(v) for k, v in got.items()} == want


def test_id_summary_counts_the_audits(spark, sf0001):
    t = Tables(spark, sf0001)
    personal = identity_checks.audit_personal_ids(t.brokers)
    company = identity_checks.audit_company_ids(t.brokers, t.portfolio)
    accounts = identity_checks.audit_bank_accounts(t.brokers)
    got = {(r["check"], r["source"], r["reason"]): r["rows"]
           for r in identity_checks.id_quality_summary(personal, company, accounts).collect()}
    want = Counter()
    for r in personal.collect():
        want[("personal", "brokers", r["reason"])] += 1
    for r in company.collect():
        want[("company", r["source"], "ok" if r["is_valid"] else "legacy" if r["legacy_valid"] else "invalid")] += 1
    for r in accounts.collect():
        want[("iban", "brokers", r["reason"])] += 1
    assert got == dict(want)


def test_plan_copy_takes_distinct_terms(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = [r.asDict() for r in t.rate_plan.collect()]
    positions = sorted({p["position"] for p in plan if p["position"]})
    pairs = spark.createDataFrame([(positions[0], "9999-0001"), (positions[0], "9999-0001"), (positions[1], "9999-0002")],
                                  "from_position string, to_position string")
    got = Counter(tuple(r) for r in loading.clone_rate_plan(t.rate_plan, pairs).collect())
    terms = loading.PLAN_TERMS
    want = Counter()
    for src, dst in ((positions[0], "9999-0001"), (positions[1], "9999-0002")):
        for row in {tuple(p[k] for k in terms) for p in plan if p["position"] == src}:
            want[(dst, *row)] += 1
    assert got == want


def _versions_at(brokers, day):
    best = {}
    for b in brokers:
        if b["removed_on"] == LIVE and b["valid_from"] <= day < b["valid_to"]:
            k = b["position_id"]
            if k not in best or (b["valid_from"], b["version_id"]) > (best[k]["valid_from"], best[k]["version_id"]):
                best[k] = b
    return best


def test_related_positions_follow_manager_pointers(spark, sf0001):
    from agencyledger.plans import lookups
    t = Tables(spark, sf0001)
    day = dt.date(2024, 6, 30)
    requests = t.assignments.selectExpr("position as parent_position")
    got = Counter((r["parent_position"], r["child_id"]) for r in lookups.related_position(requests, t.brokers, day).collect())
    current = _versions_at([r.asDict() for r in t.brokers.collect()], day)
    by_name = defaultdict(list)
    for v in current.values():
        by_name[v["position"]].append(v["position_id"])
    want = Counter()
    for name in {r["position"] for r in t.assignments.collect()}:
        children = [v["position_id"] for parent in by_name.get(name, []) for v in current.values()
                    if v["manager_id"] == parent]
        if children:
            for child in children:
                want[(name, child)] += 1
        else:
            want[(name, None)] += max(1, len(by_name.get(name, [])))
    assert got == want


def test_collector_redirect_keeps_every_assignment(spark, sf0001):
    from agencyledger.plans import lookups
    t = Tables(spark, sf0001)
    resolved = lookups.position_by_code(t.assignments, t.transactions, t.brokers)
    rows = lookups.redirect_collector(resolved, t.brokers, t.position_payees).collect()
    assert len(rows) == resolved.count()
    brokers = [b.asDict() for b in t.brokers.collect() if b["removed_on"] == LIVE and b["role_to"] is None]
    payee = {p["position_id"]: p["payee_id"] for p in t.position_payees.collect()}
    passed_over = (lookups.COLLECTOR_WITHOUT_PLAN_TITLE, lookups.CO_BROKER_TITLE)
    for r in rows:
        want = r["position_id"]
        if r["title"] == lookups.COLLECTOR_WITHOUT_PLAN_TITLE:
            others = [(b["valid_from"], b["position_id"]) for b in brokers
                      if b["title"] not in passed_over and b["valid_from"] <= r["as_of"] < b["valid_to"]
                      and payee.get(b["position_id"]) == payee.get(r["position_id"], -1)]
            want = max(others)[1] if others else None
            assert r["redirected"] == bool(others)
        assert r["new_position_id"] == want
    assert any(r["redirected"] for r in rows)

"""Edge cases of the jobs' rules on small frames that include odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F
from agencyledger.operators.dense_ids import number_rows
from agencyledger.operators.setops import distinct_difference, not_in, not_in_pair
from agencyledger.operators.versions import latest_per_key
from agencyledger.plans import audits, loading, lookups, maintenance
from agencyledger.plans.points import rolling_points
from agencyledger.sources.schemas import BROKERS, PAY_RUNS, PERIODS, PORTFOLIO_MOVES
from agencyledger.streaming.load_control import apply_event, load_readiness

D = dt.date
LIVE = D(2200, 1, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_not_in_single_column(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "p string")
    right = spark.createDataFrame([("a",)], "q string")
    assert rows(not_in(left, "p", right, "q")) == [("b",)]
    with_null = spark.createDataFrame([("a",), (None,)], "q string")
    assert rows(not_in(left, "p", with_null, "q")) == []
    empty = spark.createDataFrame([], "q string")
    assert rows(not_in(left, "p", empty, "q")) == sorted([("a",), ("b",), (None,)], key=str)


def _brute_not_in_pair(left, right):
    def maybe_equal(a, b):
        return a is None or b is None or a == b
    return sorted([l for l in left if not any(maybe_equal(l[0], r[0]) and maybe_equal(l[1], r[1]) for r in right)],
                  key=str)


def test_not_in_pair_matches_brute_force(spark):
    values = ["x", "y", None]
    pairs = list(itertools.product(values, values))
    rnd = random.Random(7)
    for _ in range(12):
        left = rnd.sample(pairs, 5)
        right = rnd.sample(pairs, rnd.randint(0, 3))
        l_df = spark.createDataFrame(left, "a string, b string")
        r_df = spark.createDataFrame(right, "x string, y string")
        got = sorted([tuple(r) for r in not_in_pair(l_df, ["a", "b"], r_df, ["x", "y"]).collect()], key=str)
        assert got == _brute_not_in_pair(left, right), (left, right)


def test_brokers_without_plan_null_position_empties(spark):
    brokers = spark.createDataFrame([(1, "1001-0001", 116)], "version_id long, position string, country int")
    plan = spark.createDataFrame([(None, "091", D(2024, 1, 1), D(2024, 12, 31))],
                                 "position string, product string, valid_from date, valid_to date")
    assert rows(audits.brokers_without_plan(brokers, plan, "2024-12-31")) == []
    plan2 = spark.createDataFrame([("1001-0002", "091", D(2024, 1, 1), D(2024, 12, 31))],
                                  "position string, product string, valid_from date, valid_to date")
    assert rows(audits.brokers_without_plan(brokers, plan2, "2024-12-31")) == [("1001-0001",)]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 2000).select((F.col("id") * 7 % 2000).alias("k"), F.lit(1).alias("v"))
    for parts in (1, 3, 8):
        shuffled = base.repartition(parts, "v").sortWithinPartitions(F.rand(3))
        numbered = number_rows(shuffled, ["k"], "row_no", partitions=5)
        got = [(r["k"], r["row_no"]) for r in numbered.collect()]
        assert sorted(got) == [(k, k + 1) for k in range(2000)]


def test_latest_per_key_groups_null_keys(spark):
    df = spark.createDataFrame([("a", None, D(2024, 1, 1), 1), ("a", None, D(2024, 1, 2), 2),
                                ("a", "r", D(2024, 1, 3), 3), ("a", None, D(2024, 1, 2), 4)],
                               "op string, risk string, d date, id long")
    got = rows(latest_per_key(df, ["op", "risk"], ["d", "id"]).select("id"))
    assert got == [(3,), (4,)]


def test_table_diff_is_distinct_and_null_equal(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    right = spark.createDataFrame([(2, "x")], "a int, b string")
    assert rows(distinct_difference(left, right, ["a", "b"])) == [(1, None)]


def test_delimited_fields(spark):
    df = spark.createDataFrame([("a;;c",)], "line string")
    r = df.select(*[loading.field("line", k).alias(f"f{k}") for k in range(1, 5)]).first()
    assert tuple(r) == ("a", "", "c", None)


def test_parse_routes_bad_casts_to_rejects(spark):
    from pyspark.sql import types as T
    lines = spark.createDataFrame([("1;X;5",), ("2;;",), ("z;Y;1",)], "line string")
    layout = [("id", T.LongType()), ("code", T.StringType()), ("n", T.IntegerType())]
    out = {r["line"]: (r["id"], r["code"], r["n"], r["reject_reason"])
           for r in loading.parse_delimited_feed(lines, layout).collect()}
    assert out["1;X;5"] == (1, "X", 5, None)
    assert out["2;;"] == (2, None, None, None)
    assert out["z;Y;1"][3] == "cast:id"


def test_set_numbers_continue_after_existing(spark):
    tx = spark.createDataFrame([(10, "O1", 1, 1, "PRIMA_EMISION"), (11, "O1", 1, 1, "PRIMA_EMISION")],
                               "txn_id long, order_id string, line_no long, subline long, event_type string")
    existing = spark.createDataFrame([("O1", 1, 1, "PRIMA_EMISION", 1), ("O1", 1, 1, "PRIMA_EMISION", 3)],
                                     "order_id string, line_no long, subline long, event_type string, set_no int")
    new = spark.createDataFrame([(10, "1001-0001", Decimal("0.5")), (11, "1001-0002", Decimal("0.5")),
                                 (99, "1001-0003", Decimal("1"))], "txn_id long, position string, share decimal(25,10)")
    got = {r["position"]: r["new_set_no"] for r in loading.stage_assignments(new, tx, existing).collect()}
    assert got == {"1001-0001": 4, "1001-0002": 5, "1001-0003": 1}


def test_credit_portfolio_country_and_codes(spark):
    data = []
    for i, country in enumerate([0, 1, 52, 53]):
        data.append((i, "CREDITO", D(2024, 1, 1), 1, 4, None, None, 1, None, D(2024, 1, 1), D(2025, 1, 1), None,
                     country, None, None, None, None, "7", "12", Decimal("0.25"), None, None, None, None, None,
                     f"B{i}", dt.datetime(2024, 1, 1), "OK"))
    moves = spark.createDataFrame(data, PORTFOLIO_MOVES)
    got = {r["policy"]: (r["country"], r["broker"], r["subcode"], r["share"])
           for r in loading.derive_credit_portfolio(moves).collect()}
    assert [got[i][0] for i in range(4)] == [0, 116, 116, 53]
    assert got[0][1:] == ("0007", "0012", Decimal("25.0000000000"))


def _broker(version_id, position_id, position, valid_from, valid_to, removed_on=LIVE, title="TTL_AGENTE",
            manager_id=None, role_from=D(2020, 1, 1), role_to=None, tax_id=None):
    values = dict(version_id=version_id, position_id=position_id, position=position, broker=position[:4],
                  subcode=position[5:], title=title, tax_id=tax_id, unit_mask=1, country=116,
                  manager_id=manager_id, role_from=role_from, role_to=role_to, valid_from=valid_from,
                  valid_to=valid_to, removed_on=removed_on)
    return tuple(values.get(f.name) for f in BROKERS.fields)


def test_as_of_boundaries(spark):
    brokers = spark.createDataFrame([
        _broker(1, 100, "1001-0001", D(2024, 1, 1), D(2024, 6, 1)),
        _broker(2, 200, "1002-0001", D(2024, 1, 1), D(2024, 12, 1)),
        _broker(3, 200, "1002-0001", D(2024, 3, 1), D(2024, 12, 1)),
        _broker(4, 300, "1003-0001", D(2024, 1, 1), D(2024, 12, 1), removed_on=D(2024, 2, 1)),
    ], BROKERS)
    periods = spark.createDataFrame([(1, "Enero", 1, D(2024, 1, 1), D(2024, 2, 1), LIVE, D(2024, 2, 5), None),
                                     (2, "Junio", 1, D(2024, 6, 1), D(2024, 7, 1), LIVE, D(2024, 7, 5), None),
                                     (3, "Abril", 1, D(2024, 4, 1), D(2024, 5, 1), LIVE, D(2024, 5, 5), None)],
                                    PERIODS)
    credits = spark.createDataFrame([(1, 100, 1), (2, 100, 2), (3, 200, 3), (4, 300, 1), (5, 400, 9)],
                                    "credit_id long, position_id long, period_id long")
    got = {r["credit_id"]: (r["match_status"], r["version_id"])
           for r in lookups.as_of_position(credits, periods, brokers).collect()}
    assert got == {1: ("ok", 1), 2: ("missing", None), 3: ("ambiguous", None), 4: ("missing", None),
                   5: ("missing", None)}


def test_manager_gap_empties_higher_levels(spark):
    day = D(2024, 6, 30)
    brokers = spark.createDataFrame([
        _broker(1, 1, "1001-0001", D(2024, 1, 1), LIVE, manager_id=2),
        _broker(2, 2, "1001-0000", D(2024, 1, 1), LIVE, manager_id=3, role_to=None),
        _broker(3, 3, "9000-0000", D(2024, 1, 1), LIVE, manager_id=4, role_to=D(2025, 1, 1)),
        _broker(4, 4, "9100-0000", D(2024, 1, 1), LIVE, role_to=D(2025, 1, 1)),
        _broker(5, 5, "1005-0001", D(2024, 1, 1), LIVE, manager_id=3),
    ], BROKERS)
    got = {r["position_id"]: tuple(r)[1:] for r in lookups.manager_chain(brokers, day).collect()}
    assert got[1] == (None, None, None, None, None, None)
    assert got[5] == (3, "TTL_AGENTE", 4, "TTL_AGENTE", None, None)


def test_run_cutoff_variants(spark):
    def run(i, stage, hour):
        return (i, 1, 1, 1, "PipelineRun", stage, "Successful", dt.datetime(2024, 1, 1, hour), "")
    runs = spark.createDataFrame([run(1, "Pay", 1), run(2, "Post", 2), run(3, "Finalize", 3),
                                  run(4, "CompensateAndPay", 4), run(5, "Post", 5), run(6, "Finalize", 6)],
                                 PAY_RUNS)
    now = dt.datetime(2025, 1, 1)
    first = lookups.run_cutoff(runs, now, "first").first()
    last = lookups.run_cutoff(runs, now, "last").first()
    assert first["cutoff"] == dt.datetime(2024, 1, 1, 1)
    assert last["cutoff"] == dt.datetime(2024, 1, 1, 4)


def test_diagnosis_prefers_date_mismatch_over_cancellation(spark):
    receipts = spark.createDataFrame(
        [(1, "01200001234", 0, 2, 116, D(2024, 3, 1), D(2024, 3, 2), "NO_CARTERA")],
        "id long, operation_code string, bond long, policy_year int, country int, effect_on date, "
        "data_date date, status string")
    portfolio = spark.createDataFrame([(1234, 0, 2, D(2024, 1, 1), 0, 116)],
                                      "policy long, bond long, policy_year int, effect_on date, active int, "
                                      "country int")
    r = audits.diagnose_unmatched(receipts, portfolio).first()
    assert (r["reason"], r["portfolio_effect_on"]) == ("FECHA_DISTINTA", D(2024, 1, 1))


def test_purge_keeps_unknown_conditions(spark):
    df = spark.createDataFrame([(1, "REC_20240105_1.dat", D(2024, 1, 5)), (2, None, D(2024, 1, 5)),
                                (3, "REC_20240205_1.dat", D(2024, 2, 5))],
                               "id long, batch_name string, data_date date")
    assert rows(maintenance.purge_batches(df, "REC_202401%").select("id")) == [(2,), (3,)]


def test_points_with_legacy_but_no_credits(spark):
    periods = spark.createDataFrame([(1, "Junio", 1, D(2024, 6, 1), D(2024, 7, 1), LIVE, D(2024, 7, 5), None)],
                                    PERIODS)
    brokers = spark.createDataFrame([_broker(1, 100, "1001-0001", D(2020, 1, 1), LIVE)], BROKERS)
    credits = spark.createDataFrame([(1, 100, 1, "04_10", "P1", Decimal("10"))],
                                    "credit_id long, position_id long, period_id long, product string, "
                                    "policy string, value decimal(25,10)")
    moves = spark.createDataFrame([], PORTFOLIO_MOVES)
    legacy = spark.createDataFrame([("1001-0001", "04_10", "P2", "X", Decimal("5"), D(2023, 1, 15)),
                                    ("1001-0002", "04_10", "P2", "X", Decimal("5"), D(2024, 1, 15))],
                                   "position string, product string, policy string, concept string, "
                                   "points decimal(25,10), compensation_on date")
    out = {(r["position"], r["months"]): r["points"]
           for r in rolling_points(credits, periods, brokers, moves, legacy).collect()}
    assert out[("1001-0001", 6)] == Decimal("10")
    assert out[("1001-0001", 18)] == Decimal("15")
    assert out[("1001-0002", 6)] == Decimal("0")
    later = spark.createDataFrame([("1001-0001", "04_10", "P2", "NMPRODUC", Decimal("2"), D(2024, 7, 15))],
                                  "position string, product string, policy string, concept string, "
                                  "points decimal(25,10), compensation_on date")
    past_end = {(r["position"], r["months"]): r["points"]
                for r in rolling_points(credits, periods, brokers, moves, later, legacy_offset="after_end").collect()}
    assert past_end[("1001-0001", 6)] == Decimal("8")


def test_load_control_rules(spark):
    def ev(i, name, req, day=D(2024, 1, 1)):
        return (i, "U1", day, "root", name, req, dt.datetime(2024, 1, 1, 0, i))
    events = [ev(i, f"f{i}", 1) for i in range(1, 6)] + [ev(6, "f6", 1)]
    events += [ev(7, "g1", 1, D(2024, 1, 2)), ev(8, "g1", 1, D(2024, 1, 2))]
    events += [ev(9, None, 4, D(2024, 1, 3))]
    df = spark.createDataFrame(events, "arrival_id long, unit string, day date, file_root string, "
                                       "file_name string, requested_state int, arrived_at timestamp_ntz")
    got = {r["day"]: (r["state"], r["file_count"], list(r["files"]), r["last_arrival_id"])
           for r in load_readiness(df).collect()}
    assert got[D(2024, 1, 1)] == (2, 5, ["f1", "f2", "f3", "f4", "f5"], 5)
    assert got[D(2024, 1, 2)] == (3, 1, ["g1"], 8)
    assert D(2024, 1, 3) not in got


def test_load_control_fold_matches_events_one_by_one(spark, odd, sf001):
    from agencyledger.sources.tables import Tables
    for base in (odd, sf001):
        events = Tables(spark, base).file_arrivals
        got = {(r.unit, r.day): (r.state, r.file_count, tuple(r.files), r.last_arrival_id)
               for r in load_readiness(events).collect()}
        days = {}
        for r in sorted(events.collect(), key=lambda r: r.arrival_id):
            d = days.setdefault((r.unit, r.day), dict(created=False, state=None, file_count=0, files=[],
                                                      last_arrival_id=None))
            apply_event(d, r.arrival_id, r.file_name, r.requested_state)
        want = {k: (d["state"], d["file_count"], tuple(d["files"]), d["last_arrival_id"])
                for k, d in days.items() if d["created"]}
        assert got == want


def test_load_control_random_sequences_match_brute_force(spark):
    rnd = random.Random(11)
    events = []
    aid = 0
    for day_no in range(40):
        day = D(2024, 1, 1) + dt.timedelta(days=day_no)
        size = 2000 if day_no == 0 else rnd.randint(1, 12)
        pool = [f"F{i}" for i in range(rnd.randint(1, 8))]
        for _ in range(size):
            aid += 1
            name = rnd.choice(pool + [None])
            req = rnd.choice([0, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9])
            events.append((aid, "U", day, "root", name, req, dt.datetime(2024, 1, 1)))
    rnd.shuffle(events)
    df = spark.createDataFrame(events, "arrival_id long, unit string, day date, file_root string, "
                                       "file_name string, requested_state int, arrived_at timestamp_ntz")
    got = {r["day"]: (r["state"], r["file_count"], tuple(r["files"]), r["last_arrival_id"])
           for r in load_readiness(df).collect()}
    days = {}
    for a, _, day, _, name, req, _ in sorted(events):
        d = days.setdefault(day, dict(created=False, state=None, file_count=0, files=[], last_arrival_id=None))
        apply_event(d, a, name, req)
    want = {k: (d["state"], d["file_count"], tuple(d["files"]), d["last_arrival_id"])
            for k, d in days.items() if d["created"]}
    assert got == want


def test_provisional_settlement_rules(spark):
    from agencyledger.plans.reports import provisional_settlement
    from agencyledger.sources.schemas import PAY_CODES, PAY_ENTRIES, PERIODS
    run_at = dt.datetime(2024, 7, 3, 10)

    def rows(schema, *given):
        return spark.createDataFrame([tuple(g.get(f.name) for f in schema.fields) for g in given], schema)
    payment = {"kind": "PAYMENT", "period_id": 7, "currency": "EUR", "trial_run_at": run_at}
    traces = [(1, 10), (1, 10), (1, 11), (1, 12), (2, 13), (3, 13)]
    entries = rows(
        PAY_ENTRIES,
        payment | {"entry_id": 1, "position_id": 100, "earning_code": "EC_X", "value": Decimal("10.005")},
        payment | {"entry_id": 2, "position_id": 200, "earning_code": "SIN_PAGO", "value": Decimal("0")},
        payment | {"entry_id": 3, "position_id": 999, "earning_code": "EC_OLD", "value": Decimal("1"), "period_id": 8},
        *[{"entry_id": i, "kind": "DEPOSIT", "name": name, "company_flag": flag, "period_id": 7} for i, name, flag in
          ((10, "D_SP_A", "N"), (11, "D_SP_B", "F"), (12, "D_SP_Ajustes_Manuales", "N"), (13, "D_SP_A", None))],
        *[{"entry_id": 20 + n, "kind": "TRACE", "payment_id": p, "deposit_id": d, "period_id": 8 if p == 3 else 7}
          for n, (p, d) in enumerate(traces)])
    codes = rows(PAY_CODES, *[dict(zip(("code_id", "kind", "code", "value", "removed_on"), c)) for c in (
        (1, "EARNING_CODE", "EC_X", "Comision X", LIVE), (2, "EARNING_CODE", "EC_OLD", "Old", D(2023, 1, 1)),
        (3, "ROUTE", "TRANSFERENCIA0", "T", LIVE), (4, "ROUTE", "SIN_PAGO0", "N", LIVE),
        (5, "COMPANY", "116", "SOC116", LIVE), (6, "COMPANY", "28", "SOC28", LIVE))])
    periods = rows(PERIODS, {"period_id": 7, "name": "Junio 2024", "removed_on": LIVE},
                   {"period_id": 8, "name": "Julio 2024", "removed_on": LIVE})
    broker = {"valid_from": D(2020, 1, 1), "valid_to": LIVE, "removed_on": LIVE, "surname": "Ruiz", "self_billing": 0,
              "country": 116}
    brokers = rows(BROKERS, broker | {"version_id": 1, "position_id": 100, "business_unit": "SL_ESPANA_DIRECTO",
                                      "first_name": "Ana", "payment_method": "TRANSFERENCIA"},
                   broker | {"version_id": 2, "position_id": 200, "business_unit": "SL_PORTUGAL",
                             "payment_method": "SIN_PAGO"})
    june = provisional_settlement(entries, codes, brokers, periods, ["Junio 2024"]).collect()
    assert sorted(r["deposit_id"] for r in june) == [10, 11, 13]
    out = {r["deposit_id"]: r for r in june}
    assert (out[10]["concept"], out[10]["amount"], out[10]["company_id"], out[10]["route"]) == \
        ("Comision X", Decimal("10.01"), "SOC116", "T")
    assert out[11]["company_id"] == "SOC28" and out[11]["payment_terms"] == "000T"
    assert (out[13]["concept"], out[13]["route"], out[13]["broker_name"]) == ("SIN_PAGO", "V", "Ruiz")
    assert out[10]["broker_name"] == "Ana Ruiz"
    # A removed code and an unknown position leave gaps, not missing payments.
    july = provisional_settlement(entries, codes, brokers, periods, ["Julio 2024"]).first()
    assert (july["payment_id"], july["concept"], july["position"], july["route"]) == (3, None, None, None)


def test_version_flags_split_every_row(spark):
    from agencyledger.operators.versions import version_flags
    df = spark.createDataFrame([("a", None, 1), ("a", D(2024, 1, 1), 2), (None, None, 3), (None, None, 4)],
                               "k string, d date, id long")
    flags = {r["id"]: r["latest"] for r in version_flags(df, ["k"], ["d", "id"], "latest").collect()}
    assert flags == {1: False, 2: True, 3: False, 4: True}


def test_code_lookups(spark):
    brokers = spark.createDataFrame([
        _broker(1, 1, "1001-0001", D(2020, 1, 1), LIVE), _broker(2, 2, "1002-0001", D(2020, 1, 1), LIVE),
    ], BROKERS).withColumn("business_unit", F.when(F.col("position_id") == 1, "A").otherwise("B")) \
        .withColumn("unit_mask", F.when(F.col("position_id") == 1, F.lit(1)).otherwise(F.lit(8)).cast("bigint"))
    doubled = brokers.unionByName(brokers.filter("position_id = 2").withColumn("unit_mask", F.lit(16).cast("bigint")))
    facts = spark.createDataFrame([("A",), ("B",), ("C",), (None,)], "unit string")
    out = {r["unit"]: (r["unit_mask"], r["match_status"])
           for r in lookups.enrich_codes(facts, "unit", lookups.business_unit_map(doubled, "2024-06-30")).collect()}
    assert out == {"A": (1, "ok"), "B": (None, "ambiguous"), "C": (None, "missing"), None: (None, "missing")}
    one = lookups.single_value(facts.filter(F.col("unit").isNotNull()), "unit").first()
    assert one["values"] == 3


def test_collector_redirect_to_open_position(spark):
    day = D(2024, 6, 30)
    brokers = spark.createDataFrame([
        _broker(1, 1, "1001-0001", D(2020, 1, 1), LIVE, title=lookups.COLLECTOR_WITHOUT_PLAN_TITLE),
        _broker(2, 2, "1001-0002", D(2020, 1, 1), LIVE, manager_id=3),
        _broker(3, 3, "9000-0000", D(2020, 1, 1), LIVE, role_to=D(2021, 1, 1)),
        _broker(4, 4, "1004-0001", D(2020, 1, 1), LIVE),
        _broker(5, 5, "1001-0005", D(2021, 1, 1), LIVE, title=lookups.CO_BROKER_TITLE),
    ], BROKERS)
    payees = spark.createDataFrame([(1, 50), (2, 50), (3, 51), (4, 52), (5, 50)], "position_id long, payee_id long")
    resolved = spark.createDataFrame(
        [(10, 1, "1001-0001", day, "ok", 1, lookups.COLLECTOR_WITHOUT_PLAN_TITLE, None),
         (11, 1, "1004-0001", day, "ok", 4, "TTL_AGENTE", None)],
        "txn_id long, set_no int, position string, as_of date, match_status string, position_id long, "
        "title string, business_unit string")
    out = {r["txn_id"]: r for r in lookups.redirect_collector(resolved, brokers, payees).collect()}
    assert out[10]["redirected"] and out[10]["new_position_id"] == 2 and out[10]["manager1_id"] == 3
    assert not out[11]["redirected"] and out[11]["new_position_id"] == 4 and out[11]["manager1_id"] is None

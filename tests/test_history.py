"""Timelines, the sales tree, gaps and repaired ids against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from agencyledger.operators.closure import reachable
from agencyledger.operators.timeline import holding_periods
from agencyledger.plans import history, identity_checks
from agencyledger.plans.explanations import lines_adding_up

START = dt.date(2024, 1, 1)


def test_one_version_holds_each_day(spark):
    """Key None has two thirds of all versions; some are empty, equal or open-ended."""
    rng = random.Random(3)
    rows = []
    for number in range(240):
        key = rng.choice([None, None, 1, 2])
        start = START + dt.timedelta(rng.randrange(90))
        end = dt.date(9999, 12, 31) if number % 40 == 0 else start + dt.timedelta(rng.choice([0, 1, 2, 5, 9, -3]))
        rows.append((key, start, end, number, rng.choice("xy")))
    versions = spark.createDataFrame(rows, "k int, a date, b date, number int, v string")
    found = holding_periods(versions, ["k"], "a", "b", ["a", "number"], ["v"]).collect()
    want = {}
    for key in (None, 1, 2):
        for offset in range(120):
            day = START + dt.timedelta(offset)
            valid = [(a, n, v) for k, a, b, n, v in rows if k == key and a <= day < b]
            if valid:
                want[key, day] = max(valid)[2]
    got = defaultdict(list)
    for row in found:
        for offset in range(120):
            if row["from_day"] <= START + dt.timedelta(offset) < row["to_day"]:
                got[row["k"], START + dt.timedelta(offset)].append(row["v"])
    assert got == {where: [v] for where, v in want.items()}
    ends = {(r["k"], r["to_day"], r["v"]) for r in found}
    assert not any((r["k"], r["from_day"], r["v"]) in ends for r in found)


def steps_from(links, start):
    """Fewest steps to everything above ``start``, level by level."""
    found, level, edge = {}, 0, {start}
    while edge:
        level += 1
        edge = {b for a, b in links if a in edge} - set(found)
        found |= dict.fromkeys(edge, level)
    return found


def test_reachable_equals_a_walk_from_every_node(spark):
    rng = random.Random(6)
    links = {(k, k + 1) for k in range(1, 40)} | {(rng.randrange(50, 80), rng.randrange(50, 80)) for _ in range(35)} \
        | {(k, 40) for k in range(100, 160)}
    frame = spark.createDataFrame([*links, *links, (None, 3)], "lower long, upper long")
    got = {(r["lower"], r["upper"]): r["steps"] for r in reachable(frame).collect()}
    assert got == {(a, b): n for a in {x for x, _ in links} for b, n in steps_from(links, a).items()}


def test_dated_rates_leave_the_line_as_it_was(spark):
    day = dt.date.fromisoformat
    lines = [(15, 7, 0, 1, "0001", "0000", day("2024-01-01"), day("2025-01-01"), 1),
             (15, 7, 0, 1, "0002", "0000", day("2024-01-01"), day("2025-01-01"), 1),
             (15, 7, 0, 1, "0003", "0000", day("2024-01-01"), day("2025-01-01"), 0)]
    portfolio = spark.createDataFrame(lines, "modality int, policy long, bond long, policy_year int, broker string, "
                                             "subcode string, starts_on date, ends_on date, active int")
    texts = [("0.10", "2024-03-01", "2024-06-01"), ("0.20", "2024-05-01", " "), ("0.30", "2024-05-01", "1/6/2024"),
             ("0.40", "2024-02-30", None), ("0.10", "2024-02-01", "2024-03-01")]
    file = spark.createDataFrame([(15, 7, "0001", "0000", r, r, a, b) for r, a, b in texts],
                                 "modality int, policy long, broker string, subcode string, new_rate string, "
                                 "renewal_rate string, starts_on string, ends_on string") \
        .selectExpr("* EXCEPT (new_rate, renewal_rate)", "CAST(new_rate AS decimal(25,10)) new_rate",
                    "CAST(renewal_rate AS decimal(25,10)) renewal_rate")
    rates, rejects = history.read_dated_rates(file)
    assert sorted(r["reason"] for r in rejects.collect()) == ["unreadable end", "unreadable start"]
    found = sorted((r["broker"], str(r["from_day"]), str(r["to_day"]), None if r["new_rate"] is None else float(r["new_rate"]))
                   for r in history.special_rates_over_time(portfolio, rates).collect())
    assert found == [("0001", "2024-01-01", "2024-02-01", None), ("0001", "2024-02-01", "2024-05-01", 0.1),
                     ("0001", "2024-05-01", "2025-01-01", 0.2), ("0002", "2024-01-01", "2025-01-01", None)]


def test_fewest_lines_that_add_up():
    rng = random.Random(9)
    for _ in range(200):
        amounts = [(k, rng.choice([-7, -2, 3, 5, 5, 11, 40])) for k in range(rng.randrange(1, 9))]
        target = rng.choice([-9, 1, 8, 10, 21, 60])
        sizes = [n for n in range(1, len(amounts) + 1) for chosen in itertools.combinations(amounts, n)
                 if sum(a for _, a in chosen) == target]
        found = lines_adding_up(amounts, target)
        assert (len(found) if found else None) == min(sizes, default=None)
        if found:
            assert sum(dict(amounts)[k] for k in found) == target
    many = [(k, 3 ** k) for k in range(30)]
    assert lines_adding_up(many, sum(3 ** k for k in range(0, 30, 2))) == list(range(0, 30, 2))
    long = [(k, 2 * k + 1) for k in range(5000)]
    assert lines_adding_up(long, 9999) == [4999]
    assert len(lines_adding_up(long, 10_000)) == 2
    assert lines_adding_up(long, 9_999_999) is None


def letter(digits: str) -> str:
    return "TRWAGMYFPDXBNJZSQVHLCKE"[int(digits) % 23]


@pytest.fixture(scope="module")
def made_up_ids():
    """Made-up personal ids with right check letters."""
    rng = random.Random(12)
    return [n + letter(n) for n in (f"{rng.randrange(10 ** 8):08d}" for _ in range(300))]


def test_slips_in_known_ids_are_repaired(spark, made_up_ids):
    rng, slips = random.Random(2), {}
    for right in made_up_ids[:120]:
        place = rng.randrange(8)
        if rng.random() < 0.5:
            wrong = right[:place] + rng.choice("0123456789") + right[place + 1:]
        else:
            wrong = right[:place] + right[place + 1] + right[place] + right[place + 2:]
        if wrong != right and wrong not in made_up_ids:
            slips[wrong] = right
    habits = {f" {i[:2]}.{i[2:5]}-{i[5:]}".lower(): i for i in made_up_ids[200:210]}
    brokers = spark.createDataFrame([(i,) for i in [*made_up_ids, *habits, None, "", " - "]], "tax_id string")
    portfolio = spark.createDataFrame([(i,) for i in [*slips, "12", "????????????"]], "holder_tax_id string")
    found = {r["tax_id"]: r for r in identity_checks.repair_tax_ids(brokers, portfolio).collect()}
    assert set(found) == {*slips, *habits, "12", "????????????"}
    assert all((found[i]["method"], found[i]["proposal"], found[i]["candidates"]) == ("cleaned", right, 0)
               for i, right in habits.items())
    repaired = [i for i, right in slips.items() if found[i]["proposal"] == right]
    assert len(repaired) >= 0.95 * len(slips)
    assert all((found[i]["method"] == "known") == (found[i]["candidates"] == 1) for i in slips)
    assert found["12"]["method"] == "none" and found["12"]["proposal"] is None


def test_known_tax_ids_are_not_sent_whole_to_every_task(spark):
    """The planner takes these tables for small ones, as it does compressed files."""
    ids = spark.range(1000).selectExpr("lpad(id, 9, '0') AS tax_id")
    plan = identity_checks.repair_tax_ids(ids, ids.withColumnRenamed("tax_id", "holder_tax_id"))._jdf.queryExecution().executedPlan()
    assert "Broadcast" not in plan.toString()

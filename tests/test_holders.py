"""Linking policy holders: precision and recall on altered copies of made-up holders."""

from __future__ import annotations

import random

from agencyledger.functions.identifiers import NIF_LETTERS
from agencyledger.plans.holders import link_holders, slip_candidates
from agencyledger.plans.identity_checks import ids_a_slip_away

KINDS = ["Asesores", "Gestion", "Correduria", "Grupo", "Riesgos", "Inversiones", "Servicios", "Mediacion"]
PLACES = ["Norte", "Sur", "Ebro", "Tajo", "Meseta", "Levante", "Rio Claro", "Sierra", "Bahia", "Valle Alto"]
FORMS = ["SA", "SL", "SLP"]
SCHEMA = "holder_tax_id string, holder_name string"


def altered_id(tax_id: str, rng: random.Random) -> str:
    """``tax_id`` with one slip of the typist."""
    k = rng.randrange(7)
    return rng.choice([tax_id[:k] + str((int(tax_id[k]) + 3) % 10) + tax_id[k + 1:], tax_id[:k] + tax_id[k + 1:],
                       tax_id[:k] + "7" + tax_id[k:], tax_id[:k] + tax_id[k + 1] + tax_id[k] + tax_id[k + 2:]])


def test_altered_holders_are_found(spark):
    """One placeholder id has a third of all rows, under every name."""
    rng = random.Random(12)
    truth, rows = {}, []
    for number in rng.sample(range(10**7, 10**8), 1500):
        tax_id = f"{number}{NIF_LETTERS[number % 23]}"
        kind, place, form = rng.choice(KINDS), rng.choice(PLACES), rng.choice(FORMS)
        rows.append((tax_id, f"{kind} {place} {form}"))
        if rng.random() < 0.4:
            other = (altered_id(tax_id, rng), f"{kind.upper()} {place}, {'.'.join(form)}.")
            if other[0] != tax_id:
                rows.append(other)
                truth[other] = tax_id
        rows.append((f" {tax_id.lower()}", f"{place} {kind}"))
        truth[rows[-1]] = tax_id
        rows.append(("000000000", f"{kind} {place} {form}"))
    found = {(r.holder_tax_id, r.holder_name): r for r in link_holders(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == set(rows) and sum(r.lines for r in found.values()) == len(rows)
    slips = {key for key, r in found.items() if r.method == "slip"}
    right = sum(found[key].holder == truth.get(key) for key in slips)
    altered = [key for key in truth if not key[0].startswith(" ")]
    assert right >= 0.98 * len(slips)
    assert sum(found[key].holder == truth[key] for key in altered) >= 0.95 * len(altered)
    assert all(found[key].holder == truth[key] for key in truth if key[0].startswith(" "))


def test_holders_without_id_or_name(spark):
    """A name that one holder has links rows without an id; a name of two does not."""
    rows = [("12345678Z", "Grupo Sur SL"), (None, "GRUPO SUR, S.L."), ("00000001R", "Riesgos Ebro SA"),
            ("00000002W", "Riesgos Ebro SA"), ("", "Riesgos Ebro SA"), (None, None), (None, None), ("12345678Z", None)]
    found = {(r[0], r[1]): (r.holder, r.method, r.lines) for r in link_holders(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[None, "GRUPO SUR, S.L."] == ("12345678Z", "name", 1)
    assert found["12345678Z", None] == ("12345678Z", "tax_id", 1)
    assert found["", "Riesgos Ebro SA"][1] == "none" and found[None, None][1:] == ("none", 2)
    assert link_holders(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ids_a_slip_away_are_those_of_all_pairs(spark):
    """Made-up ids close to each other, against every slip of every valid id."""
    rng = random.Random(4)
    valid = {"".join(rng.choices("12", k=8)) + rng.choice("AB") for _ in range(60)}
    failing = {"".join(rng.choices("12", k=rng.choice([6, 7, 8, 9]))) + rng.choice("ABC") for _ in range(400)} - valid
    failing |= {"", "1", "????????????"}

    def slips(i: str) -> set[str]:
        cut = [(i[:k], i[k:]) for k in range(10)]
        return {a + c + b[1:] for a, b in cut[:9] for c in "12ABC"} | {a + b[1:] for a, b in cut[:9]} \
            | {a + c + b for a, b in cut for c in "12ABC"} | {a + b[1] + b[0] + b[2:] for a, b in cut[:8]}
    found = ids_a_slip_away(spark.createDataFrame([(i,) for i in failing], "id string"),
                            spark.createDataFrame([(i,) for i in valid], "id string")).collect()
    assert sorted(map(tuple, found)) == sorted((i, v) for v in valid for i in slips(v) & failing)


def test_holders_are_not_sent_whole_to_every_task(spark):
    """The planner takes these tables for small ones, as it does compressed files."""
    ids = spark.range(1000).selectExpr("lpad(id, 9, '0') AS id", "'' AS core")
    plan = slip_candidates(ids.where("id < '000000500'"), ids.where("id >= '000000500'"))._jdf.queryExecution().executedPlan()
    assert "Broadcast" not in plan.toString()

"""Identifier checks on small hand-made values.

All ids and accounts here are made up for the test; the valid ones only
satisfy the check-character rules.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agencyledger.functions.identifiers import company_id_check, iban_check, personal_id_check


def _one(spark, col_fn, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(col_fn("v").alias("r")).first()["r"]


@pytest.mark.parametrize("value,valid,reason", [
    ("12345678Z", True, "ok"),
    ("X1234567L", True, "ok"),
    ("12345678A", False, "check"),
    ("12345678z", False, "format"),
    (" 12345678Z", False, "format"),
    ("12345678Z\n", False, "format"),
    ("", False, "format"),
    (None, False, "null"),
])
def test_personal_ids(spark, value, valid, reason):
    r = _one(spark, personal_id_check, value)
    assert (r["is_valid"], r["reason"]) == (valid, reason)


@pytest.mark.parametrize("value,valid,legacy", [
    ("B12345674", True, True),
    ("P1234567D", True, True),
    ("B1234567D", False, False),
    ("P1234567A", False, True),
    ("A0012345E", True, True),
    ("C1234567D", True, True),
    ("C12345674", True, True),
    ("b12345674", False, False),
    (None, False, False),
])
def test_company_ids(spark, value, valid, legacy):
    r = _one(spark, company_id_check, value)
    assert (r["is_valid"], r["legacy_valid"]) == (valid, legacy)


@pytest.mark.parametrize("value,valid,reason,cleaned", [
    ("ES91 2100 0418 4502 0005 1332", True, "ok", "ES9121000418450200051332"),
    ("ES92 2100 0418 4502 0005 1332", False, "check", "ES9221000418450200051332"),
    ("ES91-2100-0418-4502-0005-1332", True, "ok", "ES9121000418450200051332"),
    ("ES91 2100 0418 4502 0005 133", False, "format", "ES912100041845020005133"),
    ("es91 2100 0418 4502 0005 1332", False, "format", "es9121000418450200051332"),
    (None, False, "null", None),
])
def test_bank_accounts(spark, value, valid, reason, cleaned):
    r = _one(spark, iban_check, value)
    assert (r["is_valid"], r["reason"], r["cleaned"]) == (valid, reason, cleaned)


def test_checks_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("12345678Z",)], "v string")
    plan = df.select(personal_id_check("v"), company_id_check("v"), iban_check(F.col("v")))._jdf \
        .queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("value,legacy", [
    ("ES91 2100 0418 4502 0005 1332", True),
    ("ES92 2100 0418 4502 0005 1332", False),
    (None, False),
])
def test_legacy_bank_account_verdict(spark, value, legacy):
    from agencyledger.functions.identifiers import iban_legacy_valid
    assert _one(spark, iban_legacy_valid, value) is legacy


def test_legacy_verdict_rejects_single_digit_checks(spark):
    from agencyledger.functions.identifiers import iban_legacy_valid
    # Made-up account numbers for the test: search one whose check digits are 02-09.
    df = spark.range(0, 3000).select(F.concat(F.lit("ES"), F.lit("00"), F.lpad(F.col("id").cast("string"), 20, "0"))
                                     .alias("raw"))
    fixed = df.select(iban_check("raw")["cleaned"].alias("c")).select(
        F.col("c"), (F.lit(98) - F.pmod(F.concat(F.substring("c", 5, 20), F.lit("142800")).cast("decimal(38,0)"),
                                        F.lit(97)).cast("int")).alias("k"))
    small = fixed.filter(F.col("k") < 10).select(
        F.concat(F.lit("ES0"), F.col("k").cast("string"), F.substring("c", 5, 20)).alias("iban")).first()["iban"]
    assert _one(spark, lambda c: iban_check(c)["is_valid"], small) is True
    assert _one(spark, iban_legacy_valid, small) is False


def test_company_audit_takes_letter_led_holders(spark):
    from agencyledger.plans.identity_checks import audit_company_ids
    from agencyledger.sources.schemas import BROKERS
    brokers = spark.createDataFrame([], BROKERS)
    # Made-up holder ids for the test.
    holders = spark.createDataFrame([("B12345674",), ("B12345674",), ("Ñ1234567",), ("b12345674",), ("X1234567L",),
                                     (" B12345674",), ("",), (None,), ("12345678Z",)], "holder_tax_id string")
    got = sorted(r["tax_id"] for r in audit_company_ids(brokers, holders).collect())
    assert got == sorted(["B12345674", "Ñ1234567", "b12345674"])

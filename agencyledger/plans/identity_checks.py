"""Identifier-quality jobs: personal and company tax ids and bank accounts.

Each job returns every audited row with a verdict; the summary counts
verdicts per check, source and reason for data-quality monitoring.  All
checks are native column expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agencyledger.functions.identifiers import company_id_check, iban_check, personal_id_check
from agencyledger.session import checkpoint_root

# Personal id kinds (residents and foreigners) and the company id kind.
PERSONAL_ID_TYPES = ("NIF", "NIE")
COMPANY_ID_TYPE = "CIF"
# Characters in every tax id.
ID_LENGTH = 9
# First letters that mark a personal id; any other letter marks a company.
PERSONAL_FIRST_LETTERS = ("K", "L", "M", "X", "Y", "Z")


def audit_personal_ids(brokers: DataFrame) -> DataFrame:
    """NIF/NIE verdict per broker version."""
    v = personal_id_check("tax_id")
    return brokers.filter(F.col("tax_id_type").isin(*PERSONAL_ID_TYPES)) \
        .select("version_id", "tax_id", v["is_valid"].alias("is_valid"), v["reason"].alias("reason"))


def audit_company_ids(brokers: DataFrame, portfolio: DataFrame) -> DataFrame:
    """CIF verdicts, strict and legacy, for company brokers and for the
    distinct portfolio holder ids that look like company ids."""
    v = company_id_check("tax_id")
    from_brokers = brokers.filter(F.col("tax_id_type") == COMPANY_ID_TYPE).select(
        F.lit("brokers").alias("source"), "version_id", "tax_id")
    holders = portfolio.select(F.col("holder_tax_id").alias("tax_id")).distinct() \
        .filter(F.substring("tax_id", 1, 1).rlike("^\\p{L}\\z")
                & ~F.substring("tax_id", 1, 1).isin(*PERSONAL_FIRST_LETTERS)) \
        .select(F.lit("portfolio").alias("source"), F.lit(None).cast("bigint").alias("version_id"), "tax_id")
    return from_brokers.unionByName(holders).select(
        "source", "version_id", "tax_id", v["is_valid"].alias("is_valid"), v["legacy_valid"].alias("legacy_valid"))


def audit_bank_accounts(brokers: DataFrame) -> DataFrame:
    """IBAN verdict per broker version."""
    v = iban_check("iban")
    return brokers.select("version_id", v["cleaned"].alias("cleaned"), v["is_valid"].alias("is_valid"),
                          v["reason"].alias("reason"))


def id_quality_summary(personal: DataFrame, company: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows per (check, source, reason) over the three audits."""
    company_reason = F.when(F.col("is_valid"), "ok").when(F.col("legacy_valid"), "legacy").otherwise("invalid")
    every = personal.select(F.lit("personal").alias("check"), F.lit("brokers").alias("source"), "reason") \
        .unionByName(company.select(F.lit("company").alias("check"), "source", company_reason.alias("reason"))) \
        .unionByName(accounts.select(F.lit("iban").alias("check"), F.lit("brokers").alias("source"), "reason"))
    return every.groupBy("check", "source", "reason").agg(F.count(F.lit(1)).alias("rows"))


def _swapped(c: str) -> list[Column]:
    return [F.concat(F.substring(c, 1, k - 1), F.substring(c, k + 1, 1), F.substring(c, k, 1), F.substring(c, k + 2, ID_LENGTH))
            for k in range(1, ID_LENGTH)]


def ids_a_slip_away(failing: DataFrame, valid: DataFrame) -> DataFrame:
    """Pairs of an ``id`` of ``failing`` and a ``known_id``, the ``id`` of ``valid``, that one slip turns into each other.

    A slip is a wrong, missing or added character or two neighbours swapped.
    No id may be in both inputs.

    It leaves two thirds of a valid id as they are, unless it swaps neighbours
    of different thirds, so ids meet by two thirds, which a few hundred valid
    ids share at most, and are then compared.
    """
    def thirds(c: Column) -> list[Column]:
        return [F.concat(F.lit("<"), F.substring(c, 1, 6)), F.concat(F.lit(">"), F.substring(c, -6, 6)),
                F.concat(F.substring(c, 1, 3), F.lit("-"), F.substring(c, -3, 3))]

    swapped = _swapped("id")
    index = valid.select(F.col("id").alias("known_id"), F.explode(F.array(*thirds(F.col("id")))).alias("part"))
    asked = failing.select("id").where(F.length("id").between(ID_LENGTH - 1, ID_LENGTH + 1)).distinct() \
        .select("id", F.explode(F.array(*thirds(F.col("id")), thirds(swapped[2])[0], thirds(swapped[5])[0])).alias("part"))
    # The planner takes exploded rows for as few as they came from and would broadcast them.
    return asked.join(index.hint("merge"), "part") \
        .where((F.levenshtein("id", "known_id", 1) == 1) | ((F.length("id") == ID_LENGTH) & F.col("known_id").isin(*swapped))) \
        .select("id", "known_id").distinct()


def repair_tax_ids(brokers: DataFrame, portfolio: DataFrame) -> DataFrame:
    """A proposal for each tax id that fails its check.

    ``method`` is ``cleaned`` when the id is valid without blanks, hyphens and
    dots and in capitals; ``known`` when exactly one valid id of the tables is
    one wrong character or one swap of neighbours away; else ``none``.
    ``candidates`` is the number of such ids.
    """
    def valid(c: str):
        return F.coalesce(personal_id_check(c)["is_valid"], F.lit(False)) | company_id_check(c)["is_valid"]

    ids = brokers.select("tax_id").unionByName(portfolio.select(F.col("holder_tax_id").alias("tax_id"))) \
        .where("tax_id IS NOT NULL").distinct()
    cleaned = F.translate(F.regexp_replace("tax_id", r"(?U)[\s.\-]", ""), string.ascii_lowercase, string.ascii_uppercase)
    # Both spellings go through one check, which would otherwise repeat the cleaning for each character.
    spellings = ids.select("tax_id", F.posexplode(F.array("tax_id", cleaned)).alias("at", "text")) \
        .select("tax_id", "at", "text", valid("text").alias("valid"))
    checkpoint_root(brokers.sparkSession)
    ids = spellings.groupBy("tax_id").agg(
        F.bool_or(F.when(F.col("at") == 0, F.col("valid"))).alias("valid"),
        F.max(F.when(F.col("at") == 1, F.col("text"))).alias("cleaned"),
        F.bool_or(F.when(F.col("at") == 1, F.col("valid"))).alias("cleaned_valid")).checkpoint()
    failing = ids.where("NOT valid AND cleaned != ''").drop("valid")
    asked = failing.where(~F.col("cleaned_valid") & (F.length("cleaned") == ID_LENGTH)).select(F.col("cleaned").alias("id"))
    found = ids_a_slip_away(asked, ids.where("valid").select(F.col("tax_id").alias("id"))) \
        .groupBy(F.col("id").alias("cleaned")).agg(F.count("*").cast("int").alias("candidates"), F.min("known_id").alias("known"))
    one = F.col("candidates") == 1
    return failing.join(found, "cleaned", "left").select(
        "tax_id", F.when(F.col("cleaned_valid"), "cleaned").when(one, "known").otherwise("none").alias("method"),
        F.when(F.col("cleaned_valid"), F.col("cleaned")).when(one, F.col("known")).alias("proposal"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"))

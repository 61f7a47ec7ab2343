"""Policy holders that are one person or firm though written differently.

A valid tax id names one holder whatever the name beside it.  An id that fails
its check is looked up among the valid ids one slip away (a wrong, missing or
added character, or two neighbours swapped), and the names decide whether it is
the same holder.  How much a name tells is learned from the data: agreement by
chance from how common names, words and legal forms are among all holders,
agreement of true pairs by expectation and maximisation over the candidates.

Only a failing id and a valid one ever meet, through parts that at most a few
hundred valid ids share, so no frequent name or placeholder id makes many pairs.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agencyledger.functions.identifiers import company_id_check, personal_id_check
from agencyledger.operators.joins import join_to_summary
from agencyledger.plans.identity_checks import ids_a_slip_away
from agencyledger.session import checkpoint_root

LEGAL_FORMS = ("SA", "SAU", "SL", "SLU", "SLL", "SLP", "SC", "CB")
SMALL_WORDS = ("Y", "E", "DE", "DEL", "LA", "EL", "LOS", "LAS")
# Agreement of names: same but for two letters, a word in common, none.
SAME, SHARED, OTHER = 2, 1, 0
SAME_HOLDER = 0.9


def _capitals(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase + "áéíóúüñÁÉÍÓÚÜ", string.ascii_uppercase + "AEIOUUÑAEIOUU")


def name_words(name: Column) -> Column:
    """Words of a holder's name in capitals, without accents, dots and commas; empty for NULL."""
    plain = F.regexp_replace(F.replace(_capitals(F.coalesce(name, F.lit(""))), F.lit("."), F.lit("")), r"[^\p{L}\p{N}]+", " ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def slip_candidates(failing: DataFrame, valid: DataFrame) -> DataFrame:
    """Each ``failing`` row with every ``valid`` row whose ``id`` is one slip away.

    ``valid``'s columns get the prefix ``known_``.
    """
    known = valid.select(*[F.col(c).alias("known_" + c) for c in valid.columns])
    # Compressed tables hold far more than their files' size, by which the planner would broadcast them.
    return ids_a_slip_away(failing, valid).join(failing.hint("merge"), "id").join(known.hint("merge"), "known_id")


def match_weights(patterns: dict[tuple[int, bool], int], by_chance: dict[tuple[int, bool], float],
                  steps: int = 50) -> dict[tuple[int, bool], float]:
    """Probability that a candidate with each pattern of agreement is the same holder.

    ``patterns`` counts candidates by agreement of names and of legal forms,
    ``by_chance`` says how often different holders agree so.
    """
    names, forms = {SAME: 0.9, SHARED: 0.07, OTHER: 0.03}, {True: 0.9, False: 0.1}
    share, total = 0.5, sum(patterns.values())

    def posterior(pattern: tuple[int, bool]) -> float:
        same = share * names[pattern[0]] * forms[pattern[1]]
        return same / (same + (1 - share) * by_chance[pattern])

    for _ in range(steps if total else 0):
        matched = {p: n * posterior(p) for p, n in patterns.items()}
        # One made-up pair of each kind of the first guess keeps small inputs from certainty.
        every = math.fsum(matched.values())
        share = (every + 1) / (total + 2)
        names = {k: (math.fsum(m for p, m in matched.items() if p[0] == k) + 10 * first) / (every + 10)
                 for k, first in ((SAME, 0.9), (SHARED, 0.07), (OTHER, 0.03))}
        forms = {k: (math.fsum(m for p, m in matched.items() if p[1] == k) + 10 * first) / (every + 10)
                 for k, first in ((True, 0.9), (False, 0.1))}
    return {p: posterior(p) for p in by_chance}


def _agreement_by_chance(holders: DataFrame) -> dict[tuple[int, bool], float]:
    """How often two different holders agree in name and legal form, from the shares of all holders."""
    total = max(holders.count(), 1)

    def meeting(values: Column) -> float:
        counts = holders.select(values.alias("v")).groupBy("v").agg((F.count("*") / total).alias("share"))
        return counts.agg(F.sum(F.col("share") * F.col("share"))).first()[0] or 0.0
    same, form = meeting(F.col("core")), min(max(meeting(F.col("form")), 0.01), 0.99)
    same = min(max(same, 1e-6), 0.9)
    shared = min(max(meeting(F.explode(F.split("core", " "))) - same, 1e-6), 0.99 - same)
    names = {SAME: same, SHARED: shared, OTHER: 1 - same - shared}
    return {(k, agree): p * (form if agree else 1 - form) for k, p in names.items() for agree in (True, False)}


def link_holders(portfolio: DataFrame) -> DataFrame:
    """The holder behind every spelling of tax id and name in ``portfolio``.

    One row per distinct ``holder_tax_id`` and ``holder_name`` with its number
    of portfolio ``lines``, the ``holder`` it belongs to, the ``method`` and
    the ``probability``:

    * ``tax_id``: the id is valid, perhaps but for blanks, hyphens, dots and capitals;
    * ``slip``: the id fails, and a valid one a slip away has a fitting name;
    * ``name``: there is no id, and one holder only has this name;
    * ``none``: nothing links it; rows with the same id and name stay together.

    ``probability`` is NULL where no weighing of names took place.
    """
    checkpoint_root(portfolio.sparkSession)
    words = name_words(F.col("holder_name"))
    cleaned = F.regexp_replace(_capitals(F.coalesce("holder_tax_id", F.lit(""))), r"(?U)[\s.\-]", "")
    spelled = portfolio.groupBy("holder_tax_id", "holder_name").agg(F.count("*").alias("lines")) \
        .withColumns({"id": cleaned, "words": words}) \
        .select("holder_tax_id", "holder_name", "lines", "id",
                F.array_join(F.array_sort(F.filter("words", lambda w: ~w.isin(*LEGAL_FORMS, *SMALL_WORDS))), " ").alias("core"),
                F.array_join(F.filter("words", lambda w: w.isin(*LEGAL_FORMS)), " ").alias("form")).checkpoint()
    valid = F.coalesce(personal_id_check("id")["is_valid"], F.lit(False)) | company_id_check("id")["is_valid"]
    ids = spelled.groupBy("id", "core", "form").agg(F.sum("lines").alias("lines")).withColumn("valid", valid).checkpoint()
    # The commonest name stands for a valid id, the first in order among equals; a missing name only where there is no other.
    known = ids.where("valid").groupBy("id").agg(
        F.min(F.struct((F.col("core") == "").alias("unnamed"), (-F.col("lines")).alias("less"), "core", "form")).alias("n")).select("id", "n.core", "n.form").checkpoint()

    failing = ids.where("NOT valid AND id != ''").select("id", "core", "form")
    level = F.when((F.levenshtein("core", "known_core") <= 2) & (F.col("core") != ""), SAME) \
        .when(F.arrays_overlap(F.split("core", " "), F.split("known_core", " ")) & (F.col("core") != ""), SHARED).otherwise(OTHER)
    pairs = slip_candidates(failing, known) \
        .select("id", "core", "form", "known_id", level.alias("level"), (F.col("form") == F.col("known_form")).alias("same_form")) \
        .checkpoint()
    patterns = {(r["level"], r["same_form"]): r["count"] for r in pairs.groupBy("level", "same_form").count().collect()}
    weights = match_weights(patterns, _agreement_by_chance(known))
    chance = F.coalesce(*[F.when((F.col("level") == k) & (F.col("same_form") == agree), F.lit(p))
                          for (k, agree), p in weights.items()])
    # Of several fitting ids none is surely right.
    slips = pairs.withColumn("probability", chance).where(F.col("probability") >= SAME_HOLDER).groupBy("id", "core", "form") \
        .agg(F.count("*").alias("n"), F.min("known_id").alias("slip_of"), F.max("probability").alias("probability")) \
        .where("n = 1").drop("n")
    sole = ids.where("valid AND core != ''").groupBy("core", "form").agg(F.count("*").alias("n"), F.min("id").alias("sole_id")) \
        .where("n = 1").select(F.lit("").alias("id"), "core", "form", "sole_id")

    linked = join_to_summary(ids, slips, ["id", "core", "form"], "left")
    linked = join_to_summary(linked, sole.hint("merge"), ["id", "core", "form"], "left").select(
        "id", "core", "form",
        F.when(F.col("valid"), F.col("id")).otherwise(F.coalesce("slip_of", "sole_id", F.concat_ws(" ", "id", "core", "form")))
        .alias("holder"),
        F.when(F.col("valid"), "tax_id").when(F.col("slip_of").isNotNull(), "slip").when(F.col("sole_id").isNotNull(), "name")
        .otherwise("none").alias("method"),
        F.when(F.col("valid"), 1.0).otherwise(F.col("probability")).alias("probability"))
    return join_to_summary(spelled, linked, ["id", "core", "form"], "left") \
        .select("holder_tax_id", "holder_name", "lines", "holder", "method", "probability")

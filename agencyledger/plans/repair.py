"""Month-end repair of the portfolio so that unmatched receipts match on replay.

By diagnosis reason, for credit receipts:

* no policy for that year: insert the line derived from the credit movement
  of that policy, year and effect date (open mediation end);
* effect-date mismatch: insert that line and deactivate the lines of the
  policy year carrying another effect date;
* cancelled: reactivate the policy year's lines.

Surety receipts and the other reasons need a person and are left alone.
Movements carry no product, so an inserted line takes that of the policy's
other lines, else the commonest one of its modality; a line for which neither
is known is not inserted but listed as unresolved.
The job returns the next portfolio state and the list of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.plans.audits import CANCELLED, DATE_MISMATCH, NO_POLICY
from agencyledger.plans.loading import derive_credit_portfolio
from agencyledger.plans.maintenance import update_where

REPAIR_USER = "month_end_repair"
KEY = ["policy", "policy_year"]


def with_product(lines: DataFrame, portfolio: DataFrame) -> DataFrame:
    """``lines`` with the product of their policy in ``portfolio``, else of their modality."""
    known = portfolio.filter(F.col("product").isNotNull())

    def commonest(*keys: str, name: str) -> DataFrame:
        counts = known.groupBy(*keys, "product").agg(F.count(F.lit(1)).alias("n"))
        return counts.groupBy(*keys).agg(F.max_by("product", F.struct("n", "product")).alias(name))
    return lines.join(commonest("policy", "modality", name="__own"), ["policy", "modality"], "left") \
        .join(commonest("modality", name="__usual"), "modality", "left") \
        .withColumn("product", F.coalesce("__own", "__usual")).drop("__own", "__usual")


def repair_portfolio(portfolio: DataFrame, diagnosis: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next portfolio, changes) from a detailed diagnosis."""
    credit = diagnosis.filter(~F.col("is_surety"))
    wanted = credit.filter(F.col("reason").isin(NO_POLICY, DATE_MISMATCH)) \
        .select(*KEY, "effect_on", "reason").distinct()
    derived = derive_credit_portfolio(moves)
    lines = with_product(derived.drop("product") if "product" in derived.columns else derived, portfolio).join(wanted.select(*KEY, "effect_on").distinct(), KEY + ["effect_on"], "left_semi")
    inserts = lines.filter(F.col("product").isNotNull())
    inserted_keys = inserts.select(*KEY, F.col("effect_on").alias("__new_effect")).distinct()
    mismatched = wanted.filter(F.col("reason") == DATE_MISMATCH).select(*KEY).distinct() \
        .join(inserted_keys, KEY)
    reactivate = credit.filter(F.col("reason") == CANCELLED).select(*KEY).distinct().withColumn("__reactivate", F.lit(True))

    p = portfolio.join(mismatched.groupBy(*KEY).agg(F.collect_set("__new_effect").alias("__new_effects")), KEY, "left") \
        .join(reactivate, KEY, "left")
    deactivate = F.col("__new_effects").isNotNull() & ~F.array_contains(F.col("__new_effects"), F.col("effect_on")) \
        & (F.col("line") == "CREDITO")
    revive = F.coalesce(F.col("__reactivate"), F.lit(False)) & (F.col("line") == "CREDITO")
    flagged = p.withColumn("__action", F.when(deactivate, "deactivate").when(revive & (F.col("active") != 1), "reactivate"))
    updated = update_where(flagged, F.col("__action").isNotNull(),
                           {"active": F.when(F.col("__action") == "deactivate", 0).otherwise(1)}, user=REPAIR_USER)
    new_rows = inserts.select(*[F.col(c) if c in inserts.columns else F.lit(None).cast(portfolio.schema[c].dataType).alias(c)
                                for c in portfolio.columns]) \
        .withColumn("source", F.lit(REPAIR_USER)).withColumn("created_at", F.current_timestamp().cast("timestamp_ntz"))
    next_state = updated.select(*portfolio.columns).unionByName(new_rows)
    changes = updated.filter(F.col("__action").isNotNull()).select(F.col("__action").alias("action"), *KEY, "bond",
                                                                   "broker", "subcode", "effect_on", "active") \
        .unionByName(new_rows.select(F.lit("insert").alias("action"), *KEY, "bond", "broker", "subcode",
                                     "effect_on", "active")) \
        .unionByName(lines.filter(F.col("product").isNull()).select(
            F.lit("unresolved").alias("action"), *KEY, "bond", "broker", "subcode", "effect_on", "active"))
    return next_state, changes

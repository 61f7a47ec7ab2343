"""Splitting receipts among the brokers of their portfolio lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.functions.text import modality_of, policy_text_of
from agencyledger.plans.reports import current_receipts

SURETY_MODALITIES = ("091", "098")
DIRECT_BROKER = "0000"
NO_LINE, DIRECT, SENT = "NO_CARTERA", "SIN MEDIADOR", "ENVIADA"


def match_receipts(receipt_moves: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Every current receipt movement with the portfolio lines it belongs to.

    Surety receipts find their lines by bond, others by policy year and
    country, always with the policy and its effect date.  Each line's broker
    gets its share of the amount; a receipt without a line stays, marked
    ``NO_CARTERA``.

    The lines are listed under both kinds of key, so one equi-join serves all
    receipts, and repeats go before it, so a large policy does not multiply.
    """
    text = policy_text_of("operation_code")
    surety = F.coalesce(modality_of("operation_code").isin(*SURETY_MODALITIES), F.lit(False))
    receipts = current_receipts(receipt_moves).select(
        "id", "amount", "effect_on", F.when(text.rlike("^[0-9]+$"), text.cast("bigint")).alias("policy"),
        surety.alias("surety"), F.when(surety, F.col("bond")).otherwise(F.col("policy_year")).alias("part_of"),
        F.when(surety, F.lit(0)).otherwise(F.col("country")).alias("country"))
    keys = ["policy", "effect_on", "surety", "part_of", "country"]
    places = F.array(
        F.struct(F.lit(True).alias("surety"), F.col("bond").alias("part_of"), F.lit(0).alias("country")),
        F.struct(F.lit(False).alias("surety"), F.col("policy_year").cast("bigint").alias("part_of"), F.col("country")))
    lines = portfolio.filter(F.col("active") == 1) \
        .select("policy", "effect_on", "broker", "subcode", "share", F.inline(places)).distinct() \
        .withColumn("found", F.lit(True))
    outcome = F.when(F.col("found").isNull(), NO_LINE).when(F.col("broker") == DIRECT_BROKER, DIRECT).otherwise(SENT)
    # A share is a percentage: the narrower type keeps the product exact.
    part = (F.round(F.col("amount") * F.col("share").cast("decimal(14,10)"), 0) / 100).cast("decimal(25,2)")
    return receipts.join(lines, keys, "left").select(
        "id", "policy", "broker", "subcode", "share", part.alias("part"), outcome.alias("outcome"))

"""Checking sales transactions before they are staged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.operators.asof import AMBIGUOUS, MISSING
from agencyledger.operators.joins import join_null_safe
from agencyledger.operators.store import TableStore
from agencyledger.plans.loading import STAGE_DUPLICATE, STAGE_OK, STAGING_KEY, route_rejects
from agencyledger.plans.lookups import position_by_code
from agencyledger.session import checkpoint_root

# Most characters that the staging tables take.
WIDTHS = {"order_id": 40, "event_type": 40, "batch_name": 90, "product": 127}


def check_transactions(transactions: DataFrame, assignments: DataFrame, brokers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) transactions, each with ``prestage_status`` and ``stage_status``.

    Rejected ones list every reason: their own error status, a text too wide
    for staging, or an assigned position that is missing or ambiguous on the
    transaction's date.  An accepted transaction whose staging key an earlier
    accepted one has is a duplicate; rejected ones make none.
    """
    checkpoint_root(transactions.sparkSession)
    # Kept once, since accepted and rejected rows, duplicates and assignments all need it.
    positions = position_by_code(assignments, transactions, brokers).groupBy("txn_id").agg(
        F.bool_or(F.col("match_status") == AMBIGUOUS).alias("__ambiguous"),
        F.bool_or(F.col("match_status") == MISSING).alias("__missing")).checkpoint()
    too_wide = F.lit(False)
    for name, most in WIDTHS.items():
        too_wide = too_wide | F.coalesce(F.char_length(name) > most, F.lit(False))
    accepted, rejected = route_rejects(transactions.join(positions, "txn_id", "left"), {
        "position_ambiguous": F.col("__ambiguous"), "position_missing": F.col("__missing"),
        "status": F.col("status") == "ERROR", "width": too_wide})
    first = accepted.groupBy(*STAGING_KEY).agg(F.min("txn_id").alias("__first"))
    repeated = F.col("txn_id") > F.col("__first")
    accepted = join_null_safe(accepted, first, STAGING_KEY) \
        .withColumn("stage_status", F.when(repeated, STAGE_DUPLICATE).otherwise(STAGE_OK))
    return accepted.drop("__first", "__ambiguous", "__missing"), rejected.drop("__ambiguous", "__missing")


def stage_with_rejects(store: TableStore, transactions: DataFrame, assignments: DataFrame, brokers: DataFrame) -> DataFrame:
    """Write accepted transactions with their assignments, and rejected ones apart with their reasons.

    All three tables appear together.  Returns every transaction's reasons and
    statuses, read back from them.
    """
    accepted, rejected = check_transactions(transactions, assignments, brokers)
    store.write_together({
        "accepted": accepted, "rejected": rejected,
        "accepted_assignments": assignments.join(accepted.select("txn_id"), "txn_id", "left_semi")})
    statuses = ["prestage_status", "stage_status"]
    kept = store.read("accepted").select("txn_id", F.array().cast("array<string>").alias("reasons"), *statuses)
    return kept.unionByName(store.read("rejected").select("txn_id", "reasons", *statuses))

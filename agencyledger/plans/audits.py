"""Portfolio audits and reconciliations.

Each audit returns the offending rows.  Portfolio-side facts are
pre-aggregated to one row per join key before meeting a feed, so a hot
policy (one key holding a large share of the rows) never multiplies the
other side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agencyledger.functions.temporal import day_literal, day_range, valid_on
from agencyledger.functions.text import modality_of, policy_number_of
from agencyledger.operators.joins import join_to_summary
from agencyledger.operators.setops import distinct_difference, not_in, not_in_pair
from agencyledger.plans.loading import RECEIPT_KEY

# Modalities of the surety line; every other modality is credit insurance.
SURETY_MODALITIES = ("091", "098")
# Broker code of the direct channel (sales without a broker).
DIRECT_CHANNEL = "0000"
# Reasons a receipt found no portfolio line, in the order they are tested.
NO_POLICY = "NO_POLIZA"
DATE_MISMATCH = "FECHA_DISTINTA"
CANCELLED = "ANULADA"
COUNTRY_MISMATCH = "PAIS_DISTINTO"
MANUAL_REVIEW = "REVISAR"


def unknown_portfolio_brokers(portfolio: DataFrame, brokers: DataFrame, day) -> DataFrame:
    """Broker codes on lines in force on ``day`` that the broker master does
    not know (any version), except the direct channel; sorted."""
    in_force = portfolio.filter((F.col("active") == 1) & valid_on(day, "starts_on", "ends_on")) \
        .select("broker").filter(F.col("broker").isNotNull() & (F.col("broker") != DIRECT_CHANNEL)).distinct()
    known = brokers.select("broker").filter(F.col("broker").isNotNull()).distinct()
    return in_force.join(known, "broker", "left_anti").orderBy("broker")


def unknown_assigned_positions(transactions: DataFrame, assignments: DataFrame,
                               brokers: DataFrame) -> DataFrame:
    """Assigned positions absent from the broker master; a transaction with
    no assignment contributes one NULL."""
    assigned = transactions.select("txn_id").join(assignments.select("txn_id", "position"), "txn_id", "left") \
        .select("position").distinct()
    known = brokers.select("position").filter(F.col("position").isNotNull()).distinct()
    return assigned.join(known, "position", "left_anti")


def reconcile_totals(settlements: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Header amount beside the sum of its non-NULL line amounts; columns in ``keep`` stay."""
    money = T.DecimalType(25, 10)
    total = F.aggregate(F.coalesce(F.col("lines"), F.array()), F.lit(0).cast(T.DecimalType(38, 10)),
                        lambda acc, line: (acc + F.coalesce(line["amount"], F.lit(0))).cast(T.DecimalType(38, 10)))
    out = settlements.select("settlement_id", "kind", "amount", total.cast(money).alias("lines_total"), *keep)
    diff = (F.col("amount") - F.col("lines_total")).cast(money)
    return out.withColumn("difference", diff).withColumn("matches", F.col("difference") == 0)


def duplicate_portfolio(portfolio: DataFrame) -> DataFrame:
    """All rows of policy lines holding a duplicate on product, policy, bond,
    policy year, broker and sub-code (NULL never equals NULL)."""
    six = ["product", "policy", "bond", "policy_year", "broker", "subcode"]
    four = six[:4]
    complete = portfolio.dropna(subset=six)
    groups = complete.groupBy(*six).count().filter(F.col("count") >= 2).select(*four).distinct()
    return join_to_summary(portfolio, groups, four, "left_semi")


def subcode_conflicts(portfolio: DataFrame) -> DataFrame:
    """Credit rows of policy years whose active lines have at least one
    broker but fewer distinct brokers than sub-codes."""
    credit = portfolio.filter(F.col("line") == "CREDITO")
    keys = ["policy", "policy_year"]
    bad = credit.filter(F.col("active") == 1).groupBy(*keys).agg(
        F.countDistinct("broker").alias("brokers"), F.countDistinct("subcode").alias("subcodes")) \
        .filter((F.col("brokers") >= 1) & (F.col("brokers") < F.col("subcodes"))).select(*keys)
    return join_to_summary(credit, bad, keys, "left_semi")


def orphan_renewals(moves: DataFrame, portfolio: DataFrame, since) -> DataFrame:
    """Renewal movements with no portfolio line (reported once, NULL
    ``portfolio_active``), or once per matching line whose active flag is NULL.
    Surety matches on policy and bond, credit on policy."""
    renewals = moves.filter((F.col("move_type") == 2) & (F.col("data_date") >= day_literal(since)))
    surety = renewals.filter(F.col("line") == "CAUCION")
    credit = renewals.filter((F.col("line") != "CAUCION") | F.col("line").isNull())
    cols = ["policy", "line", "bond", "data_date", "batch_name"]
    unflagged = portfolio.filter(F.col("active").isNull())

    def part(side: DataFrame, keys: list[str]) -> DataFrame:
        null_active = side.select(*cols).join(
            unflagged.select(*keys, F.col("active").alias("portfolio_active")), keys)
        missing = join_to_summary(side.select(*cols), portfolio.select(*keys).distinct(), keys, "left_anti") \
            .withColumn("portfolio_active", F.lit(None).cast("int"))
        return null_active.select(*cols, "portfolio_active").unionByName(missing.select(*cols, "portfolio_active"))

    return part(surety, ["policy", "bond"]).unionByName(part(credit, ["policy"]))


def sole_broker_not_principal(portfolio: DataFrame) -> DataFrame:
    """Rows of lines with exactly one active row, where the row is not
    flagged principal (NULL flags are not reported)."""
    keys = ["policy", "bond", "policy_year"]
    single = portfolio.filter(F.col("active") == 1).groupBy(*keys).count() \
        .filter(F.col("count") == 1).select(*keys)
    return join_to_summary(portfolio, single, keys, "left_semi").filter(F.col("is_principal") != 1)


def brokers_without_plan(brokers: DataFrame, plan: DataFrame, day, product: str = "091",
                         country: int = 116, excluded_prefix: str = "1109") -> DataFrame:
    """Spanish broker positions with no plan for ``product`` valid on ``day``
    (end day included), with SQL ``NOT IN`` semantics: one qualifying plan
    row without a position empties the result."""
    planned = plan.filter((F.col("product") == product) & valid_on(day, closed_end=True)).select("position")
    candidates = brokers.filter((F.col("country") == country) & F.col("position").contains("-")
                                & ~F.col("position").startswith(excluded_prefix)).select("position").distinct()
    return not_in(candidates, "position", planned, "position")


def future_mediations(portfolio: DataFrame) -> DataFrame:
    """Credit rows whose mediation starts after the policy expires."""
    return portfolio.filter((F.col("line") == "CREDITO") & (F.col("starts_on") > F.col("expires_on")))


def collected_before_issued(receipt_moves: DataFrame) -> DataFrame:
    """Collections (type 13, situation 12) still held in order status."""
    return receipt_moves.filter((F.col("status") == "ENV_ORDER") & (F.col("move_type") == "13")
                                & (F.col("situation") == "12"))


def table_diff(left: DataFrame, right: DataFrame, cols) -> DataFrame:
    """Distinct ``cols`` tuples of ``left`` missing from ``right``."""
    return distinct_difference(left, right, list(cols))


def unregistered_transfers(moves: DataFrame, classifier: DataFrame,
                           statuses=("FINALIZADO", "CONFIRMADO")) -> DataFrame:
    """Finished or confirmed transfers whose padded modality (3) and policy
    (8) are not registered in the transfer classifier (``modality``,
    ``policy`` text columns), with ``NOT IN`` semantics on the pair."""
    transfers = moves.filter(F.upper(F.trim(F.col("transfer_status"))).isin(*statuses)).select(
        F.lpad(F.col("modality").cast("string"), 3, "0").alias("modality_code"),
        F.lpad(F.col("policy").cast("string"), 8, "0").alias("policy_code")).distinct()
    return not_in_pair(transfers, ["modality_code", "policy_code"], classifier, ["modality", "policy"])


def diagnose_unmatched(receipt_moves: DataFrame, portfolio: DataFrame, start=None, end=None) -> DataFrame:
    """First applicable reason why each ``NO_CARTERA`` receipt found no
    portfolio line: ``id``, ``operation_code``, ``branch`` (the receipt's
    country), ``reason`` and ``portfolio_effect_on``."""
    return diagnose_unmatched_detail(receipt_moves, portfolio, start, end).select(*DIAGNOSIS_COLUMNS)


def diagnose_unmatched_detail(receipt_moves: DataFrame, portfolio: DataFrame, start=None,
                              end=None) -> DataFrame:
    """The diagnosis with the receipt's policy, policy year, bond, branch
    and effect date kept for the repair.  First applicable reason why each ``NO_CARTERA`` receipt found no
    portfolio line.

    Credit receipts match on policy and policy year; surety receipts
    (modality 091/098, or no operation code) on policy and bond.  The
    portfolio is aggregated once per key (all rows, active or not) and joined
    to the receipts, so every receipt meets exactly one summary row.
    """
    r = receipt_moves.filter((F.col("status") == "NO_CARTERA") & day_range("data_date", start, end)) \
        .select("id", "operation_code", "country", "effect_on", "policy_year", "bond",
                policy_number_of("operation_code").alias("policy"),
                (modality_of("operation_code").isin(*SURETY_MODALITIES)
                 | F.col("operation_code").isNull()).alias("is_surety"))
    r = r.withColumn("is_surety", F.coalesce(F.col("is_surety"), F.lit(True)))

    def summary(keys: list[str]) -> DataFrame:
        return portfolio.groupBy(*keys).agg(
            F.max("effect_on").alias("p_effect_on"), F.min("active").alias("p_min_active"),
            F.max("country").alias("p_max_country"), F.lit(True).alias("p_found"))

    def summarised(side: DataFrame, keys: list[str]) -> DataFrame:
        return join_to_summary(side, summary(keys), keys, "left")
    credit = summarised(r.filter(~F.col("is_surety")), ["policy", "policy_year"])
    surety = summarised(r.filter(F.col("is_surety")), ["policy", "bond"])
    found = F.coalesce(F.col("p_found"), F.lit(False))
    date_differs = F.coalesce(F.col("p_effect_on") != F.col("effect_on"), F.lit(False))
    credit_reason = F.when(~found, NO_POLICY).when(date_differs, DATE_MISMATCH) \
        .when(F.coalesce(F.col("p_min_active") == 0, F.lit(False)), CANCELLED) \
        .when(F.coalesce(F.col("p_max_country") != F.col("country"), F.lit(False)), COUNTRY_MISMATCH) \
        .otherwise(MANUAL_REVIEW)
    surety_reason = F.when(~found, NO_POLICY).when(date_differs, DATE_MISMATCH).otherwise(MANUAL_REVIEW)
    cols = ["id", "operation_code", F.col("country").cast("string").alias("branch"), "reason",
            F.col("p_effect_on").alias("portfolio_effect_on"), "policy", "policy_year", "bond", "is_surety",
            "effect_on"]
    return credit.withColumn("reason", credit_reason).select(*cols).unionByName(
        surety.withColumn("reason", surety_reason).select(*cols))


DIAGNOSIS_COLUMNS = ["id", "operation_code", "branch", "reason", "portfolio_effect_on"]


def reloaded_receipts(receipt_moves: DataFrame) -> DataFrame:
    """Movement keys loaded more than once: how many versions, the first and
    the current version (by data date, then id) and how the amount changed.
    Rows without an operation code cannot be keyed and are left out."""
    keyed = receipt_moves.filter(F.col("operation_code").isNotNull())
    version = F.struct(F.col("data_date"), F.col("id"))
    picked = F.struct(F.col("id"), F.col("amount"), F.col("data_date"))
    per_key = keyed.groupBy(*RECEIPT_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(picked, version).alias("first"), F.max_by(picked, version).alias("current"))
    return per_key.filter(F.col("versions") > 1).select(
        *RECEIPT_KEY, "versions", F.col("first.id").alias("first_id"), F.col("first.amount").alias("first_amount"),
        F.col("current.id").alias("current_id"), F.col("current.amount").alias("current_amount"),
        F.col("current.data_date").alias("current_data_date"),
        (F.col("current.amount") - F.col("first.amount")).cast("decimal(26,10)").alias("amount_change"))

"""Month-end reports over credits, transactions, brokers and settlements.

The statement family (commission statement, service income, other concepts)
reports credits the rule engine already calculated; it does not calculate
them.  Each is one plan: credits of the chosen live periods, the transaction
by id, the broker version valid on the period start, and the assignment share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.functions.numbers import rounded
from agencyledger.functions.temporal import day_range, is_live, live_and_valid_on
from agencyledger.functions.text import (before_first, commas_to_semicolons, modality_of, person_name,
                                         policy_number_of)
from agencyledger.operators.versions import latest_per_key
from agencyledger.plans.loading import RECEIPT_KEY, dedupe_policy_moves
from agencyledger.plans.common import (NEW_BUSINESS_PATTERN, RENEWAL_PATTERN, broker_versions_at,
                                       credits_in_periods, latest_share, live_periods)

# Credit names of the four non-sale concepts: two subsidies, agency costs and
# loan instalments.
OTHER_CONCEPTS = (
    "CD_SP_Subvenciones_Fijas",
    "CD_SP_GastosAgencia",
    "CD_SP_Prestamo_Cuota",
    "CD_SP_Subvenciones_Complementaria",
)
# Credit name of service income and its label in the statement.
SERVICE_INCOME = "CD_SP_Ingresos_Servicios"
SERVICE_INCOME_LABEL = "Ingresos Servicios"

BROKER_COLUMNS = ("position", "broker", "subcode", "broker_type", "first_name", "surname")


def _with_broker(credits: DataFrame, brokers: DataFrame) -> DataFrame:
    """Attach the broker version of ``position_id`` valid on ``period_start``."""
    resolved = broker_versions_at(credits.select("position_id", "period_start"), brokers,
                                  "position_id", "period_start", BROKER_COLUMNS)
    return credits.join(resolved.drop("match_count"), ["position_id", "period_start"], "left")


def _statement_frame(credits: DataFrame, periods: DataFrame, transactions: DataFrame,
                     brokers: DataFrame, assignments: DataFrame, names: Sequence[str] | None,
                     credit_filter, commission_type) -> DataFrame:
    c = credits_in_periods(credits, periods, names).filter(credit_filter) \
        .withColumn("commission_type", commission_type) \
        .select("credit_id", "txn_id", "position_id", "period_id", "period_name", "period_start",
                "commission_type", F.col("currency").alias("credit_currency"), "rate", "commission",
                "receipt_status", "is_transfer", "name")
    c = _with_broker(c, brokers)
    t = transactions.select("txn_id", "order_id", "line_no", "subline", "value", "compensation_on",
                            "policy", "receipt_no", "policy_year", "holder", "company", "branch")
    c = c.join(t, "txn_id", "left")
    shares = latest_share(assignments).withColumnRenamed("share", "assigned_share")
    return c.join(shares, ["txn_id", "position"], "left")


def commission_statement(credits: DataFrame, periods: DataFrame, transactions: DataFrame,
                         brokers: DataFrame, assignments: DataFrame,
                         period_names: Sequence[str] | None = None) -> DataFrame:
    """New-business (``EMI``) and renewal (``REN``) credits of the chosen
    periods with their transaction, broker and share; one row per credit.

    Premium, commission and share are rounded half away from zero to 2
    places, the rate to 4; share is the assignment fraction times 100.
    """
    name = F.col("name")
    ctype = F.when(name.like(NEW_BUSINESS_PATTERN), "EMI").when(name.like(RENEWAL_PATTERN), "REN")
    f = _statement_frame(credits, periods, transactions, brokers, assignments, period_names,
                         name.like(NEW_BUSINESS_PATTERN) | name.like(RENEWAL_PATTERN), ctype)
    return f.select(
        "credit_id", "period_name", "commission_type", "company", "branch", "broker", "subcode",
        "broker_type", person_name().alias("broker_name"), modality_of("order_id").alias("modality"),
        "policy", "receipt_no", "policy_year", "holder",
        rounded("value", 2).alias("premium"), rounded("rate", 4).alias("rate"),
        rounded("commission", 2).alias("commission"), "receipt_status",
        F.col("credit_currency").alias("currency"), "is_transfer",
        rounded(F.col("assigned_share") * 100, 2).alias("share"),
        F.to_date("compensation_on").alias("compensation_on"), "order_id", "line_no", "subline")


def commission_statement_lineage(credits: DataFrame, periods: DataFrame, transactions: DataFrame,
                                 brokers: DataFrame, assignments: DataFrame,
                                 period_names: Sequence[str] | None = None) -> DataFrame:
    """The statement rows with numeric amounts and the lineage ids
    (``txn_id``, ``position_id``) kept for the monthly table."""
    name = F.col("name")
    ctype = F.when(name.like(NEW_BUSINESS_PATTERN), "EMI").when(name.like(RENEWAL_PATTERN), "REN")
    f = _statement_frame(credits, periods, transactions, brokers, assignments, period_names,
                         name.like(NEW_BUSINESS_PATTERN) | name.like(RENEWAL_PATTERN), ctype)
    return f.select("period_name", "credit_id", "txn_id", "position_id", "commission_type",
                    rounded("value", 2).alias("premium"), rounded("rate", 4).alias("rate"),
                    rounded("commission", 2).alias("commission"))


def service_income_report(credits: DataFrame, periods: DataFrame, transactions: DataFrame,
                          brokers: DataFrame, assignments: DataFrame,
                          period_names: Sequence[str] | None = None) -> DataFrame:
    """Service-income credits in the statement's shape, rate to 2 places."""
    f = _statement_frame(credits, periods, transactions, brokers, assignments, period_names,
                         F.col("name") == SERVICE_INCOME, F.lit(SERVICE_INCOME_LABEL))
    return f.select(
        "credit_id", "period_name", "commission_type", "broker", "subcode",
        person_name().alias("broker_name"), rounded("value", 2).alias("premium"),
        rounded("rate", 2).alias("rate"), rounded("commission", 2).alias("commission"),
        F.col("credit_currency").alias("currency"),
        rounded(F.col("assigned_share") * 100, 2).alias("share"))


def other_concepts_report(credits: DataFrame, periods: DataFrame, brokers: DataFrame,
                          period_names: Sequence[str] | None = None) -> DataFrame:
    """Credits of the four non-sale concepts with their broker."""
    c = credits_in_periods(credits, periods, period_names) \
        .filter(F.col("name").isin(*OTHER_CONCEPTS))
    c = _with_broker(c, brokers)
    return c.select("credit_id", "period_name", "position", person_name().alias("broker_name"),
                    F.col("name").alias("concept"), rounded("value", 2).alias("value"),
                    rounded("commission", 2).alias("commission"), "currency")


def daily_result_counts(statement: DataFrame) -> DataFrame:
    """Statement rows per compensation day (NULL day is its own row)."""
    return statement.groupBy("compensation_on").agg(F.count(F.lit(1)).alias("rows"))


def daily_load_counts(receipt_moves: DataFrame, start=None, end=None) -> DataFrame:
    """Receipt movement rows per data date in ``[start, end]``."""
    return receipt_moves.filter(day_range("data_date", start, end)) \
        .groupBy("data_date").agg(F.count(F.lit(1)).alias("rows"))


def movement_mix(receipt_moves: DataFrame) -> DataFrame:
    """Receipt movements by month number (years merged), type and label."""
    return receipt_moves.groupBy(F.month("data_date").alias("month"), "move_type", "move_label") \
        .agg(F.count(F.lit(1)).alias("rows"))


def commission_by_position_month(credits: DataFrame, periods: DataFrame) -> DataFrame:
    """Credited value and commission per live period and position."""
    c = credits_in_periods(credits, periods)
    return c.groupBy("period_id", "period_name", "position_id").agg(
        F.count(F.lit(1)).alias("credits"),
        F.countDistinct("name").alias("commission_type_count"),
        F.sum("value").cast("decimal(38,10)").alias("value"),
        F.sum("commission").cast("decimal(38,10)").alias("commission"))


def policy_receipt_balance(current_receipts: DataFrame) -> DataFrame:
    """Net amount and counts per (modality, policy) of the current receipts."""
    r = current_receipts.select(modality_of("operation_code").alias("modality"),
                                F.substring("operation_code", 4, 8).alias("policy"),
                                "receipt_no", "amount", "data_date")
    return r.groupBy("modality", "policy").agg(
        F.count(F.lit(1)).alias("movements"),
        F.countDistinct("receipt_no").alias("receipts"),
        F.sum("amount").cast("decimal(38,10)").alias("net_amount"),
        F.max("data_date").alias("last_data_date"))


def settlement_headers(settlements: DataFrame, periods: DataFrame,
                       period_names: Sequence[str] | None = None) -> DataFrame:
    """Settlements of the chosen live periods with ``period_name`` and the
    country label (``Spain`` relabelled ``España``)."""
    p = live_periods(periods, period_names).select("period_id", F.col("name").alias("period_name"))
    bu = F.col("business_unit")
    return settlements.join(p, "period_id").withColumn(
        "country", F.when(bu == "Spain", F.lit("España")).otherwise(bu))


def settlement_summary(settlements: DataFrame, periods: DataFrame,
                       period_names: Sequence[str] | None = None) -> DataFrame:
    """Settlement receipts and invoices of the chosen periods."""
    return settlement_headers(settlements, periods, period_names).select(
        "settlement_id", "period_name", "kind", "concept", rounded("amount", 2).alias("amount"),
        "currency", "status", "position", "broker_name", "country", "company")


def settlement_detail(settlements: DataFrame, periods: DataFrame,
                      period_names: Sequence[str] | None = None) -> DataFrame:
    """One row per settlement line; settlements without lines give none."""
    h = settlement_headers(settlements, periods, period_names)
    return h.select("settlement_id", "period_name", "kind", "position", "country",
                    F.explode("lines").alias("l")).select(
        "settlement_id", F.col("l.line_no").alias("line_no"), "period_name", "kind", "position",
        "country", F.col("l.amount").alias("line_amount"), F.col("l.operation_code").alias("operation_code"),
        F.col("l.policy").alias("policy"), F.col("l.bond").alias("bond"),
        F.col("l.receipt_no").alias("receipt_no"), F.col("l.product").alias("product"),
        F.col("l.event_type").alias("event_type"))


def direct_channel_report(transactions: DataFrame, start=None, end=None) -> DataFrame:
    """Direct-channel sales (``SIN MEDIADOR``) in the range never also sent to
    a broker (``ENVIADA``) under the same order, line and subline."""
    key = ["order_id", "line_no", "subline"]
    sent = transactions.filter(F.col("status") == "ENVIADA").select(*key).distinct()
    direct = transactions.filter((F.col("status") == "SIN MEDIADOR")
                                 & day_range("compensation_on", start, end))
    kept = direct.join(sent, key, "left_anti")
    return kept.select(
        "txn_id", "company", "branch", "currency", F.lit("0000").alias("broker"),
        F.lit("0000").alias("subcode"), modality_of("order_id").alias("modality"), "policy",
        "receipt_no", "policy_year", "bond", commas_to_semicolons("holder").alias("holder"),
        F.to_date("effect_on").alias("effect_on"), F.to_date("issued_on").alias("issued_on"),
        F.to_date("collected_on").alias("collected_on"), rounded("value", 2).alias("amount"),
        F.to_date("compensation_on").alias("compensation_on"), "batch_name")


def uncredited_transactions(transactions: DataFrame, assignments: DataFrame, credits: DataFrame,
                            start=None, end=None) -> DataFrame:
    """Transactions in the range with no credit, one row per assignment."""
    t = transactions.filter(day_range("compensation_on", start, end)) \
        .join(credits.select("txn_id").filter(F.col("txn_id").isNotNull()).distinct(), "txn_id", "left_anti")
    a = assignments.select("txn_id", "position", "set_no", "share")
    return t.join(a, "txn_id", "left").select(
        "txn_id", "order_id", "line_no", "subline", "event_type", "status", "value",
        "compensation_on", "position", "set_no", "share")


def participant_directory(brokers: DataFrame, day) -> DataFrame:
    """Live positions with an email, linked to their principal office
    (``BBBB-0000``) in its own version valid on ``day``."""
    current = brokers.filter(live_and_valid_on(day))
    people = current.filter(F.col("email").isNotNull()).withColumn(
        "principal_position", F.concat(before_first("position", "-"), F.lit("-0000")))
    principals = current.select(F.col("position").alias("principal_position"),
                                person_name().alias("principal_name"))
    return people.join(principals, "principal_position").select(
        "version_id", "position", "email", "principal_position", "principal_name",
        F.when(F.col("position").contains("US"), "ADICIONAL").otherwise("PRINCIPAL").alias("user_type"),
        "valid_from", "valid_to", "business_unit")


def policy_trace(portfolio: DataFrame, portfolio_moves: DataFrame, receipt_moves: DataFrame,
                 policies: Sequence[int] | None = None) -> DataFrame:
    """Every portfolio, movement and receipt row of the chosen policies, or of
    every policy carrying a special rate when none are given.  Columns a
    table lacks are NULL; receipts give their policy from the operation code
    and their amount as premium."""
    spark = portfolio.sparkSession
    if policies:
        wanted = spark.createDataFrame([(int(p),) for p in policies], "policy bigint")
    else:
        wanted = portfolio.filter(F.col("special_new_rate").isNotNull()
                                  | F.col("special_renewal_rate").isNotNull()).select("policy").distinct()
    cols = ["source", "policy", "bond", "policy_year", "effect_on", "data_date", "broker", "premium", "status"]
    p = portfolio.join(wanted, "policy", "left_semi").select(
        F.lit("portfolio").alias("source"), "policy", "bond", "policy_year", "effect_on",
        F.lit(None).cast("date").alias("data_date"), "broker",
        F.lit(None).cast("decimal(25,10)").alias("premium"), F.lit(None).cast("string").alias("status"))
    m = portfolio_moves.join(wanted, "policy", "left_semi").select(
        F.lit("portfolio_moves").alias("source"), "policy", "bond", "policy_year", "effect_on",
        "data_date", "broker", F.lit(None).cast("decimal(25,10)").alias("premium"), "status")
    r = receipt_moves.withColumn("policy", policy_number_of("operation_code")) \
        .join(wanted, "policy", "left_semi").select(
        F.lit("receipt_moves").alias("source"), "policy", "bond", "policy_year", "effect_on",
        "data_date", F.lit(None).cast("string").alias("broker"), F.col("amount").alias("premium"), "status")
    return p.select(*cols).unionByName(m.select(*cols)).unionByName(r.select(*cols))


def batch_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct batch names per feed table with their row counts."""
    out = None
    for name, df in tables.items():
        part = df.groupBy("batch_name").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table_name"), "batch_name", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def current_receipts(receipt_moves: DataFrame) -> DataFrame:
    """Latest version (latest data_date, then highest id) per movement key;
    rows without an operation code are excluded.  Every input column is
    carried through the aggregate, so select only the needed ones first."""
    keyed = receipt_moves.filter(F.col("operation_code").isNotNull())
    return latest_per_key(keyed, RECEIPT_KEY, ["data_date", "id"])


# Deposit of manual adjustments, left out of the provisional settlement.
MANUAL_ADJUSTMENTS_DEPOSIT = "D_SP_Ajustes_Manuales"
# Earning code of positions that are not paid; it is its own label.
NO_PAYMENT = "SIN_PAGO"
# Country whose company settles invoiced ('F') deposits, and the route of
# every payment of the Portuguese business unit.
INVOICED_DEPOSIT_COUNTRY = 28
PORTUGAL_ROUTE = "V"


def _pay_codes(pay_codes: DataFrame, kind: str, code: str, value: str) -> DataFrame:
    """Live codes of one kind as (``code``, ``value``), one row per code."""
    return pay_codes.filter((F.col("kind") == kind) & is_live()).groupBy(F.col("code").alias(code)) \
        .agg(F.max_by("value", "code_id").alias(value))


def provisional_settlement(pay_entries: DataFrame, pay_codes: DataFrame, brokers: DataFrame, periods: DataFrame,
                           period_names: Sequence[str] | None = None,
                           portugal_units: Sequence[str] = ("Portugal", "SL_PORTUGAL")) -> DataFrame:
    """Payments traced to deposits other than manual adjustments, with the
    broker, concept, amount, company and payment route.

    A payment traced to several deposits appears once per deposit (the
    ``deposit_id`` column says which), so amounts must not be summed over
    this report; a pair traced twice appears once.  The route comes from the
    broker's payment method and self-billing flag (``V`` for the Portuguese
    unit); the company is that of country 28 for invoiced deposits, else of the
    broker's country.  Removed earning codes and unknown positions leave their
    columns NULL.
    """
    entries = pay_entries.join(live_periods(periods, period_names).select("period_id"), "period_id", "left_semi")
    payments = entries.filter(F.col("kind") == "PAYMENT").select(
        F.col("entry_id").alias("payment_id"), "position_id", "earning_code", "value", "currency", "trial_run_at")
    # A payment may draw on a deposit of an earlier period, so deposits are not restricted.
    deposits = pay_entries.filter((F.col("kind") == "DEPOSIT") & (F.col("name") != MANUAL_ADJUSTMENTS_DEPOSIT)) \
        .select(F.col("entry_id").alias("deposit_id"), "company_flag")
    traces = entries.filter(F.col("kind") == "TRACE").select("payment_id", "deposit_id").distinct()
    live = brokers.filter(is_live()).select("position_id", "position", "first_name", "surname", "tax_id",
                                            "tax_id_type", "business_unit", "country", "payment_method",
                                            "self_billing", "valid_from", "version_id")
    out = payments.join(traces, "payment_id").join(deposits, "deposit_id") \
        .join(latest_per_key(live, ["position_id"], ["valid_from", "version_id"]), "position_id", "left")
    country = F.when(F.col("company_flag") == "F", F.lit(INVOICED_DEPOSIT_COUNTRY)).otherwise(F.col("country"))
    out = out.withColumns({
        "route_key": F.concat("payment_method", F.when(F.col("self_billing") == 1, "1").otherwise("0")),
        "company_country": country.cast("string")}) \
        .join(_pay_codes(pay_codes, "EARNING_CODE", "earning_code", "label"), "earning_code", "left") \
        .join(_pay_codes(pay_codes, "ROUTE", "route_key", "method_route"), "route_key", "left") \
        .join(_pay_codes(pay_codes, "COMPANY", "company_country", "company_id"), "company_country", "left")
    route = F.when(F.col("business_unit").isin(*portugal_units), PORTUGAL_ROUTE).otherwise(F.col("method_route"))
    name = F.concat(F.when(F.col("first_name").isNull(), F.lit("")).otherwise(F.concat(F.col("first_name"), F.lit(" "))),
                    F.col("surname"))
    return out.select(
        F.to_date("trial_run_at").alias("settlement_day"), "position", name.alias("broker_name"),
        F.when(F.col("earning_code") == NO_PAYMENT, NO_PAYMENT).otherwise(F.col("label")).alias("concept"),
        rounded("value", 2).alias("amount"), "currency", "tax_id", "tax_id_type", "company_id",
        F.concat(F.lit("000"), route).alias("payment_terms"), route.alias("route"), "payment_id", "deposit_id")


def late_movements(policy_moves: DataFrame) -> DataFrame:
    """Per data date and line: distinct movements, how many arrived on a
    later day than their data date, and the longest delay in days.  Repeats
    of a movement across batches count once, at their first arrival."""
    first = dedupe_policy_moves(policy_moves)
    delay = F.datediff(F.to_date("created_at"), F.col("data_date"))
    return first.groupBy("data_date", "line").agg(
        F.count(F.lit(1)).alias("movements"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.max(F.when(F.col("late"), delay)).alias("max_delay_days"))

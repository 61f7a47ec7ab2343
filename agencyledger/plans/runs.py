"""Runnable jobs: each reads the domain tables from folder ``base`` and
returns the job's result.  These are the entry points a scheduler calls;
parameters default to the whole data span."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agencyledger.functions.temporal import is_live
from agencyledger.operators.store import TableStore
from agencyledger.plans import (audits, close, commissions, explanations, history, holders, identity_checks, loading, lookups,
                                maintenance, matching, monthly_points, points, repair, reports, run_log, staging)
from agencyledger.session import checkpoint_root, lasting_folder, new_run_folder
from agencyledger.sources.tables import Tables
from agencyledger.streaming import load_control


# -- reports -----------------------------------------------------------------

def run_commission_statement(spark: SparkSession, base: str, period_names=None) -> DataFrame:
    """Month-end statement of new-business and renewal commission credits with their transaction, broker and share."""
    t = Tables(spark, base)
    return reports.commission_statement(t.credits, t.periods, t.transactions, t.brokers,
                                        t.assignments, period_names)


def run_service_income_report(spark: SparkSession, base: str, period_names=None) -> DataFrame:
    """Service-income credits of the chosen periods in the statement's shape, rate to 2 places."""
    t = Tables(spark, base)
    return reports.service_income_report(t.credits, t.periods, t.transactions, t.brokers,
                                         t.assignments, period_names)


def run_other_concepts_report(spark: SparkSession, base: str, period_names=None) -> DataFrame:
    """Credits of the four non-sale concepts (subsidies, agency costs, loan instalments) with their broker."""
    t = Tables(spark, base)
    return reports.other_concepts_report(t.credits, t.periods, t.brokers, period_names)


def run_daily_result_counts(spark: SparkSession, base: str, period_names=None) -> DataFrame:
    """Statement rows per compensation day, to check a month's result before sending it."""
    return reports.daily_result_counts(run_commission_statement(spark, base, period_names))


def run_daily_load_counts(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Receipt movement rows loaded per data date, to check that every day's files were loaded."""
    return reports.daily_load_counts(Tables(spark, base).receipt_moves, start, end)


def run_movement_mix(spark: SparkSession, base: str) -> DataFrame:
    """Receipt movements by month number, movement type and label, to spot unusual load mixes."""
    return reports.movement_mix(Tables(spark, base).receipt_moves)


def run_commission_by_position_month(spark: SparkSession, base: str) -> DataFrame:
    """Credited value and commission per position and live period, for settlement preparation."""
    t = Tables(spark, base)
    return reports.commission_by_position_month(t.credits, t.periods)


def run_policy_receipt_balance(spark: SparkSession, base: str) -> DataFrame:
    """Net amount and movement counts per policy over the current receipt versions."""
    moves = Tables(spark, base).receipt_moves.select(*loading.RECEIPT_KEY, "id", "amount", "data_date")
    return reports.policy_receipt_balance(reports.current_receipts(moves))


def run_settlement_summary(spark: SparkSession, base: str, period_names=None) -> DataFrame:
    """Settlement receipts and invoices of the chosen periods with the country label for Spain."""
    t = Tables(spark, base)
    return reports.settlement_summary(t.settlements, t.periods, period_names)


def run_settlement_detail(spark: SparkSession, base: str, period_names=None) -> DataFrame:
    """Settlement headers of the chosen periods with one row per line."""
    t = Tables(spark, base)
    return reports.settlement_detail(t.settlements, t.periods, period_names)


def run_direct_channel_report(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Direct-channel sales in a date range never also sent to a broker, for the direct-sales report."""
    return reports.direct_channel_report(Tables(spark, base).transactions, start, end)


def run_uncredited_transactions(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Transactions in a date range that produced no credit, one row per assignment, to chase missing commissions."""
    t = Tables(spark, base)
    return reports.uncredited_transactions(t.transactions, t.assignments, t.credits, start, end)


def run_participant_directory(spark: SparkSession, base: str, day="2024-12-31") -> DataFrame:
    """Live positions with an email linked to their principal office, for the broker portal directory."""
    return reports.participant_directory(Tables(spark, base).brokers, day)


def run_policy_trace(spark: SparkSession, base: str, policies=None) -> DataFrame:
    """Every portfolio, movement and receipt row of chosen policies (default: those with special rates)."""
    t = Tables(spark, base)
    return reports.policy_trace(t.portfolio, t.portfolio_moves, t.receipt_moves, policies)


def run_batch_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Distinct load batches per feed table with their row counts."""
    t = Tables(spark, base)
    return reports.batch_inventory({"receipt_moves": t.receipt_moves,
                                    "portfolio_moves": t.portfolio_moves,
                                    "transactions": t.transactions})


# -- loading -----------------------------------------------------------------

def run_derive_credit_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio lines derived from credit-line new-business and renewal movements."""
    d = loading.derive_credit_portfolio(Tables(spark, base).portfolio_moves)
    return d.select("policy", "policy_year", "effect_on", "expires_on", "country", "broker", "subcode",
                    "share", "bond", "active", "is_principal", "starts_on", "ends_on")


def run_derive_surety_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio lines derived from surety movements."""
    d = loading.derive_surety_portfolio(Tables(spark, base).portfolio_moves)
    return d.select("policy", "bond", "modality", "submodality", "effect_on", "expires_on", "country",
                    "broker", "subcode", "share", "policy_year", "active", "is_principal",
                    "starts_on", "ends_on")


def run_stage_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Stage every transaction into an empty staged table (rejects stay, with
    their status) and return what the table holds."""
    store = TableStore(spark, new_run_folder(spark, "staging"))
    staged = loading.stage_transactions(Tables(spark, base).transactions)
    maintenance.append_rows(store, "staged_transactions", staged)
    return store.read("staged_transactions").select(
        "txn_id", "stage_id", "order_id", "line_no", "subline", "event_type", "already_staged", "stage_status",
        "batch_name")


def run_stage_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Number every assignment against an empty staged table, append them and
    return what the table holds."""
    t = Tables(spark, base)
    store = TableStore(spark, new_run_folder(spark, "staging"))
    staged = loading.stage_assignments(t.assignments, t.transactions)
    maintenance.append_rows(store, "staged_assignments", staged)
    return store.read("staged_assignments").select(
        "txn_id", "position", "share", "order_id", "line_no", "subline", "event_type", "new_set_no")


def run_assign_batches(spark: SparkSession, base: str, size: int = 1000) -> DataFrame:
    """Receipt movements numbered in creation order and cut into processing batches of 1,000."""
    moves = Tables(spark, base).receipt_moves.select("id", "data_date")
    return loading.assign_batches(moves, ["data_date", "id"], size).select("id", "row_no", "batch_no")


def run_parse_delimited_feed(spark: SparkSession, base: str) -> DataFrame:
    """Parse the receipt lines into one table partitioned by outcome:
    accepted lines typed, rejected lines with their raw text and reason.
    Returns the accepted lines, read by partition."""
    lines = loading.receipt_lines(Tables(spark, base).receipt_moves)
    parsed = loading.parse_delimited_feed(lines, loading.RECEIPT_LINE_LAYOUT)
    typed = [c for c, _ in loading.RECEIPT_LINE_LAYOUT]
    outcome = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    kept = parsed.select(*typed, F.when(outcome == "rejected", F.col("line")).alias("line"), "reject_reason",
                         outcome.alias("outcome"))
    store = TableStore(spark, new_run_folder(spark, "parsed_receipts"))
    store.write("parsed_receipts", kept, partition_by=["outcome"], spread_by=["id"])
    return store.read("parsed_receipts").filter(F.col("outcome") == "accepted").select(*typed)


def run_clone_rate_plan(spark: SparkSession, base: str) -> DataFrame:
    """Copy the principal office's plan to sub-code positions that have none,
    appended to a copy of the plan with new ids after the highest one."""
    t = Tables(spark, base)
    added = loading.clone_rate_plan(t.rate_plan, loading.positions_missing_plan(t.brokers, t.rate_plan))
    store = TableStore(spark, new_run_folder(spark, "rate_plan"))
    store.write("rate_plan", t.rate_plan)
    now = dt.datetime.now().replace(microsecond=0)
    new_rows = loading.allocate_ids(added, ["position", "product", "valid_from", "valid_to", "new_rate",
                                            "renewal_rate", "product_name", "line"], "plan_id", t.rate_plan) \
        .withColumns({"created_at": F.lit(now).cast("timestamp_ntz"), "modified_at": F.lit(now).cast("timestamp_ntz"),
                      "modified_by": F.lit("plan_copy"), "source": F.lit("copied from the principal office")})
    plan = maintenance.append_rows(store, "rate_plan", new_rows, t.rate_plan.schema)
    return plan.filter(F.col("modified_by") == "plan_copy").select(
        "position", "product", "product_name", "line", "valid_from", "valid_to", "new_rate", "renewal_rate")


def run_ingest_receipt_feed(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the receipt files in two arrivals (the first half of the data
    dates, then every file again), exercising replay of already loaded files."""
    feed = Tables(spark, base).receipt_moves
    store = TableStore(spark, new_run_folder(spark, "ingest_receipt_feed"))
    middle = feed.select(F.percentile_approx("data_date", 0.5).alias("m"))
    loading.ingest_receipt_feed(store, feed.filter(F.col("data_date") <= middle.scalar()))
    out = loading.ingest_receipt_feed(store, feed)["receipts_current"]
    return out.select("id", "operation_code", "bond", "receipt_no", "move_no",
                      "levy_code", "risk_code", "move_type", "amount", "data_date", "batch_name", "status")


def run_ingest_portfolio_moves(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the movement feed, then load its first half of batches again."""
    feed = Tables(spark, base).portfolio_moves
    store = TableStore(spark, new_run_folder(spark, "ingest_portfolio_moves"))
    loading.ingest_portfolio_moves(store, feed)
    middle = feed.select(F.percentile_approx("data_date", 0.5).alias("m"))
    out = loading.ingest_portfolio_moves(store, feed.filter(F.col("data_date") <= middle.scalar()))
    return out.select("policy", "line", "data_date", "move_type", "bond", "policy_year", "effect_on",
                      "broker", "batch_name", "created_at", "late")


def run_archive_receipt_versions(spark: SparkSession, base: str, run_id: int = 1) -> DataFrame:
    """Superseded receipt versions moved to history with a process id; live and history published together."""
    store = TableStore(spark, new_run_folder(spark, "archive_receipt_versions"))
    return loading.archive_receipt_versions(store, Tables(spark, base).receipt_moves, run_id)


def run_load_transactions(spark: SparkSession, base: str, run_id: int = 1) -> DataFrame:
    """Load the transactions with their assignments in two deliveries (the
    first half of the ids, then everything), moving replaced ones to history."""
    t = Tables(spark, base)
    store = TableStore(spark, new_run_folder(spark, "load_transactions"))
    middle = t.transactions.select(F.percentile_approx("txn_id", 0.5)).scalar()
    loading.load_transactions(store, t.transactions.filter(F.col("txn_id") <= middle),
                              t.assignments.filter(F.col("txn_id") <= middle), run_id)
    return loading.load_transactions(store, t.transactions, t.assignments, run_id)


def run_match_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Current receipts split among the brokers of their portfolio lines; those without a line are marked."""
    t = Tables(spark, base)
    moves = t.receipt_moves.select(*loading.RECEIPT_KEY, "id", "data_date", "amount", "effect_on", "policy_year", "country")
    return matching.match_receipts(moves, t.portfolio)


# -- commissions -------------------------------------------------------------

def run_network_commission(spark: SparkSession, base: str) -> DataFrame:
    """Monthly commission of every position and of the whole sales network it manages."""
    t = Tables(spark, base)
    return commissions.network_commission(t.credits, t.periods, t.brokers)


def run_reconcile_payments(spark: SparkSession, base: str) -> DataFrame:
    """Each position's month from credited commission through deposits to payments, with what is missing."""
    t = Tables(spark, base)
    return commissions.reconcile_payments(t.credits, t.pay_entries, t.periods)


def run_regularise_commissions(spark: SparkSession, base: str) -> DataFrame:
    """Credited commissions beside those that special rates and plans grant, to find amounts to regularise."""
    t = Tables(spark, base)
    return commissions.regularise_commissions(t.credits, t.periods, t.transactions, t.brokers, t.portfolio, t.rate_plan)


# -- audits ------------------------------------------------------------------

def run_unknown_portfolio_brokers(spark: SparkSession, base: str, day="2024-12-31") -> DataFrame:
    """Broker codes on in-force portfolio lines that the broker master does not know."""
    t = Tables(spark, base)
    return audits.unknown_portfolio_brokers(t.portfolio, t.brokers, day)


def run_unknown_assigned_positions(spark: SparkSession, base: str) -> DataFrame:
    """Assigned positions missing from the broker master (NULL for unassigned transactions)."""
    t = Tables(spark, base)
    return audits.unknown_assigned_positions(t.transactions, t.assignments, t.brokers)


def run_reconcile_settlement_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each settlement header amount beside the sum of its lines and the difference."""
    return audits.reconcile_totals(Tables(spark, base).settlements)


def run_duplicate_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Every portfolio row of policy lines that hold a duplicate line."""
    d = audits.duplicate_portfolio(Tables(spark, base).portfolio)
    return d.select("product", "policy", "bond", "policy_year", "broker", "subcode", "active", "effect_on")


def run_subcode_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Credit policy years whose active lines have fewer distinct brokers than sub-codes."""
    d = audits.subcode_conflicts(Tables(spark, base).portfolio)
    return d.select("policy", "policy_year", "broker", "subcode", "active")


def run_orphan_renewals(spark: SparkSession, base: str, since="2023-01-01") -> DataFrame:
    """Renewal movements with no portfolio line, or whose line has no active flag."""
    t = Tables(spark, base)
    return audits.orphan_renewals(t.portfolio_moves, t.portfolio, since)


def run_sole_broker_not_principal(spark: SparkSession, base: str) -> DataFrame:
    """Lines with a single active broker row that is not flagged principal."""
    d = audits.sole_broker_not_principal(Tables(spark, base).portfolio)
    return d.select("policy", "bond", "policy_year", "broker", "subcode", "is_principal", "active")


def run_brokers_without_plan(spark: SparkSession, base: str, day="2024-12-31") -> DataFrame:
    """Spanish broker positions lacking a current surety plan for product 091."""
    t = Tables(spark, base)
    return audits.brokers_without_plan(t.brokers, t.rate_plan, day)


def run_future_mediations(spark: SparkSession, base: str) -> DataFrame:
    """Credit portfolio rows whose mediation starts after the policy expires."""
    d = audits.future_mediations(Tables(spark, base).portfolio)
    return d.select("policy", "policy_year", "broker", "starts_on", "expires_on")


def run_table_diff(spark: SparkSession, base: str) -> DataFrame:
    """Distinct portfolio lines missing from the lines derived from the movement feed."""
    t = Tables(spark, base)
    cols = ["policy", "bond", "policy_year", "broker", "subcode"]
    derived = loading.derive_credit_portfolio(t.portfolio_moves).select(*cols).unionByName(
        loading.derive_surety_portfolio(t.portfolio_moves).select(*cols))
    return audits.table_diff(t.portfolio, derived, cols)


def run_diagnose_unmatched_receipts(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """First reason why each receipt marked NO_CARTERA found no portfolio line, to guide the repair."""
    t = Tables(spark, base)
    return audits.diagnose_unmatched(t.receipt_moves, t.portfolio, start, end)


# -- identifier quality ------------------------------------------------------

def run_audit_personal_ids(spark: SparkSession, base: str) -> DataFrame:
    """Verdict and reason for every personal tax id (NIF/NIE) of the broker master."""
    return identity_checks.audit_personal_ids(Tables(spark, base).brokers)


def run_audit_company_ids(spark: SparkSession, base: str) -> DataFrame:
    """Strict and legacy verdicts for company tax ids of brokers and portfolio holders."""
    t = Tables(spark, base)
    return identity_checks.audit_company_ids(t.brokers, t.portfolio)


def run_audit_bank_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict and reason for every broker IBAN."""
    return identity_checks.audit_bank_accounts(Tables(spark, base).brokers)


def run_id_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts of identifier verdicts per check, source and reason, for data-quality monitoring."""
    t = Tables(spark, base)
    return identity_checks.id_quality_summary(identity_checks.audit_personal_ids(t.brokers),
                                              identity_checks.audit_company_ids(t.brokers, t.portfolio),
                                              identity_checks.audit_bank_accounts(t.brokers))


# -- lookups and hierarchy -----------------------------------------------------

def run_brokers_as_of(spark: SparkSession, base: str, day="2024-06-30") -> DataFrame:
    """The broker master as it stood on a day."""
    b = lookups.brokers_as_of(Tables(spark, base).brokers, day)
    return b.select("version_id", "position_id", "position", "title", "valid_from", "valid_to")


def run_as_of_position(spark: SparkSession, base: str) -> DataFrame:
    """Every credit with the broker version valid on its period's start and a match status."""
    t = Tables(spark, base)
    return lookups.as_of_position(t.credits, t.periods, t.brokers)


def run_rate_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Plan rows valid on each portfolio line's effect date for its exact product or its prefix."""
    t = Tables(spark, base)
    req = t.portfolio.select(F.concat(F.col("broker"), F.lit("-"), F.col("subcode")).alias("position"),
                             "product", F.col("effect_on").alias("as_of"))
    return lookups.rate_candidates(req, t.rate_plan).drop("valid_from")


def run_resolve_rate(spark: SparkSession, base: str) -> DataFrame:
    """New-business and renewal rates of every active portfolio line with the source of each."""
    t = Tables(spark, base)
    return lookups.resolve_rate(t.portfolio, t.rate_plan)


def run_position_by_tax_id(spark: SparkSession, base: str, day="2024-06-30") -> DataFrame:
    """Positions, titles and business units each tax id holds on a day."""
    return lookups.position_by_tax_id(Tables(spark, base).brokers, day)


def run_position_by_code(spark: SparkSession, base: str) -> DataFrame:
    """Each assignment's position resolved on its transaction's date, co-broker titles excluded."""
    t = Tables(spark, base)
    return lookups.position_by_code(t.assignments, t.transactions, t.brokers)


def run_manager_chain(spark: SparkSession, base: str, day="2024-06-30") -> DataFrame:
    """Three levels of managers with titles of every position on a hierarchy date."""
    return lookups.manager_chain(Tables(spark, base).brokers, day)


def run_business_unit_of(spark: SparkSession, base: str, day="2024-06-30") -> DataFrame:
    """Business unit, mask, position and title of each assigned position code on a day."""
    t = Tables(spark, base)
    return lookups.business_unit_of(t.assignments, t.brokers, day)


def run_business_unit_map(spark: SparkSession, base: str, day="2024-12-31") -> DataFrame:
    """Mask of each business unit name on a day, to translate names in feeds and reports."""
    return lookups.business_unit_map(Tables(spark, base).brokers, day)


def run_run_cutoff(spark: SparkSession, base: str, now="2025-06-30 00:00:00", variant="first") -> DataFrame:
    """Per period and unit, the pay run that is the cut-off for month-end extracts."""
    now_value = dt.datetime.fromisoformat(now) if isinstance(now, str) else now
    return lookups.run_cutoff(Tables(spark, base).pay_runs, now_value, variant)


def run_find_pay_runs(spark: SparkSession, base: str, period_names=None) -> DataFrame:
    """The latest successful pay run of each chosen period."""
    t = Tables(spark, base)
    return lookups.find_pay_runs(t.pay_runs, t.periods, period_names)


def run_enrich_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every pay run with its live period's name and start."""
    t = Tables(spark, base)
    return lookups.enrich_runs(t.pay_runs, t.periods)


def run_provisional_settlement(spark: SparkSession, base: str, period_names=None) -> DataFrame:
    """Payments of the chosen (or all) periods with their deposits, payment route and company."""
    t = Tables(spark, base)
    return reports.provisional_settlement(t.pay_entries, t.pay_codes, t.brokers, t.periods, period_names)


def run_redirect_collector(spark: SparkSession, base: str) -> DataFrame:
    """Assignments of collectors without plan redirected to the same payee's open position."""
    t = Tables(spark, base)
    resolved = lookups.position_by_code(t.assignments, t.transactions, t.brokers)
    return lookups.redirect_collector(resolved, t.brokers, t.position_payees)


def run_related_position(spark: SparkSession, base: str, day="2024-06-30") -> DataFrame:
    """Children of every position named in the assignments."""
    t = Tables(spark, base)
    return lookups.related_position(t.assignments.select(F.col("position").alias("parent_position")),
                                    t.brokers, day)


# -- load control --------------------------------------------------------------

def run_load_readiness(spark: SparkSession, base: str) -> DataFrame:
    """Per feed unit and day, whether all files arrived and the later processing state."""
    return load_control.load_readiness(Tables(spark, base).file_arrivals)


# -- table maintenance ---------------------------------------------------------

PORTFOLIO_KEY_COLUMNS = ["policy", "bond", "policy_year", "broker", "subcode", "active"]


def run_snapshot_table(spark: SparkSession, base: str, table: str = "portfolio", day=None,
                       root: str | None = None) -> DataFrame:
    """A dated full copy of a table, kept once per day, read back."""
    day = day or dt.date.today().isoformat()
    store = TableStore(spark, root or lasting_folder(spark, "snapshots", base))
    copy = maintenance.snapshot_table(store, table, getattr(Tables(spark, base), table), day)
    return copy.select(*PORTFOLIO_KEY_COLUMNS) if table == "portfolio" else copy


def run_restore_snapshot(spark: SparkSession, base: str, day="2024-12-31") -> DataFrame:
    """Keep a copy of the portfolio, publish a later change (lines whose
    mediation starts after expiry deactivated), then restore the copy."""
    portfolio = Tables(spark, base).portfolio
    store = TableStore(spark, new_run_folder(spark, "snapshots"))
    maintenance.snapshot_table(store, "portfolio", portfolio, day)
    changed = maintenance.update_where(portfolio, (F.col("line") == "CREDITO") & (F.col("starts_on") > F.col("expires_on")),
                                       {"active": 0}, user="audit")
    store.write("portfolio", changed)
    return maintenance.restore_snapshot(store, "portfolio", day).select(*PORTFOLIO_KEY_COLUMNS)


def run_purge_batches(spark: SparkSession, base: str, pattern="REC_202401%", start=None, end=None) -> DataFrame:
    """The receipt table after deleting batches by name pattern and date range (unknown conditions kept)."""
    store = TableStore(spark, new_run_folder(spark, "purge_batches"))
    kept = maintenance.purge_batches(Tables(spark, base).receipt_moves, pattern, start, end)
    store.write("receipt_moves", kept)
    return store.read("receipt_moves").select("id", "batch_name", "data_date")


def run_cascade_delete_settlement(spark: SparkSession, base: str, period_name="Diciembre 2024",
                                  since="2024-12-26 00:00:00") -> DataFrame:
    """Settlements left after undoing one period's settlement run from a given time, with line counts."""
    t = Tables(spark, base)
    when = dt.datetime.fromisoformat(since) if isinstance(since, str) else since
    remaining, removed = maintenance.cascade_delete_settlement(t.settlements, t.periods, period_name, when)
    store = TableStore(spark, new_run_folder(spark, "cascade_delete_settlement"))
    store.write_together({"settlements": remaining, "removed_settlements": removed})
    return store.read("settlements").select("settlement_id", F.size("lines").cast("int").alias("lines"))


def run_collected_before_issued(spark: SparkSession, base: str) -> DataFrame:
    """Collections held in order status, set back to pending issue in a new table version."""
    moves = Tables(spark, base).receipt_moves
    held = audits.collected_before_issued(moves)
    store = TableStore(spark, new_run_folder(spark, "collected_before_issued"))
    store.write("receipt_moves", maintenance.hold_to_pending(moves, held))
    fixed = store.read("receipt_moves").select("id", F.col("status").alias("new_status"))
    return held.select("id", "operation_code", "receipt_no", "move_no", "status").join(fixed, "id")


def _latest_live_period(periods: DataFrame) -> str:
    """Name of the live period that starts last (one row read)."""
    return periods.filter(is_live()).orderBy(F.col("starts_on").desc()).select("name").first()["name"]


def run_materialize_period(spark: SparkSession, base: str, period_name=None, root: str | None = None) -> DataFrame:
    """One month of the statement kept as a part of a lasting table; rerunning the month replaces it."""
    t = Tables(spark, base)
    name = period_name or _latest_live_period(t.periods)
    rows = reports.commission_statement_lineage(t.credits, t.periods, t.transactions, t.brokers,
                                                t.assignments, [name])
    store = TableStore(spark, root or lasting_folder(spark, maintenance.STATEMENT, base))
    return maintenance.materialize_period(store, rows, name).select(
        "period_name", "credit_id", "txn_id", "position_id", "commission_type", "premium", "rate", "commission")


def run_export_commission_statement(spark: SparkSession, base: str, period_names=None) -> DataFrame:
    """The statement as delimited text files per period, decimal comma and ISO dates, read back."""
    statement = run_commission_statement(spark, base, period_names)
    path = new_run_folder(spark, "statement_export")
    maintenance.write_export(maintenance.export_statement(statement), path)
    return maintenance.read_export(spark, path).select(*maintenance.EXPORT_COLUMNS)


# -- points ----------------------------------------------------------------------

def run_rolling_points(spark: SparkSession, base: str) -> DataFrame:
    """Six- and eighteen-month points; planned cancellations come from the
    policy movement feed."""
    t = Tables(spark, base)
    return points.rolling_points(t.credits, t.periods, t.brokers, t.portfolio_moves, t.legacy_points)


def run_rolling_points_update(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Points at the latest month end with credits: earlier credits come from the sums kept in ``folder``
    (a new one by default), only that month's are read anew."""
    t = Tables(spark, base)
    store = TableStore(spark, folder or new_run_folder(spark, "monthly_points"))
    months = t.periods.where(is_live()).select("period_id", "starts_on", "ends_on")
    last = months.join(t.credits.select("period_id").distinct(), "period_id").agg(F.max(F.struct("starts_on", "ends_on"))).first()[0]
    if last is None:
        return points.rolling_points(t.credits, t.periods, t.brokers, t.portfolio_moves, t.legacy_points)
    newest = months.where(F.col("starts_on") == F.lit(last["starts_on"])).select("period_id")
    monthly_points.add_credits(store, t.credits.join(newest, "period_id", "left_anti"), t.periods, "earlier months")
    monthly_points.add_credits(store, t.credits.join(newest, "period_id", "left_semi"), t.periods, str(last["starts_on"]))
    return monthly_points.points_at(store, last["ends_on"] - dt.timedelta(days=1), t.periods, t.brokers, t.portfolio_moves,
                                    t.legacy_points)


def run_repair_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """The changes a repair makes for every unmatched receipt of the data."""
    t = Tables(spark, base)
    checkpoint_root(spark)
    diagnosis = audits.diagnose_unmatched_detail(t.receipt_moves, t.portfolio).checkpoint()
    _, changes = repair.repair_portfolio(t.portfolio, diagnosis, t.portfolio_moves)
    return changes


def run_month_end_close(spark: SparkSession, base: str, period_name=None, start=None, end=None) -> DataFrame:
    """The month-end run: load check, diagnosis, repair, replay and the kept statement, as a step summary."""
    t = Tables(spark, base)
    name = period_name or _latest_live_period(t.periods)
    store = TableStore(spark, new_run_folder(spark, "month_end_close"))
    return close.month_end_close(store, TableStore(spark, lasting_folder(spark, maintenance.STATEMENT, base)), t.receipt_moves, t.portfolio,
                                 t.portfolio_moves, t.credits, t.periods, t.transactions, t.brokers,
                                 t.assignments, name, t.file_arrivals, start, end)


def run_fallback_managers(spark: SparkSession, base: str, day="2024-06-30") -> DataFrame:
    """Fallback managers of assigned positions whose manager chain is missing
    on ``day``: the assignment's broker code names the mediation company, its
    sub-code the agency."""
    t = Tables(spark, base)
    units = lookups.business_unit_of(t.assignments, t.brokers, day).filter(F.col("match_status") == "ok")
    chain = lookups.manager_chain(t.brokers, day).select("position_id", "manager1_id")
    missing = units.join(chain, "position_id", "left").filter(F.col("manager1_id").isNull())
    requests = t.assignments.join(missing.select("position", "unit_mask"), "position").select(
        "unit_mask", F.col("broker").alias("company_code"), F.col("subcode").alias("agency_code"))
    return lookups.fallback_managers(requests, t.brokers, day)


def run_reloaded_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Receipt movement keys loaded more than once with first and current amounts, to review reloads."""
    return audits.reloaded_receipts(Tables(spark, base).receipt_moves)


def run_late_movements(spark: SparkSession, base: str) -> DataFrame:
    """Movements per data date and line with how many arrived late and the longest delay, to watch the feeds."""
    return reports.late_movements(Tables(spark, base).portfolio_moves)


def run_broker_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping versions of each sales position cut into periods with exactly one valid version."""
    return history.broker_timeline(Tables(spark, base).brokers)


def run_check_run_order(spark: SparkSession, base: str) -> DataFrame:
    """Month-end runs that broke the order pay, post, finalise within a period and processing unit."""
    return run_log.check_run_order(Tables(spark, base).pay_runs)


def run_repair_tax_ids(spark: SparkSession, base: str) -> DataFrame:
    """The right tax id for each failing one, where typing habits or one slip explain it."""
    t = Tables(spark, base)
    return identity_checks.repair_tax_ids(t.brokers, t.portfolio)


def run_link_holders(spark: SparkSession, base: str) -> DataFrame:
    """Policy holders whose tax ids or names are written in several ways, each with the holder it stands for."""
    return holders.link_holders(Tables(spark, base).portfolio)


def run_explain_commission_changes(spark: SparkSession, base: str) -> DataFrame:
    """Monthly commission of each position against the month before, by policies gained, lost and kept."""
    t = Tables(spark, base)
    return explanations.explain_commission_changes(t.credits, t.periods)


def run_stage_with_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Transactions checked with their assignments before staging; rejected ones are kept apart with every reason."""
    t = Tables(spark, base)
    return staging.stage_with_rejects(TableStore(spark, new_run_folder(spark, "stage_with_rejects")), t.transactions,
                                      t.assignments, t.brokers)

"""Declared schemas of the domain tables.

Feeds are never read with schema inference: the declared type of every column
is part of the agreement with the upstream systems.  Money is
``decimal(25,10)``, ids are ``bigint`` (many exceed 2^53, so they never pass
through doubles), times are zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(25, 10)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()

BROKERS = _struct(
    ("version_id", L), ("position_id", L), ("position", S), ("broker", S), ("subcode", S),
    ("subcode_name", S), ("broker_type", S), ("title", S), ("first_name", S), ("surname", S),
    ("tax_id", S), ("tax_id_type", S), ("iban", S), ("email", S), ("business_unit", S),
    ("unit_mask", L), ("country", I), ("payment_method", S), ("self_billing", I),
    ("manager_id", L), ("role_from", D), ("role_to", D), ("valid_from", D), ("valid_to", D),
    ("removed_on", D),
)

RATE_PLAN = _struct(
    ("plan_id", L), ("position", S), ("product", S), ("product_name", S), ("line", S),
    ("valid_from", D), ("valid_to", D), ("new_rate", MONEY), ("renewal_rate", MONEY),
    ("created_at", TS), ("modified_at", TS), ("modified_by", S), ("source", S),
)

PERIODS = _struct(
    ("period_id", L), ("name", S), ("calendar_id", L), ("starts_on", D), ("ends_on", D),
    ("removed_on", D), ("planned_close", D), ("actual_close", D),
)

PAY_RUNS = _struct(
    ("run_id", L), ("period_id", L), ("calendar_id", L), ("processing_unit", L), ("command", S),
    ("stage", S), ("status", S), ("started_at", TS), ("description", S),
)

PORTFOLIO = _struct(
    ("policy", L), ("line", S), ("product", S), ("modality", I), ("submodality", S), ("bond", L),
    ("policy_year", I), ("issued_on", D), ("effect_on", D), ("expires_on", D), ("country", I),
    ("premium_int", MONEY), ("premium_ext", MONEY), ("currency_int", S), ("currency_ext", S),
    ("broker", S), ("subcode", S), ("share", MONEY), ("starts_on", D), ("ends_on", D),
    ("special_new_rate", MONEY), ("special_renewal_rate", MONEY), ("holder_tax_id", S),
    ("holder_name", S), ("transfer_on", D), ("is_principal", I), ("active", I),
    ("created_at", TS), ("modified_at", TS), ("modified_by", S), ("source", S),
)

PORTFOLIO_MOVES = _struct(
    ("policy", L), ("line", S), ("data_date", D), ("move_type", I), ("modality", I),
    ("submodality", S), ("bond", L), ("policy_year", I), ("issued_on", D), ("effect_on", D),
    ("expires_on", D), ("ends_on", D), ("country", I), ("premium_int", MONEY),
    ("premium_ext", MONEY), ("currency_int", S), ("currency_ext", S), ("broker", S),
    ("subcode", S), ("share", MONEY), ("holder_tax_id", S), ("holder_name", S),
    ("origin_policy", S), ("transfer_date", S), ("transfer_status", S), ("batch_name", S),
    ("created_at", TS), ("status", S),
)

RECEIPT_MOVES = _struct(
    ("id", L), ("operation_code", S), ("bond", L), ("receipt_no", S), ("move_no", I),
    ("levy_code", S), ("risk_code", S), ("move_type", S), ("move_label", S), ("policy_year", I),
    ("company", S), ("country", I), ("currency", S), ("holder_name", S), ("effect_on", D),
    ("issued_on", D), ("collected_on", D), ("receipt_type", S), ("situation", S),
    ("amount", MONEY), ("data_date", D), ("batch_name", S), ("status", S),
)

TRANSACTIONS = _struct(
    ("txn_id", L), ("order_id", S), ("line_no", L), ("subline", L), ("event_type", S),
    ("product", S), ("value", MONEY), ("compensation_on", TS), ("policy", S), ("receipt_no", S),
    ("bond", S), ("move_type", S), ("situation", S), ("company", S), ("branch", S),
    ("holder", S), ("currency", S), ("premium_type", S), ("risk", S), ("scope", S),
    ("policy_year", I), ("issued_on", TS), ("collected_on", TS), ("effect_on", TS),
    ("status", S), ("batch_name", S),
)

ASSIGNMENTS = _struct(
    ("txn_id", L), ("set_no", I), ("position", S), ("broker", S), ("subcode", S),
    ("share", MONEY), ("payee_type", S),
)

CREDITS = _struct(
    ("credit_id", L), ("txn_id", L), ("order_id", S), ("period_id", L), ("position_id", L),
    ("currency", S), ("name", S), ("value", MONEY), ("rate", MONEY), ("commission", MONEY),
    ("receipt_status", S), ("is_transfer", B), ("product", S), ("policy", S),
)

SETTLEMENT_LINE = _struct(
    ("line_no", L), ("amount", MONEY), ("operation_code", S), ("policy", S), ("bond", S),
    ("receipt_no", S), ("product", S), ("event_type", S),
)

SETTLEMENTS = _struct(
    ("settlement_id", L), ("kind", S), ("period_id", L), ("concept", S), ("amount", MONEY),
    ("currency", S), ("status", S), ("position", S), ("broker_name", S), ("business_unit", S),
    ("company", S), ("created_at", TS), ("lines", T.ArrayType(SETTLEMENT_LINE, True)),
)

FILE_ARRIVALS = _struct(
    ("arrival_id", L), ("unit", S), ("day", D), ("file_root", S), ("file_name", S),
    ("requested_state", I), ("arrived_at", TS),
)

EVENTS = _struct(
    ("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L), ("event_type", S),
    ("value", T.DoubleType()), ("props", S),
)

LEGACY_POINTS = _struct(
    ("entry_id", L), ("position", S), ("product", S), ("policy", L), ("concept", S), ("points", MONEY),
    ("compensation_on", D),
)

PAY_ENTRIES = _struct(
    ("entry_id", L), ("kind", S), ("period_id", L), ("position_id", L), ("value", MONEY), ("currency", S),
    ("name", S), ("company_flag", S), ("earning_code", S), ("trial_run_at", TS), ("payment_id", L), ("deposit_id", L),
)

PAY_CODES = _struct(("code_id", L), ("kind", S), ("code", S), ("value", S), ("removed_on", D))

POSITION_PAYEES = _struct(("position_id", L), ("payee_id", L))

SCHEMAS: dict[str, T.StructType] = {
    "brokers": BROKERS,
    "rate_plan": RATE_PLAN,
    "periods": PERIODS,
    "pay_runs": PAY_RUNS,
    "portfolio": PORTFOLIO,
    "portfolio_moves": PORTFOLIO_MOVES,
    "receipt_moves": RECEIPT_MOVES,
    "transactions": TRANSACTIONS,
    "assignments": ASSIGNMENTS,
    "credits": CREDITS,
    "settlements": SETTLEMENTS,
    "file_arrivals": FILE_ARRIVALS,
    "events": EVENTS,
    "legacy_points": LEGACY_POINTS,
    "pay_entries": PAY_ENTRIES,
    "pay_codes": PAY_CODES,
    "position_payees": POSITION_PAYEES,
}

"""Table maintenance: snapshots, restores, conditional updates, purges,
undoing settlements, keeping monthly results and exporting them.

Parquet folders cannot be updated in place, so every change computes the
next state of a table as a DataFrame and publishes it through a
:class:`~agencyledger.operators.store.TableStore`; readers of the previous
version are never disturbed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agencyledger.functions.numbers import fixed_scale_text
from agencyledger.functions.temporal import day_literal, day_range, is_live
from agencyledger.functions.text import commas_to_semicolons
from agencyledger.operators.store import TableStore

# Status a collection held in order status is set back to.
PENDING_ISSUE = "PTE_EMIS"
# User stamped on portfolio lines changed by a special-rates file.
SPECIAL_RATES_USER = "OP_ESP"
SPECIAL_RATE_KEY = ["modality", "policy", "broker", "subcode"]


# -- snapshots -----------------------------------------------------------------

def snapshot_table(store: TableStore, table: str, df: DataFrame, day) -> DataFrame:
    """Keep a dated full copy of ``df`` as ``table``'s copy of ``day``,
    unless that day's copy already exists; return the copy."""
    tag = f"snapshot:{day}"
    if store.find(table, tag) is None:
        store.write(table, df, tag=tag)
    return store.read(table, tag)


def restore_snapshot(store: TableStore, table: str, day) -> DataFrame:
    """Publish the copy of ``day`` as the newest version of ``table``.

    Fails with :class:`FileNotFoundError`, publishing nothing, when that
    day's copy does not exist.
    """
    tag = f"snapshot:{day}"
    if store.find(table, tag) is None:
        raise FileNotFoundError(f"no copy of {table!r} for {day}")
    store.publish_again(table, tag)
    return store.read(table)


# -- updates -------------------------------------------------------------------

def update_where(df: DataFrame, condition: Column, values: Mapping[str, Column | object],
                 user: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Set ``values`` on rows meeting ``condition``; every new value is computed
    from the old row, as in one SQL ``UPDATE``.  With ``user`` the audit
    columns ``modified_by`` and ``modified_at`` are stamped too.  A NULL
    condition leaves the row unchanged."""
    cond = F.coalesce(condition, F.lit(False))
    changes = dict(values)
    if user is not None:
        changes["modified_by"] = F.lit(user)
        changes["modified_at"] = F.lit(now or dt.datetime.now()).cast("timestamp_ntz")
    new = {}
    for col, value in changes.items():
        v = value if isinstance(value, Column) else F.lit(value)
        new[col] = F.when(cond, v.cast(df.schema[col].dataType)).otherwise(F.col(col))
    return df.withColumns(new)


def special_rates_file(rows: DataFrame) -> DataFrame:
    """Conform a special-rates file: key columns, rates as money, dates as
    text (a blank end date means keep the current one)."""
    return rows.select(F.col("modality").cast("int"), F.col("policy").cast("bigint"),
                       F.col("broker").cast("string"), F.col("subcode").cast("string"),
                       F.col("new_rate").cast(T.DecimalType(25, 10)),
                       F.col("renewal_rate").cast(T.DecimalType(25, 10)),
                       F.col("starts_on").cast("string"), F.col("ends_on").cast("string"))


def _rates_by_key(rates: DataFrame) -> DataFrame:
    """One row per key; a key given twice in the file is rejected whole."""
    counted = rates.groupBy(*SPECIAL_RATE_KEY).agg(
        F.count(F.lit(1)).alias("__n"),
        F.first("new_rate").alias("file_new_rate"), F.first("renewal_rate").alias("file_renewal_rate"),
        F.first("ends_on").alias("file_ends_on"))
    return counted.filter(F.col("__n") == 1).drop("__n")


def preview_special_rates(portfolio: DataFrame, rates: DataFrame) -> DataFrame:
    """Old and new special rates and mediation end of every line the file
    would change, side by side."""
    r = _rates_by_key(rates)
    new_end = F.coalesce(F.when(F.trim(F.col("file_ends_on")) != "", F.col("file_ends_on").try_cast("date")),
                         F.col("ends_on"))
    return portfolio.join(r, SPECIAL_RATE_KEY).select(
        *SPECIAL_RATE_KEY, "policy_year", "bond", "expires_on", "starts_on",
        F.col("special_new_rate").alias("old_new_rate"), F.col("file_new_rate").alias("new_new_rate"),
        F.col("special_renewal_rate").alias("old_renewal_rate"),
        F.col("file_renewal_rate").alias("new_renewal_rate"),
        F.col("ends_on").alias("old_ends_on"), new_end.alias("new_ends_on"))


def apply_special_rates(portfolio: DataFrame, rates: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Next portfolio state: lines matching the file on modality, policy,
    broker and sub-code take its special rates and, unless blank, its end
    date; they are stamped as changed by the special-rates load.  Keys
    repeated in the file are not applied."""
    r = _rates_by_key(rates).withColumn("__hit", F.lit(True))
    joined = portfolio.join(r, SPECIAL_RATE_KEY, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    new_end = F.when(F.trim(F.col("file_ends_on")) != "", F.col("file_ends_on").try_cast("date"))
    updated = update_where(joined, hit, {
        "special_new_rate": F.col("file_new_rate"),
        "special_renewal_rate": F.col("file_renewal_rate"),
        "ends_on": F.coalesce(new_end, F.col("ends_on")),
    }, user=SPECIAL_RATES_USER, now=now)
    return updated.select(*portfolio.columns)


def purge_batches(df: DataFrame, pattern: str, start=None, end=None, date_col: str = "data_date") -> DataFrame:
    """Rows kept after deleting those whose batch name matches ``pattern``
    (SQL ``LIKE``) with ``date_col`` in ``[start, end]``.  A row whose
    condition is unknown (NULL batch name) is kept."""
    cond = F.col("batch_name").like(pattern) & day_range(date_col, start, end)
    return df.filter(~F.coalesce(cond, F.lit(False)))


def cascade_delete_settlement(settlements: DataFrame, periods: DataFrame, period_name: str,
                              since: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Undo a settlement run: (remaining settlements, removed ids).

    Removed are the settlements of the live period named ``period_name``
    created at or after ``since``; their lines go with them.
    """
    target = periods.filter(is_live() & (F.col("name") == period_name)).select("period_id").distinct()
    hit = settlements.join(target.withColumn("__in", F.lit(True)), "period_id", "left") \
        .withColumn("__removed", F.coalesce(F.col("__in") & (F.col("created_at") >= F.lit(since).cast("timestamp_ntz")),
                                            F.lit(False)))
    remaining = hit.filter(~F.col("__removed")).select(*settlements.columns)
    removed = hit.filter(F.col("__removed")).select("settlement_id")
    return remaining, removed


def hold_to_pending(receipt_moves: DataFrame, held: DataFrame) -> DataFrame:
    """Next receipt table: the ``held`` collections set back to pending issue."""
    marked = receipt_moves.join(held.select("id").withColumn("__held", F.lit(True)), "id", "left")
    fixed = update_where(marked, F.col("__held"), {"status": F.lit(PENDING_ISSUE)})
    return fixed.select(*receipt_moves.columns)


# -- monthly results -----------------------------------------------------------

STATEMENT = "monthly_statement"


def materialize_period(store: TableStore, rows: DataFrame, period_name: str) -> DataFrame:
    """Keep ``rows`` as the statement of one period and return what is kept.

    Each period is a part of its own: keeping it again, also without any
    rows, replaces exactly that part.
    """
    store.write(STATEMENT, rows, tag=period_name)
    return store.read(STATEMENT, period_name)


EXPORT_COLUMNS = ["credit_id", "broker_name", "holder", "premium", "rate", "commission", "share",
                  "compensation_on"]


def export_statement(statement: DataFrame) -> DataFrame:
    """Presentation form of the statement: amounts as fixed-scale text with
    a decimal comma, ISO dates, commas in names turned to semicolons."""
    return statement.select(
        "period_name", "credit_id", commas_to_semicolons("broker_name").alias("broker_name"),
        commas_to_semicolons("holder").alias("holder"), fixed_scale_text("premium", 2).alias("premium"),
        fixed_scale_text("rate", 4).alias("rate"), fixed_scale_text("commission", 2).alias("commission"),
        fixed_scale_text("share", 2).alias("share"),
        F.date_format("compensation_on", "yyyy-MM-dd").alias("compensation_on"))


EXPORT_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c == "credit_id" else T.StringType())
                              for c in EXPORT_COLUMNS])


def write_export(exported: DataFrame, path: str, sep: str = ";") -> None:
    """One delimited text file per period (``period_name=...`` folders)."""
    exported.repartition("period_name").write.mode("errorifexists").partitionBy("period_name") \
        .option("header", True).option("sep", sep).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)


def read_export(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    schema = T.StructType(EXPORT_SCHEMA.fields + [T.StructField("period_name", T.StringType())])
    return spark.read.schema(schema).option("header", True).option("sep", sep) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


# -- instalments and logs ------------------------------------------------------

def due_instalments(instalments: DataFrame, due_before=None, paid_on=None) -> DataFrame:
    """Pending instalments due before ``due_before``, or those paid on
    ``paid_on`` (whichever is given; both gives both)."""
    cond = F.lit(False)
    if due_before is not None:
        cond = cond | ((F.col("status") == "PENDIENTE") & (F.col("due_on") < day_literal(due_before)))
    if paid_on is not None:
        cond = cond | (F.col("paid_on") == day_literal(paid_on))
    return instalments.filter(cond)


def search_process_log(log: DataFrame, since=None, processes: Sequence[str] | None = None,
                       include: str | None = None, exclude: str | None = None) -> DataFrame:
    """Process log rows after ``since`` for the given processes whose text
    matches ``include`` and not ``exclude`` (SQL ``LIKE`` patterns)."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col("at") >= F.lit(since).cast("timestamp_ntz"))
    if processes:
        cond = cond & F.col("process").isin(list(processes))
    if include:
        cond = cond & F.col("text").like(include)
    if exclude:
        cond = cond & ~F.coalesce(F.col("text").like(exclude), F.lit(False))
    return log.filter(cond)


def access_audit(access_log: DataFrame, admin_user, since=None, n: int = 100) -> DataFrame:
    """The ``n`` latest logins and logouts, excluding the admin account;
    latest first, ties by user."""
    rows = access_log.filter(F.col("event_type").isin("LOGIN", "LOGOUT")
                             & ~F.coalesce(F.col("user_id") == F.lit(admin_user), F.lit(False)))
    if since is not None:
        rows = rows.filter(F.col("at") >= F.lit(since).cast("timestamp_ntz"))
    return rows.orderBy(F.col("at").desc(), F.col("user_id").asc(), F.col("event_type").asc()).limit(n)


# -- schema and row-set changes ------------------------------------------------

def conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` in ``schema``'s column order and types; missing columns NULL."""
    present = set(rows.columns)
    return rows.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


def append_rows(store: TableStore, table: str, rows: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Append ``rows`` (conformed to ``schema`` when given) to ``table`` as one
    more committed folder; returns the table after the append."""
    store.append(table, conform(rows, schema) if schema is not None else rows)
    return store.read(table)


def migrate_schema(df: DataFrame, add: Mapping[str, T.DataType] | None = None,
                   drop: Sequence[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Next table state after adding (NULL) columns, dropping and renaming."""
    out = df
    if add:
        out = out.withColumns({name: F.lit(None).cast(dtype) for name, dtype in add.items()})
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def replace_by_key(df: DataFrame, incoming: DataFrame, keys: Sequence[str], scope: Column | None = None) -> DataFrame:
    """Rows whose key is being reloaded are removed (within ``scope`` when
    given), then the incoming rows are added."""
    reloaded = incoming.select(*keys).distinct()
    if scope is None:
        kept = df.join(reloaded, list(keys), "left_anti")
    else:
        marked = df.join(reloaded.withColumn("__reloaded", F.lit(True)), list(keys), "left")
        kept = marked.filter(~(F.coalesce(F.col("__reloaded"), F.lit(False)) & F.coalesce(scope, F.lit(False)))) \
            .drop("__reloaded")
    return kept.select(*df.columns).unionByName(conform(incoming, df.schema))

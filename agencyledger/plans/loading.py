"""Feed loading: parsing, staging, portfolio derivation, replay and ingestion.

A whole feed is staged in one plan, never one row per call with the
highest id and set number read back each time: dense ids come from range-partitioned numbering,
set numbers from a per-key offset plus the row's place in a global order.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agencyledger.functions.numbers import percent_of_fraction
from agencyledger.functions.temporal import LIVE_UNTIL
from agencyledger.functions.text import after_first, before_first, pad_code
from agencyledger.operators.dense_ids import number_rows
from agencyledger.operators.joins import join_null_safe
from agencyledger.operators.store import APPEND, TableStore
from agencyledger.operators.versions import latest_per_key, version_flags
from agencyledger.session import checkpoint_root

# Movement key of a receipt movement.
RECEIPT_KEY = ["operation_code", "bond", "receipt_no", "move_no", "levy_code", "risk_code", "move_type"]
# Staging key of a sales transaction.
STAGING_KEY = ["order_id", "line_no", "subline", "event_type"]
# Columns that do not identify a policy movement: the same movement may
# arrive in several batches at different times.
FEED_LINEAGE = ["batch_name", "created_at"]

# Stage statuses of staged rows, and pre-stage statuses of feed rows.
STAGE_LOADING, STAGE_ERROR, STAGE_OK, STAGE_DUPLICATE = 0, 1, 3, 4
PRESTAGE_LOADING, PRESTAGE_OK, PRESTAGE_ERROR = 1, 2, 3


# -- delimited feeds ---------------------------------------------------------

def field(line: Column | str, k: int, sep: str = ";") -> Column:
    """Field ``k`` (1-based) of a delimited line: empty fields are ``''``,
    fields past the end NULL.  The whole separator is skipped, whatever its
    length."""
    c = F.col(line) if isinstance(line, str) else line
    return F.get(F.split(c, re.escape(sep), -1), k - 1)


def parse_delimited_feed(lines: DataFrame, layout: Sequence[tuple[str, T.DataType]],
                         line_col: str = "line", sep: str = ";") -> DataFrame:
    """Typed columns from raw lines, plus ``reject_reason``.

    Text fields turn ``''`` into NULL.  A non-empty field that fails its cast
    rejects the line with reason ``cast:<column>``; accepted lines have a NULL
    reason.  Filter on it to split accepted and rejected lines.

    The line is split once and each field cast once, in separate
    projections, so the generated code stays small and no field is
    recomputed per reference.
    """
    split = lines.select(F.col(line_col), F.split(F.col(line_col), re.escape(sep), -1).alias("__fields"))
    texts = split.select(F.col(line_col), *[
        F.when(F.get(F.col("__fields"), k) != "", F.get(F.col("__fields"), k)).alias(f"__text{k}")
        for k in range(len(layout))])
    typed = texts.select(F.col(line_col), *[F.col(f"__text{k}") for k in range(len(layout))], *[
        (F.col(f"__text{k}") if isinstance(dtype, T.StringType) else F.col(f"__text{k}").try_cast(dtype)).alias(name)
        for k, (name, dtype) in enumerate(layout)])
    failures = [F.when(F.col(f"__text{k}").isNotNull() & F.col(name).isNull(), F.lit("cast:" + name))
                for k, (name, dtype) in enumerate(layout) if not isinstance(dtype, T.StringType)]
    reason = F.coalesce(*failures) if failures else F.lit(None).cast("string")
    return typed.select(F.col(line_col), *[F.col(name) for name, _ in layout], reason.alias("reject_reason"))


def receipt_lines(receipt_moves: DataFrame, sep: str = ";") -> DataFrame:
    """One delimited text line per receipt movement: id, operation code,
    receipt, movement number, amount (2 decimals, point) and data date."""
    def txt(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))
    return receipt_moves.select(F.concat_ws(
        sep, txt(F.col("id")), txt(F.col("operation_code")), txt(F.col("receipt_no")),
        txt(F.col("move_no")), txt(F.round("amount", 2).cast("decimal(38,2)")),
        txt(F.date_format("data_date", "yyyy-MM-dd"))).alias("line"))


RECEIPT_LINE_LAYOUT = [
    ("id", T.LongType()), ("operation_code", T.StringType()), ("receipt_no", T.StringType()),
    ("move_no", T.IntegerType()), ("amount", T.DecimalType(25, 2)), ("data_date", T.DateType()),
]


# -- staging -----------------------------------------------------------------

def stage_transactions(rows: DataFrame, id_offset: Column | int = 0) -> DataFrame:
    """Staged transactions with a dense ``stage_id`` in ``txn_id`` order,
    ``already_staged`` for later repeats of a staging key, and a status:
    4 duplicate, 1 error, 3 ok."""
    numbered = number_rows(rows, ["txn_id"], "stage_id", start=id_offset)
    first = rows.groupBy(*STAGING_KEY).agg(F.min("txn_id").alias("__first"))
    numbered = join_null_safe(numbered, first, STAGING_KEY) \
        .withColumn("already_staged", F.col("txn_id") > F.col("__first")).drop("__first")
    status = F.when(F.col("already_staged"), F.lit(STAGE_DUPLICATE)) \
        .when(F.col("status") == "ERROR", F.lit(STAGE_ERROR)).otherwise(F.lit(STAGE_OK))
    return numbered.withColumn("stage_status", status.cast("int"))


def stage_assignments(new_rows: DataFrame, transactions: DataFrame,
                      existing: DataFrame | None = None) -> DataFrame:
    """Assignments with ``new_set_no`` continuing after the highest set number
    already staged for the same transaction staging key.

    New rows of a key are numbered in ``(txn_id, position, share)`` order.
    Rows whose transaction is unknown are keyed by their ``txn_id``.  The
    numbering is a global dense rank minus each key's first rank, so a key
    holding a third of the rows is still spread over many tasks.
    """
    keys = transactions.select("txn_id", *STAGING_KEY)
    a = new_rows.join(keys, "txn_id", "left").withColumn(
        "__orphan", F.when(F.col("order_id").isNull(), F.col("txn_id")))
    group = STAGING_KEY + ["__orphan"]
    numbered = number_rows(a, group + ["txn_id", "position", "share"], "__rank")
    first = numbered.groupBy(*group).agg(F.min("__rank").alias("__first"))
    numbered = join_null_safe(numbered, first, group)
    if existing is not None:
        top = existing.groupBy(*STAGING_KEY).agg(F.max("set_no").alias("__top"))
        numbered = join_null_safe(numbered, top.withColumn("__orphan", F.lit(None).cast("bigint")), group)
    else:
        numbered = numbered.withColumn("__top", F.lit(None).cast("int"))
    set_no = (F.coalesce(F.col("__top"), F.lit(0)) + F.col("__rank") - F.col("__first") + 1).cast("int")
    return numbered.withColumn("new_set_no", set_no).drop("__orphan", "__rank", "__first", "__top")


def flag_existing(rows: DataFrame, existing: DataFrame, keys: Sequence[str] = STAGING_KEY,
                  flag: str = "exists") -> DataFrame:
    """``flag`` is true when the row's key is already staged in ``existing``."""
    known = existing.select(*keys).distinct().withColumn(flag, F.lit(True))
    return rows.join(known, list(keys), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def allocate_ids(rows: DataFrame, order: Sequence[str], name: str, *existing: DataFrame) -> DataFrame:
    """Dense new ids after the highest ``name`` of the ``existing`` tables (0
    when they are empty), numbered in ``order``."""
    top = F.lit(0).cast("bigint")
    for table in existing:
        top = F.greatest(top, F.coalesce(table.select(F.max(name)).scalar(), F.lit(0)).cast("bigint"))
    return number_rows(rows, order, name, start=top)


def route_rejects(rows: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): a row breaking any rule is rejected with every
    broken rule's name in ``reasons``, pre-stage status 3 and stage status 1;
    accepted rows carry pre-stage status 2 and stage status 0."""
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason))
                                for reason, cond in rules.items()]), lambda x: x.isNotNull())
    flagged = rows.withColumn("reasons", broken)
    accepted = flagged.filter(F.size("reasons") == 0).drop("reasons") \
        .withColumn("prestage_status", F.lit(PRESTAGE_OK)).withColumn("stage_status", F.lit(STAGE_LOADING))
    rejected = flagged.filter(F.size("reasons") > 0) \
        .withColumn("prestage_status", F.lit(PRESTAGE_ERROR)).withColumn("stage_status", F.lit(STAGE_ERROR))
    return accepted, rejected


def assign_batches(df: DataFrame, order: Sequence[str], size: int = 1000) -> DataFrame:
    """Number rows 1..N in ``order`` and cut them into batches of ``size``."""
    numbered = number_rows(df, order, "row_no")
    return numbered.withColumn("batch_no", (F.floor((F.col("row_no") - 1) / size) + 1).cast("bigint"))


# -- portfolio derivation ----------------------------------------------------

def _distinct_movements(moves: DataFrame) -> DataFrame:
    identity = [c for c in moves.columns if c not in FEED_LINEAGE]
    return moves.select(*identity).distinct()


def derive_credit_portfolio(moves: DataFrame) -> DataFrame:
    """Portfolio rows from credit-line new-business and renewal movements.

    Provinces 1-52 become country 116; broker codes are padded to 4; the
    share fraction becomes a percent; every line starts active and principal
    with an open mediation end.
    """
    m = _distinct_movements(moves.filter((F.col("line") == "CREDITO") & F.col("move_type").isin(1, 2)))
    country = F.when(F.col("country").between(1, 52), F.lit(116)).otherwise(F.col("country"))
    return m.select(
        "policy", "line", "modality", "submodality", "policy_year", "issued_on", "effect_on",
        "expires_on", country.cast("int").alias("country"), "premium_int", "premium_ext",
        "currency_int", "currency_ext", pad_code("broker").alias("broker"),
        pad_code("subcode").alias("subcode"), percent_of_fraction("share").alias("share"),
        F.lit(0).cast("bigint").alias("bond"), F.lit(1).alias("active"), F.lit(1).alias("is_principal"),
        F.col("effect_on").alias("starts_on"), F.lit(LIVE_UNTIL).alias("ends_on"),
        "holder_tax_id", "holder_name")


def derive_surety_portfolio(moves: DataFrame) -> DataFrame:
    """Portfolio rows from surety movements: the ``broker-subcode`` id split
    in two, share 100, policy year 0, mediation from effect to expiry."""
    m = _distinct_movements(moves.filter(F.col("line") == "CAUCION"))
    return m.select(
        "policy", "line", "bond", "modality", "submodality", "issued_on", "effect_on", "expires_on",
        "country", "premium_int", "premium_ext", "currency_int", "currency_ext",
        before_first("broker", "-").alias("broker"), after_first("broker", "-").alias("subcode"),
        F.lit(100).cast(T.DecimalType(25, 10)).alias("share"), F.lit(0).alias("policy_year"),
        F.lit(1).alias("active"), F.lit(1).alias("is_principal"),
        F.col("effect_on").alias("starts_on"), F.col("expires_on").alias("ends_on"),
        "holder_tax_id", "holder_name")


def product_lookup_country(country: Column) -> Column:
    """Country as used to look products up: provinces 1-52 are Spain (116)."""
    return F.when(country.between(1, 52), F.lit(116)).otherwise(country)


# -- replay ------------------------------------------------------------------

def ids_from_text(texts: DataFrame, text_col: str = "ids") -> DataFrame:
    """Distinct ids from comma-separated texts: blanks trimmed, empty items
    and non-numbers skipped."""
    items = texts.select(F.explode(F.split(F.col(text_col), ",")).alias("item"))
    ids = items.select(F.trim("item").try_cast("bigint").alias("id"))
    return ids.filter(F.col("id").isNotNull()).distinct()


def select_for_replay(receipt_moves: DataFrame, id_texts: DataFrame, text_col: str = "ids") -> DataFrame:
    """Receipt movements whose id is listed in any of the id texts."""
    return receipt_moves.join(ids_from_text(id_texts, text_col), "id", "left_semi")


def ids_text(spark: SparkSession, ids: str) -> DataFrame:
    """A one-row frame holding an id list typed by a user."""
    return spark.createDataFrame([(ids,)], "ids string")


# -- rate plan ---------------------------------------------------------------

PLAN_TERMS = ["product", "product_name", "line", "valid_from", "valid_to", "new_rate", "renewal_rate"]


def clone_rate_plan(plan: DataFrame, pairs: DataFrame) -> DataFrame:
    """The distinct plan terms of each ``from_position``, as new rows of its
    ``to_position``.  Ids and audit fields are left for the append to fill."""
    src = plan.select(F.col("position").alias("from_position"), *PLAN_TERMS).distinct()
    return src.join(pairs.select("from_position", "to_position").distinct(), "from_position") \
        .select(F.col("to_position").alias("position"), *PLAN_TERMS).distinct()


def positions_missing_plan(brokers: DataFrame, plan: DataFrame) -> DataFrame:
    """Pairs (principal office position, position) for sub-code positions
    with no plan rows whose principal office has some: the usual source
    of a plan copy."""
    planned = plan.filter(F.col("position").isNotNull()).select("position").distinct()
    positions = brokers.select("position").distinct()
    lacking = positions.join(planned, "position", "left_anti").filter(~F.col("position").endswith("-0000"))
    pairs = lacking.select(F.concat(before_first("position", "-"), F.lit("-0000")).alias("from_position"),
                           F.col("position").alias("to_position"))
    return pairs.join(planned.withColumnRenamed("position", "from_position"), "from_position", "left_semi")


# -- ingestion ---------------------------------------------------------------

RECEIPT_TABLES = ("receipts_current", "receipts_history", "receipts_quarantine", "receipts_batches",
                  "receipts_superseded")


def current_receipts_view(store: TableStore) -> DataFrame:
    """The current receipt versions: every stored current row whose id has
    not been superseded (merge on read)."""
    current = store.read("receipts_current")
    if not store.paths("receipts_superseded"):
        return current
    return current.join(store.read("receipts_superseded"), "id", "left_anti")


def ingest_receipt_feed(store: TableStore, feed: DataFrame) -> dict[str, DataFrame]:
    """Merge arriving receipt files into the current receipt table.

    Keyed rows replace earlier versions of their movement key (latest data
    date, then highest id, stays current); rows without an operation code go
    to quarantine.  Of a batch that has been loaded before, and of rows
    without a batch name, only the ids not stored yet are taken; replaying
    files, or restarting after a stop, leaves the tables unchanged, and a
    batch delivered in parts arrives whole.

    Nothing is rewritten: the winning new versions are appended to the
    current table, the ids of the versions they replace are appended to a
    superseded list that readers subtract, and replaced versions go to
    history.  Only the movement keys the batch touches are re-ranked, and
    all tables are published in one commit.  ``TableStore.compact`` on the
    current view folds the superseded list in from time to time.
    """
    have = {name: bool(store.paths(name)) for name in RECEIPT_TABLES}
    current = current_receipts_view(store) if have["receipts_current"] else feed.limit(0)
    fresh = feed
    stored = [store.read(name).select("id") for name in RECEIPT_TABLES[:3] if have[name]]
    if stored:
        seen = reduce(DataFrame.unionByName, stored)
        known = store.read("receipts_batches").distinct()
        again = feed.join(known, "batch_name", "left_semi").unionByName(feed.filter(F.col("batch_name").isNull()))
        fresh = feed.filter(F.col("batch_name").isNotNull()).join(known, "batch_name", "left_anti") \
            .select(*feed.columns).unionByName(again.select(*feed.columns).join(seen, "id", "left_anti"))
    keyed = fresh.filter(F.col("operation_code").isNotNull()).withColumn("__stored", F.lit(False))
    touched = keyed.select(*RECEIPT_KEY).distinct()
    contested = join_null_safe(current, touched, RECEIPT_KEY, "left_semi").withColumn("__stored", F.lit(True)) \
        .unionByName(keyed)
    # Three tables are cut from the ranked rows, so they are computed once.
    checkpoint_root(store.spark)
    flagged = version_flags(contested, RECEIPT_KEY, ["data_date", "id"], "__live").checkpoint()
    added = flagged.filter(F.col("__live") & ~F.col("__stored")).drop("__live", "__stored")
    replaced = flagged.filter(~F.col("__live"))
    superseded = replaced.filter(F.col("__stored")).select("id")
    batches = fresh.select("batch_name").filter(F.col("batch_name").isNotNull()).distinct()
    store.write_together({"receipts_current": added, "receipts_history": replaced.drop("__live", "__stored"),
                          "receipts_quarantine": fresh.filter(F.col("operation_code").isNull()),
                          "receipts_batches": batches, "receipts_superseded": superseded},
                         mode=APPEND)
    return {"receipts_current": current_receipts_view(store), "receipts_history": store.read("receipts_history"),
            "receipts_quarantine": store.read("receipts_quarantine")}


def compact_receipts(store: TableStore) -> DataFrame:
    """Rewrite the current receipt view as one folder and empty the
    superseded list, in one commit."""
    view = current_receipts_view(store)
    store.write_together({"receipts_current": view, "receipts_superseded": view.select("id").limit(0)})
    return current_receipts_view(store)


def dedupe_policy_moves(moves: DataFrame) -> DataFrame:
    """One row per distinct policy movement: the earliest arrival (smallest
    batch name on ties), with ``late`` when it arrived after its data day."""
    identity = [c for c in moves.columns if c not in FEED_LINEAGE]
    first = latest_per_key(moves, identity, ["created_at", "batch_name"], smallest=True)
    return first.withColumn("late", F.to_date("created_at") > F.col("data_date"))


def ingest_portfolio_moves(store: TableStore, feed: DataFrame) -> DataFrame:
    """Merge a policy movement feed into the movement table, partitioned by
    data date.

    Movements are matched on every column but the batch name and arrival
    time.  New movements are appended as one more committed folder; the
    existing table is read only for the batch's data dates (partition
    pruning), never rewritten.  Only when the batch holds an earlier copy of
    a movement already loaded is the table merged and rewritten.  Loading
    batches already loaded changes nothing and writes nothing.
    """
    identity = [c for c in feed.columns if c not in FEED_LINEAGE]
    incoming = dedupe_policy_moves(feed)
    schema = incoming.schema
    if not store.paths("policy_moves"):
        store.write("policy_moves", incoming, partition_by=["data_date"], spread_by=["policy", "created_at"])
        return store.read("policy_moves")
    # The batch's data dates: one row per calendar day it touches.
    days = [r[0] for r in incoming.select("data_date").distinct().collect()]
    of_batch = F.col("data_date").isin([day for day in days if day])
    existing = store.read("policy_moves").filter(of_batch | F.col("data_date").isNull() if None in days else of_batch)
    ident = F.xxhash64(*[F.col(c) for c in identity])
    old = existing.select(*[F.col(c).alias("__o_" + c) for c in identity + list(FEED_LINEAGE)],
                          ident.alias("__ident"))
    inc = incoming.withColumn("__ident", ident)
    cond = inc["__ident"] == old["__ident"]
    for c in identity:
        cond = cond & inc[c].eqNullSafe(old["__o_" + c])
    matched = inc.join(old, cond, "left")
    known = F.col("__o_data_date").isNotNull() | F.col("__o_policy").isNotNull() | F.col("__o_created_at").isNotNull()
    earlier = known & (F.struct(F.col("created_at"), F.col("batch_name"))
                       < F.struct(F.col("__o_created_at"), F.col("__o_batch_name")))
    if not matched.filter(earlier).isEmpty():
        merged = dedupe_policy_moves(store.read("policy_moves").drop("late").unionByName(feed))
        store.write("policy_moves", merged, partition_by=["data_date"], spread_by=["policy", "created_at"])
        return store.read("policy_moves")
    fresh = matched.filter(~known).select(*schema.names)
    if not fresh.isEmpty():
        store.write_together({"policy_moves": fresh}, partition_by={"policy_moves": ["data_date"]},
                             spread_by={"policy_moves": ["policy", "created_at"]}, mode=APPEND)
    return store.read("policy_moves")


def archive_receipt_versions(store: TableStore, receipt_moves: DataFrame, run_id: int) -> DataFrame:
    """Move superseded receipt versions to history stamped with ``run_id``.

    Within each movement key the latest version stays live; rows without an
    operation code always stay live.  The live table is replaced and history
    grows by the rows not in it yet; both are published together.  Returned
    as one frame with ``place``: all live rows and all of history, each with
    the run that archived it.
    """
    keyed = receipt_moves.withColumn("__keyed", F.col("operation_code").isNotNull())
    flagged = version_flags(keyed.filter("__keyed"), RECEIPT_KEY, ["data_date", "id"], "__live")
    unkeyed = keyed.filter(~F.col("__keyed")).withColumn("__live", F.lit(True))
    checkpoint_root(store.spark)
    every = flagged.unionByName(unkeyed).drop("__keyed").checkpoint()
    live = every.filter("__live").drop("__live")
    history = every.filter(~F.col("__live")).drop("__live").withColumn("archived_by", F.lit(run_id).cast("bigint"))
    if store.paths("receipts_history"):
        history = history.join(store.read("receipts_history").select("id"), "id", "left_anti")
    store.write_together({"receipts_live": live, "receipts_history": history}, modes={"receipts_history": APPEND})
    live_back, hist_back = store.read("receipts_live"), store.read("receipts_history")
    return live_back.select("id", F.lit("live").alias("place"), F.lit(None).cast("bigint").alias("archived_by")) \
        .unionByName(hist_back.select("id", F.lit("history").alias("place"), "archived_by"))


# -- transactions with their assignments -------------------------------------

def current_staged(store: TableStore, table: str) -> DataFrame:
    """Live rows of ``transactions`` or ``assignments``: all that were staged,
    less those whose transaction has moved to history (merge on read)."""
    live = store.read(f"{table}_live")
    return join_null_safe(live, store.read("transactions_history").select("txn_id"), ["txn_id"], "left_anti")


def _replacements(staged: DataFrame, arriving: DataFrame) -> DataFrame:
    """``already_staged`` and ``replaced_by`` of all transactions whose staging
    key arrives: their neighbours in one global order, so a key with many
    transactions is spread over tasks."""
    order = [*STAGING_KEY, "txn_id"]
    keys = arriving.select(*STAGING_KEY).distinct()
    rows = join_null_safe(staged, keys, STAGING_KEY, "left_semi").select(*order) \
        .unionByName(arriving.select(*order)).distinct()
    placed = number_rows(rows, order, "place").select("txn_id", "place", F.struct(*STAGING_KEY).alias("key"))
    before, after = (placed.select((F.col("place") + step).alias("place"), F.col("key").alias(f"{name}_key"),
                                   F.col("txn_id").alias(name)) for step, name in ((1, "earlier"), (-1, "later")))
    return placed.join(before, "place", "left").join(after, "place", "left").select(
        "txn_id", F.col("earlier_key").eqNullSafe(F.col("key")).alias("already_staged"),
        F.when(F.col("later_key") == F.col("key"), F.col("later")).alias("replaced_by"))


def load_transactions(store: TableStore, transactions: DataFrame, assignments: DataFrame, run_id: int) -> DataFrame:
    """Stage a delivery of transactions with their assignments.

    Deliveries arrive in ``txn_id`` order.  A transaction whose staging key is
    staged already replaces the earlier one, which moves to history with all
    its assignments, stamped with ``run_id``.  Transactions and assignments
    loaded before are skipped, so a delivery can be loaded again.  All four
    tables grow by appends published in one commit; nothing is rewritten.

    Returns one row per transaction: its place, what replaced it, and how many
    assignments it has.
    """
    if store.paths("transactions_live"):
        staged, held = current_staged(store, "transactions"), current_staged(store, "assignments")
        gone = store.read("transactions_history").select("txn_id")
        transactions, assignments = (
            join_null_safe(rows, store.read(f"{name}_live").select("txn_id")
                           .unionByName(store.read(f"{name}_history").select("txn_id")), ["txn_id"], "left_anti")
            for name, rows in (("transactions", transactions), ("assignments", assignments)))
    else:
        staged, held = transactions.limit(0).withColumn("already_staged", F.lit(False)), assignments.limit(0)
        gone = transactions.select("txn_id").limit(0)
    checkpoint_root(store.spark)
    moves = _replacements(staged, transactions).checkpoint()
    replaced = moves.filter("replaced_by is not null")
    stamp = F.lit(run_id).cast("bigint").alias("archived_by")
    fresh = transactions.join(moves, "txn_id")
    history = staged.join(replaced.drop("already_staged"), "txn_id").unionByName(fresh.filter("replaced_by is not null"))
    gone = gone.unionByName(replaced.select("txn_id"))
    store.write_together({
        "transactions_live": fresh.filter("replaced_by is null").drop("replaced_by"),
        "transactions_history": history.select("*", stamp),
        "assignments_live": assignments.join(gone, "txn_id", "left_anti"),
        "assignments_history": held.unionByName(assignments).join(gone, "txn_id", "left_semi").select("*", stamp),
    }, mode=APPEND)
    return staged_transactions(store)


def staged_transactions(store: TableStore) -> DataFrame:
    """Every transaction loaded so far, live or in history, with its number of assignments."""
    counts = current_staged(store, "assignments").select("txn_id") \
        .unionByName(store.read("assignments_history").select("txn_id")) \
        .groupBy("txn_id").agg(F.count(F.lit(1)).alias("assignments"))
    none = F.lit(None).cast("bigint")
    rows = current_staged(store, "transactions").select(
        "txn_id", F.lit("live").alias("place"), "already_staged", none.alias("replaced_by"), none.alias("archived_by")) \
        .unionByName(store.read("transactions_history").select(
            "txn_id", F.lit("history").alias("place"), "already_staged", "replaced_by", "archived_by"))
    return rows.join(counts, "txn_id", "left").select(
        "txn_id", "place", "already_staged", "replaced_by",
        F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments"), "archived_by")

"""Temporal lookups and the sales hierarchy, for whole fact tables.

Rather than answering one key per call, every job resolves
the distinct ``(key, day)`` requests of a fact table in one join and joins
the answers back, with an explicit ``match_status`` (``ok``, ``missing``,
``ambiguous``) instead of an error or a text ``'NULL'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agencyledger.functions.temporal import day_literal, is_live, live_and_valid_on, role_active_on
from agencyledger.operators.asof import AMBIGUOUS, MISSING, OK, match_status, resolve_requests
from agencyledger.operators.versions import latest_per_key
from agencyledger.plans.common import live_periods, version_condition

# Titles with special handling in position lookups.
CO_BROKER_TITLE = "TTL_CO_CORREDOR"
COLLECTOR_WITHOUT_PLAN_TITLE = "TTL_COBRADOR_SIN_PLAN"
SUPPORT_TITLE_PREFIX = "TTLS"
# Fixed manager titles of the mediation-company fallback (unit mask 1).
MEDIATION_COMPANY_TITLE = "TTL_SM_SOCIEDAD_MEDIACION"
MEDIATION_AGENCY_TITLE = "TTL_AS_AGENCIA_SOCIEDAD_MEDIACION"
# Run stages and statuses used by the run cut-off.
PAY_STAGES = ("Pay", "CompensateAndPay")
SUCCESSFUL = "Successful"
PIPELINE_RUN = "PipelineRun"


def _only_when_ok(cols: Sequence[str], status: str = "match_status") -> list[Column]:
    return [F.when(F.col(status) == OK, F.col(c)).alias(c) for c in cols]


def brokers_as_of(brokers: DataFrame, day) -> DataFrame:
    """The broker master as it stood on ``day``: live versions valid then."""
    return brokers.filter(live_and_valid_on(day))


def as_of_position(credits: DataFrame, periods: DataFrame, brokers: DataFrame) -> DataFrame:
    """Every credit with the broker version valid on its period's start."""
    starts = periods.select("period_id", F.col("starts_on").alias("as_of")) \
        .groupBy("period_id").agg(F.min("as_of").alias("as_of"))
    c = credits.select("credit_id", "position_id", "period_id").join(starts, "period_id", "left")
    resolved = resolve_requests(c, brokers, [("position_id", "position_id")], "as_of",
                                ["version_id", "position", "title"], condition=version_condition)
    out = c.join(resolved, ["position_id", "as_of"], "left").withColumn("match_status", match_status())
    return out.select("credit_id", "position_id", "as_of", "match_status",
                      *_only_when_ok(["version_id", "position", "title"]))


def rate_candidates(requests: DataFrame, plan: DataFrame) -> DataFrame:
    """Plan rows valid on each request's day for its exact product or its
    3-character prefix.

    ``requests`` has ``position``, ``product`` and ``as_of``.  Each request
    is split into an exact key and a prefix key, so the plan join is an
    equi-join on (position, product key) with only the date as a residual.
    """
    req = requests.select("position", "product", "as_of").distinct()
    keyed = req.select("position", "product", "as_of", F.col("product").alias("product_key"),
                       F.lit(0).alias("kind")).unionByName(
        req.select("position", "product", "as_of", F.substring("product", 1, 3).alias("product_key"),
                   F.lit(1).alias("kind")))
    p = plan.filter(F.col("position").isNotNull()).select(
        F.col("position").alias("p_position"), F.col("product").alias("p_product"), "plan_id",
        "valid_from", "valid_to", "new_rate", "renewal_rate")
    joined = keyed.join(p, (keyed["position"] == p["p_position"]) & (keyed["product_key"] == p["p_product"])
                        & (p["valid_from"] <= keyed["as_of"]) & (keyed["as_of"] < p["valid_to"]))
    best = joined.groupBy("position", "product", "as_of", "plan_id").agg(
        F.min("kind").alias("kind"), F.first("new_rate").alias("new_rate"),
        F.first("renewal_rate").alias("renewal_rate"), F.first("valid_from").alias("valid_from"))
    return best.select("position", "product", "as_of", "plan_id",
                       F.when(F.col("kind") == 0, "exact").otherwise("prefix").alias("match"),
                       "new_rate", "renewal_rate", "valid_from")


def resolve_rate(portfolio: DataFrame, plan: DataFrame) -> DataFrame:
    """New-business and renewal rates of every active portfolio line: the
    special rate, else the broker's plan (exact product before prefix; latest
    ``valid_from``, then smallest ``plan_id``), with the source of each."""
    lines = portfolio.filter(F.col("active") == 1).distinct() \
        .withColumn("__position", F.concat(F.col("broker"), F.lit("-"), F.col("subcode")))
    req = lines.select(F.col("__position").alias("position"), "product", F.col("effect_on").alias("as_of"))
    cands = rate_candidates(req, plan)
    rank = F.struct((F.col("match") == "exact").alias("exact"), F.col("valid_from"), (-F.col("plan_id")).alias("p"))
    best = cands.groupBy("position", "product", "as_of").agg(
        F.max_by(F.struct("new_rate", "renewal_rate", "match"), rank).alias("b")) \
        .select(F.col("position").alias("__position"), "product", F.col("as_of").alias("effect_on"),
                F.col("b.new_rate").alias("plan_new"), F.col("b.renewal_rate").alias("plan_renewal"),
                F.col("b.match").alias("plan_match"))
    out = lines.join(best, ["__position", "product", "effect_on"], "left")
    plan_source = F.when(F.col("plan_match").isNotNull(), F.concat(F.lit("plan_"), F.col("plan_match")))

    def pick(special: str, planned: str) -> tuple[Column, Column]:
        value = F.coalesce(F.col(special), F.col(planned))
        source = F.when(F.col(special).isNotNull(), "special").otherwise(F.coalesce(plan_source, F.lit("none")))
        return value, source

    new_v, new_s = pick("special_new_rate", "plan_new")
    ren_v, ren_s = pick("special_renewal_rate", "plan_renewal")
    return out.select("policy", "bond", "policy_year", "broker", "subcode", "product", "effect_on",
                      new_v.alias("new_rate"), new_s.alias("new_rate_source"),
                      ren_v.alias("renewal_rate"), ren_s.alias("renewal_rate_source"))


def position_by_tax_id(brokers: DataFrame, day) -> DataFrame:
    """Positions, titles and business units each tax id holds on ``day``."""
    d = day_literal(day)
    requests = brokers.select("tax_id").filter(F.col("tax_id").isNotNull()).distinct()
    held = brokers.filter(live_and_valid_on(d) & role_active_on(d) & F.col("tax_id").isNotNull()) \
        .select("tax_id", "version_id", "position_id", "position", "title", "business_unit")
    out = requests.join(held, "tax_id", "left")
    return out.withColumn("match_status", F.when(F.col("version_id").isNull(), MISSING).otherwise(OK))


def _role_condition(day: Column, p: str) -> Column:
    return version_condition(day, p) & (F.col(p + "role_from") <= day) \
        & (F.col(p + "role_to").isNull() | (F.col(p + "role_to") > day))


def position_by_code(assignments: DataFrame, transactions: DataFrame, brokers: DataFrame) -> DataFrame:
    """Each assignment's position code resolved to the version active on the
    transaction's date, co-broker titles excluded."""
    a = assignments.join(transactions.select("txn_id", F.to_date("compensation_on").alias("as_of")),
                         "txn_id", "left")
    dim = brokers.filter(F.col("title") != CO_BROKER_TITLE)
    resolved = resolve_requests(a, dim, [("position", "position")], "as_of",
                                ["position_id", "title", "business_unit"], condition=_role_condition)
    out = a.join(resolved, ["position", "as_of"], "left").withColumn("match_status", match_status())
    return out.select("txn_id", "set_no", "position", "as_of", "match_status",
                      *_only_when_ok(["position_id", "title", "business_unit"]))


def versions_at(brokers: DataFrame, day) -> DataFrame:
    """One version per position on ``day``: live and valid, latest
    ``valid_from`` then highest ``version_id``."""
    return latest_per_key(brokers.filter(live_and_valid_on(day)), ["position_id"], ["valid_from", "version_id"])


def manager_chain(brokers: DataFrame, day, depth: int = 3, open_ended_managers: bool = False,
                  role_test: bool = True) -> DataFrame:
    """``depth`` levels of managers with titles of every position on ``day``.

    A manager counts only while its role is active on ``day``; a NULL role end
    never counts unless ``open_ended_managers``; ``role_test=False`` skips the
    role dates altogether.  A missing level empties all higher levels,
    because each level is looked up from the one below.
    Each level is one equi-join against the (bounded) set of positions.
    """
    d = day_literal(day)
    current = versions_at(brokers, day)
    active = role_active_on(d, open_end=open_ended_managers) if role_test else F.lit(True)
    managers = current.filter(active).select("position_id", "title", "manager_id")
    out = current.select("position_id", F.col("manager_id").alias("__next"))
    cols = ["position_id"]
    for level in range(1, depth + 1):
        m = managers.select(F.col("position_id").alias(f"manager{level}_id"),
                            F.col("title").alias(f"manager{level}_title"),
                            F.col("manager_id").alias("__after"))
        out = out.join(m, out["__next"] == m[f"manager{level}_id"], "left").drop("__next") \
            .withColumnRenamed("__after", "__next")
        cols += [f"manager{level}_id", f"manager{level}_title"]
    return out.select(*cols)


def business_unit_of(positions: DataFrame, brokers: DataFrame, day) -> DataFrame:
    """Unit mask, unit, position id and title of each distinct position code
    on ``day``, support titles skipped."""
    req = positions.select("position").distinct().withColumn("as_of", day_literal(day))
    dim = brokers.filter(~F.col("title").startswith(SUPPORT_TITLE_PREFIX))
    resolved = resolve_requests(req, dim, [("position", "position")], "as_of",
                                ["unit_mask", "business_unit", "position_id", "title"],
                                condition=version_condition)
    out = req.join(resolved, ["position", "as_of"], "left").withColumn("match_status", match_status())
    return out.select("position", *_only_when_ok(["unit_mask", "business_unit", "position_id", "title"]),
                      "match_status")


def run_cutoff(runs: DataFrame, now, variant: str = "first") -> DataFrame:
    """Per period and unit, the last pay run before the last post that
    precedes finalisation (or ``now``): the cut-off for month-end extracts.

    ``first`` uses the first finalisation and any pay stage; ``last`` the last
    finalisation and only compensate-and-pay.  All bounds are strict.
    """
    keys = ["period_id", "processing_unit"]
    ok = runs.filter((F.col("command") == PIPELINE_RUN) & (F.col("status") == SUCCESSFUL))
    fin = F.when(F.col("stage") == "Finalize", F.col("started_at"))
    now_lit = F.lit(now).cast("timestamp_ntz") if not isinstance(now, Column) else now
    f = ok.groupBy(*keys).agg((F.min(fin) if variant == "first" else F.max(fin)).alias("finalize_at")) \
        .withColumn("finalize_at", F.coalesce(F.col("finalize_at"), now_lit))
    with_f = ok.join(f, keys)
    p = with_f.groupBy(*keys).agg(F.max(F.when((F.col("stage") == "Post")
                                               & (F.col("started_at") < F.col("finalize_at")),
                                               F.col("started_at"))).alias("post_at"))
    stages = PAY_STAGES if variant == "first" else ("CompensateAndPay",)
    with_p = ok.join(p, keys)
    c = with_p.groupBy(*keys).agg(F.max(F.when(F.col("stage").isin(*stages)
                                               & (F.col("started_at") < F.col("post_at")),
                                               F.col("started_at"))).alias("cutoff"))
    return f.join(p, keys).join(c, keys).select(*keys, "finalize_at", "post_at", "cutoff")


def find_pay_runs(runs: DataFrame, periods: DataFrame, period_names=None) -> DataFrame:
    """The latest successful pay run (latest start, then highest id) of each
    chosen live period."""
    p = live_periods(periods, period_names).select("period_id", F.col("name").alias("period_name"))
    pay = runs.filter((F.col("status") == SUCCESSFUL) & F.col("stage").isin(*PAY_STAGES)).join(p, "period_id")
    best = pay.groupBy("period_id", "period_name").agg(
        F.max_by(F.struct("run_id", "stage", "started_at"), F.struct("started_at", "run_id")).alias("r"))
    return best.select("period_name", "period_id", F.col("r.run_id").alias("run_id"),
                       F.col("r.stage").alias("stage"), F.col("r.started_at").alias("started_at"))


def enrich_runs(runs: DataFrame, periods: DataFrame) -> DataFrame:
    """Every run with its live period's name and start."""
    p = periods.filter(is_live()).select("period_id", F.col("name").alias("period_name"),
                                         F.col("starts_on").alias("period_start"))
    return runs.join(p, "period_id", "left").select(
        "run_id", "period_id", "period_name", "period_start", "processing_unit", "stage", "status", "started_at")


def redirect_collector(resolved: DataFrame, brokers: DataFrame, position_payees: DataFrame, day_col: str = "as_of",
                       chain_day="2024-06-30") -> DataFrame:
    """Replace collector-without-plan positions by the same payee's other open
    position, with that position's three managers.

    ``resolved`` is the output of :func:`position_by_code`; ``position_payees``
    says who is paid for a position.  The other position must be live, valid on
    the row's date, with an open role (NULL end), and neither a collector nor a
    co-broker; of several, the one that started last is taken.  Its managers are
    its versions' manager chain on that date without the role-date test.  Rows
    that are not collectors pass unchanged with ``redirected`` false.
    """
    # One payee per position, so an assignment row is never repeated.
    payees = position_payees.groupBy("position_id").agg(F.max("payee_id").alias("__payee"))
    r = resolved.join(payees, "position_id", "left")
    collectors = r.filter(F.col("title") == COLLECTOR_WITHOUT_PLAN_TITLE)
    others = brokers.filter(F.col("role_to").isNull() & is_live()
                            & ~F.col("title").isin(COLLECTOR_WITHOUT_PLAN_TITLE, CO_BROKER_TITLE)) \
        .join(payees, "position_id").select(
        F.col("__payee").alias("__p"), F.col("position_id").alias("new_position_id"),
        F.col("position").alias("new_position"), F.col("title").alias("new_title"),
        F.col("manager_id").alias("manager1_id"), "valid_from", "valid_to")
    req = collectors.select("__payee", day_col).distinct()
    best = req.join(others, (req["__payee"] == others["__p"]) & (others["valid_from"] <= req[day_col])
                    & (req[day_col] < others["valid_to"])) \
        .groupBy("__payee", day_col).agg(
            F.max_by(F.struct("new_position_id", "new_position", "new_title", "manager1_id"),
                     F.struct("valid_from", "new_position_id")).alias("n"))
    redirected = collectors.join(best, ["__payee", day_col], "left").select(
        *resolved.columns, F.col("n.new_position_id").alias("new_position_id"),
        F.col("n.new_position").alias("new_position"), F.col("n.new_title").alias("new_title"),
        F.col("n.manager1_id").alias("manager1_id"), F.col("n.new_position_id").isNotNull().alias("redirected"))
    plain = r.filter((F.col("title") != COLLECTOR_WITHOUT_PLAN_TITLE) | F.col("title").isNull()).select(
        *resolved.columns, F.col("position_id").alias("new_position_id"), F.col("position").alias("new_position"),
        F.col("title").alias("new_title"), F.lit(None).cast("bigint").alias("manager1_id"),
        F.lit(False).alias("redirected"))
    chain = manager_chain(brokers, chain_day, role_test=False).withColumnRenamed("position_id", "new_position_id")
    with_chain = redirected.drop("manager1_id").join(chain, "new_position_id", "left")
    plain = plain.drop("manager1_id").select(
        *plain.drop("manager1_id").columns,
        *[F.lit(None).cast(chain.schema[c].dataType).alias(c) for c in chain.columns if c != "new_position_id"])
    return with_chain.unionByName(plain)


def related_position(requests: DataFrame, brokers: DataFrame, day) -> DataFrame:
    """Children of each named parent position through the territorial
    hierarchy (a child's manager pointer names the parent), on ``day``.

    ``requests`` has ``parent_position``; parents and children are taken in
    their version on ``day``.  Parents without children give one row with
    NULL child columns.
    """
    current = versions_at(brokers, day)
    parents = current.select(F.col("position").alias("parent_position"), F.col("position_id").alias("parent_id"))
    children = current.select(F.col("manager_id").alias("parent_id"), F.col("position_id").alias("child_id"),
                              F.col("position").alias("child_position"), F.col("title").alias("child_title"))
    req = requests.select("parent_position").distinct().join(parents, "parent_position", "left")
    return req.join(children, "parent_id", "left").select(
        "parent_position", "parent_id", "child_id", "child_position", "child_title")


def fallback_managers(requests: DataFrame, brokers: DataFrame, day) -> DataFrame:
    """Managers from company and agency codes for unit mask 1 when the chain
    is missing.

    ``requests`` has ``unit_mask``, ``company_code`` and ``agency_code``.  For
    mask 1, manager 3 is the position on ``day`` whose broker code is the
    company code and whose title is the mediation-company title; manager 2
    the one with the agency code and the agency title.  Other masks get
    NULL managers.
    """
    current = brokers.filter(live_and_valid_on(day))

    def by_code(title: str, prefix: str) -> DataFrame:
        return current.filter(F.col("title") == title).groupBy(F.col("broker").alias(f"{prefix}_code")).agg(
            F.max_by(F.col("position"), F.struct("valid_from", "version_id")).alias(f"{prefix}_position"))

    req = requests.select("unit_mask", "company_code", "agency_code").distinct()
    m3 = by_code(MEDIATION_COMPANY_TITLE, "company")
    m2 = by_code(MEDIATION_AGENCY_TITLE, "agency")
    out = req.join(m3, "company_code", "left").join(m2, "agency_code", "left")
    mask1 = F.col("unit_mask") == 1
    return out.select(
        "unit_mask", "company_code", "agency_code",
        F.when(mask1, F.col("company_position")).alias("manager3"),
        F.when(mask1 & F.col("company_code").isNotNull(), F.lit(MEDIATION_COMPANY_TITLE)).alias("manager3_title"),
        F.when(mask1, F.col("agency_position")).alias("manager2"),
        F.when(mask1 & F.col("agency_code").isNotNull(), F.lit(MEDIATION_AGENCY_TITLE)).alias("manager2_title"))


def gate_by_flag(requests: DataFrame, flags: DataFrame) -> DataFrame:
    """Effective on/off flag of each named load on its day.

    ``requests`` has ``name`` and ``day``; ``flags`` holds flag versions
    (``name``, ``flag``, ``valid_from``, ``valid_to``, ``removed_on``).  The
    live version valid on the day decides (the latest ``valid_from`` when
    several overlap); no version means off.  ``open`` says whether the load
    may proceed.
    """
    resolved = resolve_requests(requests.select("name", "day"), flags, [("name", "name")], "day",
                                ["flag"], order=["valid_from"], condition=version_condition)
    return requests.join(resolved, ["name", "day"], "left").select(
        "name", "day", F.coalesce(F.col("flag"), F.lit(0)).cast("int").alias("flag"),
        (F.coalesce(F.col("flag"), F.lit(0)) == 1).alias("open"))


def resolve_product(requests: DataFrame, classifiers: DataFrame, products: DataFrame) -> DataFrame:
    """Product id of each request from its line code and three attributes.

    ``requests``: ``line_code``, ``fund``, ``plan``, ``subplan``, ``as_of``.
    A classifier matches when its id starts with the line code, its product
    attributes equal the request's (an empty request attribute also matches
    a NULL attribute), and both the classifier and its product row are live
    and valid on ``as_of``.  The request's candidates are counted: one gives
    ``ok`` and the id, none ``missing``, several ``ambiguous``.  Classifiers
    are joined by every beginning of their id, so the match keeps an
    equality key for line codes of any length.
    """
    req = requests.select("line_code", "fund", "plan", "subplan", "as_of").distinct()
    cl = classifiers.filter(is_live()).select(
        F.col("classifier_id"), F.explode(F.transform(
            F.sequence(F.lit(1), F.length("classifier_id")),
            lambda n: F.left("classifier_id", n))).alias("__prefix"),
        F.col("valid_from").alias("c_from"), F.col("valid_to").alias("c_to"), "classifier_key")
    pr = products.filter(is_live()).select("classifier_key", "fund", "plan", "subplan",
                                           F.col("valid_from").alias("p_from"), F.col("valid_to").alias("p_to"))
    cat = cl.join(pr, "classifier_key")

    def attr(name: str) -> Column:
        r, p = req[name], cat[name]
        return (p == r) | ((F.length(r) == 0) & p.isNull())

    joined = req.join(cat, (req["line_code"] == cat["__prefix"])
                      & attr("fund") & attr("plan") & attr("subplan")
                      & (cat["c_from"] <= req["as_of"]) & (req["as_of"] < cat["c_to"])
                      & (cat["p_from"] <= req["as_of"]) & (req["as_of"] < cat["p_to"]), "left")
    agg = joined.groupBy(req["line_code"], req["fund"], req["plan"], req["subplan"], req["as_of"]).agg(
        F.count(cat["classifier_id"]).alias("match_count"), F.max(cat["classifier_id"]).alias("product_id"))
    return agg.withColumn("match_status", match_status()).select(
        "line_code", "fund", "plan", "subplan", "as_of",
        F.when(F.col("match_status") == OK, F.col("product_id")).alias("product_id"), "match_status")


def pay_runs_since(runs: DataFrame, since) -> DataFrame:
    """Successful pay runs started after ``since`` (a timestamp), latest first."""
    start = F.lit(since).cast("timestamp_ntz")
    return runs.filter((F.col("status") == SUCCESSFUL) & F.col("stage").isin(*PAY_STAGES)
                       & (F.col("started_at") > start)).orderBy(F.col("started_at").desc(), F.col("run_id").desc())


def business_unit_map(brokers: DataFrame, day) -> DataFrame:
    """Each unit name of the broker master on ``day`` with its mask and number
    of positions.  A name with several masks is ``ambiguous`` and gets none."""
    units = brokers_as_of(brokers, day).filter(F.col("business_unit").isNotNull()).groupBy("business_unit").agg(
        F.min("unit_mask").alias("unit_mask"), F.max("unit_mask").alias("__highest"),
        F.countDistinct("position_id").alias("positions"))
    agree = F.col("unit_mask") == F.col("__highest")
    return units.select("business_unit", F.when(agree, F.col("unit_mask")).alias("unit_mask"),
                        F.when(agree, OK).otherwise(AMBIGUOUS).alias("match_status"), "positions")


def enrich_codes(facts: DataFrame, unit_col: str, units: DataFrame) -> DataFrame:
    """Attach the unit mask of each fact's business-unit name, with the match
    status of :func:`business_unit_map`; an unknown name is ``missing``."""
    u = units.select(F.col("business_unit").alias(unit_col), "unit_mask", "match_status")
    return facts.join(u, unit_col, "left").withColumn("match_status", F.coalesce("match_status", F.lit(MISSING)))


def single_value(df: DataFrame, col: str) -> DataFrame:
    """The one distinct value of ``col`` (such as the tenant of a table) as a
    one-row frame with ``values``, the number of distinct values found, so a
    caller can refuse to go on when it is not exactly one."""
    return df.agg(F.min(col).alias(col), F.countDistinct(col).alias("values"))

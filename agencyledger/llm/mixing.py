"""Mixing sources to target weights by dependent rounding.

Sources share a budget of words by weight.  A source's target over its size is
the number of copies each of its documents should get, usually a fraction.
Pivotal rounding turns the fractions into whole copies without losing words:
two documents exchange words at random until one of them has none or all of
its text in the mix, and the other goes on to meet the next.  Each document
keeps its expected number of copies, and each source's total stays on target
up to one document.

Documents are rounded in bounded groups; what each group leaves over (at most
one document) is combined in a reduction tree, a level at a time.  A source
with a third of all documents is just more groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agencyledger.llm.text import word_count
from agencyledger.operators.dense_ids import number_rows
from agencyledger.session import checkpoint_root, ship_package

GROUP_ROWS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words of every source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    null last, take ``weights`` in turn and share ``share`` times all words.  A
    target stops at ``most`` times its source's size; what is over is shared
    again among the others by weight until no target is above.
    """
    ranked = number_rows(sizes, [F.col("source").isNull(), "source"], "rank")
    choices = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.get(choices, ((F.col("rank") - 1) % len(weights)).cast("int"))) \
        .withColumn("cap", most * F.col("source_size")).checkpoint()
    budget = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    # The level only rises as sources reach their caps, so this ends.
    level = 0.0
    while True:
        full = F.col("cap") <= level * F.col("weight")
        used, open_weight = ranked.agg(F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)),
                                       F.sum(F.when(~full, F.col("weight")))).first()
        raised = (budget - used) / open_weight if open_weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return ranked.select("source", "source_size", "rank",
                         F.least("cap", level * F.col("weight")).alias("target"))


def _pivot(size: np.ndarray, mass: np.ndarray, rng: np.random.Generator) -> int | None:
    """Exchange ``mass`` between documents until at most one is neither 0 nor its size.

    Works in place and returns the position of the one left over.  Pairs of a
    pass are independent, so each pass is one set of array operations.
    """
    left = np.flatnonzero((mass > 0) & (mass < size))
    while len(left) > 1:
        even = len(left) // 2 * 2
        i, j = left[:even:2], left[1:even:2]
        up = np.minimum(size[i] - mass[i], mass[j])
        down = np.minimum(mass[i], size[j] - mass[j])
        rise = rng.random(len(i)) * (up + down) < down
        fills, empties = size[i] - mass[i] <= mass[j], mass[i] <= size[j] - mass[j]
        total = mass[i] + mass[j]
        first = np.where(rise, np.where(fills, size[i], total), np.where(empties, 0, total - size[j]))
        second = np.where(rise, np.where(fills, total - size[i], 0), np.where(empties, total, size[j]))
        mass[i], mass[j] = first, second
        left = left[(mass[left] > 0) & (mass[left] < size[left])]
    return int(left[0]) if len(left) else None


def _round_group(seed: int, last: bool):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("unit")
        size, mass = (rows[c].to_numpy().astype(float) for c in ("size", "mass"))
        over = _pivot(size, mass, np.random.default_rng([seed, *[k.as_py() for k in key]]))
        if over is not None and last:
            mass[over] = size[over] if 2 * mass[over] >= size[over] else 0.0
        return rows.drop(["mass"]).append_column("mass", pa.array(mass)) \
            .append_column("open", pa.array((mass > 0) & (mass < size)))
    return run


def mix_copies(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
               seed: int = 11, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """How many copies of every document the mix takes.

    Returns one row per distinct (``doc_id``, ``source``, ``size``) of ``docs``
    with ``rows`` (how often it occurs), ``copies`` (for each of them),
    ``raised`` (how many of them, if not all, get one copy more), ``source_size`` and
    ``target``.  Sizes are in words; a null or empty text has none and is taken
    once.  Of rows equal in all three only one is left to chance, so a row that
    fills a source by repetition still meets its target.  The last document
    left over in a source goes the nearer way.  Results depend only on the rows
    and ``seed``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    units = docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
                        word_count(docs[text_col]).alias("size")) \
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).checkpoint()
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                          F.count("*").alias("units"))
    targets = source_targets(sources.drop("units"), weights, share, most)
    plan = targets.join(sources.select(F.col("source").alias("s"), "units"), F.col("source").eqNullSafe(F.col("s"))) \
        .select("s", "source_size", "rank", "target", "units",
                F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0).alias("share")) \
        .checkpoint()
    largest = plan.agg(F.max("units")).first()[0] or 0

    unit = F.xxhash64("doc_id", "size")
    rounds = units.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "rows", "source_size", "target", "rank", unit.alias("unit"),
        F.floor("share").alias("whole"), (F.col("rows") * (F.col("share") - F.floor("share"))).alias("more"),
        F.pmod(unit, F.ceil(F.col("units") / GROUP_ROWS)).alias("part")) \
        .withColumns({"sure": F.floor("more"), "mass": F.col("size") * (F.col("more") - F.floor("more"))})

    groups = math.ceil(largest / GROUP_ROWS)
    work = rounds
    schema = work.schema.simpleString()[len("struct<"):-1] + ",open:boolean"
    settled, level = [], 0
    while True:
        last = groups <= 1
        out = work.groupBy("rank", "part").applyInArrow(_round_group(seed + level, last), schema).checkpoint()
        settled.append(out.where("not open"))
        if last:
            break
        groups, level = math.ceil(groups / GROUP_ROWS), level + 1
        work = out.where("open").drop("open").withColumn("part", F.floor(F.col("part") / GROUP_ROWS))
    taken = settled[0]
    for more in settled[1:]:
        taken = taken.unionByName(more)
    raised = F.col("sure") + (F.col("mass") > 0).cast("long")
    every, sized = raised == F.col("rows"), F.col("size") > 0
    return taken.select(
        "doc_id", "source", "size", "rows", "source_size", "target",
        F.when(sized, F.col("whole") + every.cast("long")).otherwise(1).alias("copies"),
        F.when(sized & ~every, raised).otherwise(0).alias("raised"))


def copies_by_row(copies: DataFrame) -> DataFrame:
    """The result of :func:`mix_copies` with one row for each of the ``rows``, and the ``copies`` of it.

    Rows are listed a thousand at a time, so no repetition makes a long array.
    """
    step = 1000
    first = F.explode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(step)))
    return copies.withColumn("__first", first) \
        .withColumn("__row", F.explode(F.sequence("__first", F.least("rows", F.col("__first") + step) - 1))) \
        .withColumn("copies", F.col("copies") + (F.col("__row") < F.col("raised")).cast("long")) \
        .drop("__first", "__row", "rows", "raised")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it.

    Options are those of :func:`mix_copies`; documents taken no time are gone.
    """
    copies = mix_copies(docs, **options).select(*[F.col(c).alias("__" + c) for c in (
        "doc_id", "source", "size", "copies", "raised")])
    named = [f"c{k}" for k in range(len(docs.columns))]
    sized = docs.select(word_count(docs[options.get("text_col", "text")]).alias("__words"),
                        docs[options.get("id_col", "doc_id")].alias("__id"),
                        docs[options.get("source_col", "source")].alias("__from"),
                        F.struct(*[docs[c].alias(n) for c, n in zip(docs.columns, named)]).alias("__doc"))
    # Which of several equal rows gets the copy more makes no difference.
    alike = Window.partitionBy("__doc_id", "__source", "__size").orderBy("__size")
    return sized.join(copies, F.col("__id").eqNullSafe(F.col("__doc_id")) & F.col("__from").eqNullSafe(F.col("__source"))
                      & (F.col("__words") == F.col("__size"))) \
        .withColumn("__place", F.row_number().over(alike)) \
        .withColumn("__n", F.col("__copies") + (F.col("__place") <= F.col("__raised")).cast("long")) \
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__n").cast("int")))) \
        .select(*[F.col("__doc")[n].alias(c) for c, n in zip(docs.columns, named)])

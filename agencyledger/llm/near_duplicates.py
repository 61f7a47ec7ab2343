"""SimHash near-duplicates by covering locality-sensitive hashing.

A document's 64-bit fingerprint is the majority vote of its shingles' hashes.
Two documents are linked when their fingerprints differ in at most ``radius``
bits, and links are followed to components.

Candidates come from a covering family of bit masks.  Every bit position gets
a random non-zero code of ``radius + 1`` bits; for every non-zero vector v the
mask of v holds the positions whose code has an odd overlap with v.  The codes
of up to ``radius`` differing positions span too small a space to meet every
v, so some mask avoids them all: each pair within the radius shares its masked
fingerprint in at least one of the ``2**(radius + 1) - 1`` tables, with no
chance of a miss.

Copies collapse to one fingerprint before any search.  Small buckets compare
their members directly.  In a bucket of more than ``bucket_size`` members,
comparing all pairs would grow with the square of its size; there every
fingerprint is sent to all points within half the radius, and two fingerprints
are within the radius exactly when they meet at such a point.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agencyledger.llm.components import components
from agencyledger.llm.keep import keep_rows, row_key
from agencyledger.llm.text import ascii_lower, bind, words
from agencyledger.session import checkpoint_root, ship_package

BITS = 64


def shingle_hashes(text: Column, size: int) -> Column:
    """XXH64 (seed 42) of every run of ``size`` words; of the whole text if it is shorter."""
    def of(w: Column) -> Column:
        last = F.greatest(F.size(w) - size + 1, F.lit(1))
        runs = F.transform(F.sequence(F.lit(0), last - 1), lambda i: F.xxhash64(
            F.concat_ws(" ", *[F.get(w, i + k) for k in range(size)])))
        return F.when(F.size(w) > 0, runs).otherwise(F.array().cast("array<bigint>"))
    return bind(words(ascii_lower(F.coalesce(text, F.lit("")))), of)


def majority_bits(batches):
    """Replace the column ``hashes`` by ``fp``: the 64 bits set in more than half of them."""
    for batch in batches:
        column = batch.column("hashes")
        values = column.values.to_numpy().astype(">i8")
        prints = []
        for start, end in zip(column.offsets.to_pylist(), column.offsets.to_pylist()[1:]):
            bits = np.unpackbits(values[start:end].view(np.uint8).reshape(-1, 8), axis=1)
            most = 2 * bits.sum(axis=0, dtype=np.int64) > end - start
            prints.append(int(np.packbits(most).view(">i8")[0]))
        yield batch.drop_columns(["hashes"]).append_column("fp", pa.array(prints, pa.int64()))


def signed(value: int) -> int:
    """The 64 bits of ``value`` as a bigint."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """Masks such that any ``radius`` bit positions are all outside at least one."""
    rng = random.Random(seed)
    top = 1 << (radius + 1)
    codes = [1 + i % (top - 1) for i in range(BITS)]
    rng.shuffle(codes)
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in range(1, top)]


def ball(radius: int) -> list[int]:
    """Every pattern of at most ``radius`` set bits."""
    return [signed(sum(1 << i for i in chosen)) for r in range(radius + 1)
            for chosen in combinations(range(BITS), r)]


def near_links(fingerprints: DataFrame, radius: int, bucket_size: int = 64) -> DataFrame:
    """Links (``a``, ``b``) joining all distinct ``fp`` that differ in at most ``radius`` bits.

    Small buckets give every close pair.  Large ones give each meeting point's
    members linked to its least member, which joins the same components.  The
    radius must be even, so that half of it is a whole number of bits.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    tables = F.array(*[F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("part"))
                       for k, m in enumerate(covering_masks(radius))])
    placed = fingerprints.select("fp", F.explode(tables).alias("t")).select("fp", "t.k", "t.part")
    sizes = placed.groupBy("k", "part").agg(F.count("*").alias("n")).where("n > 1")
    members = placed.join(sizes, ["k", "part"]).select("k", "part", "n", "fp").checkpoint()

    small = members.where(F.col("n") <= bucket_size).groupBy("k", "part").agg(F.collect_list("fp").alias("fps"))
    pairs = small.select("fps", F.explode("fps").alias("a")).select("a", F.explode(F.filter(
        "fps", lambda b: (b < F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= radius))).alias("b"))

    # At most as many fingerprints as the ball has points can meet at one point.
    near = F.array(*[F.lit(x) for x in ball(radius // 2)])
    points = members.where(F.col("n") > bucket_size).select("fp").distinct() \
        .select("fp", F.explode(near).alias("x")).select("fp", F.col("fp").bitwiseXOR(F.col("x")).alias("point"))
    met = points.groupBy("point").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1) \
        .select(F.array_min("fps").alias("b"), F.explode("fps").alias("a")).where("a != b")
    return pairs.unionByName(met.select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and component of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (bigint),
    ``component_id`` (the smallest id reachable over links, its own included),
    ``root`` (a fingerprint that no other component has) and ``key`` (see
    :func:`agencyledger.llm.keep.row_key`).  Null and empty
    texts have fingerprint 0 and are linked like any other.  Null ids take
    part, but name a component only where it holds no other id.  Equal rows
    get equal results.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    text = docs[text_col]
    hashed = docs.select(docs[id_col].alias("doc_id"), row_key(docs[id_col], text).alias("key"),
                         shingle_hashes(text, shingle).alias("hashes"))
    schema = hashed.drop("hashes").withColumn("fp", F.lit(0).cast("long")).schema
    prints = hashed.mapInArrow(majority_bits, schema).checkpoint()
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    links = near_links(least.select("fp"), radius)
    roots = components(links)
    rooted = least.join(roots, least["fp"] == roots["node"], "left") \
        .select("fp", "least", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(named, "root").select("fp", "root", "component_id")
    return prints.join(classes, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id", "root", "key")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each component: the one of the smallest id.

    A component whose documents all have null ids keeps the row of the
    smallest text digest.
    """
    found = near_duplicates(docs, shingle, radius)
    order = F.struct(F.col("doc_id").isNull(), "key")
    named = found.where(F.col("component_id").isNull() | (F.col("doc_id") == F.col("component_id")))
    return keep_rows(docs, named.groupBy("root").agg(F.min(order).alias("least")).select("least.key"))

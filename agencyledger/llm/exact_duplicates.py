"""Exact duplicates by deterministic block naming.

A text without its white space is cut into blocks of fixed size.  The distinct
blocks are sorted and numbered, so each block has an integer name.  Adjacent
names are then paired and the distinct pairs numbered in turn, which halves
the names of every document; after as many levels as its length needs, a
document has one name.  Two documents of as many levels have the same name
exactly when their texts are equal.

Blocks travel as digests.  That no two blocks share a digest is not assumed
but checked on the blocks themselves; if two ever do, the naming starts again
with another salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agencyledger.llm.keep import keep_rows, row_key
from agencyledger.llm.text import without_spaces
from agencyledger.operators.dense_ids import number_rows
from agencyledger.session import checkpoint_root

BLOCK_CHARS = 16_384
LEVEL_SHIFT = 48


def blocks(plain: Column, size: int) -> Column:
    """``plain`` in pieces of ``size`` characters; the empty text is one empty piece."""
    return F.when(plain == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(plain, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def md5_digest(block: Column, salt: int) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(f"{salt}:"), block)))


def _name(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``name``, the rank of its ``keys`` among the distinct ones."""
    return rows.join(number_rows(rows.select(*keys).distinct(), keys, "name"), keys)


def identities(docs: DataFrame, block_size: int = BLOCK_CHARS, text_col: str = "text", id_col: str = "doc_id",
               digest=md5_digest) -> DataFrame:
    """One row per row of ``docs`` with ``identity``, equal exactly for equal texts.

    Also ``doc_id``, ``key``, ``n_chars`` (of the original text) and
    ``text_sha256`` (of the text without white space).  Null counts as empty.
    """
    checkpoint_root(docs.sparkSession)
    text, plain = docs[text_col], without_spaces(docs[text_col])
    pieces = docs.select(F.explode(blocks(plain, block_size)).alias("block"))
    salt = 0
    while pieces.select(digest(F.col("block"), salt).alias("d"), "block").distinct() \
            .groupBy("d").count().where("count > 1").limit(1).count():
        salt += 1
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), docs[id_col].alias("doc_id"),
        row_key(docs[id_col], text).alias("key"),
        F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("n_chars"), plain.alias("plain")) \
        .select("row", "doc_id", "key", "n_chars", F.sha2("plain", 256).alias("text_sha256"),
                F.transform(blocks(F.col("plain"), block_size), lambda b: digest(b, salt)).alias("digests")) \
        .checkpoint()

    level = 0
    current = _name(rows.select("row", F.size("digests").alias("n"), F.posexplode("digests").alias("at", "d")), ["d"]) \
        .select("row", "n", "at", "name").checkpoint()
    done = []
    while True:
        done.append(current.where("n = 1").select(
            "row", (F.col("name") + F.lit(level << LEVEL_SHIFT)).alias("identity")))
        current = current.where("n > 1")
        if current.isEmpty():
            break
        level += 1
        side = F.col("at") % 2
        pairs = current.groupBy("row", "n", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(0)).alias("right"))
        current = _name(pairs, ["left", "right"]) \
            .select("row", F.ceil(F.col("n") / 2).alias("n"), "at", "name").checkpoint()
    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    return rows.drop("digests").join(named, "row")


def exact_duplicates(docs: DataFrame, block_size: int = BLOCK_CHARS) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when identical without white space; null counts as empty.
    The row with the most characters stays, then the smallest id (null last),
    then, among rows equal in both, one of them.  Returns one row per row of
    ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``key``.
    """
    named = identities(docs, block_size).checkpoint()
    order = F.struct((-F.col("n_chars")).alias("a"), F.col("doc_id").isNull().alias("b"), "doc_id", "row")
    groups = named.groupBy("identity").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    return named.join(groups, "identity").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", "key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return keep_rows(docs, exact_duplicates(docs).where("kept").select("key"))

"""Applying row verdicts to a table of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key(doc_id: Column, text: Column) -> Column:
    """What tells one row from another: its id and a digest of its text."""
    return F.struct(F.coalesce(doc_id.cast("string"), F.lit("-")).alias("id"),
                    F.xxhash64(text).alias("digest"))


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose ``key`` (see :func:`row_key`) is in ``kept``.

    ``kept`` has one row per row that stays.  Where several equal rows share a
    key, as many stay as ``kept`` names.  Every column of ``docs`` is returned.
    """
    allowed = kept.groupBy(F.col("key.id").alias("__id"), F.col("key.digest").alias("__digest")) \
        .agg(F.count("*").alias("__n"))
    key = row_key(docs[id_col], docs[text_col])
    same = Window.partitionBy("__id", "__digest").orderBy("__id")
    return docs.withColumns({"__id": key["id"], "__digest": key["digest"]}) \
        .join(allowed, ["__id", "__digest"]) \
        .withColumn("__row", F.row_number().over(same)).where("__row <= __n") \
        .select(*[F.col(f"`{c}`") for c in docs.columns])

"""Exact search for the vectors with the highest inner product.

Candidates are kept as postings: for every dimension, the rows that are not
zero there and their weights.  A query goes through its own non-zero
dimensions one at a time and adds the weighted postings to an array with one
score per candidate; a partition of that array then gives the best few.  Every
candidate is scored, so nothing is missed.

The work is a grid.  Candidates are dealt into blocks and queries into groups
of bounded size, each block meets each group in one task, and the best of every
block are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agencyledger.llm.vectors import usable_vectors
from agencyledger.session import ship_package

BLOCK_ROWS = 1 << 15
GROUP_QUERIES = 1 << 11
SMALLEST_BLOCK = 1 << 11


class Postings:
    """Candidates by dimension; scores all of them for one query at a time."""

    def __init__(self, values: np.ndarray):
        self.rows, self.largest = len(values), int(np.abs(values).max(initial=0))
        self.lists = []
        for weights in np.ascontiguousarray(values.T):
            named = np.flatnonzero(weights)
            # A list of most rows is shorter, and faster to add, without their places.
            self.lists.append((slice(None), weights) if 2 * len(named) > self.rows else (named, weights[named]))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The inner product of ``query`` with every candidate."""
        terms = np.flatnonzero(query[:len(self.lists)])
        bound = self.largest * int(np.abs(query).max(initial=0)) * len(query)
        dtype = np.int32 if bound < 1 << 31 else np.int64 if bound < 1 << 63 else object
        found = np.zeros(self.rows, dtype)
        for term in terms:
            rows, weights = self.lists[term]
            found[rows] += weights.astype(dtype, copy=False) * query[term:term + 1].astype(dtype)
        return found


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, earlier places first among equals."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    else:
        places = np.arange(len(scores))
    return np.array(sorted(places.tolist(), key=lambda place: (-scores[place], place)), int)


def _search_block(k: int, scale: int):
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "query": [], "vec_id": [], "score": []}
        if candidates.num_rows and queries.num_rows:
            candidates = candidates.sort_by("id")  # null ids come last
            rows, values = usable_vectors(candidates["vector"].combine_chunks(), scale)
            # More than k + 1 copies of one row are never needed.
            rows, values = [np.repeat(x, candidates["copies"].to_numpy()[rows], axis=0) for x in (rows, values)]
            ids, keys = candidates["id"].to_pylist(), candidates["key"].to_numpy()[rows]
            postings = Postings(values)
            asked, vectors = usable_vectors(queries["vector"].combine_chunks(), scale)
            for place, vector in zip(asked.tolist(), vectors):
                query_id, key = queries["id"][place].as_py(), queries["key"][place].as_py()
                scores = postings.scores(vector)
                own = np.flatnonzero(keys == key)[:1]
                for row in [r for r in best(scores, k + 1).tolist() if r not in own][:k]:
                    out["query_id"].append(query_id)
                    out["query"].append(key)
                    out["vec_id"].append(ids[rows[row]])
                    out["score"].append(min(max(int(scores[row]), -1 << 63), (1 << 63) - 1))
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})
    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``is_query`` holds.

    ``is_query`` is an expression over ``vec_id``.  Entries become
    ``floor(scale * entry)``.  A row is no match of itself.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, equal scores in
    order of ``vec_id`` (null last); all others where there are fewer than
    ``k``.

    Null vectors and those with null or non-finite entries take no part.
    Short vectors are filled up with zeros.  Rows equal in id and vector are
    one query, and each of them a candidate.  Scores that no bigint holds are
    cut to the nearest one.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    given = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].alias("vector")) \
        .where("vector IS NOT NULL")
    total, asked = given.agg(F.count("*"), F.count_if(is_query)).first()
    groups = max(math.ceil(asked / GROUP_QUERIES), 1)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(math.ceil(total / BLOCK_ROWS), min(tasks, math.ceil(total / SMALLEST_BLOCK)), 1)

    # Equal rows are counted first, so a row that fills a third of the table stays one.
    rows = given.groupBy("vec_id", "vector").agg(F.least(F.count("*"), F.lit(k + 1)).alias("copies")) \
        .withColumn("key", F.xxhash64("vec_id", "vector"))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = [F.col("vec_id").alias("id"), "vector", "copies", "key"]
    candidates = rows.select(*columns, F.pmod("key", F.lit(blocks)).cast("int").alias("block"),
                             every(groups).alias("group"))
    queries = rows.where(is_query).select(*columns, every(blocks).alias("block"),
                                          F.pmod("key", F.lit(groups)).cast("int").alias("group"))
    found = candidates.groupBy("block", "group").cogroup(queries.groupBy("block", "group")) \
        .applyInArrow(_search_block(k, scale), "query_id long, query long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")

"""Key joins where NULL keys match each other.

Grouping treats NULL keys as equal, so joining an aggregate back to its
source must too.  ``<=>`` on every key still plans as an equi-join (Spark
hashes NULL-aware keys), so no nested loop is involved.  The right side's keys
are renamed first, which also makes self-joins unambiguous.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the keys appear once (left's)."""
    r = right.select(*[F.col(k).alias("__r_" + k) for k in keys],
                     *[F.col(c) for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r["__r_" + k])
        cond = term if cond is None else cond & term
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*["__r_" + k for k in keys])


def join_to_summary(facts: DataFrame, summary: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join ``facts`` to an aggregate by ``keys`` of which one may hold very many facts.

    An aggregate leaves its rows partitioned by its keys.  A plain join would
    use that partitioning, and Spark then never splits the task of a hot key.
    NULL-aware keys make it shuffle the (small) summary once more, after which
    skewed partitions of the facts are split.  NULL still matches nothing.
    """
    return join_null_safe(facts, summary.dropna(subset=list(keys)), keys, how)

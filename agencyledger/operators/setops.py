"""Set operations with SQL's three-valued semantics.

``x NOT IN (subquery)`` is not a plain anti-join: one NULL on the right
empties the result, and a NULL on the left passes only when the right is
empty.  Spark plans a literal ``NOT IN`` as a nested-loop join unless the
right side is broadcast, so these are written as equi anti-joins plus
scalar subqueries over the right side's NULL pattern.  Every join keeps an
equality key; nothing is cross-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _exists(df: DataFrame) -> Column:
    """Scalar subquery: true when ``df`` has a row."""
    return F.coalesce(df.select(F.max(F.lit(1))).scalar(), F.lit(0)) == 1


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` where ``left_col NOT IN (SELECT right_col FROM right)``."""
    values = right.select(F.col(right_col).alias("__v"))
    right_has_null = _exists(values.filter(F.col("__v").isNull()))
    right_empty = ~_exists(values)
    kept = left.join(values.filter(F.col("__v").isNotNull()).distinct(),
                     left[left_col] == F.col("__v"), "left_anti")
    return kept.filter(~right_has_null & (F.col(left_col).isNotNull() | right_empty))


def not_in_pair(left: DataFrame, left_cols: Sequence[str], right: DataFrame,
                right_cols: Sequence[str]) -> DataFrame:
    """Rows of ``left`` where ``(a, b) NOT IN (SELECT x, y FROM right)``.

    A right row rules a left row out when each component is equal or NULL on
    either side.  Right rows are split by their NULL pattern; each pattern is
    one equi anti-join or one scalar test.
    """
    a, b = left_cols
    x, y = right_cols
    r = right.select(F.col(x).alias("__x"), F.col(y).alias("__y"))
    nn = r.filter(F.col("__x").isNotNull() & F.col("__y").isNotNull()).distinct()
    x_null = r.filter(F.col("__x").isNull() & F.col("__y").isNotNull()).select("__y").distinct()
    y_null = r.filter(F.col("__x").isNotNull() & F.col("__y").isNull()).select("__x").distinct()
    any_x_null = _exists(r.filter(F.col("__x").isNull()))
    any_y_null = _exists(r.filter(F.col("__y").isNull()))
    both_null = _exists(r.filter(F.col("__x").isNull() & F.col("__y").isNull()))
    non_empty = _exists(r)

    out = left.join(nn, (left[a] == F.col("__x")) & (left[b] == F.col("__y")), "left_anti")
    out = out.join(x_null, out[b] == F.col("__y"), "left_anti")
    out = out.join(y_null, out[a] == F.col("__x"), "left_anti")
    # Left rows with a NULL component match any right row equal on the other
    # component (or NULL there); both NULL match any right row at all.
    by_b = r.filter(F.col("__y").isNotNull()).select("__y").distinct()
    by_a = r.filter(F.col("__x").isNotNull()).select("__x").distinct()
    out = out.join(by_b, F.col(a).isNull() & (out[b] == F.col("__y")), "left_anti")
    out = out.join(by_a, F.col(b).isNull() & (out[a] == F.col("__x")), "left_anti")
    ca, cb = F.col(a), F.col(b)
    keep = ~both_null & (
        (ca.isNotNull() & cb.isNotNull())
        | (ca.isNull() & cb.isNotNull() & ~any_y_null)
        | (ca.isNotNull() & cb.isNull() & ~any_x_null)
        | (ca.isNull() & cb.isNull() & ~non_empty))
    return out.filter(keep)


def distinct_difference(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct ``cols`` tuples of ``left`` absent from ``right`` (``EXCEPT``:
    repeats count once, NULLs compare equal)."""
    return left.select(*cols).subtract(right.select(*cols))

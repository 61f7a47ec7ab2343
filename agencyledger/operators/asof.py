"""As-of lookups: attach to each fact the dimension version valid on its date.

Answering one key per call does not scale.  Here the distinct
``(key, day)`` requests of a whole fact table are resolved once with an
equi-join plus a range residual, counted, and joined back.  The request set
is bounded by keys x days, so AQE usually broadcasts it at runtime; when it is
large the join falls back to a sort-merge join whose skewed partitions AQE
splits.  A hot key on the fact side therefore never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK, MISSING, AMBIGUOUS = "ok", "missing", "ambiguous"


def resolve_requests(requests: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
                     day_col: str, values: Sequence[str], order: Sequence[str] = (),
                     condition=None) -> DataFrame:
    """Resolve distinct requests against a versioned dimension.

    ``requests`` holds the request columns named in ``on`` (request column,
    dimension column) plus ``day_col``.  ``condition(day: Column, dim_prefix)``
    builds the validity test on a dimension row for the request day; ``values``
    are the dimension columns to return and ``order`` ranks several matches
    (the greatest wins).  Output: one row per distinct request with
    ``match_count`` and, under the ``values`` names, the best match's columns.
    """
    req_cols = [r for r, _ in on] + [day_col]
    req = requests.select(*req_cols).distinct()
    # Catalyst prunes the dimension to the columns used below.
    d = dim.select([F.col(c).alias("__d_" + c) for c in dim.columns])
    cond = None
    for r, c in on:
        term = F.col(r) == F.col("__d_" + c)
        cond = term if cond is None else cond & term
    if condition is not None:
        cond = cond & condition(F.col(day_col), "__d_")
    joined = req.join(d, cond, "left")
    marker = F.col("__d_" + on[0][1]).isNotNull()
    picked = F.struct(*[F.col("__d_" + v).alias(v) for v in values])
    rank = F.struct(*[F.col("__d_" + o) for o in order]) if order else F.lit(0)
    agg = joined.groupBy(*req_cols).agg(
        F.count(F.when(marker, 1)).alias("match_count"),
        F.max_by(F.when(marker, picked), F.when(marker, rank)).alias("__best"),
    )
    return agg.select(*req_cols, "match_count", *[F.col("__best." + v).alias(v) for v in values])


def match_status(count_col: str = "match_count") -> Column:
    """``ok`` for exactly one match, ``missing`` for none, else ``ambiguous``."""
    n = F.coalesce(F.col(count_col), F.lit(0))
    return F.when(n == 1, F.lit(OK)).when(n == 0, F.lit(MISSING)).otherwise(F.lit(AMBIGUOUS))


def join_back(facts: DataFrame, resolved: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join resolved requests to the facts on the request columns.

    Requests with a NULL key or day never match, which is what ``missing``
    means for them; the fact count is preserved because ``resolved`` has one
    row per distinct request.
    """
    return facts.join(resolved, list(keys), "left")

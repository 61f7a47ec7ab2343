"""Latest version per key, as a partial aggregate.

``max_by(struct(all columns), struct(order))`` is combined map-side before the
shuffle, so a key holding a third of all rows sends one row per map task,
never the whole group to one task (a window would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agencyledger.operators.joins import join_null_safe


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   smallest: bool = False) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys group together): the row with
    the greatest ``order`` (the smallest when ``smallest``), all columns kept."""
    row = F.struct(*[F.col(c) for c in df.columns])
    rank = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if smallest else F.max_by
    return df.groupBy(*keys).agg(pick(row, rank).alias("__row")).select("__row.*")


def version_flags(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  flag: str = "is_latest") -> DataFrame:
    """Every row, flagged when it is the latest of its key.

    The latest ``order`` value per key is a partial aggregate; joining it back
    on the key (null-safe) marks the winner without a per-key window.  ``order``
    must be unique within a key; the flag is never NULL, so every row lands on
    exactly one side.
    """
    rank = F.struct(*[F.col(c) for c in order])
    best = df.groupBy(*keys).agg(F.max(rank).alias("__best"))
    joined = join_null_safe(df, best, keys)
    return joined.select(*[F.col(c) for c in df.columns],
                         F.struct(*[F.col(c) for c in order]).eqNullSafe(F.col("__best")).alias(flag))

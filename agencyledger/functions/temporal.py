"""Date predicates for the two time axes of versioned tables.

A row is *live* while its ``removed_on`` is the far-future sentinel, and
*valid* on day ``d`` when ``valid_from <= d < valid_to`` (half-open).  Sales
roles carry a third interval, ``[role_from, role_to)``, whose open end is
NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel removal date of a live row, and the open end of a validity interval.
LIVE_UNTIL = dt.date(2200, 1, 1)


def as_column(value) -> Column:
    """A Column for a column name, a Column, or a literal date/timestamp."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value)
    return F.col(value)


def day_literal(day) -> Column:
    """A date literal from ``date`` or ``'yyyy-MM-dd'`` text."""
    if isinstance(day, Column):
        return day
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def is_live(removed_on="removed_on") -> Column:
    """The row has not been removed (``removed_on`` is the sentinel)."""
    return as_column(removed_on) == F.lit(LIVE_UNTIL)


def valid_on(day, valid_from="valid_from", valid_to="valid_to", closed_end: bool = False) -> Column:
    """``valid_from <= day < valid_to``; ``closed_end`` includes the end day."""
    d = day_literal(day) if not isinstance(day, Column) else day
    start = as_column(valid_from) <= d
    end = (as_column(valid_to) >= d) if closed_end else (as_column(valid_to) > d)
    return start & end


def live_and_valid_on(day, prefix: str = "") -> Column:
    """Live and valid on ``day``; ``prefix`` qualifies the three columns."""
    return is_live(F.col(prefix + "removed_on")) & valid_on(
        day, F.col(prefix + "valid_from"), F.col(prefix + "valid_to"))


def role_active_on(day, role_from="role_from", role_to="role_to", open_end: bool = True) -> Column:
    """``role_from <= day`` and ``role_to > day``; a NULL end counts as open
    only when ``open_end`` (positions yes, managers no)."""
    d = day_literal(day) if not isinstance(day, Column) else day
    end = as_column(role_to)
    ends_later = end > d
    if open_end:
        ends_later = end.isNull() | ends_later
    return (as_column(role_from) <= d) & ends_later


def day_range(col, start=None, end=None) -> Column:
    """Inclusive range on the date part of ``col``, written as raw-column bounds
    (``>= start`` and ``< end + 1 day``) so partition pruning still applies.
    A missing bound is open."""
    c = as_column(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= day_literal(start))
    if end is not None:
        cond = cond & (c < F.date_add(day_literal(end), 1))
    return cond

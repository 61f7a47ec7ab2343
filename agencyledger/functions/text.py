"""Text expressions shared by the reports and loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agencyledger.functions.temporal import as_column


def person_name(first="first_name", surname="surname") -> Column:
    """``first surname``; the surname alone for firms (NULL first name);
    NULL when the surname is NULL."""
    f, s = as_column(first), as_column(surname)
    return F.when(s.isNull(), F.lit(None).cast("string")) \
        .when(f.isNull(), s) \
        .otherwise(F.concat(f, F.lit(" "), s))


def commas_to_semicolons(col) -> Column:
    """Every ``,`` becomes ``;`` so the value cannot split a delimited export."""
    return F.replace(as_column(col), F.lit(","), F.lit(";"))


def before_first(col, sep: str) -> Column:
    """Text before the first ``sep``; the whole value when ``sep`` is absent."""
    c = as_column(col)
    return F.when(F.instr(c, sep) > 0, F.substring_index(c, sep, 1)).otherwise(c)


def after_first(col, sep: str) -> Column:
    """Text after the first ``sep``; ``''`` when ``sep`` is absent."""
    c = as_column(col)
    pos = F.instr(c, sep)
    return F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.length(c))).otherwise(
        F.when(c.isNotNull(), F.lit("")))


def pad_code(col, width: int = 4, fill: str = "0") -> Column:
    """Left-pad a code to ``width``; longer values keep their first ``width``."""
    return F.lpad(as_column(col), width, fill)


def modality_of(order_or_operation) -> Column:
    """Characters 1-3 of an order id or receipt operation code."""
    return F.substring(as_column(order_or_operation), 1, 3)


def policy_text_of(operation_code) -> Column:
    """Characters 4-11 of a receipt operation code (the 8-digit policy)."""
    return F.substring(as_column(operation_code), 4, 8)


def policy_number_of(operation_code) -> Column:
    """The policy of a receipt operation code as a number (NULL if not one)."""
    return policy_text_of(operation_code).try_cast("bigint")

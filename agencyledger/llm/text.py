"""Text expressions shared by the corpus operators; all run inside the JVM.

A word is a maximal run of characters other than space and U+0009 to U+000D.
A null text has no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order, repeats included."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without_spaces(text: Column) -> Column:
    """``text`` without its white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_CLASS + "+", "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters keep their case."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)

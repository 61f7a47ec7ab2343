"""Spanish party identifiers and bank accounts, checked with native expressions.

All three checks are pure ``Column`` expressions (regex, ``translate``,
``pmod``), so they run inside whole-stage codegen with no Python worker.
Patterns end with ``\\z``: Java's ``$`` would accept a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agencyledger.functions.temporal import as_column

# Check letters of personal ids, indexed by the 8-digit number mod 23.
NIF_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# Leading letters of foreigner ids (NIE) and the digit each stands for.
NIE_PREFIX_FROM = "KLMXYZ"
NIE_PREFIX_TO = "000012"
# Letter controls of company ids, indexed by the control digit.
CIF_CONTROL_LETTERS = "JABCDEFGHI"
# Organisation letters of company ids.
CIF_FIRST_LETTERS = "ABCDEFGHJNPQRSUVW"
CIF_LETTER_ONLY = ("N", "P", "Q", "R", "S", "W")
CIF_DIGIT_ONLY = ("A", "B", "E", "H")

NIF_SHAPE = r"^[0-9KLMXYZ][0-9]{7}[A-Z]\z"
CIF_SHAPE = r"^[ABCDEFGHJNPQRSUVW][0-9]{7}[ABCDEFGHIJ0-9]\z"
IBAN_SHAPE = r"^[A-Z]{2}[0-9]{22}\z"


def _verdict(is_valid: Column, reason: Column) -> Column:
    return F.struct(is_valid.alias("is_valid"), reason.alias("reason"))


def personal_id_check(col) -> Column:
    """NIF/NIE verdict as ``struct(is_valid, reason)``.

    Reason is ``null``, ``format`` (shape fails, including blanks and lower
    case), ``check`` (only the letter is wrong) or ``ok``.
    """
    c = as_column(col)
    shape = c.rlike(NIF_SHAPE)
    digits = F.concat(F.translate(F.substring(c, 1, 1), NIE_PREFIX_FROM, NIE_PREFIX_TO),
                      F.substring(c, 2, 7))
    number = digits.try_cast("bigint")
    expected = F.substring(F.lit(NIF_LETTERS), (F.pmod(number, F.lit(23)) + 1).cast("int"), 1)
    letter_ok = F.substring(c, 9, 1) == expected
    reason = F.when(c.isNull(), "null").when(~shape, "format") \
        .when(~letter_ok, "check").otherwise("ok")
    return _verdict(reason == "ok", reason)


def _digit(c: Column, pos: int) -> Column:
    return F.substring(c, pos, 1).try_cast("int")


def company_id_check(col) -> Column:
    """CIF verdict as ``struct(is_valid, legacy_valid)``.

    Over the 7 body digits, ``s`` is digits 2+4+6 plus the digit sums of
    twice digits 1, 3, 5, 7, and the control digit is ``(10 - s mod 10) mod 10``.
    Letter-only organisations need the letter control, digit-only ones the
    digit (or the letter when the body starts ``00``), the rest accept either.
    ``legacy_valid`` also passes any well-formed id of a letter-only
    organisation, as the legacy validator did.
    """
    c = as_column(col)
    shape = c.rlike(CIF_SHAPE)
    even = _digit(c, 3) + _digit(c, 5) + _digit(c, 7)

    def doubled(pos: int) -> Column:
        d2 = _digit(c, pos) * 2
        return F.floor(d2 / 10).cast("int") + F.pmod(d2, F.lit(10))

    s = even + doubled(2) + doubled(4) + doubled(6) + doubled(8)
    control = F.pmod(F.lit(10) - F.pmod(s, F.lit(10)), F.lit(10))
    letter = F.substring(F.lit(CIF_CONTROL_LETTERS), (control + 1).cast("int"), 1)
    final = F.substring(c, 9, 1)
    first = F.substring(c, 1, 1)
    letter_ok = final == letter
    digit_ok = final == control.cast("string")
    control_ok = F.when(first.isin(*CIF_LETTER_ONLY), letter_ok) \
        .when(first.isin(*CIF_DIGIT_ONLY),
              digit_ok | ((F.substring(c, 2, 2) == "00") & letter_ok)) \
        .otherwise(letter_ok | digit_ok)
    is_valid = F.coalesce(shape & control_ok, F.lit(False))
    legacy = is_valid | F.coalesce(shape & first.isin(*CIF_LETTER_ONLY), F.lit(False))
    return F.struct(is_valid.alias("is_valid"), legacy.alias("legacy_valid"))


def iban_cleaned(col) -> Column:
    """The account with every space and hyphen removed."""
    return F.regexp_replace(as_column(col), r"[ \-]", "")


def iban_check(col) -> Column:
    """IBAN verdict as ``struct(cleaned, is_valid, reason)``.

    Valid: 24 characters, two capitals, two check digits and 20 digits, with
    check digits ``98 - (N mod 97)``, N being the 20 digits, each country
    letter as A=10 .. Z=35, then ``00``.  N has 26 digits, which fits
    ``decimal(38,0)``, so a single ``pmod`` computes it exactly.
    """
    cleaned = iban_cleaned(col)
    shape = cleaned.rlike(IBAN_SHAPE)

    def letter_value(pos: int) -> Column:
        return (F.ascii(F.substring(cleaned, pos, 1)) - F.lit(55)).cast("string")

    n_text = F.concat(F.substring(cleaned, 5, 20), letter_value(1), letter_value(2), F.lit("00"))
    n = n_text.try_cast("decimal(38,0)")
    expected = F.lit(98) - F.pmod(n, F.lit(97)).cast("int")
    check_ok = F.substring(cleaned, 3, 2).try_cast("int") == expected
    reason = F.when(cleaned.isNull(), "null").when(~shape, "format") \
        .when(~check_ok, "check").otherwise("ok")
    return F.struct(cleaned.alias("cleaned"), (reason == "ok").alias("is_valid"),
                    reason.alias("reason"))


def iban_legacy_valid(col) -> Column:
    """The verdict of the legacy account check, kept for comparison with old
    results: the check digits were compared with the expected value written
    without a leading zero, so accounts whose check digits are 02 to 09 never
    passed.  Malformed or NULL accounts are not legacy-valid."""
    cleaned = iban_cleaned(col)

    def letter_value(pos: int) -> Column:
        return (F.ascii(F.substring(cleaned, pos, 1)) - F.lit(55)).cast("string")

    n = F.concat(F.substring(cleaned, 5, 20), letter_value(1), letter_value(2), F.lit("00")).try_cast("decimal(38,0)")
    expected = (F.lit(98) - F.pmod(n, F.lit(97)).cast("int")).cast("string")
    return F.coalesce(cleaned.rlike(IBAN_SHAPE) & (F.substring(cleaned, 3, 2) == expected), F.lit(False))

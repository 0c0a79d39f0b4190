"""Column cleaners for dirty text: prefixes, numbers, flags.

Every function maps Columns to a Column with built-in Spark expressions only,
so they stay inside whole-stage codegen and give the same result whether the
session runs with ANSI mode on or off (``try_cast`` never throws).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.config import CUSTOMER_PREFIX

ColumnOrName = Column | str

# Whole-value patterns for number text (applied after trimming spaces). They end
# in \z, not $, because Java's $ also matches before a final line break.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A number as profiling sees it: sign, digits, optional fraction and exponent.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# Social security number: three ASCII digits, dash, two digits, dash, four digits.
SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
SSN_ANYWHERE = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ensure_prefix(c: ColumnOrName, prefix: str = CUSTOMER_PREFIX) -> Column:
    """Prepend ``prefix`` unless the text already starts with it.

    Case-sensitive and untrimmed: ``'cus_0x1'`` becomes ``'CUS_cus_0x1'``.
    NULL stays NULL.
    """
    c = _col(c)
    return F.when(c.startswith(prefix), c).otherwise(F.concat(F.lit(prefix), c))


def strip_underscores(c: ColumnOrName) -> Column:
    """Delete every underscore (``'__10000__'`` -> ``'10000'``)."""
    return F.replace(_col(c), F.lit("_"), F.lit(""))


def parse_int(c: ColumnOrName) -> Column:
    """Integer text to int, truncating a fraction toward zero.

    Surrounding spaces are trimmed; then an optional sign, digits and an
    optional fraction are accepted (``' 12'`` -> 12, ``'41.7'`` -> 41,
    ``'-0.5'`` -> 0). Anything else, ``'.5'`` included, or an int overflow gives NULL.
    """
    text = _col(c)
    plain = text.try_cast("int")
    # Most numbers are written plainly; only the others are matched with the pattern, which takes far longer.
    return F.when(plain.cast("string") == text, plain).otherwise(
        F.regexp_extract(F.trim(text), INTEGER_TEXT, 1).try_cast("int"))


def truncated_decimal(c: ColumnOrName) -> Column:
    """Decimal text, as :func:`parse_decimal` reads it, to int, truncating toward zero (``'.5'`` -> 0)."""
    text = F.trim(_col(c))
    return F.coalesce(parse_int(text), F.when(text.rlike(DECIMAL_TEXT) & text.rlike(r"^[+-]?[.]"), F.lit(0)))


def parse_decimal(c: ColumnOrName, to: str = "float") -> Column:
    """Decimal text (sign, digits, optional fraction) to a number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(to))


def clean_int(c: ColumnOrName) -> Column:
    """Delete underscores, then :func:`parse_int` (``'3_4'`` -> 34)."""
    return parse_int(strip_underscores(c))


def clean_decimal(c: ColumnOrName, to: str = "float") -> Column:
    """Delete underscores, then :func:`parse_decimal` (``'5.7_'`` -> 5.7)."""
    return parse_decimal(strip_underscores(c), to)


def leading_int(c: ColumnOrName, default: str = "0") -> Column:
    """Integer before the first space; NULL gives ``default``.

    ``'10 Years and 9 Months'`` -> 10, NULL -> 0, ``'NA'`` -> NULL.
    """
    return parse_int(F.substring_index(F.coalesce(_col(c), F.lit(default)), " ", 1))


def replace_value(c: ColumnOrName, old: str, new: str) -> Column:
    """Replace one exact value, leave every other value (and NULL) alone."""
    c = _col(c)
    return F.when(c == old, F.lit(new)).otherwise(c)


def flag_equals(c: ColumnOrName, value: str) -> Column:
    """1 when the value is exactly ``value``, else 0 (NULL included)."""
    return F.when(_col(c) == value, 1).otherwise(0).cast("int")


def flag_above(c: ColumnOrName, threshold: float) -> Column:
    """1 when the value is strictly above ``threshold``, else 0 (NULL included)."""
    return F.when(_col(c) > threshold, 1).otherwise(0).cast("int")


def flag_at_least(c: ColumnOrName, threshold: float) -> Column:
    """1 when the value is at least ``threshold``, else 0 (NULL included)."""
    return F.when(_col(c) >= threshold, 1).otherwise(0).cast("int")


def number_before_underscore(c: ColumnOrName) -> Column:
    """Profiling parse of a number: cut at the first ``'_'``, read as double.

    ``'34_'`` -> 34.0, ``'3_4'`` -> 3.0, ``'_25'`` -> NULL, ``'41.7'`` -> 41.7.
    """
    return parse_number(F.substring_index(_col(c), "_", 1))


def parse_number(c: ColumnOrName) -> Column:
    """Text read as a double: optional spaces, sign, digits, fraction, exponent.

    NaN, infinity, words and underscores give NULL.
    """
    c = _col(c)
    # The cast itself trims the surrounding white space the pattern allows.
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def is_number(c: ColumnOrName) -> Column:
    """True when the text is a number as :func:`parse_number` reads it."""
    return _col(c).rlike(NUMBER_TEXT)


def is_between(c: ColumnOrName, lo: float, hi: float) -> Column:
    """Inclusive range flag; NULL gives false."""
    return F.coalesce(_col(c).between(lo, hi), F.lit(False))


def is_ssn(c: ColumnOrName) -> Column:
    """Whole value is a well-formed SSN (ASCII digits); NULL stays NULL."""
    return _col(c).rlike(SSN_PATTERN)

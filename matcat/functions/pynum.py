"""Python number rules as native Spark column expressions.

Catalog text, page cells and search options were written for Python's
``int()`` and ``float()``.  Spark's casts accept more (``5d``, ``1.5f``,
hex floats) and less (``1_000``, Arabic-Indic or full-width digits, a
no-break space around the number).  The helpers here validate text against
the Python grammar with a regular expression, normalise it (strip, drop
digit-group underscores, map every Unicode decimal digit to ASCII) and only
then ``try_cast`` it, so the whole check stays inside whole-stage codegen.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts (the set str.strip() removes),
# written as a Java regex character class.
PY_WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_D = r"\p{Nd}"
_DIGITS = rf"{_D}(?:_?{_D})*"
INT_PATTERN = rf"\A{PY_WS}*[+-]?{_DIGITS}{PY_WS}*\z"
FLOAT_PATTERN = (
    rf"\A{PY_WS}*[+-]?(?:(?i:infinity|inf|nan)|"
    rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?)"
    rf"{PY_WS}*\z"
)
NAN_PATTERN = rf"\A{PY_WS}*[+-]?(?i:nan){PY_WS}*\z"
# Unanchored forms, for matching a number inside a longer text.
INT_BODY = rf"{PY_WS}*[+-]?{_DIGITS}{PY_WS}*"
FLOAT_BODY = FLOAT_PATTERN[2:-2]
BLANK_PATTERN = rf"\A{PY_WS}*\z"


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit."""
    chars = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
    return "".join(chars), "".join(str(unicodedata.decimal(c)) for c in chars)


ND_CHARS, ND_ASCII = _decimal_digit_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """``str.strip()``: remove Python white space at both ends."""
    return F.regexp_replace(_col(c), rf"\A{PY_WS}+|{PY_WS}+\z", "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or white space only (null stays null)."""
    return _col(c).rlike(BLANK_PATTERN)


def _normalised(c: Column) -> Column:
    return F.translate(F.regexp_replace(py_strip(c), "_", ""), ND_CHARS, ND_ASCII)


def number_text(c: Column | str) -> Column:
    """Text with white space and underscores removed and digits made ASCII.

    Applied to a whole comma-separated line, the comma positions stay put,
    so one call normalises every numeric part at once.
    """
    return F.translate(F.regexp_replace(_col(c), rf"{PY_WS}|_", ""), ND_CHARS, ND_ASCII)


def normalised_int(c: Column) -> Column:
    """bigint of an already normalised and validated integer text."""
    return c.try_cast("bigint")


def normalised_float(c: Column) -> Column:
    """double of an already normalised and validated float text."""
    return F.when(F.lower(c).rlike(r"\A[+-]?nan\z"), F.lit(float("nan"))).otherwise(c.try_cast("double"))


def py_int_ok(c: Column | str) -> Column:
    """Whether ``int(text)`` would succeed; false for null."""
    return F.coalesce(_col(c).rlike(INT_PATTERN), F.lit(False))


def py_int(c: Column | str) -> Column:
    """``int(text)`` as bigint; null when it fails (or leaves the bigint range)."""
    c = _col(c)
    return F.when(py_int_ok(c), _normalised(c).try_cast("bigint"))


def py_int_nonzero(c: Column | str) -> Column:
    """``int(text) != 0`` without any range limit; null when it fails."""
    c = _col(c)
    return F.when(py_int_ok(c), _normalised(c).rlike("[1-9]"))


def py_float_ok(c: Column | str) -> Column:
    """Whether ``float(text)`` would succeed; false for null."""
    return F.coalesce(_col(c).rlike(FLOAT_PATTERN), F.lit(False))


def py_float(c: Column | str) -> Column:
    """``float(text)`` as double; null when it fails."""
    c = _col(c)
    return (
        F.when(c.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(py_float_ok(c), _normalised(c).try_cast("double"))
    )


def in_range(value: Column, lo: Column, hi: Column, nan_passes: bool = False) -> Column:
    """Inclusive range test with open ends: a null bound adds nothing.

    A null value never passes.  With ``nan_passes`` a NaN value passes any
    range, as Python's comparisons with NaN are all false.
    """
    inside = F.coalesce(value >= lo, F.lit(True)) & F.coalesce(value <= hi, F.lit(True))
    if nan_passes:
        inside = F.isnan(value) | inside
    return value.isNotNull() & inside

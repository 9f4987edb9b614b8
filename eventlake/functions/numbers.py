"""Lenient number reading for values that arrive as JSON numbers or as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent, surrounding white space allowed. Java forms such as "1d" or "0x1F" are not.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
_MAX_DOUBLE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def finite_or_null(v: Column | str) -> Column:
    """NaN and infinities become null; Spark would otherwise sort NaN above every number."""
    v = _col(v)
    return F.when(v.between(-_MAX_DOUBLE, _MAX_DOUBLE), v)


def nan_to_null(v: Column | str) -> Column:
    v = _col(v)
    return F.when(~F.isnan(v), v)


def to_number(text: Column | str) -> Column:
    """Read a decimal number from text; anything unreadable, NaN or infinite gives null."""
    text = _col(text).cast("string")
    value = F.when(text.rlike(DECIMAL_PATTERN), _strip(text).try_cast("double"))
    return finite_or_null(value)


def to_int(text: Column | str) -> Column:
    """Read a number and truncate it toward zero to an int; out of the int range gives null."""
    v = to_number(text)
    return F.when((v > -2_147_483_649.0) & (v < 2_147_483_648.0), v.try_cast("int"))


def to_long(text: Column | str) -> Column:
    """Read a number as a long: integer text exactly, other numbers truncated toward zero."""
    text = _col(text).cast("string")
    exact = F.when(text.rlike(INTEGER_PATTERN), _strip(text).try_cast("long"))
    v = to_number(text)
    approx = F.when((v > -9.2e18) & (v < 9.2e18), v.try_cast("long"))
    return F.coalesce(exact, approx)


def double_to_int(v: Column | str) -> Column:
    """Truncate a double toward zero to an int; NaN or out of range gives null."""
    v = finite_or_null(v)
    return F.when((v > -2_147_483_649.0) & (v < 2_147_483_648.0), v.try_cast("int"))


def double_to_long(v: Column | str) -> Column:
    v = finite_or_null(v)
    return F.when((v > -9.2e18) & (v < 9.2e18), v.try_cast("long"))

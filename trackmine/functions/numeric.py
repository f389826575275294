"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a plain decimal number: optional sign, digits with an optional point,
# optional exponent. Words such as NaN or inf and Java suffixes such as 1d do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def round_half_even(c: Column | str, decimals: int) -> Column:
    """Round like NumPy: scale, round half to even on the binary value, scale back."""
    scale = float(10**decimals)
    return F.rint(F.col(c) * scale if isinstance(c, str) else c * scale) / F.lit(scale)


def finite_or_null(c: Column | str) -> Column:
    """The double itself when finite, else null (NaN and infinities become null)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None)).otherwise(col)


def parse_decimal(text: Column) -> Column:
    """Finite double from text, or null for junk, empty, non-finite or overflowing values.

    Only plain decimal numerals reach the cast, so the only non-finite result is an overflow
    to infinity, which the bound test turns into null.
    """
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def truncate_to_long(c: Column) -> Column:
    """Double to long, truncating toward zero; null when out of range."""
    return c.try_cast("long")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, or null when the denominator is zero or null."""
    return F.when(den != 0, num / den)

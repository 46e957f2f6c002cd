"""Decimal rounding of doubles as exact binary values.

``round_binary`` rounds the exact binary value of a double to the nearest multiple of
10^-digits, ties to even, the way Python's ``round`` does. Spark's ``round`` and
``bround`` first read the double through its shortest decimal text, so 1/16 = 0.0625
becomes 0.063 there instead of 0.062.

The product ``x * 10^digits`` is computed in doubles and its rounding error is recovered
exactly with Dekker's split (1971); the error decides the rare case where the rounded
product lands exactly on a half. Everything stays a built-in expression inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2^27 + 1, Dekker's splitting constant for doubles


def scaled_round(x: Column, digits: int) -> Column:
    """``x * 10^digits`` rounded to an integer (as a double), ties to even on the exact value."""
    s = float(10**digits)
    p = x * F.lit(s)
    c = x * F.lit(_SPLIT)
    hi = c - (c - x)
    err = (hi * F.lit(s) - p) + (x - hi) * F.lit(s)
    low = F.floor(p).cast("double")
    half = (p - low) == F.lit(0.5)
    return (
        F.when(half & (err > 0), low + F.lit(1.0))
        .when(half & (err < 0), low)
        .otherwise(F.rint(p))
    )


def round_binary(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, half to even on the double's exact binary value."""
    return scaled_round(x, digits) / F.lit(float(10**digits))


def round_half_up(x: Column, digits: int) -> Column:
    """Round half away from zero on the decimal text of the value (SQL ``ROUND``)."""
    return F.round(x, digits)

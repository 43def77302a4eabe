"""Exact decimal arithmetic with half-away-from-zero rounding.

Spark's ``avg`` and decimal division round intermediate results (to six places), which can move a
value across a rounding tie and a seller across a tier boundary. These helpers work on integer
units instead (cents, hundredths of a score point) and divide with an exact integer quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT38 = "decimal(38,0)"


def units(col: Column, scale: int) -> Column:
    """An exact decimal as an integer count of its ``10**-scale`` units (cents for scale 2)."""
    return (col * F.lit(10**scale)).cast(INT38)


def _int_quotient(a: Column, b: Column) -> Column:
    """Floor of a / b for non-negative integer decimals; exact because the dividend is made divisible."""
    return ((a - a % b) / b).cast(INT38)


def ratio(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places.

    Both inputs must be integer valued (counts or integer units). The result is
    ``decimal(precision, scale)`` and NULL when the denominator is 0 or NULL.
    """
    n = numerator.cast(INT38)
    d = denominator.cast(INT38)
    d_abs = F.when(d != 0, F.abs(d))
    a = F.abs(n) * F.lit(2 * 10**scale) + d_abs
    q = _int_quotient(a, d_abs * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def pct(part: Column, whole: Column, scale: int = 2, precision: int = 5) -> Column:
    """100 * part / whole, half-up, for integer-valued inputs; NULL when whole is 0."""
    return ratio(part.cast(INT38) * F.lit(100), whole, scale, precision)


def round_scaled_double(x: Column, scale: int, precision: int) -> Column:
    """Round a double that holds a value in ``10**-scale`` units half up, back to a decimal.

    Used for interpolated percentiles of integer-scaled values, where the fractional part is a
    short binary fraction and ``floor(x + 0.5)`` is exact.
    """
    return (F.floor(x + F.lit(0.5)).cast(INT38) / F.lit(10**scale)).cast(f"decimal({precision},{scale})")

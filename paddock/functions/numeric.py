"""Numeric expressions with warehouse-style semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles at or beyond this magnitude have no fractional part.
_INTEGRAL_ABOVE = float(2**52)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value is scaled by ``10**places`` and the scaled double is rounded exactly as C's
    ``round``: the fractional part is compared with 0.5 without adding anything first. NULL, NaN,
    infinities and very large values pass through unchanged.
    """
    x = _col(x).cast("double")
    scale = float(10**places)
    y = F.abs(x * F.lit(scale))
    whole = F.floor(y).cast("double")
    rounded = whole + F.when(y - whole >= F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(y < F.lit(_INTEGRAL_ABOVE), F.signum(x) * rounded / F.lit(scale)).otherwise(x)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating division that gives NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def rate_pct(numerator: Column | str, denominator: Column | str, places: int = 1) -> Column:
    """``numerator / denominator * 100`` rounded half away from zero; divides before multiplying."""
    return round_half_away(safe_divide(numerator, denominator) * F.lit(100.0), places)

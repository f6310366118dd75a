"""Exact rounding on integers.

Rounding a binary double to decimals can land on the wrong side of a tie.
These helpers round a ratio of two integers half away from zero using integer
arithmetic only, so the result is exact and the same in every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """``num / den`` rounded to ``scale`` decimals, halves away from zero, as a double.

    Both arguments are whole numbers, longs or decimals; null when either is null
    or ``den`` is 0.  The arithmetic is exact up to about 30 digits.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    factor = 10 ** scale
    a = F.abs(n) * F.lit(2 * factor)
    b = F.abs(d)
    magnitude = exact_div(a + b, b * 2)
    sign = (F.signum(n) * F.signum(d)).cast("int")
    # Shift the decimal point in decimal arithmetic, then convert once: a
    # double division after the cast would round twice above 2^53.
    shifted = (magnitude * sign).cast("decimal(38,0)") / F.lit(factor).cast(f"decimal({len(str(factor))},0)")
    return F.when(d != 0, shifted.cast("double"))


def exact_div(num: Column, den: Column) -> Column:
    """Integer quotient of two non-negative integers, computed without rounding error.

    Works in 38-digit decimals: the dividend minus its remainder is an exact
    multiple of the divisor, so the division is exact for any long operands
    (a double division would be exact only below 2^53).
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    return ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")


def cents(x: Column | str) -> Column:
    """A money amount as whole cents (long), rounding half away from zero."""
    return F.round(_col(x) * 100).cast("long")


def truncating_mean(total: Column | str, count: Column | str) -> Column:
    """Whole-number mean ``total / count`` truncated toward zero; null when count is 0."""
    t, c = _col(total).cast("decimal(38,0)"), _col(count).cast("decimal(38,0)")
    sign = (F.signum(t) * F.signum(c)).cast("int")
    return F.when(c != 0, (exact_div(F.abs(t), F.abs(c)) * sign).cast("long"))

"""Exact rounding of means and percentages.

SQL's ROUND on an exact decimal rounds half away from zero.  Averaging a
narrow decimal in Spark rounds twice, so the mean is rounded here from its
integer sum and count instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio_1dp(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded to one decimal, halves away from zero.

    Both inputs are integral.  The number of tenths is
    ``floor((20 * scale * |num| + den) / (2 * den))``, computed with an exact
    remainder so that no floating-point rounding can move a half.  The result
    is a double, NULL when the denominator is zero or NULL.
    """
    num = numerator.cast("long")
    den = denominator.cast("long")
    mag = F.abs(num) * F.lit(20 * scale) + den
    twice = den * 2
    tenths = ((mag - F.pmod(mag, twice)) / twice).cast("long")
    signed = F.when(num < 0, -tenths).otherwise(tenths)
    return F.when(den > 0, signed.cast("double") / 10.0)


def mean_1dp(sum_col: Column, count_col: Column) -> Column:
    """Exact mean of integers rounded to one decimal, halves away from zero."""
    return round_ratio_1dp(sum_col, count_col)


def percent_1dp(part: Column, whole: Column) -> Column:
    """Percentage ``100 * part / whole`` to one decimal, halves away from zero."""
    return round_ratio_1dp(part, whole, scale=100)

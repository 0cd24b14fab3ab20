"""Exact half-up rounding of ratios of non-negative integers.

Rounding a floating-point quotient gives different answers in different
engines for values near a tie (19 direct hits in 20 days is 6.65 per week).
Every ratio reported here is a quotient of non-negative integers, so it is
rounded exactly in integer arithmetic: ``round(a / b)`` is
``floor((2a + b) / 2b)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, scale: int = 1) -> Column:
    """``num / den`` rounded half up to an integer, times ``scale`` first."""
    n = num.cast("long") * F.lit(scale)
    d = den.cast("long")
    twice = n * 2 + d
    # Non-negative operands: subtracting the remainder makes the division exact.
    return ((twice - F.pmod(twice, d * 2)) / (d * 2)).cast("long")


def rate_per_week(direct: Column, days: Column) -> Column:
    """Direct hits per week to one decimal: floor((140 d + days) / (2 days)) / 10."""
    return round_ratio(direct, days, 70) / F.lit(10.0)


def percent_of_peak(value: Column, peak: Column) -> Column:
    """100 * value / peak to one decimal, half up: floor((2000 v + p) / (2 p)) / 10."""
    return round_ratio(value, peak, 1000) / F.lit(10.0)


def bar_units(value: Column, peak: Column, width: int) -> Column:
    """width * value / peak rounded half up to a whole number of units."""
    return round_ratio(value, peak, width)

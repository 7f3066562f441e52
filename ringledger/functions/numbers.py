"""Numeric column helpers for sums, percentages and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    rint,
    signum,
    try_divide,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(value))


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute ``numerator * 100 / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def rounded(value: Column, decimals: int = 2) -> Column:
    """Scale, round half away from zero and scale back, all in double arithmetic.

    Published KPIs follow this rule. ``F.round(value, 2)`` uses the decimal representation
    instead, and rounds 34.5 seconds to 0.58 minutes where the reports show 0.57.
    """
    scale = float(10**decimals)
    scaled = value * scale
    # ``rint`` is many times faster than ``round``, but rounds half to even.
    nearest = rint(scaled) + 0.0
    is_tie = F.abs(scaled - nearest) == 0.5
    return when(is_tie, scaled + signum(scaled) / 2).otherwise(nearest) / scale


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))

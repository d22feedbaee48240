"""Aggregation and division helpers. Monetary sums are exact, and division by zero returns null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    hll_sketch_agg,
    lit,
    try_divide,
    when,
)

MONEY_TOTAL = "decimal(20,2)"
PERCENTAGE = "decimal(9,2)"

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(value: Column | str) -> Column:
    """Compute the unrounded mean of a group. Spark's ``avg`` rounds the mean of decimals."""
    return ratio(F.sum(value), count(value))


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(value, _SKETCH_PRECISION)


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide two exact numeric columns and return a decimal, rounding half away from zero.

    Decimal division already rounds, and double rounding can change the last digit by one.
    Truncating the quotient to ``scale + 1`` decimal places ensures it is rounded only once.
    """
    scale_factor = Decimal(10) ** (scale + 1)
    truncated = call_function(
        "div", numerator * scale_factor, when(denominator != 0, denominator)
    )
    return (truncated * (1 / scale_factor)).try_cast(f"decimal({precision},{scale})")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(part * 100, total, precision=9, scale=2)

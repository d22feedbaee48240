"""Strict parsing of strings into numbers and timestamps. Invalid values become null.

Spark's casts are too permissive (they accept ``1.5d``, non-ASCII digits or a bare year), so each
value is validated against a regex before it is cast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, signum, when

INTEGER = "int"
AMOUNT = "decimal(10,2)"
COORDINATE = "decimal(12,8)"
TIME = "timestamp_ntz"

_MANTISSA_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?+[0-9]++)?+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Zero or underflowing values that the decimal cast can't handle: it rejects 0e99, and for
# 1e-999999999 it would compute a huge power of ten.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"(?=[+-]?+[0.]++[eE]){_NUMBER_PATTERN}|{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{6,}}"
)

_MAX_PRECISION = 38


def _full_match_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise an empty string."""
    return regexp_extract(text, _full_match_pattern(pattern), 1)


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if malformed or out of range."""
    has_exponent = text.contains("e") | text.contains("E")
    is_zero_or_underflow = has_exponent & text.rlike(
        _full_match_pattern(_ZERO_OR_UNDERFLOW_PATTERN)
    )
    return (
        when(is_zero_or_underflow, "0")
        .otherwise(_extract_full_match(text, _NUMBER_PATTERN))
        .try_cast(decimal_type)
    )


def to_integer(text: Column) -> Column:
    """Parse a number and round it to a 32-bit integer, so ``3.0`` and ``1e2`` are accepted."""
    return to_decimal(text, "decimal(10,0)").try_cast(INTEGER)


def to_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` string as ``timestamp_ntz``."""
    return _extract_full_match(text, f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?").try_cast(
        TIME
    )


def coerce(text: Column, target_type: str) -> Column:
    """Convert text to ``INTEGER``, ``TIME`` or a decimal type."""
    if target_type == TIME:
        return to_time(text)
    if target_type == INTEGER:
        return to_integer(text)
    return to_decimal(text, target_type)


def compare_number(text: Column, bound: float) -> Column:
    """Return the sign of the unrounded value minus ``bound``, or null if the text is not numeric.

    Values are compared as doubles to support any magnitude. Ties fall back to an exact comparison.
    """
    number = _extract_full_match(text, _NUMBER_PATTERN)
    if bound == 0:
        exact_sign = when(number.rlike(r"\A-[0.]*+[1-9]"), -1).otherwise(
            number.rlike(r"\A\+?[0.]*+[1-9]").cast("int")
        )
    else:
        scale = max(0, _MAX_PRECISION - 1 - len(str(int(abs(bound)))))
        exact_type = f"decimal({_MAX_PRECISION - 1},{scale})"
        exact_bound = lit(Decimal(str(bound))).cast(exact_type)
        exact_sign = signum(number.try_cast(exact_type) - exact_bound)
    approx_sign = signum(number.try_cast("double") - float(bound))
    return when(approx_sign == 0, exact_sign).otherwise(approx_sign)

"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, lit, month, trunc, weekday, year


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return year(date_col) * 12 + month(date_col)


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def is_weekend(date_col: Column | str) -> Column:
    """Return true if the date is a Saturday or Sunday."""
    return iso_weekday(date_col) >= 6


def date_to_int(date_col: Column | str) -> Column:
    """Convert a date to an integer in yyyyMMdd format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two ``timestamp_ntz`` values.

    ``timestamp_diff`` would convert via the session time zone and shift timestamps in a DST gap.
    """
    return (end - start).cast("bigint")


def timestamp_to_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` value to whole seconds since 0001-01-01."""
    return seconds_between(lit("0001-01-01").cast("timestamp_ntz"), timestamp)


def arrived_before(cutoff_date: date) -> Column:
    """Return true for staged rows or deliveries that arrived strictly before ``cutoff_date``."""
    return col("arrived_at") < lit(cutoff_date).cast("timestamp_ntz")

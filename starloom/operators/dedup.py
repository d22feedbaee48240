"""Deterministic deduplication.

Each operator reduces rows map-side before the shuffle, so even a hot key covering a third of the
table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

ROW_NO = "row_no"


def deduplicate_rows(df: DataFrame, position_col: str = ROW_NO) -> DataFrame:
    """Deduplicate on all columns except ``position_col``, keeping the smallest position."""
    if position_col not in df.columns:
        return df.distinct()
    value_cols = [name for name in df.columns if name != position_col]
    return (
        df.groupBy(*value_cols)
        .agg(F.min(position_col).alias(position_col))
        .select(*df.columns)
    )


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str] = (ROW_NO,)
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``.

    Spark plans a filter on the row number as a group limit on both sides of the shuffle, so the
    window never sees a whole group. On wide rows that is twice as fast as ``min_by`` per column.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = (ROW_NO,)
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by`` with nulls first."""
    return keep_first(df, key, [desc(name) for name in order_by])

"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from starloom.sources.scratch import materialize


def fill_calendar(
    daily_df: DataFrame,
    date_col: str,
    range_condition: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and date, filling missing numeric values with 0.

    The calendar runs from the first to the last date on which any row meets ``range_condition``;
    rows outside it are dropped. ``daily_df`` must already be aggregated by group and date.
    """
    daily_df = materialize(daily_df)
    start_date, end_date = (
        daily_df.where(range_condition).agg(F.min(date_col), F.max(date_col)).first()
    )
    if start_date is None:
        return daily_df.limit(0)
    dates = explode(sequence(lit(start_date), lit(end_date))).alias(date_col)
    date_spine = daily_df.groupBy(*group_cols).count().select(*group_cols, dates)
    return date_spine.join(daily_df, [*group_cols, date_col], "left").fillna(0)

"""Ordered computations over groups of any size.

A window function sorts a whole group in one task. These operators first range-partition the rows,
so that a large group spans many partitions. Windows then run within each range, and only per-range
summaries are combined across ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from starloom.functions.arithmetic import zero_if_null
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

_RANGE_ID = "_range"


def _partition_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range bounds are sampled, so materialize to keep them stable for all downstream reads.
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        _RANGE_ID, spark_partition_id()
    )
    return materialize(partitioned_df)


def with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Add the preceding row's ``columns`` as the struct ``previous``, null for a group's first row.

    ``order_by`` must be unique within a group.
    """
    values = struct(*columns)
    range_window = Window.partitionBy(_RANGE_ID, *group_cols).orderBy(order_by)
    lagged_df = _partition_by_range(df, group_cols, [order_by]).withColumns(
        {
            "previous": lag(values).over(range_window),
            "_last": lead(order_by).over(range_window).isNull(),
        }
    )
    lagged_df = lagged_df.withColumn("_first", col("previous").isNull())
    group_window = Window.partitionBy(*group_cols).orderBy(order_by)
    range_starts = (
        lagged_df.where(col("_first") | col("_last"))
        .withColumn("previous", lag(values).over(group_window))
        .where("_first")
    )
    result_df = lagged_df.where(~col("_first")).unionByName(range_starts)
    return result_df.drop(_RANGE_ID, "_first", "_last")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>``, including the current row, and the group's ``total_<name>``.

    ``group_cols`` may be empty. ``order_by`` must be unique within a group, and amounts non-null.
    """
    partitioned_df = _partition_by_range(df, group_cols, order_by)
    subtotals = partitioned_df.groupBy(_RANGE_ID, *group_cols).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_RANGE_ID)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        _RANGE_ID,
        *group_cols,
        *[
            zero_if_null(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in amounts
        ],
        *[F.sum(name).over(full_window).alias(f"total_{name}") for name in amounts],
    )
    range_window = (
        Window.partitionBy(_RANGE_ID, *group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return lookup_join(partitioned_df, offsets, [_RANGE_ID, *group_cols]).withColumns(
        {
            f"running_{name}": col(f"running_{name}") + F.sum(amount).over(range_window)
            for name, amount in amounts.items()
        }
    )


def _get_median_bins(histogram: DataFrame, window: WindowSpec) -> DataFrame:
    """Return the histogram bins that contain the middle one or two of its ``total`` rows."""
    cumulative_count = col("below") + F.sum("count").over(window)
    return histogram.withColumn("below", cumulative_count - col("count")).where(
        "2 * below <= total AND total <= 2 * (below + count)"
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket_width: float
) -> DataFrame:
    """Return each group's ``median``, ignoring nulls and averaging the middle two for even counts.

    One pass counts the rows per bucket of values, and a second counts each value of the middle
    buckets. The windows hold a group's buckets or a bucket's distinct values, so they are bounded
    for values of limited range and precision, regardless of group size.
    """
    bucketed_df = df.where(isnotnull(value_col)).select(
        *group_cols,
        value_col,
        floor(col(value_col) / float(bucket_width)).alias("bucket"),
    )
    bucket_key = [*group_cols, "bucket"]
    group_window = Window.partitionBy(*group_cols)
    bucket_counts = (
        bucketed_df.groupBy(*bucket_key)
        .count()
        .withColumns({"below": lit(0), "total": F.sum("count").over(group_window)})
    )
    middle_buckets = _get_median_bins(
        bucket_counts, group_window.orderBy("bucket")
    ).drop("count")
    value_counts = (
        lookup_join(bucketed_df, materialize(middle_buckets), bucket_key, "inner")
        .groupBy(*bucket_key, "below", "total", value_col)
        .count()
    )
    middle_values = _get_median_bins(
        value_counts, Window.partitionBy(*bucket_key).orderBy(value_col)
    )
    return middle_values.groupBy(*group_cols).agg(
        avg(value_col).cast("double").alias("median")
    )

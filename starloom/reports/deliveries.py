"""Delivery time, delay and order backlog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    isnull,
    percentile,
    when,
)

from starloom.functions.arithmetic import mean
from starloom.functions.dates import month_start
from starloom.functions.geography import UNKNOWN_STATE
from starloom.operators.calendar import fill_calendar
from starloom.operators.frames import explode_structs, named_struct
from starloom.warehouse.facts import is_late

# Orders with these statuses will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")

# Inclusive upper bound of each delay band, in days.
DELAY_BANDS = {"early": -1, "on_day": 0, "late_1_3": 3, "late_4_7": 7}
LONGEST_DELAY_BAND = "late_8_plus"


def summarize_delivery_times(orders: DataFrame) -> DataFrame:
    """Compute late order counts and mean, median and p90 delivery days per state and month.

    Exact percentiles store one count per distinct value, so memory use depends on the number of
    distinct delivery times rather than the number of orders.
    """
    delivery_days = col("delivery_days")
    quantiles = percentile(delivery_days, [0.5, 0.9])
    return (
        orders.where(delivery_days >= 0)
        .fillna({"customer_state": UNKNOWN_STATE})
        .groupBy("customer_state", month_start("purchase_date").alias("purchase_month"))
        .agg(
            count("*").alias("order_count"),
            count_if(is_late()).alias("late_orders"),
            mean(delivery_days).alias("mean_days"),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p90_days"),
        )
    )


def summarize_scores_by_delay(orders: DataFrame) -> DataFrame:
    """Aggregate valid review scores (1 to 5) by delay relative to the estimated delivery date."""
    delay = datediff("delivered_date", "estimated_delivery_date")
    band = when(isnull("delivered_date"), "undelivered").when(
        delay.isNull(), "no_estimate"
    )
    for name, max_delay in DELAY_BANDS.items():
        band = band.when(delay <= max_delay, name)
    score = when(col("review_score").between(1, 5), col("review_score"))
    return orders.groupBy(band.otherwise(LONGEST_DELAY_BAND).alias("delay_band")).agg(
        count("*").alias("order_count"),
        count(score).alias("reviewed_orders"),
        mean(score).alias("mean_score"),
        mean((score <= 2).cast("int")).alias("low_share"),
    )


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue orders per day, using running totals of the daily changes."""
    purchase_date = col("purchase_date")
    delivered_date = col("delivered_date")
    estimated_date = col("estimated_delivery_date")
    valid_orders = orders.where(
        purchase_date.isNotNull()
        & ~col("order_status").isin(*ABANDONED_STATUSES)
        & (delivered_date.isNull() | (delivered_date >= purchase_date))
    )
    overdue_from = greatest(purchase_date, date_add(estimated_date, 1))
    becomes_overdue = estimated_date.isNotNull() & (
        delivered_date.isNull() | (overdue_from < delivered_date)
    )
    events = {
        "opened_orders": purchase_date,
        "closed_orders": delivered_date,
        "fell_due": when(becomes_overdue, overdue_from),
        "caught_up": when(becomes_overdue, delivered_date),
    }
    daily_counts = (
        valid_orders.select(
            explode_structs(
                named_struct(event=e, backlog_date=day) for e, day in events.items()
            )
        )
        .groupBy("backlog_date")
        .agg(*[count_if(col("event") == event).alias(event) for event in events])
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    running_window = Window.orderBy("backlog_date")
    return fill_calendar(daily_counts, "backlog_date", col("opened_orders") > 0).select(
        "backlog_date",
        "opened_orders",
        "closed_orders",
        F.sum(col("opened_orders") - col("closed_orders"))
        .over(running_window)
        .alias("open_orders"),
        F.sum(col("fell_due") - col("caught_up"))
        .over(running_window)
        .alias("overdue_orders"),
    )

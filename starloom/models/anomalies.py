"""Anomaly detection for orders that pass validation rules but are statistical outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    max_by,
    percentile_approx,
    sqrt,
    when,
)

from starloom.functions.arithmetic import zero_if_null
from starloom.functions.dates import seconds_between
from starloom.operators.dedup import keep_first
from starloom.operators.frames import named_struct
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize
from starloom.warehouse.dimensions import deduplicate_products
from starloom.warehouse.facts import filter_valid_order_ids

# Start and end timestamp columns for each order stage.
DURATIONS = {
    "approval_time": ("order_purchase_timestamp", "order_approved_at"),
    "dispatch_time": ("order_approved_at", "order_delivered_carrier_date"),
    "transit_time": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}

# All signals are natural logarithms, so a spread of 0.25 means "usually within about 28%".
SIGNALS = (
    "price",
    "freight",
    "item_count",
    "paid_share",
    "payment_count",
    "installments",
    *DURATIONS,
)
MIN_SPREAD = 0.25

_QUANTILES = [0.05, 0.5, 0.95]
# Absolute z-score of the 5th and 95th percentiles of a normal distribution.
_TAIL_Z_SCORE = 1.645
_QUANTILE_ACCURACY = 1000


def _safe_log(value: Column) -> Column:
    """Return the log, or null if not positive. Validation rules handle negative values."""
    return log(when(value > 0, value))


def _item_signals(
    items: DataFrame, products: DataFrame, min_product_sales: int
) -> DataFrame:
    """Return each order's largest deviations in price (by product) and freight (by weight)."""
    valid_items = filter_valid_order_ids(items).where(isnotnull("order_item_id"))
    weight_class = floor(2 * _safe_log(col("product_weight_g"))).alias("weight_class")
    deduped_products = deduplicate_products(products)
    catalogue = deduped_products.select(
        "product_id", "product_category_name", weight_class
    )
    deduped_items = keep_first(valid_items, ["order_id", "order_item_id"])
    sales = materialize(
        lookup_join(deduped_items, catalogue, ["product_id"]).select(
            "order_id",
            *catalogue.columns,
            (col("price") + zero_if_null("freight_value")).alias("billed"),
            _safe_log(col("price")).alias("price"),
            _safe_log(col("freight_value")).alias("freight"),
        )
    )
    with_medians = sales
    for group_col, value_col, median_col, min_rows in (
        ("product_id", "price", "product_price", min_product_sales),
        ("product_category_name", "price", "category_price", 1),
        ("weight_class", "freight", "class_freight", 1),
    ):
        median = percentile_approx(value_col, 0.5, _QUANTILE_ACCURACY)
        medians = sales.groupBy(group_col).agg(
            when(count(value_col) >= min_rows, median).alias(median_col)
        )
        with_medians = lookup_join(with_medians, medians, [group_col])
    price_deviation = col("price") - coalesce("product_price", "category_price")
    freight_deviation = col("freight") - col("class_freight")
    return with_medians.groupBy("order_id").agg(
        max_by(price_deviation, F.abs(price_deviation)).alias("price"),
        max_by(freight_deviation, F.abs(freight_deviation)).alias("freight"),
        _safe_log(count("*")).alias("item_count"),
        when(count("billed") == count("*"), F.sum("billed")).alias("billed"),
    )


def _payment_signals(payments: DataFrame) -> DataFrame:
    return (
        filter_valid_order_ids(payments)
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").alias("paid"),
            _safe_log(count("*")).alias("payment_count"),
            _safe_log(F.max("payment_installments")).alias("installments"),
        )
    )


def _timeline_signals(orders: DataFrame) -> DataFrame:
    def log_hours(start_col: str, end_col: str) -> Column:
        seconds = seconds_between(col(start_col), col(end_col))
        return log1p(when(seconds >= 0, seconds / 3600))

    durations = [
        log_hours(*time_cols).alias(signal) for signal, time_cols in DURATIONS.items()
    ]
    return keep_first(filter_valid_order_ids(orders), ["order_id"]).select(
        "order_id", *durations
    )


def _deviation(signal: str, quantiles: list[float]) -> Column:
    """Return a robust z-score, using separate scales below and above the median."""
    if not quantiles:
        return lit(None).cast("double")
    low, median, high = quantiles
    lower_scale = max((median - low) / _TAIL_Z_SCORE, MIN_SPREAD)
    upper_scale = max((high - median) / _TAIL_Z_SCORE, MIN_SPREAD)
    offset = col(signal) - median
    return F.round(offset / when(offset < 0, lower_scale).otherwise(upper_scale), 3)


def score_orders(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    threshold: float = 6.0,
    min_product_sales: int = 3,
) -> DataFrame:
    """Return each order's anomaly score, top contributing signal and per-signal deviations.

    Deviations are based on medians and quantiles, which are robust to outliers. The score is their
    L2 norm, so several moderate deviations add up. A price is compared with its product's median,
    falling back to the category median if the product has fewer than ``min_product_sales`` sales.
    """
    signals = materialize(
        _timeline_signals(orders)
        .join(_item_signals(items, products, min_product_sales), "order_id", "left")
        .join(_payment_signals(payments), "order_id", "left")
        .withColumn("paid_share", _safe_log(col("paid")) - _safe_log(col("billed")))
        .select("order_id", *SIGNALS)
    )
    quantiles = signals.approxQuantile(
        list(SIGNALS), _QUANTILES, 1 / _QUANTILE_ACCURACY
    )
    deviations = {
        f"{name}_deviation": _deviation(name, q) for name, q in zip(SIGNALS, quantiles)
    }
    magnitudes = {name: F.abs(zero_if_null(f"{name}_deviation")) for name in SIGNALS}
    score = F.round(sqrt(sum(magnitude**2 for magnitude in magnitudes.values())), 3)
    top_signal = greatest(
        *[
            named_struct(size=magnitude, signal=name)
            for name, magnitude in magnitudes.items()
        ]
    )
    return signals.withColumns(deviations).select(
        "order_id",
        score.alias("anomaly_score"),
        (score >= threshold).alias("is_anomaly"),
        when(score > 0, top_signal["signal"]).alias("main_signal"),
        *deviations,
    )

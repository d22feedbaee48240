"""Payment mix and payment allocation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from starloom.functions.arithmetic import MONEY_TOTAL, money_sum, ratio, rounded_ratio
from starloom.functions.dates import month_start
from starloom.functions.payments import installment_count
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize
from starloom.warehouse.dimensions import NATURAL_KEY, PAYMENT_KEY_COLUMNS
from starloom.warehouse.facts import compute_payment_totals


def compute_monthly_payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate reconciled payments by purchase month, type and installments, with monthly share."""
    order_payments = (
        payments.withColumn(
            "payment_installments", installment_count("payment_installments")
        )
        .groupBy("order_id", *PAYMENT_KEY_COLUMNS)
        .agg(count("*").alias("payments"), F.sum("payment_value").alias("paid"))
    )
    order_months = orders.select(
        "order_id", month_start("purchase_date").alias("purchase_month")
    )
    payment_mix = materialize(
        lookup_join(order_payments, order_months, ["order_id"], "inner")
        .groupBy("purchase_month", *PAYMENT_KEY_COLUMNS)
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("order_count"),
            money_sum("paid").alias("paid"),
        )
    )
    totals = payment_mix.groupBy("purchase_month").agg(F.sum("paid").alias("total"))
    share = ratio(col("paid"), col("total")).alias("month_share")
    return lookup_join(payment_mix, totals, ["purchase_month"]).select(
        *payment_mix.columns, share
    )


def allocate_payments(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each order's payment total to its items pro rata by price, exact to the cent.

    Negative prices get zero weight. If all weights are zero, the total is split equally. The
    rounding remainder goes to the first item. Order totals are computed from one row per distinct
    price, so items are shuffled once and even a very large order is spread across many tasks.
    """
    items = materialize(sales.select(NATURAL_KEY, "order_id", "order_item_id", "price"))
    weight = greatest("price", lit(0))
    paid = col("order_paid")
    weighted_share = rounded_ratio(paid * weight, col("weights"), precision=20, scale=2)
    share = coalesce(
        weighted_share, rounded_ratio(paid, col("items"), precision=20, scale=2)
    )
    order_window = Window.partitionBy("order_id")
    total_columns = {
        "weights": F.sum(weight * col("count")).over(order_window).cast(MONEY_TOTAL),
        "items": F.sum("count").over(order_window),
        "order_paid": col("payment_value"),
    }
    order_totals = (
        items.groupBy("order_id", "price")
        .agg(count("*").alias("count"), F.min("order_item_id").alias("first_item"))
        .join(compute_payment_totals(payments), "order_id", "left")
        .withColumns(total_columns)
        .groupBy("order_id", *total_columns)
        .agg(
            F.min("first_item").alias("first_item"),
            money_sum(share * col("count")).alias("shared_out"),
        )
    )
    remainder = when(
        col("order_item_id") == col("first_item"), paid - col("shared_out")
    )
    allocated = (share + remainder.otherwise(0)).cast(MONEY_TOTAL)
    return lookup_join(items, order_totals, ["order_id"]).select(
        NATURAL_KEY, "order_id", "price", paid, allocated.alias("allocated_payment")
    )

"""Streaming sales pipelines that maintain enriched fact rows and daily totals from order items."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, min_by, to_date

from starloom.functions.arithmetic import MONEY_TOTAL, money_sum, zero_if_null
from starloom.operators.dedup import ROW_NO, keep_first
from starloom.operators.frames import union_all
from starloom.operators.joins import null_safe_semi_join
from starloom.reconcile.recipes import ARRIVED_AT, clean
from starloom.session import run_concurrently
from starloom.sources.monthly import MonthPartitionedTable
from starloom.sources.scratch import materialize, materialize_densely
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.streaming.runner import (
    PARTITION_DATE,
    add_to_totals,
    aggregate_by_key,
    publish_batches,
    publish_partitioned_batches,
    upsert_first_rows,
)
from starloom.warehouse import facts
from starloom.warehouse.dimensions import CUSTOMER, NATURAL_KEY
from starloom.warehouse.star import STORED_SALES, StarBuilder

LIVE_SALES = "live_sales"
LIVE_QUARANTINE = "live_sales_quarantine"
DAILY_SALES = "live_daily_sales"

ENRICHED_COLUMNS = (
    NATURAL_KEY,
    "price",
    "freight_value",
    "purchase_date",
    "category_name_en",
    "customer_state",
    "seller_state",
)
_ITEM = ["order_id", "order_item_id"]
_AMOUNTS = {"revenue": "price", "freight": "freight_value"}

_SALES = replace(STORED_SALES, name=LIVE_SALES, side_table=LIVE_QUARANTINE)
_DAILY_SALES_ITEMS = MonthPartitionedTable(
    "live_daily_sales_items", _ITEM, PARTITION_DATE
)
_DAILY_SALES_ORDERS = MonthPartitionedTable(
    "live_daily_sales_orders", ["order_id"], PARTITION_DATE
)


def enrich_sales(store: TableStore, staged_items: DataFrame, star: StarBuilder) -> None:
    """Enrich items from ``star`` and upsert them into ``LIVE_SALES`` or its quarantine table.

    The order and dimension lookups are materialized once at stream startup. An item row with a
    lower ``row_no`` replaces the stored row in either table. Only the order's month partition is
    searched, so an order's purchase month must not change between restarts.
    """
    read_table = star.tables.rows
    products, customers, sellers = (
        facts.mask_computable_keys(star.dimension(f"dim_{role}"))
        for role in ("product", "customer", "seller")
    )
    headers = facts.sale_headers(read_table("orders"), read_table("customers"))
    lookups = [
        facts.link(headers, customers, "customer", *CUSTOMER.address),
        products,
        sellers,
    ]
    headers, products, sellers = run_concurrently(
        store.spark, materialize_densely, lookups
    )
    key_columns = [f"{name}_key" for name in facts.MANDATORY_LOOKUPS]

    def process_batch(draft: Transaction, items: DataFrame) -> None:
        sales = facts.select_valid_items(items)
        for role, dimension, attribute in (
            ("product", products, "category_name_en"),
            ("seller", sellers, "seller_state"),
        ):
            keyed_items = items.withColumnRenamed(f"{role}_id", NATURAL_KEY)
            sales = facts.link(
                sales,
                null_safe_semi_join(dimension, keyed_items, [NATURAL_KEY]),
                role,
                attribute,
            )
        batch_headers = null_safe_semi_join(headers, items, ["order_id"])
        sales = facts.first_items(
            sales, batch_headers, facts.build_skew_or_collision_condition(items)
        )
        sales = facts.with_computed_keys(sales).select(
            *ENRICHED_COLUMNS, *key_columns, ROW_NO, facts.quarantine_reason()
        )
        upsert_first_rows(draft, _SALES, sales, ROW_NO)

    publish_batches(
        clean("order_items", staged_items), store, LIVE_SALES, process_batch
    )


def _upsert_items(draft: Transaction, items: DataFrame) -> DataFrame:
    """Upsert the first row of each item and return the resulting deltas to its order's totals."""
    upserted = upsert_first_rows(
        draft, _DAILY_SALES_ITEMS, keep_first(items, _ITEM), ROW_NO
    )
    return upserted.select(
        "order_id",
        PARTITION_DATE,
        isnull("stored").cast("bigint").alias("item_count"),
        *[
            (zero_if_null(column) - zero_if_null(f"stored.{column}")).alias(name)
            for name, column in _AMOUNTS.items()
        ],
    )


def _aggregate_order_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy("order_id", PARTITION_DATE).agg(
        F.min(ROW_NO).alias(ROW_NO),
        min_by("purchase_date", ROW_NO).alias("purchase_date"),
        zero_if_null(F.sum("item_count")).alias("item_count"),
        *[money_sum(name).alias(name) for name in _AMOUNTS],
    )


def _signed_daily_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.where(isnotnull("purchase_date") & (col("item_count") > 0)).select(
        "purchase_date",
        (sign * col("item_count")).alias("item_count"),
        lit(sign).cast("bigint").alias("order_count"),
        *[(sign * col(name)).cast(MONEY_TOTAL).alias(name) for name in _AMOUNTS],
    )


def _update_daily_sales(draft: Transaction, batch: DataFrame) -> None:
    is_item = isnotnull("order_item_id")
    items = batch.where(is_item).select(
        ROW_NO, *_ITEM, PARTITION_DATE, *_AMOUNTS.values()
    )
    orders = batch.where(~is_item).select(
        ROW_NO, "order_id", PARTITION_DATE, "purchase_date"
    )
    changes = union_all([orders, _upsert_items(draft, items)])
    old_totals = _DAILY_SALES_ORDERS.matching(draft, changes)
    new_totals = materialize(_aggregate_order_totals(old_totals.unionByName(changes)))
    _DAILY_SALES_ORDERS.revise(draft, new_totals)
    deltas = _signed_daily_deltas(new_totals, 1).unionByName(
        _signed_daily_deltas(old_totals, -1)
    )
    add_to_totals(draft, DAILY_SALES, deltas, "purchase_date")


def total_daily_sales(
    store: TableStore, staged_items: DataFrame, staged_orders: DataFrame
) -> None:
    """Incrementally update daily totals from items and orders that may arrive out of order.

    Items are aggregated per order and retained, with no timeout, until the purchase date arrives.
    If an earlier row of an item or order arrives late, the replaced row's contribution is retracted.
    """
    items = clean("order_items", staged_items).where(isnotnull("order_item_id"))
    purchase_date = to_date("order_purchase_timestamp").alias("purchase_date")
    streams = [
        items.select(ROW_NO, ARRIVED_AT, *_ITEM, *_AMOUNTS.values()),
        clean("orders", staged_orders).select(
            ROW_NO, ARRIVED_AT, "order_id", purchase_date
        ),
    ]
    events = facts.filter_valid_order_ids(union_all(streams))
    order_partitions = aggregate_by_key(events, "order_id", ARRIVED_AT)
    publish_partitioned_batches(
        events, order_partitions, store, DAILY_SALES, _update_daily_sales
    )


def read_daily_sales(snapshot: Snapshot) -> DataFrame:
    """Return the daily totals, excluding dates with no sales."""
    return snapshot.read(DAILY_SALES).where(col("item_count") > 0)

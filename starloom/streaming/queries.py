"""Streaming job entry points. Each processes the available input in a data directory, then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.store import TableStore
from starloom.sources.tables import stream_table
from starloom.streaming import monitors, orders, payments, reviews, sales
from starloom.warehouse.star import open_star


def stream_reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate incoming payments."""
    store = TableStore.for_jobs(spark)
    payments.reconcile_payments(
        store, stream_table(spark, data_dir, "stg_order_payments")
    )
    return store.read(payments.RECONCILED_PAYMENTS)


def stream_order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each order, handling out-of-order records."""
    store = TableStore.for_jobs(spark)
    orders.track_order_states(store, stream_table(spark, data_dir, "stg_orders"))
    return orders.read_order_states(store.snapshot())


def stream_fact_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sales facts by enriching incoming items with date, category and both states."""
    store = TableStore.for_jobs(spark)
    items = stream_table(spark, data_dir, "stg_order_items")
    sales.enrich_sales(store, items, open_star(spark, data_dir))
    return store.read(sales.LIVE_SALES).select(*sales.ENRICHED_COLUMNS)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily sales totals from the item and order streams."""
    store = TableStore.for_jobs(spark)
    items = stream_table(spark, data_dir, "stg_order_items")
    sales.total_daily_sales(store, items, stream_table(spark, data_dir, "stg_orders"))
    return sales.read_daily_sales(store.snapshot())


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to their payments, and flag orders with no payment within a week."""
    store = TableStore.for_jobs(spark)
    staged_payments = stream_table(spark, data_dir, "stg_order_payments")
    payments.match_payments(
        store, stream_table(spark, data_dir, "stg_orders"), staged_payments
    )
    return payments.read_payment_matches(store.snapshot())


def stream_review_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores over sliding seven-day windows, storing late reviews separately."""
    store = TableStore.for_jobs(spark)
    reviews.track_review_windows(
        store, stream_table(spark, data_dir, "stg_order_reviews")
    )
    return reviews.read_review_windows(store.snapshot())


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and replayed item rows per arrival date, and quarantine the invalid ones."""
    store = TableStore.for_jobs(spark)
    monitors.monitor_items(store, stream_table(spark, data_dir, "stg_order_items"))
    return monitors.read_item_quality(store.snapshot())


def stream_checkpoint_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each load's checkpoint entries to detect stalls."""
    store = TableStore.for_jobs(spark)
    monitors.track_load_sessions(store, stream_table(spark, data_dir, "checkpoint_log"))
    return monitors.read_load_sessions(store.snapshot())

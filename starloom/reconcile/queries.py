"""Entry points that run the cleaning jobs on the staging tables in a data directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starloom.reconcile.phase import (
    build_outcome_report,
    reconcile_source,
    run_reconcile,
)
from starloom.reconcile.tables import CleanTables
from starloom.sources.store import TableStore


def _reconcile_and_publish(
    spark: SparkSession, data_dir: str, source_name: str
) -> DataFrame:
    with TableStore.for_jobs(spark).publish() as transaction:
        return reconcile_source(
            transaction, CleanTables.from_folder(spark, data_dir), source_name
        )


def reconciled_phase(
    spark: SparkSession,
    data_dir: str,
    jobs: Collection[str] | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Run the given cleaning ``jobs``, or all nine, and report each job's outcome."""
    store = TableStore.for_jobs(spark)
    staged = CleanTables.from_folder(spark, data_dir)
    outcomes = run_reconcile(store, staged, jobs, fail_fast)
    return build_outcome_report(outcomes, staged, store.snapshot())


def reconcile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customers: normalise city names, validate the state and derive the region."""
    return _reconcile_and_publish(spark, data_dir, "customers")


def reconcile_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sellers: normalise city names, validate the state and derive the region."""
    return _reconcile_and_publish(spark, data_dir, "sellers")


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders: normalise the status, parse five timestamps and keep each distinct version."""
    return _reconcile_and_publish(spark, data_dir, "orders")


def reconcile_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order items: trim ids and cast the item number, shipping limit date and amounts."""
    return _reconcile_and_publish(spark, data_dir, "order_items")


def reconcile_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments: map each to one of five payment types and cast the numeric columns."""
    return _reconcile_and_publish(spark, data_dir, "order_payments")


def reconcile_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reviews: trim comments, parse timestamps and flag scores outside 1 to 5 as invalid."""
    return _reconcile_and_publish(spark, data_dir, "order_reviews")


def reconcile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile products: normalise the category and cast the counts and measurements."""
    return _reconcile_and_publish(spark, data_dir, "products")


def reconcile_product_category_translation(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Reconcile category translations: keep the first English name received for each category."""
    return _reconcile_and_publish(spark, data_dir, "product_category_translation")


def reconcile_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile geolocation rows: cast coordinates, normalise city and state, and deduplicate."""
    return _reconcile_and_publish(spark, data_dir, "geolocation")

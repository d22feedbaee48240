"""Entry points that run warehouse loads on the staging tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from starloom.errors import MissingKeysError
from starloom.functions.dates import arrived_before
from starloom.reconcile.tables import CleanTables
from starloom.sources.store import TableStore
from starloom.warehouse.exports import describe_exports, export_dimensions, export_sales
from starloom.warehouse.facts import QUARANTINE_REASON, SALE_COLUMNS
from starloom.warehouse.load import (
    TableLoadResult,
    load_table,
    prepare_star_for_table,
    verify_table,
)
from starloom.warehouse.phase import (
    LOAD_NO,
    summarize_key_usage,
    load_warehouse,
    count_table_rows,
)
from starloom.warehouse.star import DEFAULT_LOAD_DATE, ORDERS, SALES, open_star


def _load(
    spark: SparkSession,
    data_dir: str,
    table: str,
    load_date: date = DEFAULT_LOAD_DATE,
    strict: bool = False,
) -> TableLoadResult:
    with TableStore.for_jobs(spark).publish() as draft:
        star = prepare_star_for_table(
            draft, CleanTables.from_folder(spark, data_dir), table, load_date
        )
        result = load_table(draft, star, table, strict)
        verify_table(draft, table)
    return result


def dim_customer(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Load the customer dimension: one row per unique customer, with the first known address."""
    return _load(spark, data_dir, "dim_customer", load_date).loaded


def dim_seller(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Load the seller dimension: one row per seller, with the first known address."""
    return _load(spark, data_dir, "dim_seller", load_date).loaded


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension, with English categories and integer measurements."""
    return _load(spark, data_dir, "dim_product").loaded


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from purchase, shipping limit, estimated and actual delivery dates."""
    return _load(spark, data_dir, "dim_date").loaded


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment dimension: distinct combinations of payment type and installment count."""
    return _load(spark, data_dir, "dim_payment").loaded


def fact_sale_item(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the sales fact, one row per item sold, and return its business columns.

    A sale with a missing mandatory key is quarantined, or fails the load in ``strict`` mode.
    """
    return _load(spark, data_dir, SALES, strict=strict).loaded.select(*SALE_COLUMNS)


def fact_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact and return the quarantined sales, listing which keys are missing."""
    candidates = _load(spark, data_dir, SALES).transformed
    return candidates.where(isnotnull(QUARANTINE_REASON)).select(
        "natural_key",
        "product_natural_key",
        "customer_natural_key",
        "seller_natural_key",
        "purchase_date",
        "price",
        QUARANTINE_REASON,
    )


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order fact: amount paid, primary payment type, review score and delivery time."""
    return _load(spark, data_dir, ORDERS).loaded


def warehouse_load(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Publish the full star schema and report row counts and key usage for each table."""
    store = TableStore.for_jobs(spark)
    load_warehouse(store, CleanTables.from_folder(spark, data_dir), load_date)
    return summarize_key_usage(store.snapshot())


def warehouse_strict_rollback(
    spark: SparkSession, data_dir: str, first_load_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Publish as of ``first_load_date``, attempt a strict reload, and report the visible snapshot."""
    store = TableStore.temporary(spark)
    tables = CleanTables.from_folder(spark, data_dir)
    load_warehouse(
        store, tables.where(arrived_before(first_load_date)), first_load_date
    )
    blocking_rows = 0
    try:
        load_warehouse(store, tables, strict=True)
    except MissingKeysError as error:
        blocking_rows = error.blocking_rows
    snapshot = store.snapshot()
    return count_table_rows(snapshot).select(
        "table_name",
        lit(snapshot.marks[LOAD_NO]).alias("visible_load"),
        "row_count",
        lit(blocking_rows).cast("bigint").alias("blocking_rows"),
    )


def dimension_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five dimensions as CSV, then read the files back and summarize them."""
    return describe_exports(
        export_dimensions(TableStore.for_jobs(spark), open_star(spark, data_dir))
    )


def sales_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export denormalized sales and the date dimension as CSV in date order; read the sales back."""
    return export_sales(TableStore.for_jobs(spark), open_star(spark, data_dir))

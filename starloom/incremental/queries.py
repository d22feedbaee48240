"""History and incremental load jobs that run on the staging tables in a data directory.

Jobs that take dates replay a sequence of loads into an empty temporary store. Each load processes
the rows that arrived since the previous load and before its own load date. The final load processes
all remaining rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental import catalogue, history, sales
from starloom.incremental.schedule import LOAD_DATES, scheduled_loads
from starloom.reconcile.tables import CleanTables
from starloom.sources.store import TableStore
from starloom.warehouse.dimensions import (
    CUSTOMER,
    NATURAL_KEY,
    PAYMENT_KEY_COLUMNS,
    SELLER,
)
from starloom.warehouse.load import load_sales
from starloom.warehouse.star import SALES, StarBuilder, open_star


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 customer dimension with one version per address change."""
    customers = CleanTables.from_folder(spark, data_dir).rows("customers")
    with TableStore.for_jobs(spark).publish() as txn:
        return history.rebuild_history(txn, customers, CUSTOMER)


def dim_seller_history_merge(
    spark: SparkSession, data_dir: str, load_dates: Sequence[date] = LOAD_DATES
) -> DataFrame:
    """Merge each load into the SCD Type 2 seller dimension, expiring and inserting versions."""
    store = TableStore.temporary(spark)
    staged = CleanTables.from_folder(spark, data_dir)
    for load in scheduled_loads(load_dates):
        with store.publish() as txn:
            sellers = staged.rows("sellers").where(load.brings())
            history.merge_addresses(txn, sellers, SELLER, load.load_date)
    return store.read(SELLER.dimension)


def fact_seller_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the seller's address as of the purchase date."""
    sellers = CleanTables.from_folder(spark, data_dir).rows("sellers")
    versions = history.build_address_history(sellers, SELLER)
    return history.sellers_as_of_sale(open_star(spark, data_dir).sales(), versions)


def dim_product_upsert(
    spark: SparkSession, data_dir: str, load_dates: Sequence[date] = LOAD_DATES
) -> DataFrame:
    """Upsert each load into the product dimension, tracking the update count per product."""
    store = TableStore.temporary(spark)
    staged = CleanTables.from_folder(spark, data_dir)
    translation = staged.reconciled("product_category_translation")
    for load in scheduled_loads(load_dates):
        with store.publish() as txn:
            products = staged.rows("products").where(load.brings())
            catalogue.upsert_products(txn, products, translation, load.load_no)
    return store.read(catalogue.PRODUCTS)


def fact_incremental_upsert(
    spark: SparkSession, data_dir: str, load_dates: Sequence[date] = LOAD_DATES
) -> DataFrame:
    """Upsert each load into the sales fact and report which loads inserted and updated each row."""
    store = TableStore.temporary(spark)
    staged = CleanTables.from_folder(spark, data_dir)
    for load in scheduled_loads(load_dates):
        with store.publish() as txn:
            star_as_of_load = StarBuilder(staged.where(load.knows()))
            sales.merge_sales(
                txn, star_as_of_load, staged.where(load.brings()), load.load_no
            )
    output_columns = (
        NATURAL_KEY,
        "order_status",
        "price",
        "review_score",
        *PAYMENT_KEY_COLUMNS,
    )
    return store.read(SALES).select(*output_columns, "inserted_load", "changed_load")


def fact_month_backfill(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 12, 1)
) -> DataFrame:
    """Load the sales fact up to a cutoff, backfill later rows, and compare monthly partitions."""
    store = TableStore.temporary(spark)
    staged = CleanTables.from_folder(spark, data_dir)
    initial_load, backfill_load = scheduled_loads([cutoff_date, date.max])
    with store.publish() as txn:
        initial_sales = load_sales(
            txn, StarBuilder(staged.where(initial_load.brings()))
        ).loaded
    rewritten_months = sales.backfill_months(
        store, StarBuilder(staged), staged.where(backfill_load.brings())
    )
    return sales.compare_months(initial_sales, store.read(SALES), rewritten_months)


def late_arriving_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving products and sellers and their delay in days."""
    return catalogue.find_late_arriving_members(
        CleanTables.from_folder(spark, data_dir)
    )

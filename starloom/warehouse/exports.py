"""CSV exports of the dimensions and denormalized sales for dashboard tools."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, quarter, weekofyear, year

from starloom.functions.dates import is_weekend
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup_join
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize, materialize_densely
from starloom.sources.store import Transaction, TableStore
from starloom.warehouse.star import DIMENSIONS, FactDetail, StarBuilder

SALES_EXTRACT = "sales_extract"
EXTRACT_ORDER = ("purchase_date", "order_id", "order_item_id")
EXTRACT_COLUMNS = (
    *("natural_key", "order_id", "order_item_id", "order_status"),
    *(
        "purchase_date",
        "purchase_year",
        "purchase_quarter",
        "purchase_week",
        "purchase_is_weekend",
    ),
    *("shipping_limit_date", "delivered_date", "estimated_delivery_date"),
    *("product_natural_key", "category_name_en", "product_weight_g"),
    *("customer_natural_key", "customer_region", "customer_state", "customer_city"),
    *("seller_natural_key", "seller_region", "seller_state", "seller_city"),
    *("payment_type", "payment_installments"),
    *("item_count", "price", "freight_value", "review_score"),
)


def export_name(table: str) -> str:
    """Return the name under which a table's export is published."""
    return f"exports/{table}"


def _export_dimension(draft: Transaction, star: StarBuilder, name: str) -> DataFrame:
    df = star.dimension(name)
    if name == "dim_date":
        # With at most one row per day, this table is small enough for a single file.
        df = df.repartition(1).sortWithinPartitions("full_date")
    return draft.replace(export_name(name), df, "csv")


def export_dimensions(store: TableStore, star: StarBuilder) -> dict[str, DataFrame]:
    """Publish each dimension as a directory of CSV files with headers, and read them back.

    The date dimension is sorted by date. All five exports are replaced in a single transaction.
    """
    with store.publish() as draft:
        exports = run_concurrently(
            store.spark, partial(_export_dimension, draft, star), DIMENSIONS
        )
    return dict(zip(DIMENSIONS, exports, strict=True))


def denormalize_sales(star: StarBuilder) -> DataFrame:
    """Return sales with the product, customer, seller and purchase date attributes for dashboards."""
    purchase_date = col("purchase_date")
    date_attributes = {
        "purchase_year": year(purchase_date),
        "purchase_quarter": quarter(purchase_date),
        "purchase_week": weekofyear(purchase_date),
        "purchase_is_weekend": is_weekend(purchase_date),
    }
    return star.sales(*FactDetail).withColumns(date_attributes).select(*EXTRACT_COLUMNS)


def _with_record_no(export_df: DataFrame) -> DataFrame:
    """Add a 1-based ``record_no`` across all files of a CSV export, in file name order."""
    # One task reads a whole file, so its records get consecutive ids.
    position_exprs = (
        "_metadata.file_name AS _file",
        "monotonically_increasing_id() AS _id",
    )
    records = materialize_densely(export_df.selectExpr("*", *position_exprs))
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_file"))
    offsets = records.groupBy("_file").agg(
        (cumulative_count - F.max("_id")).alias("_shift")
    )
    record_no = (col("_id") + col("_shift")).alias("record_no")
    return lookup_join(records, materialize(offsets), ["_file"]).select(
        record_no, *export_df.columns
    )


def export_sales(store: TableStore, star: StarBuilder) -> DataFrame:
    """Overwrite the CSV exports of denormalized sales and the date dimension, sorted by date.

    Sales are range-partitioned, with one file per range. Return the sales read back from CSV, each
    with its ``record_no``. Empty strings are read back as null.
    """
    # Materialize first: sorting samples its input, which would otherwise compute the fact twice.
    sales = materialize_densely(denormalize_sales(star))
    with store.publish() as draft:
        _export_dimension(draft, star, "dim_date")
        extract = draft.replace(
            export_name(SALES_EXTRACT), sales.orderBy(*EXTRACT_ORDER), "csv"
        )
    return _with_record_no(extract)


def describe_exports(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the header, row count and empty field count of each export."""

    def describe_export(name: str, df: DataFrame) -> DataFrame:
        non_empty_count = sum(
            count_if(col(column).cast("string") != "") for column in df.columns
        )
        return df.agg(
            lit(name).alias("table_name"),
            lit(",".join(df.columns)).alias("header_line"),
            count("*").alias("row_count"),
            (count("*") * len(df.columns) - non_empty_count).alias("empty_fields"),
        )

    return union_all(describe_export(name, df) for name, df in exports.items())

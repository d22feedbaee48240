"""Build the five dimension tables from cleaned rows.

Every builder deduplicates its input, either by keeping the first row per key or by selecting
distinct values.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    to_date,
    weekofyear,
    year,
)

from starloom.functions.dates import date_to_int, is_weekend, iso_weekday
from starloom.functions.keys import date_key, surrogate_key
from starloom.functions.payments import installment_count
from starloom.functions.text import UNKNOWN, trim
from starloom.operators.dedup import keep_first
from starloom.operators.joins import lookup_join

NATURAL_KEY = "natural_key"
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCT_ATTRIBUTES = ("category_name_en", *PRODUCT_MEASURES)
PAYMENT_KEY_COLUMNS = ("payment_type", "payment_installments")

# Maps each role-playing date in the fact tables to its source timestamp column in orders.
ORDER_DATE_SOURCES = {
    "purchase_date": "order_purchase_timestamp",
    "delivered_date": "order_delivered_customer_date",
    "estimated_delivery_date": "order_estimated_delivery_date",
}


@dataclass(frozen=True)
class Party:
    """A party to a sale (customer or seller). Both dimensions have the same structure."""

    name: str
    source: str
    id_column: str

    @property
    def dimension(self) -> str:
        """Name of the party's dimension table."""
        return f"dim_{self.name}"

    @property
    def address(self) -> tuple[str, str, str]:
        """Names of the dimension's address columns."""
        return (f"{self.name}_region", f"{self.name}_city", f"{self.name}_state")


# customer_id is specific to one order; customer_unique_id identifies the customer across orders.
CUSTOMER = Party("customer", "customers", "customer_unique_id")
SELLER = Party("seller", "sellers", "seller_id")
PARTIES = (CUSTOMER, SELLER)


def order_date_columns() -> list[Column]:
    """Return an order's purchase, delivery and estimated delivery date columns."""
    return [
        to_date(timestamp_column).alias(role)
        for role, timestamp_column in ORDER_DATE_SOURCES.items()
    ]


def with_natural_key(df: DataFrame, id_column: str) -> DataFrame:
    """Add the trimmed id as ``natural_key`` and drop the rows where it is null or blank."""
    return df.withColumn(NATURAL_KEY, trim(id_column)).where(col(NATURAL_KEY) != "")


def build_initial_versions(
    df: DataFrame, party: Party, valid_from: Column
) -> DataFrame:
    """Build initial SCD Type 2 rows from keyed addresses, current as of ``valid_from``.

    The surrogate key doesn't depend on that date, so foreign keys in stored sales remain valid
    when the dimension is reloaded.
    """
    return df.select(
        surrogate_key(NATURAL_KEY).alias("surrogate_key"),
        NATURAL_KEY,
        *party.address,
        valid_from.alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        lit(True).alias("is_current"),
    )


def build_party_dimension(df: DataFrame, party: Party, load_date: date) -> DataFrame:
    """Build one row per customer or seller, using the address from its first source row."""
    first_rows = keep_first(with_natural_key(df, party.id_column), [NATURAL_KEY])
    return build_initial_versions(first_rows, party, lit(load_date))


def prepare_product_entries(products: DataFrame) -> DataFrame:
    """Return the product rows that have a natural key, with measurements rounded to integers."""
    rounded = {name: F.round(name).cast("int") for name in PRODUCT_MEASURES}
    return with_natural_key(products, "product_id").withColumns(rounded)


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the first row per product and add its surrogate key."""
    first_rows = keep_first(prepare_product_entries(products), [NATURAL_KEY])
    return first_rows.withColumn("surrogate_key", surrogate_key(NATURAL_KEY))


def translate_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Build dimension rows with English category names from deduplicated products.

    ``translation`` must have one row per category.
    """
    english_column = "product_category_name_english"
    category_names = translation.where(col(english_column) != "").select(
        "product_category_name", english_column
    )
    return lookup_join(products, category_names, ["product_category_name"]).select(
        surrogate_key(NATURAL_KEY).alias("surrogate_key"),
        NATURAL_KEY,
        coalesce(english_column, lit(UNKNOWN)).alias("category_name_en"),
        *PRODUCT_MEASURES,
    )


def build_product_dimension(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Build one row per product, sold or not, with its English category and measurements."""
    return translate_products(deduplicate_products(products), translation)


def referenced_days(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each distinct ``full_date`` a fact can reference, plus one null if any is missing."""
    order_dates = orders.select(
        explode(array(*order_date_columns())).alias("full_date")
    )
    item_dates = items.select(to_date("shipping_limit_date").alias("full_date"))
    return order_dates.union(item_dates).distinct()


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Build one row per distinct ``full_date``, with calendar and ISO week attributes."""
    full_date = col("full_date")
    return dates.where(full_date.isNotNull()).select(
        date_key(full_date).alias("surrogate_key"),
        date_to_int(full_date).alias(NATURAL_KEY),
        full_date,
        dayofmonth(full_date).alias("day"),
        month(full_date).alias("month"),
        quarter(full_date).alias("quarter"),
        year(full_date).alias("year"),
        iso_weekday(full_date).alias("day_of_week"),
        weekofyear(full_date).alias("week_of_year"),
        is_weekend(full_date).alias("is_weekend"),
    )


def build_payment_dimension(payments: DataFrame) -> DataFrame:
    """Build one row per distinct combination of payment type and installment count."""
    installments = installment_count("payment_installments").alias(
        "payment_installments"
    )
    pairs = payments.select("payment_type", installments).distinct()
    return pairs.select(
        surrogate_key(*PAYMENT_KEY_COLUMNS).alias("surrogate_key"), *PAYMENT_KEY_COLUMNS
    )

"""Transformations that build the sales and order fact tables from cleaned rows.

Source ids are not unique, so joining the sources directly would fan out rows. Each side is
deduplicated on its join key first. Order-level attributes are also resolved before joining the
items, which are the largest table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    min_by,
    rtrim,
    when,
)

from starloom.functions.arithmetic import MONEY_TOTAL, zero_if_null, rounded_ratio
from starloom.functions.coercion import AMOUNT
from starloom.functions.keys import date_key, surrogate_key
from starloom.functions.payments import NOT_DEFINED
from starloom.functions.text import is_filled, trim
from starloom.operators.dedup import ROW_NO, keep_first
from starloom.operators.joins import CROWD, has_skewed_key, lookup_join
from starloom.warehouse.dimensions import (
    NATURAL_KEY,
    PAYMENT_KEY_COLUMNS,
    order_date_columns,
)

QUARANTINE_REASON = "quarantine_reason"
DATE_ROLES = (
    "purchase_date",
    "shipping_limit_date",
    "delivered_date",
    "estimated_delivery_date",
)

# Maps each lookup of the sales fact to its dimension; the foreign key column is <lookup>_key.
LOOKUPS = {
    "product": "dim_product",
    "customer": "dim_customer",
    "seller": "dim_seller",
    "payment": "dim_payment",
    **dict.fromkeys(DATE_ROLES, "dim_date"),
}
MANDATORY_LOOKUPS = ("product", "customer", "seller", "purchase_date")
MEMBER_ROLES = ("product", "customer", "seller")

# Placeholder for a surrogate key equal to its natural key's hash; ``with_computed_keys`` resolves it.
USUAL_KEY = ""

# Business columns of the sales fact.
SALE_COLUMNS = (
    NATURAL_KEY,
    "order_id",
    "order_item_id",
    "order_status",
    "item_count",
    "price",
    "freight_value",
    "review_score",
    "product_natural_key",
    "customer_natural_key",
    "seller_natural_key",
    *PAYMENT_KEY_COLUMNS,
    *DATE_ROLES,
)
# Business columns are stored alongside the keys, so most reports need no dimension joins.
KEYED_SALE_COLUMNS = (
    "surrogate_key",
    *SALE_COLUMNS,
    *[f"{name}_key" for name in LOOKUPS],
)

# The shipping zip code prefix is an order-level attribute, so it isn't in the customer dimension.
BUYER_PREFIX = "customer_zip_code_prefix"

ORDER_COLUMNS = (
    NATURAL_KEY,
    "order_id",
    "customer_natural_key",
    "order_status",
    "purchase_date",
    "delivered_date",
    "estimated_delivery_date",
    "delivery_days",
    "payment_value",
    "payment_type",
    "review_score",
)


def is_not_blank(trimmed_id: str) -> Column:
    """Return false only for an empty id. Null ids pass so they are visible in the quarantine table."""
    return ~col(trimmed_id).eqNullSafe("")


def is_valid_item() -> Column:
    """Return true for a cleaned item row that is eligible for the sales fact."""
    return (
        col("order_item_id").isNotNull()
        & is_not_blank("product_id")
        & is_not_blank("seller_id")
    )


def is_primary_payment() -> Column:
    """Return true for the payment that determines an order's payment type."""
    return col("payment_sequential") == 1


def is_late() -> Column:
    """Return true for a delivery after the estimated date, or null if either date is missing."""
    return col("delivered_date") > col("estimated_delivery_date")


def sale_key() -> Column:
    """Build a sale's natural key from its order id and item number."""
    return concat_ws("-", "order_id", "order_item_id")


def order_id_stem() -> Column:
    """Strip trailing hyphens from the order id. Items with the same ``sale_key`` share this value."""
    return rtrim("order_id", lit("-"))


def filter_valid_order_ids(rows: DataFrame) -> DataFrame:
    """Keep the cleaned rows whose ``order_id`` is neither null nor empty."""
    return rows.where(col("order_id") != "")


def buyers(customers: DataFrame) -> DataFrame:
    """Return rows that have a ``customer_id``, with the unique id as ``customer_natural_key``."""
    return customers.where(is_filled("customer_id")).select(
        ROW_NO,
        "customer_id",
        trim("customer_unique_id").alias("customer_natural_key"),
        BUYER_PREFIX,
    )


def _deduplicate_customers(customers: DataFrame) -> DataFrame:
    return keep_first(customers, ["customer_id"]).drop(ROW_NO)


def with_first_customer(
    orders: DataFrame, customers: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each order row to the first row of ``customers`` with the same ``customer_id``."""
    return lookup_join(orders, _deduplicate_customers(customers), ["customer_id"], how)


def select_order_states(orders: DataFrame) -> DataFrame:
    """Select the order columns that the fact tables need, keeping every row."""
    return orders.select(
        ROW_NO, "order_id", "customer_id", "order_status", *order_date_columns()
    )


def get_first_order_records(orders: DataFrame) -> DataFrame:
    """Return the first row of each order as the base of the order fact."""
    first_rows = keep_first(
        filter_valid_order_ids(select_order_states(orders)), ["order_id"]
    )
    return first_rows.drop(ROW_NO).withColumns(
        {
            NATURAL_KEY: col("order_id"),
            "delivery_days": datediff("delivered_date", "purchase_date"),
        }
    )


def sale_headers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order's first row that has a valid customer, joined to the first such customer."""
    valid_customers = buyers(customers).where(is_not_blank("customer_natural_key"))
    order_states = filter_valid_order_ids(select_order_states(orders)).where(
        col("customer_id") != ""
    )
    if has_skewed_key(order_states, "customer_id"):
        matched = with_first_customer(order_states, valid_customers, "inner")
    else:
        # A plain join reuses the customer deduplication shuffle, but can't split a skewed key.
        matched = order_states.join(
            _deduplicate_customers(valid_customers), "customer_id"
        )
    return keep_first(matched, ["order_id"]).drop(ROW_NO, "customer_id")


def compute_review_scores(reviews: DataFrame) -> DataFrame:
    """Compute the mean score of each order's reconciled reviews, rounded to one decimal place."""
    mean_score = rounded_ratio(
        F.sum("review_score"), count("review_score"), precision=11, scale=1
    )
    return (
        filter_valid_order_ids(reviews)
        .groupBy("order_id")
        .agg(mean_score.alias("review_score"))
    )


def compute_payment_totals(payments: DataFrame) -> DataFrame:
    """Sum each order's reconciled payments and take the type of its first primary payment."""
    primary_type = min_by("payment_type", when(is_primary_payment(), col(ROW_NO)))
    return (
        filter_valid_order_ids(payments)
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").cast(MONEY_TOTAL).alias("payment_value"),
            primary_type.alias("payment_type"),
        )
    )


def with_primary_payment(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the type and installments of each order's first primary payment, or defaults if missing."""
    primary_payments = keep_first(
        filter_valid_order_ids(payments).where(is_primary_payment()), ["order_id"]
    )
    return headers.join(
        primary_payments.select("order_id", *PAYMENT_KEY_COLUMNS), "order_id", "left"
    ).fillna({"payment_type": NOT_DEFINED, "payment_installments": 0})


def with_payment_key(rows: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Look up ``payment_key``. Payment type and installments are set to null on unmatched rows."""
    payment_keys = dim_payment.withColumnRenamed("surrogate_key", "payment_key")
    is_matched = col("payment_key").isNotNull()
    return lookup_join(rows, payment_keys, PAYMENT_KEY_COLUMNS).withColumns(
        {name: when(is_matched, col(name)) for name in PAYMENT_KEY_COLUMNS}
    )


def _filter_current(dimension: DataFrame) -> DataFrame:
    return (
        dimension.where("is_current")
        if "is_current" in dimension.columns
        else dimension
    )


def link(
    rows: DataFrame, dimension: DataFrame, role: str, *attributes: str
) -> DataFrame:
    """Join current dimension rows on ``<role>_natural_key`` to add ``<role>_key`` and attributes."""
    members = _filter_current(dimension).select(
        col(NATURAL_KEY).alias(f"{role}_natural_key"),
        col("surrogate_key").alias(f"{role}_key"),
        *attributes,
    )
    return lookup_join(rows, members, [f"{role}_natural_key"])


def mask_computable_keys(dimension: DataFrame) -> DataFrame:
    """Replace surrogate keys that can be recomputed after the shuffles with ``USUAL_KEY``."""
    key = col("surrogate_key")
    masked_key = when(key == surrogate_key(NATURAL_KEY), USUAL_KEY).otherwise(key)
    return dimension.withColumn("surrogate_key", masked_key)


def find_key_exceptions(ids: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the ids that are missing from the dimension or have a later version's surrogate key.

    ``ids`` must have a single column.
    """
    members = mask_computable_keys(_filter_current(dimension)).select(
        NATURAL_KEY, "surrogate_key"
    )
    joined = ids.toDF(NATURAL_KEY).distinct().join(members, NATURAL_KEY, "left")
    return joined.where(~col("surrogate_key").eqNullSafe(USUAL_KEY))


def link_via_key_exceptions(
    rows: DataFrame, key_exceptions: DataFrame, role: str
) -> DataFrame:
    """Add ``<role>_key`` by joining only the result of ``find_key_exceptions``.

    Equivalent to ``link`` on a dimension passed through ``mask_computable_keys``. The exceptions
    are usually small enough to broadcast even when the full dimension is not.
    """
    joined = link(
        rows, key_exceptions.withColumn("_unusual", lit(True)), role, "_unusual"
    )
    is_computable = isnull("_unusual") & isnotnull(f"{role}_natural_key")
    key = when(is_computable, USUAL_KEY).otherwise(col(f"{role}_key"))
    return joined.withColumn(f"{role}_key", key).drop("_unusual")


def select_valid_items(items: DataFrame) -> DataFrame:
    """Filter to valid item rows and select the columns that the sales fact needs."""
    return items.where(is_valid_item()).select(
        ROW_NO,
        "order_id",
        "order_item_id",
        col("product_id").alias("product_natural_key"),
        col("seller_id").alias("seller_natural_key"),
        col("shipping_limit_date").cast("date"),
        *[
            zero_if_null(name).cast(AMOUNT).alias(name)
            for name in ("price", "freight_value")
        ],
    )


def build_skew_or_collision_condition(items: DataFrame) -> Column | None:
    """Return a predicate for items that can't be partitioned by order, or ``None`` if there are none.

    These items have a skewed ``order_id``, or a ``sale_key`` that may collide across orders. For
    example, item 1 of order ``a-`` has the same key as item -1 of order ``a``.
    """
    has_trailing_hyphen = col("order_id").endswith("-")
    order_hash = F.hash("order_id")
    counts = (
        filter_valid_order_ids(items)
        .groupBy(when(~has_trailing_hyphen, order_hash).alias("hash"))
        .count()
    )
    flagged_groups = counts.where(isnull("hash") | (col("count") > CROWD)).collect()
    if not flagged_groups:
        return None
    skewed_hashes = [row.hash for row in flagged_groups if row.hash is not None]
    return (
        has_trailing_hyphen
        | (col("order_item_id") < 0)
        | order_hash.isin(skewed_hashes)
    )


def first_items(
    valid_items: DataFrame, headers: DataFrame, skew_or_collision: Column | None
) -> DataFrame:
    """Keep the first row per sale from ``select_valid_items`` and join it to its order header.

    Deduplication and the join share one shuffle on ``order_id``. Only items matching
    ``skew_or_collision`` (see ``build_skew_or_collision_condition``) need a shuffle for each step.
    """
    valid_items = filter_valid_order_ids(valid_items)
    by_order = (
        valid_items
        if skew_or_collision is None
        else valid_items.where(~skew_or_collision)
    ).repartition("order_id")
    sales = keep_first(by_order, ["order_id", "order_item_id"]).join(
        headers, "order_id"
    )
    sales = sales.withColumn(NATURAL_KEY, sale_key())
    if skew_or_collision is None:
        return sales
    joined = lookup_join(
        valid_items.where(skew_or_collision), headers, ["order_id"], "inner"
    )
    return sales.unionByName(
        keep_first(joined.withColumn(NATURAL_KEY, sale_key()), [NATURAL_KEY])
    )


def _resolve_surrogate_key(role: str) -> Column:
    key = col(f"{role}_key")
    return when(key == USUAL_KEY, surrogate_key(f"{role}_natural_key")).otherwise(key)


def with_computed_keys(sales: DataFrame) -> DataFrame:
    """Add the columns that need no lookup. They are computed last to keep them out of shuffles."""
    linked_roles = [role for role in MEMBER_ROLES if f"{role}_key" in sales.columns]
    return sales.withColumns(
        {
            "surrogate_key": surrogate_key(NATURAL_KEY),
            "item_count": lit(1),
            **{f"{role}_key": _resolve_surrogate_key(role) for role in linked_roles},
            **{f"{role}_key": date_key(role) for role in DATE_ROLES},
        }
    )


def concat_failed_checks(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the failed checks, or null if none failed."""
    names = concat_ws(
        ",", *[when(condition, name) for name, condition in failure_conditions.items()]
    )
    return when(names != "", names)


def quarantine_reason() -> Column:
    """Return a column listing a sale's missing mandatory keys, or null if it can be loaded."""
    missing_key_checks = {
        f"missing_{name}": isnull(f"{name}_key") for name in MANDATORY_LOOKUPS
    }
    return concat_failed_checks(missing_key_checks).alias(QUARANTINE_REASON)

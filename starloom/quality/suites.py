"""Data quality suites and source datasets for the seven warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    left,
    lit,
    octet_length,
    when,
)

from starloom.functions.geography import UNKNOWN_STATE, STATES
from starloom.functions.keys import digest
from starloom.functions.payments import PAYMENT_TYPES
from starloom.functions.text import is_filled, trim
from starloom.operators.joins import lookup_join
from starloom.quality.report import QualitySuite, build_report
from starloom.quality.rules import Metric, Range, Rules
from starloom.reconcile.tables import CleanTables
from starloom.sources.store import Transaction
from starloom.warehouse import facts
from starloom.warehouse.dimensions import (
    CUSTOMER,
    NATURAL_KEY,
    PAYMENT_KEY_COLUMNS,
    SELLER,
    Party,
)
from starloom.warehouse.load import TableLoadResult
from starloom.warehouse.star import INPUTS, ORDERS, SALES, StarBuilder

_SALE_REQUIRED = (
    "order_id",
    "order_item_id",
    "product_natural_key",
    "customer_natural_key",
    "seller_natural_key",
    "purchase_date",
)
_ORDER_REQUIRED = ("order_id", "customer_natural_key", "purchase_date")
_INSTALLMENT_RANGES = {"payment_installments": Range(0, 100)}


def _build_party_suite(party: Party) -> QualitySuite:
    return QualitySuite(
        party.dimension,
        source=Rules(required=(party.id_column, *party.address), key=[party.id_column]),
        transformed=Rules(
            required=(NATURAL_KEY, *party.address),
            key=[NATURAL_KEY],
            domains={f"{party.name}_state": (*STATES, UNKNOWN_STATE)},
        ),
    )


def _build_key_suite(table: str, key_col: str) -> QualitySuite:
    rules = Rules(required=[key_col], key=[key_col])
    return QualitySuite(table, source=rules, transformed=rules)


_ALL_SUITES = (
    _build_party_suite(CUSTOMER),
    _build_party_suite(SELLER),
    _build_key_suite("dim_product", NATURAL_KEY),
    _build_key_suite("dim_date", "full_date"),
    QualitySuite(
        "dim_payment",
        source=Rules(
            required=PAYMENT_KEY_COLUMNS,
            key=PAYMENT_KEY_COLUMNS,
            ranges=_INSTALLMENT_RANGES,
        ),
        transformed=Rules(
            required=PAYMENT_KEY_COLUMNS,
            key=PAYMENT_KEY_COLUMNS,
            domains={"payment_type": PAYMENT_TYPES},
            ranges=_INSTALLMENT_RANGES,
        ),
    ),
    QualitySuite(
        SALES,
        source=Rules(required=_SALE_REQUIRED, key=["order_id", "order_item_id"]),
        source_weight="matches",
        transformed=Rules(
            required=(NATURAL_KEY, *_SALE_REQUIRED),
            key=[NATURAL_KEY],
            ranges={
                "price": Range(0),
                "freight_value": Range(0),
                "item_count": Range(1),
            },
        ),
    ),
    QualitySuite(
        ORDERS,
        source=Rules(required=_ORDER_REQUIRED, key=["order_id"]),
        transformed=Rules(
            required=(NATURAL_KEY, *_ORDER_REQUIRED),
            key=[NATURAL_KEY],
            domains={"payment_type": PAYMENT_TYPES},
            ranges={"payment_value": Range(0), "review_score": Range(0, 5)},
            metrics={
                "negative_delivery_days": Metric("delivery_days", lambda days: days < 0)
            },
        ),
    ),
)
SUITES = {suite.table: suite for suite in _ALL_SUITES}


def _mask_id(trimmed_id: Column | str) -> Column:
    """Mask a non-empty id as ``*``, preserving nulls and empty strings."""
    return left(lit("*"), octet_length(trimmed_id))


def build_weighted_sales_source(tables: CleanTables) -> DataFrame:
    """Join items to all matching orders, customers and primary payments, limiting join fan-out.

    The checks only need to know whether a key is null, blank or populated, and whether the purchase
    date is present, so those columns are reduced to markers and the join keys are hashed. Matches
    with the same markers are aggregated into one row weighted by ``matches``, so an item yields
    at most six rows regardless of how often its ids are duplicated.
    """
    order_id_hash = digest("order_id")
    customer_id_hash = digest("customer_id")
    masked_customer_key = _mask_id(trim("customer_unique_id"))
    order_tables = tables.where(col("order_id") != "")
    customer_counts_df = (
        tables.where(is_filled("customer_id"))
        .reconciled_columns(
            "customers",
            customer_id=customer_id_hash,
            customer_natural_key=masked_customer_key,
        )
        .groupBy("customer_id", "customer_natural_key")
        .agg(count("*").alias("matches"))
    )
    has_purchase_date = when(isnotnull("order_purchase_timestamp"), True)
    orders_df = order_tables.reconciled_columns(
        "orders",
        order_id=order_id_hash,
        customer_id=customer_id_hash,
        purchase_date=has_purchase_date,
    )
    primary_payment_counts_df = (
        order_tables.where(facts.is_primary_payment())
        .reconciled_columns("order_payments", order_id=order_id_hash)
        .groupBy("order_id")
        .count()
    )
    weighted_orders_df = (
        lookup_join(orders_df, customer_counts_df, ["customer_id"], "inner")
        .groupBy("order_id", "customer_natural_key", "purchase_date")
        .agg(F.sum("matches").alias("matches"))
        .join(primary_payment_counts_df, "order_id", "left")
        .withColumn("matches", col("matches") * coalesce("count", lit(1)))
    )
    items_df = order_tables.reconciled_columns(
        "order_items",
        "order_item_id",
        order_id=order_id_hash,
        product_natural_key=_mask_id("product_id"),
        seller_natural_key=_mask_id("seller_id"),
    )
    return lookup_join(items_df, weighted_orders_df, ["order_id"], "inner").select(
        *_SALE_REQUIRED, "matches"
    )


def source_rows(star: StarBuilder, table: str) -> DataFrame:
    """Return the source rows for a table load."""
    tables = star.tables
    if table == SALES:
        return build_weighted_sales_source(tables)
    if table == ORDERS:
        orders_df = facts.select_order_states(tables.reconciled("orders"))
        return facts.with_first_customer(
            orders_df, facts.buyers(tables.rows("customers"))
        )
    if table == "dim_date":
        return star.referenced_days
    if table == "dim_product":
        return tables.reconciled("products").withColumnRenamed(
            "product_id", NATURAL_KEY
        )
    (source_name,) = INPUTS[table]
    return tables.reconciled(source_name)


def report_name(table: str) -> str:
    """Return the name under which a table's JSON report is published."""
    return f"quality/{SUITES[table].job_name}"


def write_load_report(
    transaction: Transaction, star: StarBuilder, load_result: TableLoadResult
) -> DataFrame:
    """Write a load's JSON report in the same transaction as the load, and return it as written."""
    report_df = build_report(
        SUITES[load_result.table],
        source_rows(star, load_result.table),
        load_result.transformed,
        load_result.loaded,
        load_result.transformed_rows,
    )
    return transaction.replace(report_name(load_result.table), report_df, "json")

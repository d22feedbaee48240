"""The star schema as lazy DataFrames, built from cleaned sources or read from a snapshot."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from enum import Enum, auto
from functools import cached_property, partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from starloom.functions.payments import NOT_DEFINED
from starloom.operators.frames import create_empty_df
from starloom.operators.joins import lookup_join
from starloom.reconcile.tables import CleanTables
from starloom.session import run_concurrently
from starloom.sources.monthly import MonthPartitionedTable
from starloom.sources.scratch import materialize
from starloom.sources.store import Snapshot, TableStore
from starloom.warehouse import dimensions, facts
from starloom.warehouse.dimensions import (
    CUSTOMER,
    PRODUCT_ATTRIBUTES,
    PRODUCT_MEASURES,
    SELLER,
)

# Used when a job does not specify a load date.
DEFAULT_LOAD_DATE = date(2025, 3, 1)

SALES = "fact_sale_item"
QUARANTINE = "fact_sale_item_quarantine"
ORDERS = "fact_order"
DIMENSIONS = ("dim_date", "dim_customer", "dim_seller", "dim_product", "dim_payment")
STAR_TABLES = (*DIMENSIONS, SALES)

# The sales fact and its quarantine table are partitioned by purchase month.
STORED_SALES = MonthPartitionedTable(
    SALES,
    [dimensions.NATURAL_KEY],
    "purchase_date",
    QUARANTINE,
    facts.QUARANTINE_REASON,
)

# Source tables that must be non-empty for each table to be built.
INPUTS = {
    "dim_date": ("orders", "order_items"),
    "dim_customer": ("customers",),
    "dim_seller": ("sellers",),
    "dim_product": ("products", "product_category_translation"),
    "dim_payment": ("order_payments",),
    ORDERS: ("orders",),
}
INPUTS[SALES] = (
    *[source for name in DIMENSIONS for source in INPUTS[name]],
    "order_reviews",
)
_HEADER_SOURCES = ("orders", "customers", "order_payments", "order_reviews")


class FactDetail(Enum):
    """Optional fact attributes. Each requires a join, so it is only included on request."""

    CUSTOMER = auto()
    SELLER = auto()
    MEASURES = auto()
    CATEGORY = auto()
    PAYMENT = auto()
    REVIEW = auto()


class StarBuilder:
    """Builds dimension and fact tables. Facts reference the ``stored`` dimensions, if provided."""

    def __init__(
        self,
        tables: CleanTables,
        load_date: date = DEFAULT_LOAD_DATE,
        stored: Mapping[str, DataFrame] | None = None,
    ):
        self.tables = tables
        self.load_date = load_date
        self._stored = dict(stored or {})
        self._dimensions = dict(self._stored)

    def dimension(self, name: str) -> DataFrame:
        """Return one of ``DIMENSIONS`` by name, building it on first use unless it is stored."""
        if name not in self._dimensions:
            self._dimensions[name] = self._derive(name)
        return self._dimensions[name]

    @cached_property
    def referenced_days(self) -> DataFrame:
        """The date dimension's input, materialized because it is small but costs two large scans."""
        get_table = self.tables.rows
        return materialize(
            dimensions.referenced_days(get_table("orders"), get_table("order_items"))
        )

    def candidates(self, *details: FactDetail) -> DataFrame:
        """Return one row per sale, with a ``quarantine_reason`` where a required lookup fails.

        Includes the product, customer and seller keys, but none of their attributes.
        """
        results = run_concurrently(
            self.tables.spark, self._unusual_members, facts.MEMBER_ROLES
        )
        key_exceptions = dict(zip(facts.MEMBER_ROLES, results, strict=True))
        build_headers = partial(self._headers, *details)
        headers = self.tables.derived(
            ("sale_headers", details), _HEADER_SOURCES, build_headers
        )
        headers = facts.link_via_key_exceptions(
            headers, key_exceptions["customer"], "customer"
        )
        items = facts.select_valid_items(self.tables.rows("order_items"))
        for role in ("product", "seller"):
            items = facts.link_via_key_exceptions(items, key_exceptions[role], role)
        sales = facts.with_computed_keys(self._joined(items, headers, *details))
        return sales.select("*", facts.quarantine_reason())

    def about_orders(self, orders: DataFrame) -> StarBuilder:
        """Return a builder whose facts are filtered to the given ``order_id`` values."""
        # The payment dimension must be built from all payments, not just the filtered orders.
        stored = {**self._stored, "dim_payment": self._payment_pairs}
        return StarBuilder(self.tables.about_orders(orders), self.load_date, stored)

    def stored_candidates(self) -> DataFrame:
        """Return the candidate rows with the columns that a load writes."""
        return self.candidates(FactDetail.PAYMENT, FactDetail.REVIEW).select(
            *facts.KEYED_SALE_COLUMNS, facts.BUYER_PREFIX, facts.QUARANTINE_REASON
        )

    def sales(self, *details: FactDetail) -> DataFrame:
        """Return the sales fact with the dimension attributes requested in ``details``."""
        # Every customer in the source is in the dimension, so checking the natural key is enough.
        required_cols = (
            "product_key",
            "seller_key",
            "customer_natural_key",
            "purchase_date",
        )
        valid_sales = self._linked_items(*details).where(
            reduce(and_, map(isnotnull, required_cols))
        )
        return facts.with_computed_keys(valid_sales)

    def orders(self, *details: FactDetail) -> DataFrame:
        """Return the order fact, including orders with no customer, payments or reviews."""
        orders = facts.get_first_order_records(self.tables.rows("orders"))
        if FactDetail.REVIEW in details:
            orders = self._with_review_score(orders)
        if FactDetail.PAYMENT in details:
            payment_totals = facts.compute_payment_totals(
                self.tables.reconciled("order_payments")
            )
            orders = orders.join(payment_totals, "order_id", "left").fillna(
                {"payment_type": NOT_DEFINED}
            )
        if FactDetail.CUSTOMER in details:
            orders = facts.with_first_customer(
                orders, facts.buyers(self.tables.rows("customers"))
            )
        return orders

    def with_customer(self, df: DataFrame) -> DataFrame:
        """Add the customer key and current address by joining on ``customer_natural_key``."""
        return facts.link(
            df, self.dimension("dim_customer"), "customer", *CUSTOMER.address
        )

    @cached_property
    def _payment_pairs(self) -> DataFrame:
        """The payment dimension, materialized so that Spark has an accurate size estimate."""
        dim_payment = self.dimension("dim_payment")
        return (
            dim_payment if "dim_payment" in self._stored else materialize(dim_payment)
        )

    def _unusual_members(self, role: str) -> DataFrame:
        get_table = self.tables.rows
        dim_name = facts.LOOKUPS[role]
        if role != "customer":
            natural_keys = get_table("order_items").select(f"{role}_id")
        elif dim_name in self._stored:
            natural_keys = facts.buyers(get_table("customers")).select(
                "customer_natural_key"
            )
        else:
            # The dimension and the fact use the same customer rows, so there are no key exceptions.
            return create_empty_df(
                self.tables.spark, "natural_key string, surrogate_key string"
            )
        if role == "product" and dim_name not in self._stored:
            dim_df = dimensions.deduplicate_products(get_table("products"))
        else:
            dim_df = self.dimension(dim_name)
        return materialize(facts.find_key_exceptions(natural_keys, dim_df))

    def _headers(self, *details: FactDetail) -> DataFrame:
        get_table = self.tables.rows
        headers = facts.sale_headers(get_table("orders"), get_table("customers"))
        if FactDetail.REVIEW in details:
            headers = self._with_review_score(headers)
        if FactDetail.PAYMENT in details:
            headers = facts.with_primary_payment(headers, get_table("order_payments"))
        return headers

    def _joined(
        self, items: DataFrame, headers: DataFrame, *details: FactDetail
    ) -> DataFrame:
        has_skew_or_collision = facts.build_skew_or_collision_condition(
            self.tables.rows("order_items")
        )
        sales = facts.first_items(items, headers, has_skew_or_collision)
        if FactDetail.PAYMENT in details:
            sales = facts.with_payment_key(sales, self._payment_pairs)
        return sales

    def _linked_items(self, *details: FactDetail) -> DataFrame:
        get_table = self.tables.rows
        headers = self._headers(*details)
        if FactDetail.CUSTOMER in details:
            customers = facts.mask_computable_keys(self.dimension("dim_customer"))
            headers = facts.link(headers, customers, "customer", *CUSTOMER.address)
        if FactDetail.CATEGORY in details or "dim_product" in self._stored:
            products = self.dimension("dim_product")
            attributes = PRODUCT_ATTRIBUTES
        else:
            products = dimensions.deduplicate_products(get_table("products"))
            attributes = PRODUCT_MEASURES
        sellers = facts.mask_computable_keys(self.dimension("dim_seller"))
        # Join the wide header rows last to keep their columns out of the lookup shuffles.
        items = facts.select_valid_items(get_table("order_items"))
        items = facts.link(
            items, facts.mask_computable_keys(products), "product", *attributes
        )
        items = facts.link(items, sellers, "seller", *SELLER.address)
        return self._joined(items, headers, *details)

    def _with_review_score(self, orders: DataFrame) -> DataFrame:
        reviews = self.tables.reconciled_columns(
            "order_reviews", "order_id", "review_score"
        )
        scores = facts.compute_review_scores(reviews)
        return orders.join(scores, "order_id", "left")

    def _derive(self, name: str) -> DataFrame:
        get_table = self.tables.rows
        match name:
            case "dim_date":
                return dimensions.build_date_dimension(self.referenced_days)
            case "dim_customer":
                return dimensions.build_party_dimension(
                    get_table("customers"), CUSTOMER, self.load_date
                )
            case "dim_seller":
                return dimensions.build_party_dimension(
                    get_table("sellers"), SELLER, self.load_date
                )
            case "dim_product":
                translation = self.tables.reconciled("product_category_translation")
                return dimensions.build_product_dimension(
                    get_table("products"), translation
                )
            case "dim_payment":
                return dimensions.build_payment_dimension(get_table("order_payments"))
        raise ValueError(f"{name} is not a dimension")


class PublishedStar(StarBuilder):
    """Reads the dimensions and the sales fact from a published snapshot."""

    _ATTRIBUTES = {
        FactDetail.CUSTOMER: ("customer", CUSTOMER.address),
        FactDetail.SELLER: ("seller", SELLER.address),
        FactDetail.MEASURES: ("product", PRODUCT_ATTRIBUTES),
        FactDetail.CATEGORY: ("product", PRODUCT_ATTRIBUTES),
    }

    def __init__(self, snapshot: Snapshot):
        stored = {name: snapshot.read(name) for name in DIMENSIONS}
        super().__init__(CleanTables.from_reconciled(snapshot), stored=stored)
        self._sales = snapshot.read(SALES)

    def sales(self, *details: FactDetail) -> DataFrame:
        """Return the stored sales, joined on surrogate key to the dimensions ``details`` needs."""
        sales = self._sales
        attributes_by_role = dict(
            self._ATTRIBUTES[detail] for detail in details if detail in self._ATTRIBUTES
        )
        for role, attributes in attributes_by_role.items():
            join_key = col("surrogate_key").alias(f"{role}_key")
            dim_df = self.dimension(facts.LOOKUPS[role]).select(join_key, *attributes)
            sales = lookup_join(sales, dim_df, [f"{role}_key"])
        return sales


def open_star(spark: SparkSession, data_dir: str) -> StarBuilder:
    """Open the warehouse published under ``data_dir``, or build it from the staging tables."""
    snapshot = TableStore(spark, data_dir).snapshot()
    if SALES in snapshot:
        return PublishedStar(snapshot)
    return StarBuilder(CleanTables.from_folder(spark, data_dir))

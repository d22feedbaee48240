"""Audits that account for row counts and amounts between staging and the fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from starloom.functions.arithmetic import MONEY_TOTAL, money_sum, zero_if_null
from starloom.functions.dates import seconds_between
from starloom.operators.dedup import ROW_NO, keep_first
from starloom.operators.frames import (
    create_literal_df,
    explode_structs,
    named_struct,
    union_all,
)
from starloom.operators.joins import lookup_join
from starloom.reconcile.tables import CleanTables
from starloom.sources.registry import SOURCES
from starloom.warehouse import facts
from starloom.warehouse.dimensions import (
    NATURAL_KEY,
    PARTIES,
    PRODUCT_MEASURES,
    deduplicate_products,
    with_natural_key,
)
from starloom.warehouse.star import StarBuilder

# Possible outcomes for a staged item row, in the order the load evaluates them.
ITEM_OUTCOMES = (
    "repeat",
    "no_order",
    "no_customer",
    "bad_key",
    "duplicate_key",
    "quarantined",
    "loaded",
)

# Rule name -> (order timestamp column, timestamp column that it must not precede).
TIMELINE_RULES = {
    "approved_before_purchase": ("order_approved_at", "order_purchase_timestamp"),
    "shipped_before_approved": ("order_delivered_carrier_date", "order_approved_at"),
    "delivered_before_shipped": (
        "order_delivered_customer_date",
        "order_delivered_carrier_date",
    ),
    "delivered_before_purchase": (
        "order_delivered_customer_date",
        "order_purchase_timestamp",
    ),
}


def count_lookup_misses(candidates_df: DataFrame) -> DataFrame:
    """Count unmatched sales per dimension lookup, sum their price and flag blocking misses."""

    def summarize_lookup(name: str) -> Column:
        is_mandatory = name in facts.MANDATORY_LOOKUPS
        is_missing = isnull(f"{name}_key")
        severity = "BLOCK" if is_mandatory else "WARN"
        return named_struct(
            lookup_name=name,
            mandatory=is_mandatory,
            checked_rows=count("*"),
            missing_rows=count_if(is_missing),
            missing_price=money_sum(when(is_missing, col("price"))),
            verdict=when(count_if(is_missing) == 0, "OK").otherwise(severity),
        )

    summaries = array(*[summarize_lookup(name) for name in facts.LOOKUPS])
    return candidates_df.agg(summaries.alias("lines")).select(inline("lines"))


def _find_key_conflicts(
    entity: str, df: DataFrame, id_column: str, attributes: Sequence[str]
) -> DataFrame:
    variants_df = (
        with_natural_key(df, id_column)
        .groupBy(NATURAL_KEY, *attributes)
        .agg(count("*").alias("rows"), F.min(ROW_NO).alias(ROW_NO))
    )
    key_stats_df = variants_df.groupBy(NATURAL_KEY).agg(
        F.sum("rows").alias("source_rows"),
        count("*").alias("variants"),
        F.min(ROW_NO).alias("kept_row_no"),
        (F.sum("rows") - min_by("rows", ROW_NO)).alias("overruled_rows"),
    )
    return key_stats_df.where(col("variants") > 1).select(
        lit(entity).alias("entity"), "*"
    )


def find_dimension_conflicts(tables: CleanTables) -> DataFrame:
    """Find natural keys with conflicting attributes and count rows that differ from the first."""
    party_conflict_dfs = [
        _find_key_conflicts(
            party.name, tables.reconciled(party.source), party.id_column, party.address
        )
        for party in PARTIES
    ]
    product_attributes = ("product_category_name", *PRODUCT_MEASURES)
    product_conflicts_df = _find_key_conflicts(
        "product", tables.reconciled("products"), "product_id", product_attributes
    )
    return union_all([*party_conflict_dfs, product_conflicts_df])


def _get_order_validity(star: StarBuilder) -> DataFrame:
    """Flag each order as ``usable`` (null if no buyer matches) and its header as ``complete``."""
    usable_row_no = when(col("usable"), col(ROW_NO))
    buyers_df = (
        facts.buyers(star.tables.rows("customers"))
        .withColumn("usable", facts.is_not_blank("customer_natural_key"))
        .groupBy("customer_id")
        .agg(
            F.max("usable").alias("usable"),
            min_by(isnotnull("customer_natural_key"), usable_row_no).alias("named"),
        )
    )
    orders_df = facts.filter_valid_order_ids(
        facts.select_order_states(star.tables.rows("orders"))
    )
    return (
        lookup_join(orders_df, buyers_df, ["customer_id"])
        .groupBy("order_id")
        .agg(
            lit(True).alias("ordered"),
            F.max("usable").alias("usable"),
            min_by(col("named") & isnotnull("purchase_date"), usable_row_no).alias(
                "complete"
            ),
        )
    )


def _count_item_candidates(star: StarBuilder) -> DataFrame:
    """Count item rows by sale key and drop reason, if any."""
    price = zero_if_null("price")
    deduplicated_df = (
        star.tables.rows("order_items")
        .groupBy(*SOURCES["order_items"].columns)
        .agg(F.min(ROW_NO).alias(ROW_NO), (count("*") - 1).alias("repeats"))
    )
    drop_reason = (
        when(isnull("ordered"), "no_order")
        .when(isnull("usable"), "no_customer")
        .when(~(col("usable") & facts.is_valid_item()), "bad_key")
    )
    return (
        lookup_join(deduplicated_df, _get_order_validity(star), ["order_id"])
        .groupBy(drop_reason.alias("dropped_as"), facts.sale_key().alias(NATURAL_KEY))
        .agg(
            F.sum("repeats").alias("repeats"),
            F.sum(col("repeats") * price).alias("repeats_price"),
            count("*").alias("rows"),
            F.sum(price).alias("rows_price"),
            min_by(price, ROW_NO).alias("first_price"),
            min_by("product_id", ROW_NO).alias("product_natural_key"),
            min_by("seller_id", ROW_NO).alias("seller_natural_key"),
            min_by("complete", ROW_NO).alias("complete"),
        )
    )


def count_item_outcomes(star: StarBuilder) -> DataFrame:
    """Return the count and total price of staged item rows for each of ``ITEM_OUTCOMES``."""
    candidates_df = _count_item_candidates(star)
    candidates_df = facts.link(
        candidates_df, deduplicate_products(star.tables.rows("products")), "product"
    )
    candidates_df = facts.link(candidates_df, star.dimension("dim_seller"), "seller")
    is_loadable = col("complete") & isnotnull("product_key") & isnotnull("seller_key")
    first_outcome = coalesce(
        "dropped_as", when(is_loadable, "loaded").otherwise("quarantined")
    )
    duplicate_outcome = coalesce("dropped_as", lit("duplicate_key"))

    def build_subtotal(
        outcome: Column | str, row_count: Column | int, amount: Column | int
    ) -> Column:
        return named_struct(
            outcome=outcome,
            rows=lit(row_count).cast("bigint"),
            price=lit(amount).cast(MONEY_TOTAL),
        )

    subtotals = [
        build_subtotal("repeat", col("repeats"), col("repeats_price")),
        build_subtotal(first_outcome, 1, col("first_price")),
        build_subtotal(
            duplicate_outcome, col("rows") - 1, col("rows_price") - col("first_price")
        ),
    ]
    zero_totals_df = create_literal_df(
        candidates_df.sparkSession,
        [build_subtotal(name, 0, 0) for name in ITEM_OUTCOMES],
    )
    return (
        union_all([candidates_df.select(explode_structs(subtotals)), zero_totals_df])
        .groupBy("outcome")
        .agg(F.sum("rows").alias("row_count"), money_sum("price").alias("price_total"))
    )


def find_payment_mismatches(
    items_df: DataFrame, payments_df: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find orders whose total in the reconciled ``payments_df`` differs from price plus freight."""
    valid_items_df = facts.filter_valid_order_ids(items_df).where(
        isnotnull("order_item_id")
    )
    billed_df = keep_first(valid_items_df, ["order_id", "order_item_id"]).select(
        "order_id",
        (zero_if_null("price") + zero_if_null("freight_value")).alias("billed"),
    )
    paid_df = facts.filter_valid_order_ids(payments_df).select(
        "order_id", zero_if_null("payment_value").alias("paid")
    )
    totals_df = (
        union_all([billed_df, paid_df])
        .groupBy("order_id")
        .agg(
            *[
                F.sum(column).cast(MONEY_TOTAL).alias(column)
                for column in ("billed", "paid")
            ]
        )
        .withColumn(
            "difference",
            (zero_if_null("paid") - zero_if_null("billed")).cast(MONEY_TOTAL),
        )
    )
    mismatch_type = (
        when(isnull("paid"), "no_payment")
        .when(isnull("billed"), "no_items")
        .when(col("difference") > tolerance, "overpaid")
        .when(col("difference") < -tolerance, "underpaid")
    )
    return totals_df.withColumn("finding", mismatch_type).where(isnotnull("finding"))


def find_timeline_violations(orders_df: DataFrame) -> DataFrame:
    """Return one row per order row and violated timeline rule, with the gap in seconds."""

    def check_timestamp_order(
        rule_name: str, event_column: str, prior_event_column: str
    ) -> Column:
        gap = seconds_between(col(event_column), col(prior_event_column))
        return when(gap > 0, named_struct(rule_name=rule_name, gap_seconds=gap))

    is_missing_delivery_date = (col("order_status") == "delivered") & isnull(
        "order_delivered_customer_date"
    )
    checks = [
        *[
            check_timestamp_order(rule_name, *columns)
            for rule_name, columns in TIMELINE_RULES.items()
        ],
        when(
            is_missing_delivery_date,
            named_struct(rule_name="delivered_without_date", gap_seconds=None),
        ),
    ]
    violations_df = orders_df.select(
        ROW_NO, "order_id", inline(array_compact(array(*checks)))
    )
    return violations_df.select(ROW_NO, "rule_name", "order_id", "gap_seconds")

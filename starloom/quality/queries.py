"""Data quality reports, scores, profiles and audits for the tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import union_all
from starloom.quality import audits, constraints, profiles, scores
from starloom.quality.report import flatten_report
from starloom.quality.rules import Range, Rules, check_tables
from starloom.quality.suites import SUITES, write_load_report
from starloom.reconcile.recipes import CLEANING_RULES
from starloom.reconcile.tables import CleanTables
from starloom.session import run_concurrently
from starloom.sources.registry import SOURCES
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table
from starloom.warehouse.load import load_table, prepare_star_for_table, verify_table
from starloom.warehouse.star import (
    DEFAULT_LOAD_DATE,
    ORDERS,
    SALES,
    FactDetail,
    StarBuilder,
    open_star,
)

# Default validation rules for raw staged rows; callers can pass their own.
STAGING_RULES = {
    "stg_order_items": Rules(
        required=["order_id", "price", "discount"],
        key=["order_id", "order_item_id"],
        ranges={"price": Range(0)},
    ),
    "stg_order_payments": Rules(
        required=["payment_type"],
        domains={"payment_type": ["credit_card", "debit_card", "voucher", "boleto"]},
        ranges={"payment_installments": Range(0, 100)},
    ),
    "stg_order_reviews": Rules(
        required=["review_id"], key=["review_id"], ranges={"review_score": Range(1, 5)}
    ),
}

# Join keys that are prone to data skew.
SKEW_PRONE_COLUMNS = {
    "order_items": ("seller_id", "product_id"),
    "customers": ("customer_unique_id",),
    "geolocation": ("geolocation_zip_code_prefix",),
}


def _read_staging_table(
    spark: SparkSession, data_dir: str, source_name: str
) -> DataFrame:
    return read_table(spark, data_dir, SOURCES[source_name].staging_table)


def _load_and_report(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    with TableStore.for_jobs(spark).publish() as draft:
        star = prepare_star_for_table(
            draft, CleanTables.from_folder(spark, data_dir), table, DEFAULT_LOAD_DATE
        )
        report_df = write_load_report(draft, star, load_table(draft, star, table))
        verify_table(draft, table)
    return flatten_report(SUITES[table], report_df)


def dq_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension and report missing values, duplicate keys and unknown states."""
    return _load_and_report(spark, data_dir, "dim_customer")


def dq_dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seller dimension and report missing values, duplicate keys and unknown states."""
    return _load_and_report(spark, data_dir, "dim_seller")


def dq_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension and report missing and duplicate keys."""
    return _load_and_report(spark, data_dir, "dim_product")


def dq_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension and report missing and duplicate dates."""
    return _load_and_report(spark, data_dir, "dim_date")


def dq_dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment dimension and report missing values, duplicates and invalid installments."""
    return _load_and_report(spark, data_dir, "dim_payment")


def dq_fact_sale_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact and report missing keys, negative amounts and quarantined rows."""
    return _load_and_report(spark, data_dir, SALES)


def dq_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order fact; report missing values, invalid amounts and delivery before purchase."""
    return _load_and_report(spark, data_dir, ORDERS)


def dq_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archived reports of all runs, and publish the scores as a table and as CSV."""
    summary_df = scores.summarize_runs(read_table(spark, data_dir, "dq_reports"))
    with TableStore.for_jobs(spark).publish() as draft:
        return scores.write_summary(draft, summary_df)


def dq_score_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a table's quality score dropped by more than one point."""
    summary_df = scores.summarize_runs(read_table(spark, data_dir, "dq_reports"))
    return scores.find_score_regressions(summary_df)


def dq_rule_checks(
    spark: SparkSession, data_dir: str, rules: Mapping[str, Rules] = STAGING_RULES
) -> DataFrame:
    """Count violations of ``rules``, which may reference any table in the data directory."""
    return check_tables(lambda table: read_table(spark, data_dir, table), rules)


def fact_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched sales per dimension lookup and flag misses that would block a strict load."""
    return audits.count_lookup_misses(
        open_star(spark, data_dir).candidates(FactDetail.PAYMENT)
    )


def reconcile_step_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile address cleaning for the customer, seller and geolocation sources."""
    return union_all(
        profiles.profile_address_cleaning(
            name, _read_staging_table(spark, data_dir, name)
        )
        for name in profiles.ADDRESS_PREFIXES
    )


def dimension_step_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each dimension load drops, deduplicates or fills with defaults."""
    return profiles.profile_dimension_inputs(open_star(spark, data_dir))


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged values that become null when cast to numeric or timestamp types."""
    return union_all(
        profiles.profile_type_coercion(name, _read_staging_table(spark, data_dir, name))
        for name, cleaning_rules in CLEANING_RULES.items()
        if cleaning_rules.types
    )


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, max length and approximate cardinality for every staged column."""
    return union_all(
        profiles.profile_text_columns(
            source.staging_table,
            _read_staging_table(spark, data_dir, name).select(*source.columns),
        )
        for name, source in SOURCES.items()
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers, products, customers and zip code prefixes with at least 0.5% of staged rows."""

    def find_hot_keys(name: str) -> DataFrame:
        return profiles.find_frequent_values(
            _read_staging_table(spark, data_dir, name), SKEW_PRONE_COLUMNS[name]
        )

    return union_all(run_concurrently(spark, find_hot_keys, SKEW_PRONE_COLUMNS))


def schema_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, unique, length, range and period constraint violations across all tables."""
    star = open_star(spark, data_dir)
    violation_dfs = [
        constraints.count_violations(
            f"reconcile_{name}", star.tables.reconciled(name), table_constraints
        )
        for name, table_constraints in constraints.RECONCILED_CONSTRAINTS.items()
    ]
    for name, table_constraints in constraints.STAR_CONSTRAINTS.items():
        df = star.sales() if name == SALES else star.dimension(name)
        violation_dfs.append(constraints.count_violations(name, df, table_constraints))
    return union_all(violation_dfs)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned IDs, categories and zip code prefixes in the reconciled tables."""
    tables = open_star(spark, data_dir).tables
    foreign_keys = constraints.RECONCILED_FOREIGN_KEYS
    return constraints.count_orphans(foreign_keys, tables.reconciled, tables.rows)


def star_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the eight surrogate keys of the sales fact against their dimensions."""
    star = open_star(spark, data_dir)
    sales_df = star.sales(FactDetail.CUSTOMER, FactDetail.PAYMENT)
    return constraints.count_orphans(
        constraints.STAR_FOREIGN_KEYS, lambda _: sales_df, star.dimension
    )


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, sellers and products whose later rows conflict with the retained row."""
    return audits.find_dimension_conflicts(open_star(spark, data_dir).tables)


def item_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staged item counts and prices by their outcome in the sales fact load."""
    return audits.count_item_outcomes(
        StarBuilder(CleanTables.from_folder(spark, data_dir))
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are unpaid, overpaid, underpaid or paid without items."""
    tables = open_star(spark, data_dir).tables
    payments_df = tables.reconciled("order_payments")
    return audits.find_payment_mismatches(tables.rows("order_items"), payments_df)


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order rows whose timestamps are out of sequence or inconsistent with their status."""
    return audits.find_timeline_violations(
        open_star(spark, data_dir).tables.reconciled("orders")
    )

"""Tests for loading, publishing and reading the star schema."""

import csv
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starloom.errors import (
    EmptyResultError,
    InvalidInputError,
    MissingKeysError,
    OrphanedSalesError,
)
from starloom.functions.keys import surrogate_key
from starloom.incremental.history import merge_addresses
from starloom.jobs import JOBS
from starloom.quality.suites import report_name
from starloom.reconcile.phase import run_reconcile
from starloom.reconcile.tables import CleanTables
from starloom.sources.store import STORE_SETTING, Transaction, TableStore
from starloom.warehouse.dimensions import SELLER
from starloom.warehouse.exports import export_dimensions, export_name
from starloom.warehouse.facts import SALE_COLUMNS
from starloom.warehouse.integrity import ForeignKeyAuditor
from starloom.warehouse.load import load_sales, prepare_star_for_table
from starloom.warehouse.phase import ReloadResult, load_warehouse, reload_table
from starloom.warehouse.star import (
    QUARANTINE,
    SALES,
    STAR_TABLES,
    FactDetail,
    PublishedStar,
    StarBuilder,
)
from tests.marketplace import get_tables_as_of, odd_tables, make_clean_tables
from tests.support import (
    assert_same_rows,
    get_final_plan,
    plain_result,
    parametrize_job_runs,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def published(spark, staged, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    run_reconcile(store, staged(odd_tables()))
    load_warehouse(store, CleanTables.from_reconciled(store.snapshot()))
    return store


def load(store, tables, strict=False):
    with store.publish() as txn:
        return load_sales(txn, StarBuilder(tables), strict)


def list_table_files(store, table, pattern):
    table_dirs = store.snapshot().folders(table)
    return [file for table_dir in table_dirs for file in Path(table_dir).glob(pattern)]


@pytest.mark.parametrize("table", STAR_TABLES)
def test_published_tables_match_reference_results(published, table):
    table_df = published.read(table)
    actual_df = table_df.select(*SALE_COLUMNS) if table == SALES else table_df
    assert_same_rows(actual_df, plain_result(table, odd_tables()))


@pytest.mark.parametrize(
    "name",
    [
        "star_foreign_keys",
        "geo_drilldown",
        "category_payment_cube",
        "freight_by_distance",
        "delivery_performance",
        "fact_lookup_gaps",
    ],
)
def test_jobs_match_reference_results_on_published_warehouse(spark, published, name):
    assert_same_rows(
        JOBS[name](spark, published.root), plain_result(name, odd_tables())
    )


def test_quality_warning_is_reported_as_json_without_blocking_load(published):
    (report_file,) = list_table_files(published, report_name(SALES), "*.json")
    report = json.loads(report_file.read_text())
    assert (report["job_name"], report["status"]) == ("dq_fact_sale_item", "WARNING")
    assert (
        report["counts"]["transformed_to_loaded_delta"]
        == -published.read(QUARANTINE).count()
    )
    assert {
        "generated_at",
        "source_checks",
        "transformed_checks",
        "extra_metrics",
    } <= set(report)


def test_export_writes_plain_csv_and_overwrites_previous_export(store, published):
    for _ in range(2):
        export_dimensions(store, PublishedStar(published.snapshot()))
    exported_rows = []
    for path in list_table_files(store, export_name("dim_customer"), "*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            exported_rows += csv.DictReader(csv_file)
    expected = [
        {**row, "valid_from": "2025-03-01", "valid_to": "", "is_current": "true"}
        for row in plain_result("dim_customer", odd_tables())
    ]
    assert_same_rows(exported_rows, expected)
    (dim_date_file,) = list_table_files(store, export_name("dim_date"), "*.csv")
    dates = [
        row["full_date"]
        for row in csv.DictReader(dim_date_file.read_text().splitlines())
    ]
    assert dates == sorted(dates) and len(dates) == published.read("dim_date").count()


@parametrize_job_runs("warehouse_strict_rollback", ["odd_dir"])
def test_aborted_strict_load_preserves_previous_version(run):
    previous_tables = get_tables_as_of(odd_tables(), date(2024, 7, 1))
    blocking_row_count = len(plain_result("fact_quarantine", odd_tables()))
    expected = [
        (name, 1, len(plain_result(name, previous_tables)), blocking_row_count)
        for name in STAR_TABLES
    ]
    assert to_sorted_tuples(run.rows) == sorted(expected)


def test_strict_load_fails_only_on_missing_required_keys(store, staged):
    missing_payment_tables = make_clean_tables(
        order_payments=[("o1", "1", "voucher", "1", "5")]
    )
    assert (
        load(store, staged(missing_payment_tables), strict=True).rows_without_payment
        == 1
    )
    with pytest.raises(MissingKeysError, match="1 fact rows"):
        load(
            store,
            staged(make_clean_tables(order_items=[("o1", "1", "unlisted", "s1")])),
            strict=True,
        )
    assert store.read(SALES).count() == 3


def test_sales_reference_current_version_of_stored_seller(store, staged):
    for load_date, city in ((date(2024, 1, 1), "itu"), (date(2024, 2, 1), "santos")):
        tables = staged(make_clean_tables(sellers=[("s1", "01001", city, "SP")]))
        with store.publish() as txn:
            merge_addresses(txn, tables.rows("sellers"), SELLER, load_date)
    with store.publish() as txn:
        sales_df = load_sales(
            txn, prepare_star_for_table(txn, tables, SALES, date(2024, 3, 1))
        ).loaded
    current_keys = to_sorted_tuples(
        store.read("dim_seller").where("is_current"), "surrogate_key"
    )
    assert to_sorted_tuples(sales_df, "seller_key") == current_keys * 3


def test_rejects_empty_source_table(store, staged):
    with pytest.raises(InvalidInputError, match="order_reviews has no rows"):
        load_warehouse(store, staged(make_clean_tables(order_reviews=[])))
    assert store.snapshot().version == 0


def test_empty_fact_is_allowed_on_initial_load_but_cannot_overwrite_data(store, staged):
    unmatched_tables = staged(make_clean_tables(order_items=[("o9", "1", "p1", "s1")]))
    assert (
        load(store, unmatched_tables, strict=True).transformed_rows
        == store.read(SALES).count()
        == 0
    )
    load(store, staged(make_clean_tables()))
    with pytest.raises(EmptyResultError, match=SALES):
        load(store, unmatched_tables)
    assert store.read(SALES).count() == 3


def test_reload_preserves_referential_integrity(
    spark, store, staged, configure, tmp_path
):
    def count_orphans():
        audit_df = JOBS["star_foreign_keys"](spark, store.root)
        return dict(to_sorted_tuples(audit_df, "child_column", "orphan_rows"))

    load_warehouse(store, staged(make_clean_tables()), date(2025, 6, 1))
    for table in ("dim_customer", "dim_seller"):
        reload_result = reload_table(
            store, staged(make_clean_tables()), table, date(2025, 6, 2)
        )
        assert reload_result == ReloadResult(table, 1, 0, "PUBLISHED")
    assert set(count_orphans().values()) == {0}

    version = store.snapshot().version
    changed_date_tables = make_clean_tables(
        orders=[("o2", "c1", "created", "2030-01-01")]
    )
    for table, candidate_count, orphan_count in (("dim_date", 2, 3), (SALES, 1, 1)):
        rejected_result = reload_table(store, staged(changed_date_tables), table)
        assert rejected_result == ReloadResult(
            table, candidate_count, orphan_count, "REFUSED_ORPHANS"
        )
    configure({STORE_SETTING: store.root})
    with pytest.raises(OrphanedSalesError, match="3 sales"):
        JOBS["dq_dim_seller"](
            spark, write_tables(tmp_path, make_clean_tables(sellers=[("s2",)]))
        )
    assert store.snapshot().version == version

    with store.publish() as txn:
        txn.replace(
            "dim_payment", txn.read("dim_payment").where("payment_type = 'voucher'")
        )
    assert {column: count for column, count in count_orphans().items() if count} == {
        "payment_key": 2
    }


def test_orders_are_retained_without_customers_payments_or_reviews(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, make_clean_tables(customers=[], order_payments=[], order_reviews=[])
    )
    output_columns = (
        "order_id",
        "customer_natural_key",
        "payment_type",
        "review_score",
    )
    expected = [(order_id, None, "not_defined", None) for order_id in ("o1", "o2")]
    assert (
        to_sorted_tuples(JOBS["fact_order"](spark, data_dir), *output_columns)
        == expected
    )
    assert not JOBS["dq_fact_order"](spark, data_dir).isEmpty()


def test_payment_defaults_only_to_existing_type_and_installments_pair(staged):
    payments = [("o1", "1", "voucher", "-2", "5"), ("other", "3", "pix", None, "5")]
    sales_df = StarBuilder(staged(make_clean_tables(order_payments=payments))).sales(
        FactDetail.PAYMENT
    )
    assert set(
        to_sorted_tuples(sales_df, "order_id", "payment_type", "payment_installments")
    ) == {
        ("o1", None, None),
        ("o2", "not_defined", 0),
    }


def test_mean_review_scores_round_half_up_and_ignore_duplicates(staged):
    reviews = [(f"r{index}", "o1", score) for index, score in enumerate("4454x")]
    sales_df = StarBuilder(
        staged(make_clean_tables(order_reviews=reviews + reviews[:1]))
    ).sales(FactDetail.REVIEW)
    assert set(to_sorted_tuples(sales_df, "order_id", "review_score")) == {
        ("o1", Decimal("4.3")),
        ("o2", None),
    }


def test_report_prunes_unused_columns(staged, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        StarBuilder(staged(make_clean_tables()))
        .sales()
        .groupBy("purchase_date")
        .count()
    )
    assert "order_purchase_timestamp" in plan
    for unused_column in (
        "freight_value",
        "order_approved_at",
        "seller_city",
        "product_weight_g",
    ):
        assert unused_column not in plan


def test_deduplicates_sales_with_skewed_orders_and_colliding_natural_keys(
    staged, monkeypatch
):
    monkeypatch.setattr("starloom.warehouse.facts.CROWD", 3)
    item_keys = [
        ("a", "-1"),
        ("a-", "1"),
        ("a", "2"),
        ("a", "2"),
        ("b-", "1"),
        ("b", "-1"),
    ]
    item_keys += [("big", str(index % 3)) for index in range(7)]
    tables = make_clean_tables(
        orders=[
            (order_id, "c1", "created", "2024-03-01")
            for order_id in ("a", "a-", "b", "big")
        ],
        order_items=[
            (*key, "p1", "s1", None, str(price)) for price, key in enumerate(item_keys)
        ],
    )
    expected = plain_result(SALES, tables)
    assert len(expected) == 6
    assert_same_rows(
        StarBuilder(staged(tables)).stored_candidates().select(*SALE_COLUMNS), expected
    )


def test_foreign_key_auditor_counts_orphans_in_each_snapshot(published):
    auditor = ForeignKeyAuditor()
    valid_snapshot = published.snapshot()
    invalid_txn = Transaction(published, valid_snapshot)
    sales_count = valid_snapshot.read(SALES).count()
    invalid_txn.replace("dim_seller", valid_snapshot.read("dim_seller").limit(0))
    snapshots = (
        valid_snapshot,
        valid_snapshot,
        invalid_txn,
        invalid_txn,
        valid_snapshot,
    )
    assert sales_count and [*map(auditor.count_orphaned, snapshots)] == [
        0,
        0,
        sales_count,
        sales_count,
        0,
    ]


def test_surrogate_keys_compress_well_below_32_bytes_each(spark, store):
    row_count = 20_000
    keys_df = spark.range(row_count, numPartitions=1).select(
        surrogate_key(col("id")).alias("key")
    )
    with store.publish() as txn:
        stored_df = txn.replace("keys", keys_df)
    cleaned_df = (
        CleanTables(spark, lambda _: keys_df).cleaned_once(["orders"]).rows("orders")
    )
    for df in (stored_df, cleaned_df):
        ((file_size,),) = df.select("_metadata.file_size").distinct().collect()
        assert file_size < 22 * row_count

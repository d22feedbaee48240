"""Tests for the reconcile phase: job selection, input validation and table state after a failure."""

import time
from pathlib import Path

import pytest
from pyspark.sql.functions import col, java_method, lit, raise_error

from starloom.errors import ReconcileError
from starloom.reconcile.phase import build_outcome_report, run_reconcile
from tests.marketplace import make_clean_tables
from tests.support import to_sorted_tuples

FIRST_JOBS = ["customers", "sellers", "orders"]


def test_deduplicates_rows_after_normalization(staged):
    sellers = [
        ("s1", "01001", "São Paulo", " sp"),
        ("s1", "01001", "SAO PAULO\t", "SP"),
        ("s1 ", "01001", "sao paulo", "SP"),
        (None, None, None, "ZZ"),
        (None, None, " ", "S1"),
    ]
    assert to_sorted_tuples(
        staged(make_clean_tables(sellers=sellers)).reconciled("sellers")
    ) == [
        (1, "s1", "01001", "sao paulo", "SP", "sudeste", True),
        (3, "s1 ", "01001", "sao paulo", "SP", "sudeste", True),
        (4, None, None, "unknown", "ZZ", "unknown", True),
        (5, None, None, "", "XX", "unknown", False),
    ]


def test_accepts_both_spellings_of_product_length_columns(staged):
    tables = make_clean_tables()
    tables["stg_products"] = tables["stg_products"].rename_columns(
        {
            "product_name_length": "product_name_lenght",
            "product_description_lenght": "product_description_length",
        }
    )
    products_df = staged(tables).reconciled("products")
    assert to_sorted_tuples(
        products_df, "product_name_length", "product_description_length"
    ) == [(10, 100)]


def test_failed_job_preserves_existing_table_while_other_jobs_continue(store, staged):
    run_reconcile(store, staged(make_clean_tables()), FIRST_JOBS)
    tables = make_clean_tables(sellers=[], customers=[("c9", "u9"), ("c9", "u9")])
    tables["stg_orders"] = tables["stg_orders"].drop_columns(
        ["order_id", "order_status"]
    )
    invalid_tables = staged(tables)

    outcomes = run_reconcile(store, invalid_tables, FIRST_JOBS, fail_fast=False)

    assert to_sorted_tuples(
        build_outcome_report(outcomes, invalid_tables, store.snapshot())
    ) == [
        ("customers", "SUCCESS", 2, 1, 1),
        ("orders", "FAILED", None, None, None),
        ("sellers", "FAILED", None, None, None),
    ]
    assert "order_id, order_status" in str(outcomes[2].error)
    assert to_sorted_tuples(store.read("rcl_sellers"), "seller_id") == [("s1",)]
    assert "rcl_products" not in store.snapshot()


def test_fail_fast_publishes_only_jobs_before_failure(store, staged):
    with pytest.raises(ReconcileError, match="sellers"):
        run_reconcile(store, staged(make_clean_tables(sellers=[])), FIRST_JOBS)
    assert list(store.snapshot().tables) == ["rcl_customers"]
    assert not Path(store.root, "rcl_orders").exists()


def test_job_failure_cancels_subsequent_jobs(spark, store, staged):
    tables = staged(make_clean_tables())
    start_time = time.monotonic()
    failing_df = tables.rows("sellers").withColumn(
        "seller_id", raise_error("lost").cast("string")
    )
    sleep_expr = java_method(
        lit("java.lang.Thread"), lit("sleep"), lit(200).cast("long")
    )
    slow_df = spark.range(1000, numPartitions=1).select(
        col("id").alias("row_no"), sleep_expr.alias("nap")
    )
    with pytest.raises(ReconcileError, match="cleaning sellers failed"):
        run_reconcile(
            store,
            tables.with_rows({"sellers": failing_df, "orders": slow_df}),
            FIRST_JOBS,
        )
    assert list(store.snapshot().tables) == ["rcl_customers"]
    assert time.monotonic() - start_time < 150


def test_rejects_unknown_jobs_before_execution(store, staged):
    with pytest.raises(ValueError, match="vendors"):
        run_reconcile(store, staged(make_clean_tables()), ["sellers", "vendors"])
    assert store.snapshot().version == 0

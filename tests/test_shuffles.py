"""Tests for shuffles in the most expensive jobs when no table is small enough to broadcast."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5

from starloom.incremental.sales import classify_sale_changes
from starloom.models.demand import recommend_products
from starloom.operators.joins import KeyHashFilter
from starloom.quality.suites import build_weighted_sales_source
from starloom.reports.payments import allocate_payments
from starloom.sources.monthly import MonthPartitionedTable
from starloom.sources.scratch import materialize
from starloom.sources.store import Transaction
from starloom.warehouse import facts
from starloom.warehouse.load import load_table
from starloom.warehouse.star import SALES, FactDetail, StarBuilder
from tests.marketplace import make_clean_tables
from tests.support import record_calls, get_shuffles, to_sorted_tuples


@pytest.fixture
def star(staged, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return StarBuilder(staged(make_clean_tables()))


def test_fact_build_prunes_comments_and_shuffles_wide_rows_once(star):
    shuffled_columns = [
        columns for columns, _ in get_shuffles(star.stored_candidates())
    ]
    assert not any(
        "comment" in column for columns in shuffled_columns for column in columns
    )
    assert (
        sum({"price", "order_status"} <= columns for columns in shuffled_columns) == 1
    )


def test_payment_allocation_shuffles_items_once(star):
    allocated_df = allocate_payments(
        star.sales(), star.tables.reconciled("order_payments")
    )
    assert (
        sum("order_item_id" in columns for columns, _ in get_shuffles(allocated_df))
        == 1
    )


def test_recommendations_partition_customers_by_customer_key_or_salt(star):
    sales_df = materialize(star.sales())
    categories_df = sales_df.select(
        "product_natural_key", lit("books").alias("category")
    ).distinct()
    partition_keys = [
        key
        for columns, key in get_shuffles(recommend_products(sales_df, categories_df))
        if "customer_natural_key" in columns
    ]
    assert partition_keys and all(
        "customer_natural_key" in key or "salt" in key for key in partition_keys
    )


def test_small_order_filter_does_not_shuffle_items(spark, staged):
    orders_df = materialize(spark.range(1).select(lit("o1").alias("order_id")))
    items_df = staged(make_clean_tables()).about_orders(orders_df).rows("order_items")
    assert items_df.count() == 2 and not any(
        "price" in columns for columns, _ in get_shuffles(items_df)
    )


def test_items_are_shuffled_once_before_joining_orders(staged):
    sales_df = StarBuilder(staged(make_clean_tables())).stored_candidates()
    (item_columns,) = [
        columns for columns, _ in get_shuffles(sales_df) if "price" in columns
    ]
    assert not item_columns & {"order_status", "customer_natural_key", "payment_key"}


def test_loads_reuse_order_join_until_orders_change(staged):
    tables = staged(make_clean_tables()).remembering()
    sales_df = StarBuilder(tables).stored_candidates()
    assert not any("customer_id" in columns for columns, _ in get_shuffles(sales_df))
    assert sales_df.count() == 3
    filtered_tables = tables.with_rows(
        {"orders": tables.rows("orders").where("order_id = 'o2'")}
    )
    assert StarBuilder(filtered_tables).stored_candidates().count() == 1


def test_upsert_into_large_partition_does_not_shuffle_rows(spark, store, monkeypatch):
    def make_notes_df(start, end, note):
        ids_df = spark.range(start, end)
        return materialize(
            ids_df.selectExpr("id", "DATE'2024-03-01' AS day", f"'{note}' AS note")
        )

    table = MonthPartitionedTable("notes", ["id"], "day")
    with store.publish() as txn:
        table.replace(txn, make_notes_df(0, 20_000, "old"))
        write_calls = record_calls(monkeypatch, Transaction, "distribute")
        table.revise(
            txn, make_notes_df(19_998, 20_003, "new"), make_notes_df(0, 1, "old")
        )
    assert not any("note" in columns for columns, _ in get_shuffles(write_calls[0][2]))
    id_ranges_df = (
        store.read("notes").groupBy("note").agg(F.min("id"), F.max("id"), count("id"))
    )
    assert to_sorted_tuples(id_ranges_df) == [
        ("new", 19_998, 20_002, 5),
        ("old", 1, 19_997, 19_997),
    ]


def test_key_hash_filter_preserves_keys_on_hash_collision(spark):
    keys_df = spark.range(300_000).select(md5(col("id").cast("string")).alias("key"))
    hash_groups_df = keys_df.groupBy(F.hash("key")).agg(
        F.min("key").alias("a"), F.max("key").alias("b")
    )
    _, left_key, colliding_key = hash_groups_df.where("a != b").first()
    left_df = spark.createDataFrame(
        [(left_key,), ("both",), ("own",), (None,)], "key string"
    )
    right_df = spark.createDataFrame(
        [(colliding_key,), ("both",), (None,)], "key string"
    )
    hash_filter = KeyHashFilter(["key"], left_df, right_df)
    assert to_sorted_tuples(hash_filter.outside(left_df)) == [("own",)]
    assert to_sorted_tuples(hash_filter.lacking_key(left_df, right_df, ["key"])) == [
        (left_key,),
        ("own",),
    ]


def test_sales_quality_report_does_not_shuffle_unchecked_columns(star):
    source_df = build_weighted_sales_source(star.tables)
    unchecked_columns = {
        "price",
        "customer_city",
        "order_approved_at",
        "payment_value",
        "product_id",
    }
    assert not any(
        columns & unchecked_columns for columns, _ in get_shuffles(source_df)
    )
    assert to_sorted_tuples(source_df, "order_item_id", "matches") == [
        (1, 1),
        (1, 1),
        (2, 1),
    ]


def test_sales_with_attributes_get_surrogate_keys_after_shuffles(star, monkeypatch):
    join_calls = record_calls(monkeypatch, facts, "first_items")
    sales_df = star.sales(*FactDetail)
    items_df, headers_df, *_ = join_calls[0]
    assert set(to_sorted_tuples(items_df, "product_key", "seller_key")) == {("", "")}
    assert set(to_sorted_tuples(headers_df, "customer_key")) == {("",)}
    dimensions = ("product", "customer", "seller")
    surrogate_keys = tuple(
        star.dimension(f"dim_{dim}").first().surrogate_key for dim in dimensions
    )
    assert (
        to_sorted_tuples(sales_df, *[f"{dim}_key" for dim in dimensions])
        == [surrogate_keys] * 3
    )


@pytest.mark.parametrize(("crowd", "buyer_shuffles"), [(3, 1), (2, 2)])
def test_customers_are_reshuffled_only_for_skewed_keys(
    staged, configure, monkeypatch, crowd, buyer_shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("starloom.operators.joins.CROWD", crowd)
    get_table = staged(
        make_clean_tables(orders=[(order_id, "c1") for order_id in "abc"])
    ).rows
    headers_df = facts.sale_headers(get_table("orders"), get_table("customers"))
    assert (
        sum("order_id" not in columns for columns, _ in get_shuffles(headers_df))
        == buyer_shuffles
    )
    assert to_sorted_tuples(headers_df, "order_id", "customer_natural_key") == [
        (order_id, "u1") for order_id in "abc"
    ]


def test_change_detection_shuffles_each_snapshot_once(store, staged, configure):
    def publish_sales(load_date, *item_keys):
        tables = staged(
            make_clean_tables(order_items=[(*key, "p1", "s1") for key in item_keys])
        )
        with store.publish() as txn:
            for table in ("dim_customer", "dim_seller", SALES):
                load_table(txn, StarBuilder(tables, load_date), table)
        return store.snapshot()

    may, june = date(2024, 5, 1), date(2024, 6, 1)
    before = publish_sales(may, ("o1", "1"), ("o1", "2"))
    after = publish_sales(june, ("o1", "2"), ("o2", "1"))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    output_columns = (
        "natural_key",
        "change_type",
        "customer_valid_from",
        "seller_valid_from",
    )
    changes_df = classify_sale_changes(before, after).select(*output_columns)
    assert (
        sum(
            bool(columns & {"freight_value", "stored"})
            for columns, _ in get_shuffles(changes_df)
        )
        == 2
    )
    assert to_sorted_tuples(changes_df) == [
        ("o1-1", "removed", may, may),
        ("o1-2", "unchanged", june, june),
        ("o2-1", "inserted", june, june),
    ]


@pytest.mark.parametrize("most_sieved", [1, 20_000])
def test_order_filter_above_broadcast_threshold_adds_no_item_shuffle(
    spark, staged, configure, monkeypatch, most_sieved
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    monkeypatch.setattr("starloom.reconcile.tables._MOST_SIEVED_ORDERS", most_sieved)
    order_ids_df = spark.range(10_000).selectExpr(
        "if(id = 0, 'o1', md5(string(id))) AS order_id"
    )
    star = StarBuilder(staged(make_clean_tables())).about_orders(
        materialize(order_ids_df)
    )
    sales_df = star.stored_candidates()
    assert sum("price" in columns for columns, _ in get_shuffles(sales_df)) == 1
    assert to_sorted_tuples(sales_df, "natural_key") == [("o1-1",), ("o1-2",)]

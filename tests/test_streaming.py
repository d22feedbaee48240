"""Tests that streaming results are independent of batch boundaries, arrival order and crashes."""

from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.sources.tables import stream_table
from starloom.streaming import deliveries, monitors, orders, payments, reviews, sales
from starloom.warehouse import facts
from starloom.warehouse.star import open_star
from tests.marketplace import odd_tables, make_clean_tables
from tests.support import (
    CrashingStore,
    assert_same_rows,
    plain_result,
    record_calls,
    staging_table,
    to_sorted_tuples,
    unreadable,
    write_tables,
)

NUM_BATCHES = 3


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a runner that streams the shuffled edge case tables in batches and crashes the job twice."""

    def stage_batch(name, batch_index):
        table = odd_tables()[name]
        table_dir = tmp_path / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        batch_size = len(table) // NUM_BATCHES + 1
        pq.write_table(
            table.slice(batch_index * batch_size, batch_size),
            table_dir / f"{batch_index}.parquet",
        )
        return stream_table(spark, str(tmp_path), name, files_per_batch=1)

    def run_in_batches(job, *table_names):
        for batch_index, crash_after in enumerate([True, False]):
            with pytest.raises(StreamingQueryException, match="Crash"):
                job(
                    CrashingStore(store, after=crash_after),
                    *[stage_batch(n, batch_index) for n in table_names],
                )
        streams = [stage_batch(name, NUM_BATCHES - 1) for name in table_names]
        job(store, *streams)
        final_version = store.snapshot().version
        job(store, *streams)
        assert store.snapshot().version == final_version

    return run_in_batches


def expected(name):
    return plain_result(name, odd_tables())


def test_each_distinct_payment_is_appended_once(store, feed):
    feed(payments.reconcile_payments, "stg_order_payments")
    reconciled_df = store.read(payments.RECONCILED_PAYMENTS)
    assert_same_rows(reconciled_df, expected("stream_reconcile_payments"))


def test_upsert_keeps_latest_order_state(store, feed):
    feed(orders.track_order_states, "stg_orders")
    assert_same_rows(
        orders.read_order_states(store.snapshot()),
        expected("stream_order_status_upsert"),
    )


def test_earlier_item_row_replaces_stored_sale(spark, odd_dir, store, feed):
    star = open_star(spark, odd_dir)
    feed(partial(sales.enrich_sales, star=star), "stg_order_items")
    enriched_df = store.read(sales.LIVE_SALES).select(*sales.ENRICHED_COLUMNS)
    assert_same_rows(enriched_df, expected("stream_fact_enrichment"))
    quarantine_columns = ("natural_key", "quarantine_reason")
    quarantined_rows = to_sorted_tuples(
        store.read(sales.LIVE_QUARANTINE), *quarantine_columns
    )
    assert quarantined_rows == to_sorted_tuples(
        expected("fact_quarantine"), *quarantine_columns
    )


def test_items_are_buffered_until_orders_arrive(store, feed):
    feed(sales.total_daily_sales, "stg_order_items", "stg_orders")
    assert_same_rows(
        sales.read_daily_sales(store.snapshot()), expected("stream_daily_sales")
    )


def test_late_row_reads_only_partition_where_order_was_first_seen(
    spark, store, tmp_path
):
    arrival_times = [datetime(2024, month, 2) for month in (1, 2, 3, 9)]
    order_rows = [
        (f"o{arrived_at.month}", "c1", "created", str(arrived_at))
        for arrived_at in arrival_times[:3]
    ]
    item_rows = [
        (f"o{order_num}", str(n), "p1", "s1", None, "5")
        for n, order_num in enumerate([1, 2, 3, 2])
    ]
    items = staging_table("order_items", item_rows, arrival_times)

    def stage_batch(name, table):
        pq.write_to_dataset(table, tmp_path / f"{name}.parquet")
        return stream_table(spark, str(tmp_path), name)

    orders_stream = stage_batch(
        "orders", staging_table("orders", order_rows, arrival_times[:3])
    )
    sales.total_daily_sales(store, stage_batch("items", items[:3]), orders_stream)
    paths = [
        path for (path,) in to_sorted_tuples(store.snapshot().contents(), "folder")
    ]
    with unreadable(path for path in paths if path.endswith(("-01-01", "-03-01"))):
        sales.total_daily_sales(store, stage_batch("items", items[3:]), orders_stream)
    totals = to_sorted_tuples(
        sales.read_daily_sales(store.snapshot()),
        "purchase_date",
        "revenue",
        "order_count",
    )
    assert [row[1:] for row in totals] == [(5, 1), (10, 1), (5, 1)]


def test_orders_and_payments_match_regardless_of_arrival_order(store, feed):
    feed(payments.match_payments, "stg_orders", "stg_order_payments")
    matches_df = payments.read_payment_matches(store.snapshot())
    assert_same_rows(matches_df, expected("stream_order_payment_match"))


def test_late_reviews_are_written_to_separate_table(store, feed):
    feed(reviews.track_review_windows, "stg_order_reviews")
    expected_windows = expected("stream_review_windows")
    assert_same_rows(reviews.read_review_windows(store.snapshot()), expected_windows)
    windowed_late_count = sum(window["late_reviews"] for window in expected_windows)
    assert 7 * store.read(reviews.LATE_REVIEWS).count() == windowed_late_count > 0


def test_invalid_items_are_counted_and_quarantined_once(store, feed):
    feed(monitors.monitor_items, "stg_order_items")
    daily_metrics = expected("stream_dq_monitor")
    assert_same_rows(monitors.read_item_quality(store.snapshot()), daily_metrics)
    quarantined_df = store.read(monitors.QUARANTINED_ITEMS).where(
        "quarantine_reason is not null"
    )
    assert quarantined_df.count() == sum(row["bad_rows"] for row in daily_metrics)


def test_late_events_extend_and_merge_sessions(store, feed):
    feed(monitors.track_load_sessions, "checkpoint_log")
    sessions_df = monitors.read_load_sessions(store.snapshot())
    assert_same_rows(sessions_df, expected("stream_checkpoint_sessions"))


def test_streamed_sales_get_surrogate_keys_after_shuffles(
    spark, store, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", make_clean_tables())
    star = open_star(spark, data_dir)
    link_calls = record_calls(monkeypatch, facts, "link")
    sales.enrich_sales(store, stream_table(spark, data_dir, "stg_order_items"), star)
    assert to_sorted_tuples(link_calls[0][1], "natural_key", "surrogate_key") == [
        ("u1", "")
    ]
    dimensions = ("product", "customer", "seller")
    keys = tuple(
        star.dimension(f"dim_{dim}").first().surrogate_key for dim in dimensions
    )
    assert (
        to_sorted_tuples(
            store.read(sales.LIVE_SALES), *[f"{dim}_key" for dim in dimensions]
        )
        == [keys] * 3
    )

"""Check that incremental loads match full rebuilds and are idempotent."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from starloom.errors import LoadError
from starloom.incremental import sales
from starloom.incremental.catalogue import upsert_products
from starloom.incremental.history import merge_addresses
from starloom.incremental.schedule import scheduled_loads
from starloom.warehouse.dimensions import SELLER
from starloom.warehouse.load import load_sales
from starloom.warehouse.star import QUARANTINE, SALES, StarBuilder
from tests.marketplace import get_tables_as_of, make_clean_rows, make_clean_tables
from tests.support import (
    ARRIVAL_TIME,
    assert_same_rows,
    index_by_key,
    plain_result,
    read_tables,
    parametrize_job_runs,
    staging_table,
    to_sorted_tuples,
    unreadable,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def with_late_rows(tables, source_name, *late_rows):
    initial_rows = make_clean_rows()[source_name]
    arrival_times = [ARRIVAL_TIME] * len(initial_rows) + [datetime(2024, 5, 1)] * len(
        late_rows
    )
    table = staging_table(source_name, [*initial_rows, *late_rows], arrival_times)
    return tables | {f"stg_{source_name}": table}


@parametrize_job_runs("fact_incremental_upsert", ["odd_dir", "sample_dir"])
def test_incremental_upsert_matches_successive_full_rebuilds(run):
    tables, stored_sales, inserted_loads, changed_loads = (
        read_tables(run.data_dir),
        {},
        {},
        {},
    )
    for load_no, cutoff in enumerate([JANUARY, date(2024, 7, 1), date.max], 1):
        rebuilt_sales = index_by_key(
            plain_result(SALES, get_tables_as_of(tables, cutoff)), "natural_key"
        )
        inserted_loads = dict.fromkeys(rebuilt_sales, load_no) | inserted_loads
        changed_loads |= {
            key: load_no
            for key, sale in rebuilt_sales.items()
            if stored_sales.get(key) != sale
        }
        stored_sales = rebuilt_sales

    expected = [
        sale
        | {"inserted_load": inserted_loads[key], "changed_load": changed_loads[key]}
        for key, sale in stored_sales.items()
    ]
    assert to_sorted_tuples(run.rows) == to_sorted_tuples(expected, *run.rows[0])


@parametrize_job_runs("fact_month_backfill", ["odd_dir", "sample_dir"])
def test_backfill_matches_full_rebuild_for_each_month(run):
    sales_by_month = defaultdict(lambda: {"before": [], "after": []})
    for phase, cutoff in (("before", date(2024, 12, 1)), ("after", date.max)):
        for sale in plain_result(
            SALES, get_tables_as_of(read_tables(run.data_dir), cutoff)
        ):
            sales_by_month[sale["purchase_date"].replace(day=1)][phase].append(sale)
    expected = [
        {
            "purchase_month": month,
            **{f"rows_{phase}": len(rows) for phase, rows in snapshots.items()},
            **{
                f"revenue_{phase}": sum(r["price"] for r in rows)
                for phase, rows in snapshots.items()
            },
            "rewritten": to_sorted_tuples(snapshots["before"])
            != to_sorted_tuples(snapshots["after"]),
        }
        for month, snapshots in sales_by_month.items()
    ]
    assert_same_rows(run.rows, expected)


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(store, staged):
    orders = [
        ("o1", "c1", "delivered", "2023-03-01"),
        ("o2", "c2", "delivered", "2023-04-01"),
    ]
    tables = staged(
        with_late_rows(
            make_clean_tables(orders=orders), "order_reviews", ("r2", "o2", "1")
        )
    )
    initial_batch, late_batch = (
        tables.where(load.brings()) for load in scheduled_loads([JANUARY, MARCH])
    )
    with store.publish() as draft:
        load_sales(draft, StarBuilder(initial_batch))
    march_partition, april_partition = store.snapshot().folders(SALES)

    assert sales.backfill_months(store, StarBuilder(tables), late_batch) == [
        "2023-04-01"
    ]
    backfilled_snapshot = store.snapshot()
    assert march_partition in backfilled_snapshot.folders(SALES)
    assert april_partition not in backfilled_snapshot.folders(SALES)

    assert sales.backfill_months(store, StarBuilder(tables), late_batch) == []
    assert store.snapshot().version == backfilled_snapshot.version


def test_incremental_loads_do_not_read_or_rewrite_unaffected_partitions(store, staged):
    load_dates = [date(2024, 5, day) for day in range(2, 6)]
    arrival_times = [
        *[datetime(2023, month, 1) for month in range(1, 13)],
        datetime(2024, 5, 1),
    ]
    arrival_times += [
        datetime(load_date.year, load_date.month, load_date.day)
        for load_date in load_dates[:-1]
    ]
    orders = [(f"o{n}", "c1", "created", str(ts)) for n, ts in enumerate(arrival_times)]
    items = [(order[0], "1", "p1", "s1") for order in orders]
    tables = staged(
        make_clean_tables()
        | {"stg_orders": staging_table("orders", orders, arrival_times)}
        | {"stg_order_items": staging_table("order_items", items, arrival_times)}
    )
    initial_load, *incremental_loads = scheduled_loads(load_dates)
    with store.publish() as draft:
        load_sales(draft, StarBuilder(tables.where(initial_load.brings())))
    old_partitions = [
        folder for folder in store.snapshot().folders(SALES) if "=2023" in folder
    ]
    for load in incremental_loads:
        with unreadable(old_partitions), store.publish() as draft:
            cumulative_tables, batch = tables.where(load.knows()), tables.where(
                load.brings()
            )
            sales.merge_sales(
                draft, StarBuilder(cumulative_tables), batch, load.load_no
            )
    assert (
        store.snapshot().folders(SALES)[:-1] == old_partitions
        and len(old_partitions) == 12
    )
    assert store.read(SALES).count() == len(items)


def test_late_arriving_rows_release_quarantined_sale_and_set_default_payment(
    store, staged
):
    items = [("o1", "1", "p2", "s1"), ("o3", "1", "p1", "s1")]
    orders = [*make_clean_rows()["orders"], ("o3", "c1", "created", "2023-05-01")]
    tables = with_late_rows(
        make_clean_tables(order_items=items, orders=orders), "products", ("p2",)
    )
    tables = staged(with_late_rows(tables, "order_payments", ("another", "2", "pix")))
    first_load, second_load = scheduled_loads([JANUARY, MARCH])

    def merge(load):
        with store.publish() as draft:
            cumulative_tables = tables.where(load.knows())
            batch = tables.where(load.brings())
            sales.merge_sales(
                draft, StarBuilder(cumulative_tables), batch, load.load_no
            )
        columns = ("natural_key", "payment_type", "inserted_load", "changed_load")
        return to_sorted_tuples(store.read(SALES), *columns), to_sorted_tuples(
            store.read(QUARANTINE), "natural_key"
        )

    assert merge(first_load) == ([("o3-1", None, 1, 1)], [("o1-1",)])
    expected = ([("o1-1", "ticket", 2, 2), ("o3-1", "not_defined", 1, 2)], [])
    assert merge(second_load) == expected
    assert merge(second_load) == expected


def test_scd2_merge_keeps_one_version_per_load_date_with_address_change(store, staged):
    def merge(city, load_date):
        sellers_df = staged(
            make_clean_tables(sellers=[("s1", "01001", city, "SP")])
        ).rows("sellers")
        with store.publish() as draft:
            merge_addresses(draft, sellers_df, SELLER, load_date)
        return to_sorted_tuples(
            store.read("dim_seller"), "valid_from", "valid_to", "seller_city"
        )

    merge("Itú", JANUARY)
    assert merge("ITU ", FEBRUARY) == [(JANUARY, None, "itu")]
    for city in ("santos", "santos", "jau"):
        assert merge(city, MARCH) == [(JANUARY, MARCH, "itu"), (MARCH, None, city)]

    version = store.snapshot().version
    with pytest.raises(LoadError, match="valid_period"):
        merge("bauru", FEBRUARY)
    assert store.snapshot().version == version


def test_product_upsert_is_idempotent_and_preserves_surrogate_key(store, staged):
    def upsert(product, load_no):
        tables = staged(make_clean_tables(products=[product]))
        with store.publish() as draft:
            translation_df = tables.reconciled("product_category_translation")
            upsert_products(draft, tables.rows("products"), translation_df, load_no)
        (row,) = store.read("dim_product").collect()
        return row

    inserted = upsert(("p1", "livros", "1", "1", "1", "300.5"), 1)
    assert (inserted.product_weight_g, inserted.update_count) == (301, 0)
    updated = upsert(("p1", "livros"), 2)
    assert (updated.product_weight_g, updated.update_count, updated.changed_load) == (
        None,
        1,
        2,
    )
    assert updated.surrogate_key == inserted.surrogate_key
    assert upsert(("p1", "livros"), 2) == updated


def test_load_dates_must_be_increasing():
    with pytest.raises(ValueError, match="rise"):
        scheduled_loads([MARCH, JANUARY])

"""Incrementally update the sales fact to match a full rebuild, recomputing only affected orders.

A merge reads only the purchase-month partitions of those orders, and rewrites only the partitions
in which a sale actually changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from starloom.functions.arithmetic import money_sum
from starloom.functions.dates import month_start
from starloom.functions.payments import NOT_DEFINED
from starloom.operators.frames import any_column_differs, create_empty_df, union_all
from starloom.operators.joins import (
    KeyHashFilter,
    get_matched_stored_rows,
    null_safe_semi_join,
    lookup_join,
    with_stored_row,
)
from starloom.reconcile.tables import ORDER_SOURCES, CleanTables
from starloom.sources.monthly import list_month_partitions
from starloom.sources.scratch import materialize, materialize_densely
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.warehouse.dimensions import (
    NATURAL_KEY,
    PARTIES,
    build_payment_dimension,
    with_natural_key,
)
from starloom.warehouse.facts import (
    BUYER_PREFIX,
    QUARANTINE_REASON,
    SALE_COLUMNS,
    select_order_states,
    order_id_stem,
    filter_valid_order_ids,
)
from starloom.warehouse.load import DEFAULT_PAYMENT_LINKED
from starloom.warehouse.star import QUARANTINE, SALES, STORED_SALES, StarBuilder

MERGED_LOAD = "sales_merged_load"

_COMPARED_COLUMNS = (*SALE_COLUMNS, QUARANTINE_REASON)
_MONTH_COLUMN = "purchase_month"


def _may_introduce_default_payment(txn: Transaction, changed: CleanTables) -> bool:
    """Return whether this load may be the first to add the default payment dimension member.

    Sales without a payment link to that member. Sets ``DEFAULT_PAYMENT_LINKED`` when true.
    """
    payment_dim = build_payment_dimension(changed.rows("order_payments"))
    is_default = (col("payment_type") == NOT_DEFINED) & (
        col("payment_installments") == 0
    )
    if txn.marks.get(DEFAULT_PAYMENT_LINKED) or payment_dim.where(is_default).isEmpty():
        return False
    txn.marks[DEFAULT_PAYMENT_LINKED] = True
    return True


def _find_affected_orders(
    txn: Transaction, current: CleanTables, changed: CleanTables
) -> DataFrame:
    """Return the ``order_id``s whose sales the ``changed`` rows may insert, update or delete."""
    affected = [changed.rows(name) for name in ORDER_SOURCES]
    affected.append(
        null_safe_semi_join(
            current.rows("orders"), changed.rows("customers"), ["customer_id"]
        )
    )
    for role in ("product", "seller"):
        key = f"{role}_natural_key"
        changed_members = with_natural_key(changed.rows(f"{role}s"), f"{role}_id")
        if not changed_members.isEmpty():
            quarantined = txn.read(QUARANTINE)
            affected.append(
                null_safe_semi_join(
                    quarantined,
                    changed_members.withColumnRenamed(NATURAL_KEY, key),
                    [key],
                )
            )
    if _may_introduce_default_payment(txn, changed):
        affected += [
            txn.read(name).where(isnull("payment_key")) for name in STORED_SALES.names
        ]
    return filter_valid_order_ids(
        union_all(df.select("order_id") for df in affected)
    ).distinct()


def _diff_sales(sales: DataFrame, stored: DataFrame) -> DataFrame:
    # A fact table written by a full load has no load number columns yet.
    stored = union_all(
        [
            stored,
            create_empty_df(sales.sparkSession, "inserted_load int, changed_load int"),
        ]
    )
    joined = with_stored_row(sales, stored, [NATURAL_KEY], "full")
    return materialize_densely(
        joined.where(any_column_differs((*_COMPARED_COLUMNS, BUYER_PREFIX), "stored"))
    )


def _compute_changes(
    txn: Transaction, builder: StarBuilder, changed: CleanTables | None
) -> DataFrame:
    """Return the inserted, updated and deleted sales, each with its previous row as ``stored``."""
    if changed is None:
        txn.marks.pop(DEFAULT_PAYMENT_LINKED, None)
        stored = union_all(map(txn.read, STORED_SALES.names))
        return _diff_sales(builder.stored_candidates(), stored)
    orders = materialize(_find_affected_orders(txn, builder.tables, changed))
    builder = builder.about_orders(orders)
    sales = materialize_densely(builder.stored_candidates())
    # A stored sale's purchase date comes from one of its order's rows, current or retracted.
    states = union_all(
        select_order_states(tables.rows("orders"))
        for tables in (builder.tables, changed)
    )
    stored_in_months = STORED_SALES.read(
        txn, list_month_partitions(states, "purchase_date")
    )
    # Most orders in a load are new, so their sales have no stored rows to diff against.
    key_filter = KeyHashFilter([order_id_stem()], stored_in_months, orders)
    stored = null_safe_semi_join(
        key_filter.inside(stored_in_months), key_filter.inside(orders), ["order_id"]
    )
    return union_all(
        [_diff_sales(key_filter.inside(sales), stored), key_filter.outside(sales)]
    )


def _version_at_first_load(role: str) -> Column:
    """Return the surrogate key, preserving the address version a sale entered the fact with."""
    same_member = col(f"{role}_natural_key") == col(f"stored.{role}_natural_key")
    keep_stored_key = same_member & isnull(f"stored.{QUARANTINE_REASON}")
    return when(keep_stored_key, col(f"stored.{role}_key")).otherwise(
        col(f"{role}_key")
    )


def _apply_changes(txn: Transaction, changes: DataFrame) -> DataFrame:
    """Rewrite the month partitions affected by ``changes`` and return the applied changes."""
    foreign_keys = {
        f"{party.name}_key": _version_at_first_load(party.name) for party in PARTIES
    }
    changes = changes.withColumns(foreign_keys)
    upserts = changes.where(isnotnull("order_id")).drop("stored")
    STORED_SALES.revise(txn, upserts, get_matched_stored_rows(changes))
    return changes


def merge_sales(
    txn: Transaction, builder: StarBuilder, changed: CleanTables | None, load_no: int
) -> None:
    """Merge one load into the fact and quarantine tables, skipping it if already merged.

    ``builder`` covers all current rows, and ``changed`` holds those that this load added or
    retracted; if it is ``None``, every order is compared. Items are deferred until their order and
    customer exist, and quarantined until their product and seller do. Each sale records the loads
    that inserted it and last updated it.
    """
    current_load = when(isnull(QUARANTINE_REASON), lit(load_no))
    if SALES not in txn:
        audit_columns = {"inserted_load": current_load, "changed_load": current_load}
        STORED_SALES.replace(
            txn, builder.stored_candidates().withColumns(audit_columns)
        )
        _may_introduce_default_payment(txn, builder.tables)
    elif load_no > txn.marks.get(MERGED_LOAD, 0):
        is_changed = any_column_differs(_COMPARED_COLUMNS, "stored")
        audit_columns = {
            "inserted_load": coalesce("stored.inserted_load", current_load),
            "changed_load": when(is_changed, current_load).otherwise(
                col("stored.changed_load")
            ),
        }
        _apply_changes(
            txn, _compute_changes(txn, builder, changed).withColumns(audit_columns)
        )
    else:
        return
    txn.marks[MERGED_LOAD] = load_no


def backfill_months(
    store: TableStore, builder: StarBuilder, late: CleanTables
) -> list[str]:
    """Merge late-arriving rows into the fact table and return the months whose sales changed.

    Files in all other month partitions are untouched; repeating a backfill rewrites nothing.
    """
    with store.publish() as txn:
        changes = _apply_changes(txn, _compute_changes(txn, builder, late)).where(
            any_column_differs(_COMPARED_COLUMNS, "stored")
        )
    new_and_old_rows = union_all(
        [changes.drop("stored"), get_matched_stored_rows(changes)]
    )
    fact_rows = new_and_old_rows.where(
        isnotnull("order_id") & isnull(QUARANTINE_REASON)
    )
    return list_month_partitions(fact_rows, "purchase_date")


def classify_sale_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return every sale in either snapshot with its latest values and its ``change_type``.

    ``customer_valid_from`` and ``seller_valid_from`` identify the address versions it links to.
    """
    columns = [*SALE_COLUMNS, *[f"{party.name}_key" for party in PARTIES]]
    current, previous = (
        snapshot.read(SALES).select(*columns) for snapshot in (after, before)
    )
    is_removed = isnull("order_id")
    change_type = (
        when(isnull("stored"), "inserted")
        .when(is_removed, "removed")
        .when(any_column_differs(SALE_COLUMNS, "stored"), "updated")
        .otherwise("unchanged")
    )
    latest_values = [
        when(is_removed, col(f"stored.{name}")).otherwise(col(name)).alias(name)
        for name in columns
    ]
    sales = with_stored_row(current, previous, [NATURAL_KEY], "full").select(
        change_type.alias("change_type"), is_removed.alias("_gone"), *latest_values
    )
    # Join the dimension versions last, so those joins shuffle only the selected side of each sale.
    for party in PARTIES:
        key, valid_from_column = f"{party.name}_key", f"{party.name}_valid_from"
        versions = union_all(
            snapshot.read(party.dimension)
            .select("surrogate_key", lit(removed), "valid_from")
            .toDF(key, "_gone", valid_from_column)
            for snapshot, removed in ((after, False), (before, True))
        )
        sales = lookup_join(sales, versions, [key, "_gone"]).drop(key)
    return sales.drop("_gone")


def compare_months(
    before: DataFrame, after: DataFrame, rewritten_months: list[str]
) -> DataFrame:
    """Compare monthly row counts and revenue between two versions of the fact table."""
    is_after = col("is_after")
    month = month_start("purchase_date").alias(_MONTH_COLUMN)
    combined = union_all(
        sales.select(month, "price", lit(flag).alias("is_after"))
        for sales, flag in ((before, False), (after, True))
    )
    return combined.groupBy(_MONTH_COLUMN).agg(
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        money_sum(when(~is_after, col("price"))).alias("revenue_before"),
        money_sum(when(is_after, col("price"))).alias("revenue_after"),
        col(_MONTH_COLUMN).cast("string").isin(rewritten_months).alias("rewritten"),
    )

"""Streaming upserts of each order's current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, struct

from starloom.operators.dedup import ROW_NO
from starloom.reconcile.recipes import ARRIVED_AT, clean
from starloom.sources.monthly import MonthPartitionedTable
from starloom.sources.store import Snapshot, TableStore
from starloom.streaming.runner import PARTITION_DATE, aggregate_by_key, publish_batches
from starloom.warehouse.facts import filter_valid_order_ids

ORDER_STATES = MonthPartitionedTable("live_order_states", ["order_id"], PARTITION_DATE)

_MILESTONES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
# The first two columns are the sort key for an order's states.
_STATE_COLUMNS = (
    "progress_at",
    ROW_NO,
    "order_status",
    "order_delivered_customer_date",
)


def track_order_states(store: TableStore, staged_orders: DataFrame) -> None:
    """Upsert the latest state of each order into ``ORDER_STATES``.

    States are ranked by their latest milestone, so a late, stale state never replaces a newer one.
    """
    states = filter_valid_order_ids(clean("orders", staged_orders)).withColumn(
        "progress_at", greatest(*_MILESTONES)
    )
    records = states.select("order_id", ARRIVED_AT, *_STATE_COLUMNS).dropDuplicates(
        [ROW_NO]
    )
    latest_state = F.max(struct(*_STATE_COLUMNS)).alias("furthest")
    record_count = count("*").alias("records_seen")
    current_states = aggregate_by_key(
        records, "order_id", ARRIVED_AT, latest_state, record_count
    )
    updates = current_states.select(
        "order_id", PARTITION_DATE, "furthest.*", "records_seen"
    )
    publish_batches(updates, store, ORDER_STATES.name, ORDER_STATES.revise)


def read_order_states(snapshot: Snapshot) -> DataFrame:
    """Return each order's latest state and record count."""
    return snapshot.read(ORDER_STATES.name).select(
        *("order_id", ROW_NO, "order_status", "progress_at"),
        *("order_delivered_customer_date", "records_seen"),
    )

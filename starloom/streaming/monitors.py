"""Load monitoring: data quality checks on incoming items and checkpoint stall detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from starloom.functions.dates import timestamp_to_seconds
from starloom.operators.dedup import ROW_NO
from starloom.operators.frames import union_all
from starloom.operators.joins import lacking_key
from starloom.reconcile.recipes import ARRIVED_AT, clean
from starloom.sources.monthly import MonthPartitionedTable
from starloom.sources.scratch import materialize
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.staging.checkpoints import CREATED, RUNNING
from starloom.streaming.runner import (
    PARTITION_DATE,
    add_to_totals,
    aggregate_by_key,
    publish_batches,
    publish_partitioned_batches,
)
from starloom.warehouse.facts import QUARANTINE_REASON, concat_failed_checks

ITEM_QUALITY = "live_item_quality"
QUARANTINED_ITEMS = "live_item_quarantine"
SEEN_ITEMS = "live_item_row_nos"
LOAD_SESSIONS = MonthPartitionedTable(
    "live_load_sessions", ["checkpoint_id"], PARTITION_DATE
)

_ITEM_CHECKS = ("missing_keys", "missing_amounts", "negative_amounts")


def _build_item_checks() -> dict[str, Column]:
    has_keys = isnotnull("order_item_id")
    for name in ("order_id", "product_id", "seller_id"):
        has_keys &= col(name) != ""
    return {
        "missing_keys": ~has_keys.eqNullSafe(True),
        "missing_amounts": isnull("price") | isnull("freight_value"),
        "negative_amounts": least("price", "freight_value") < 0,
    }


def _record_item_quality(draft: Transaction, items: DataFrame) -> None:
    is_invalid = isnotnull(QUARANTINE_REASON)
    draft.append(QUARANTINED_ITEMS, items.where(is_invalid).drop(*_ITEM_CHECKS))
    new_rows = items.select("arrival_date", ROW_NO).distinct()
    if SEEN_ITEMS in draft:
        # Row numbers mostly increase, so this range filter lets Parquet skip nearly all older files.
        min_row_no, max_row_no = items.agg(F.min(ROW_NO), F.max(ROW_NO)).first()
        seen_in_range = draft.read(SEEN_ITEMS).where(
            col(ROW_NO).between(min_row_no, max_row_no)
        )
        new_rows = lacking_key(new_rows, seen_in_range, [ROW_NO])
    first_seen = draft.append(SEEN_ITEMS, new_rows).select(
        "arrival_date", lit(True).alias("is_first")
    )
    row_count = count(ROW_NO)
    first_seen_count = count("is_first")
    daily_counts = (
        union_all([items, first_seen])
        .groupBy("arrival_date")
        .agg(
            row_count.alias("row_count"),
            (row_count - first_seen_count).alias("replayed_rows"),
            *[count_if(check).alias(check) for check in _ITEM_CHECKS],
            count_if(is_invalid).alias("bad_rows"),
        )
    )
    add_to_totals(draft, ITEM_QUALITY, daily_counts, "arrival_date")


def monitor_items(store: TableStore, staged_items: DataFrame) -> None:
    """Count invalid and replayed item rows per arrival date, and quarantine the invalid ones."""
    items = (
        clean("order_items", staged_items)
        .withColumns(
            {"arrival_date": col(ARRIVED_AT).cast("date"), **_build_item_checks()}
        )
        .withColumn(
            QUARANTINE_REASON,
            concat_failed_checks({check: col(check) for check in _ITEM_CHECKS}),
        )
    )
    publish_batches(items, store, ITEM_QUALITY, _record_item_quality)


def read_item_quality(snapshot: Snapshot) -> DataFrame:
    """Return daily quality counts, with a WARNING status for missing keys or replayed rows."""
    has_warning = (col("missing_keys") > 0) | (col("replayed_rows") > 0)
    status = when(has_warning, "WARNING").otherwise("OK")
    return snapshot.read(ITEM_QUALITY).withColumn("status", status)


def _merge_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    merged = sessions.groupBy(
        "checkpoint_id", PARTITION_DATE, group_key.alias("_together")
    ).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("entry_count").alias("entry_count"),
        F.min("lowest_row").alias("lowest_row"),
        F.max("highest_row").alias("highest_row"),
        F.max("last_entry").alias("last_entry"),
    )
    return merged.drop("_together")


def track_load_sessions(
    store: TableStore, log: DataFrame, gap: timedelta = timedelta(seconds=300)
) -> None:
    """Sessionize each checkpoint's log entries; inactivity longer than ``gap`` ends a session.

    Entries are pre-aggregated into time buckets of length ``gap``, which can't span two sessions.
    A checkpoint's window partition thus grows with its lifetime rather than its entry count. A
    late entry may extend a stored session or merge two of them.
    """
    event_time = coalesce("updated_at", "created_at")
    last_row = col("last_row_extracted").cast("bigint")
    entries = log.select(
        "checkpoint_id",
        "event_no",
        "status",
        event_time.alias("time"),
        last_row.alias("rows"),
    )
    time_bucket = floor(
        timestamp_to_seconds(col("session_start")) / int(gap.total_seconds())
    )
    window = Window.partitionBy("checkpoint_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("session_start") > previous_end + lit(gap)

    def upsert_sessions(draft: Transaction, batch_df: DataFrame) -> None:
        single_entry_sessions = batch_df.select(
            "checkpoint_id",
            PARTITION_DATE,
            *[col("time").alias(name) for name in ("session_start", "session_end")],
            lit(1).alias("entry_count"),
            *[col("rows").alias(name) for name in ("lowest_row", "highest_row")],
            struct("event_no", "status").alias("last_entry"),
        )
        partial_sessions = materialize(
            _merge_sessions(single_entry_sessions, time_bucket)
        )
        numbered_sessions = (
            LOAD_SESSIONS.matching(draft, partial_sessions)
            .unionByName(partial_sessions)
            .withColumn("after_pause", exceeds_gap)
            .withColumn("pauses", count_if("after_pause").over(window))
        )
        LOAD_SESSIONS.revise(
            draft, materialize(_merge_sessions(numbered_sessions, col("pauses")))
        )

    partition_dates = aggregate_by_key(entries, "checkpoint_id", "time")
    publish_partitioned_batches(
        entries.dropDuplicates(),
        partition_dates,
        store,
        LOAD_SESSIONS.name,
        upsert_sessions,
    )


def read_load_sessions(snapshot: Snapshot) -> DataFrame:
    """Return each session's progress, flagged as stalled if it ends before the load finishes."""
    status = col("last_entry.status")
    return snapshot.read(LOAD_SESSIONS.name).select(
        *("checkpoint_id", "session_start", "session_end", "entry_count"),
        (col("highest_row") - col("lowest_row")).alias("rows_advanced"),
        status.alias("last_status"),
        status.isin(CREATED, RUNNING).alias("stalled"),
    )

"""Streaming jobs that clean payments and match them to orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from starloom.functions.arithmetic import MONEY_TOTAL, zero_if_null
from starloom.functions.dates import timestamp_to_seconds
from starloom.operators.frames import explode_structs, named_struct, union_all
from starloom.operators.joins import lookup_join
from starloom.reconcile.recipes import ARRIVED_AT, clean
from starloom.sources.monthly import MonthPartitionedTable
from starloom.sources.registry import SOURCES
from starloom.sources.scratch import materialize
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.streaming.runner import (
    PARTITION_DATE,
    deduplicate_stream,
    aggregate_by_key,
    publish_batches,
    publish_partitioned_batches,
)
from starloom.warehouse.facts import filter_valid_order_ids

RECONCILED_PAYMENTS = "live_order_payments"
PAYMENT_MATCHES = MonthPartitionedTable(
    "live_payment_matches", ["order_id"], PARTITION_DATE
)
PAYMENT_ARRIVALS = MonthPartitionedTable(
    "live_payment_arrivals", ["order_id"], PARTITION_DATE
)

_PAYMENT_COLUMNS = SOURCES["order_payments"].columns
_LAST_MICROSECOND = timedelta(microseconds=999_999)


def reconcile_payments(store: TableStore, staged_payments: DataFrame) -> None:
    """Clean and deduplicate payments, appending each to ``RECONCILED_PAYMENTS`` on first arrival."""
    payments = deduplicate_stream(
        clean("order_payments", staged_payments).select(*_PAYMENT_COLUMNS)
    )

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(RECONCILED_PAYMENTS, batch_df)

    publish_batches(payments, store, RECONCILED_PAYMENTS, append_batch)


def _compute_match_intervals(arrivals: DataFrame, period_seconds: int) -> DataFrame:
    """Compute the range of purchase times for which each payment arrival is on time.

    Time is bucketed into periods as long as the deadline. A range covers the end of one period,
    the start of the next, or both; ``low`` and ``high`` are offsets in seconds within the period.
    """
    earliest = (
        timestamp_to_seconds(col(ARRIVED_AT) + lit(_LAST_MICROSECOND)) - period_seconds
    )
    latest = timestamp_to_seconds(col(ARRIVED_AT))
    periods = sequence(floor(earliest / period_seconds), floor(latest / period_seconds))
    period_start = col("period") * period_seconds
    return arrivals.withColumn("period", explode(periods)).withColumns(
        {
            "low": greatest(earliest - period_start, lit(0)),
            "high": least(latest - period_start, lit(period_seconds - 1)),
        }
    )


def _compute_payment_deltas(intervals: DataFrame, period_seconds: int) -> DataFrame:
    """Return count and amount deltas at each distinct payment's bounds, for a reverse running sum."""
    at_period_start = col("low") == 0
    head_end = coalesce(F.max(when(at_period_start, col("high"))), lit(-1))
    tail_start = coalesce(
        F.min(when(~at_period_start, col("low"))), lit(period_seconds)
    )
    bounds = intervals.groupBy(*_PAYMENT_COLUMNS, "period").agg(
        head_end.alias("head_end"), greatest(tail_start - 1, head_end).alias("gap_end")
    )

    def build_delta(second: Column | int, sign: int) -> Column:
        return named_struct(
            second=second, payments=sign, amount=sign * zero_if_null("payment_value")
        )

    deltas = [
        build_delta(period_seconds, 1),
        build_delta(col("gap_end"), -1),
        build_delta(col("head_end"), 1),
    ]
    return bounds.select("order_id", "period", explode_structs(deltas))


def match_on_time_payments(
    purchases: DataFrame, arrivals: DataFrame, deadline: timedelta
) -> DataFrame:
    """Aggregate distinct payments received by the deadline, per ``order_id`` and ``purchased_at``.

    A join would be quadratic for an order with many purchase times and payments, so this uses
    running sums over their union. A window partition holds at most one row per second of a period.
    """
    period_seconds = int(deadline.total_seconds())
    intervals = _compute_match_intervals(arrivals, period_seconds)
    purchase_time = timestamp_to_seconds(col("purchased_at"))
    events = [
        purchases.withColumns(
            {
                "period": floor(purchase_time / period_seconds),
                "second": purchase_time % period_seconds,
            }
        ),
        intervals.select("order_id", "period", col("high").alias("second"), ARRIVED_AT),
        _compute_payment_deltas(intervals, period_seconds),
    ]
    timeline = (
        union_all(events)
        .groupBy("order_id", "period", "second")
        .agg(
            *[F.min(name).alias(name) for name in ("purchased_at", ARRIVED_AT)],
            *[F.sum(name).alias(name) for name in ("payments", "amount")],
        )
    )
    reverse_window = Window.partitionBy("order_id", "period").orderBy(desc("second"))
    payment_count = zero_if_null(F.sum("payments").over(reverse_window))
    return timeline.select(
        "order_id",
        "purchased_at",
        payment_count.alias("payment_count"),
        zero_if_null(F.sum("amount").over(reverse_window))
        .cast(MONEY_TOTAL)
        .alias("paid"),
        when(payment_count > 0, F.min(ARRIVED_AT).over(reverse_window)).alias(
            "first_payment_at"
        ),
        (payment_count == 0).alias("unpaid"),
    ).where(isnotnull("purchased_at"))


def match_payments(
    store: TableStore,
    staged_orders: DataFrame,
    staged_payments: DataFrame,
    deadline: timedelta = timedelta(days=7),
) -> None:
    """Upsert each purchase's on-time payment totals into ``PAYMENT_MATCHES``.

    Either the order or its payment may arrive first. Each batch recomputes only affected orders.
    """
    purchased_at = col("order_purchase_timestamp")
    purchases = clean("orders", staged_orders).where(purchased_at.isNotNull())
    streams = [
        purchases.select("order_id", purchased_at.alias("purchased_at"), ARRIVED_AT),
        clean("order_payments", staged_payments).select(*_PAYMENT_COLUMNS, ARRIVED_AT),
    ]
    events = filter_valid_order_ids(union_all(streams))

    def upsert_matches(txn: Transaction, batch_df: DataFrame) -> None:
        def union_stored(table: MonthPartitionedTable, df: DataFrame) -> DataFrame:
            return df.unionByName(table.matching(txn, batch_df).select(*df.columns))

        new_purchases = batch_df.where(isnotnull("purchased_at")).select(
            "order_id", "purchased_at"
        )
        new_payments = batch_df.where(isnull("purchased_at")).drop("purchased_at")
        matches = match_on_time_payments(
            union_stored(PAYMENT_MATCHES, new_purchases),
            union_stored(PAYMENT_ARRIVALS, new_payments),
            deadline,
        )
        partition_dates = batch_df.select("order_id", PARTITION_DATE).distinct()
        PAYMENT_MATCHES.revise(
            txn, materialize(lookup_join(matches, partition_dates, ["order_id"]))
        )
        PAYMENT_ARRIVALS.append(txn, new_payments.distinct())

    partition_dates = aggregate_by_key(events, "order_id", ARRIVED_AT)
    publish_partitioned_batches(
        events, partition_dates, store, PAYMENT_MATCHES.name, upsert_matches
    )


def read_payment_matches(snapshot: Snapshot) -> DataFrame:
    """Return the on-time payment totals for each purchase."""
    return snapshot.read(PAYMENT_MATCHES.name).drop(PARTITION_DATE)

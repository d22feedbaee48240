"""Sliding-window aggregation of review scores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
    window,
)

from starloom.functions.arithmetic import ratio
from starloom.functions.dates import seconds_between
from starloom.operators.dedup import ROW_NO, keep_first
from starloom.operators.frames import named_struct
from starloom.reconcile.recipes import ARRIVED_AT, clean
from starloom.sources.monthly import MonthPartitionedTable
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.streaming.runner import add_to_totals, publish_batches, upsert_first_rows

REVIEW_WINDOWS = "live_review_windows"
ON_TIME_REVIEWS = "live_timely_reviews"
LATE_REVIEWS = "live_late_reviews"

_EVENT_TIME = "review_answer_timestamp"
_KEY = ["review_digest"]
_REVIEWS = MonthPartitionedTable(
    ON_TIME_REVIEWS, _KEY, "answer_date", LATE_REVIEWS, reason="seconds_late"
)
_COUNTS = ("review_count", "low_reviews", "score_sum", "late_reviews")


def _counts(is_late: Column, sign: int) -> Column:
    """Return a review's signed deltas to its window totals; they are null if ``is_late`` is null."""
    on_time_delta = sign * (~is_late).cast("bigint")
    score = col("review_score")
    return named_struct(
        review_count=on_time_delta,
        low_reviews=on_time_delta * (score <= 2).cast("bigint"),
        score_sum=on_time_delta * score,
        late_reviews=sign * is_late.cast("bigint"),
    )


def track_review_windows(
    store: TableStore,
    staged_reviews: DataFrame,
    window_days: int = 7,
    allowed_delay: timedelta = timedelta(days=7),
) -> None:
    """Aggregate distinct reviews by answer time over windows that slide by one day.

    A review whose earliest arrival exceeds ``allowed_delay`` goes to ``LATE_REVIEWS`` and counts
    only as late. If a duplicate with an earlier arrival time is processed afterwards, the review
    is reclassified and its window totals are corrected.
    """
    cleaned = clean("order_reviews", staged_reviews).drop(ROW_NO)
    content = struct(*cleaned.drop(ARRIVED_AT).columns)
    valid_reviews = cleaned.where(
        col("review_score_valid_flag") & isnotnull(_EVENT_TIME)
    )
    arrived_at = col(ARRIVED_AT)
    deadline = col(_EVENT_TIME) + lit(allowed_delay)
    reviews = valid_reviews.withColumns(
        {
            "review_digest": sha2(to_json(content), 256),
            "answer_date": col(_EVENT_TIME).cast("date"),
            "seconds_late": when(
                arrived_at > deadline, seconds_between(deadline, arrived_at)
            ),
        }
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNTS]

    def update_windows(txn: Transaction, batch_df: DataFrame) -> None:
        earliest_reviews = keep_first(batch_df, _KEY, [ARRIVED_AT])
        upserted = upsert_first_rows(txn, _REVIEWS, earliest_reviews, ARRIVED_AT)
        was_late = when(isnotnull("stored"), isnotnull("stored.seconds_late"))
        deltas = inline(
            array(_counts(isnotnull("seconds_late"), 1), _counts(was_late, -1))
        )
        day_start = col("answer_date").cast("timestamp_ntz").alias("day")
        daily_deltas = upserted.select(day_start, deltas).groupBy("day").agg(*sum_exprs)
        windowed = daily_deltas.select(
            window("day", f"{window_days} days", "1 day"), *_COUNTS
        )
        window_start = col("window.start").cast("date").alias("window_start")
        add_to_totals(
            txn, REVIEW_WINDOWS, windowed.select(window_start, *_COUNTS), "window_start"
        )

    publish_batches(reviews, store, REVIEW_WINDOWS, update_windows)


def read_review_windows(snapshot: Snapshot) -> DataFrame:
    """Return each window's on-time metrics (count, low-score count, mean score) and late count."""
    mean_score = ratio(col("score_sum"), col("review_count")).alias("mean_score")
    return snapshot.read(REVIEW_WINDOWS).select(
        "window_start", "review_count", "low_reviews", mean_score, "late_reviews"
    )

"""Streaming ingestion of deliveries into staging tables.

Each micro-batch runs the staging phase once. Its rows and checkpoints are committed atomically, so
replaying a batch after a restart is idempotent: its files are already marked as completed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from starloom.sources.deliveries import DeliveryTable
from starloom.sources.store import TableStore
from starloom.staging.phase import run_staging
from starloom.streaming.runner import process_available_batches


def stage_arrivals(
    store: TableStore, deliveries: DataFrame, sources: Collection[str] | None = None
) -> None:
    """Stage a stream of delivery rows, resuming from the job's last checkpoint.

    A file name used by a delivery from an unselected source remains reserved in later batches, so
    the result is independent of batch size.
    """

    def stage_batch(batch_df: DataFrame, _batch_id: int) -> None:
        run_staging(store, DeliveryTable(batch_df), sources, fail_fast=False)

    # Checkpoint each source selection separately, so that one doesn't skip another's files.
    process_available_batches(
        deliveries,
        store,
        "-".join(["staged_rows", *sorted(sources or [])]),
        stage_batch,
    )

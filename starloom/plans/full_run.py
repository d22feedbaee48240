"""Full load pipeline: staging, reconciliation, star schema load, quality reports and scores."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from starloom.quality.scores import read_reports, score_reports, write_summary
from starloom.quality.suites import report_name
from starloom.reconcile.phase import run_reconcile
from starloom.reconcile.tables import CleanTables
from starloom.sources.deliveries import Deliveries
from starloom.sources.registry import SOURCES
from starloom.sources.store import TableStore
from starloom.staging.phase import CHECKPOINT_LOG, CLAIMS, mark_corrected, run_staging
from starloom.warehouse.phase import load_warehouse
from starloom.warehouse.star import DEFAULT_LOAD_DATE, STAR_TABLES

log = logging.getLogger(__name__)


def reset_staging_and_reconciled(store: TableStore) -> None:
    """Drop the staging tables, checkpoints and reconciled tables, keeping the star schema."""
    with store.publish() as draft:
        draft.drop([CHECKPOINT_LOG, CLAIMS])
        for source in SOURCES.values():
            draft.drop([source.staging_table, source.reconciled_table])
        mark_corrected(draft, SOURCES)


def summarize_quality(store: TableStore) -> DataFrame:
    """Score the six published JSON reports, and publish the scores as a table and as CSV."""
    with store.publish() as draft:
        folders = [
            folder
            for table in STAR_TABLES
            for folder in draft.folders(report_name(table))
        ]
        reports = read_reports(store.spark, folders)
        file_name = concat("job_name", lit(".json")).alias("file_name")
        # There is only one report per table, so the summary fits in a single file.
        summary = score_reports(reports).select(file_name, "*").coalesce(1)
        return write_summary(draft, summary.sortWithinPartitions("file_name"))


def run_full_load(
    store: TableStore,
    deliveries: Deliveries,
    load_date: date = DEFAULT_LOAD_DATE,
    reset: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Run all phases in order and return the quality scores. A failed phase aborts the run.

    With ``reset``, previously staged data is discarded. Without it, completed files are skipped
    and their rows kept. A file that can't be staged is reported as a warning. In ``strict`` mode
    it fails the run instead, as does any sale that would be quarantined.
    """
    if reset:
        reset_staging_and_reconciled(store)
    log.info("staging deliveries")
    run_staging(store, deliveries, fail_fast=strict)
    log.info("reconciling staged rows")
    run_reconcile(store, CleanTables.from_staging(store.spark, store.snapshot().read))
    log.info("loading the warehouse")
    load_warehouse(
        store, CleanTables.from_reconciled(store.snapshot()), load_date, strict
    )
    log.info("scoring quality reports")
    return summarize_quality(store)

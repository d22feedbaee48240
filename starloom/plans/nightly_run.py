"""Nightly incremental load: merge new deliveries into every layer.

Each phase commits its tables together with a watermark that records how much of the upstream
phase it has processed. A failed run can safely be rerun: completed phases are no-ops, and the
others process only the rows that they haven't seen.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starloom.incremental.catalogue import add_members, upsert_products
from starloom.incremental.history import merge_addresses
from starloom.incremental.sales import MERGED_LOAD, merge_sales
from starloom.operators.dedup import ROW_NO
from starloom.operators.frames import union_all
from starloom.operators.joins import KeyHashFilter
from starloom.quality.rules import check_tables
from starloom.quality.suites import SUITES
from starloom.reconcile.recipes import CLEANING_RULES
from starloom.reconcile.tables import CleanTables
from starloom.session import run_concurrently
from starloom.sources.deliveries import Deliveries
from starloom.sources.registry import SOURCES, Source
from starloom.sources.scratch import materialize
from starloom.sources.store import Transaction, Snapshot, TableStore
from starloom.staging.phase import corrected_since, run_staging
from starloom.warehouse.dimensions import CUSTOMER, SELLER
from starloom.warehouse.integrity import verify_referential_integrity
from starloom.warehouse.star import (
    DIMENSIONS,
    INPUTS,
    QUARANTINE,
    SALES,
    STAR_TABLES,
    StarBuilder,
)

log = logging.getLogger(__name__)

RUN_LOG = "nightly_run_log"
CHECK_LOG = "quality/nightly_checks"

# Watermark keys: the version in which each phase last caught up with its upstream phase.
RECONCILED_VERSION_KEY = "nightly_reconciled_in"
MERGED_VERSION_KEY = "nightly_merged_in"
REPORTED_VERSION_KEY = "nightly_reported_in"
MERGED_DATE_KEY = "nightly_merged_date"

_TRANSLATION = SOURCES["product_category_translation"]
_TABLES_BY_LAYER = {
    "staging": [source.staging_table for source in SOURCES.values()],
    "reconciled": [source.reconciled_table for source in SOURCES.values()],
    "warehouse": [*STAR_TABLES, QUARANTINE],
}


def _read_staged_changes(snapshot: Snapshot, after_version: int) -> CleanTables:
    """Read rows staged after ``after_version``; sources corrected since then are read in full."""
    corrected_tables = {
        SOURCES[name].staging_table for name in corrected_since(snapshot, after_version)
    }

    def read_changes(table: str) -> DataFrame:
        return snapshot.read_added(
            table, 0 if table in corrected_tables else after_version
        )

    return CleanTables.from_staging(snapshot.spark, read_changes)


def _has_staged_changes(snapshot: Snapshot, source: Source, after_version: int) -> bool:
    was_corrected = source.name in corrected_since(snapshot, after_version)
    return was_corrected or snapshot.changed_since(source.staging_table, after_version)


def _reconcile_staged_changes(
    draft: Transaction, after_version: int, source: Source
) -> None:
    table = source.reconciled_table
    incoming_df = _read_staged_changes(draft, after_version).reconciled(source.name)
    if not after_version or source.name in corrected_since(draft, after_version):
        draft.replace(table, incoming_df)
        return
    incoming_df = materialize(incoming_df)
    unique_by = CLEANING_RULES[source.name].unique_by
    dedup_keys = [unique_by] if unique_by else incoming_df.drop(ROW_NO).columns
    existing_df = draft.read(table)
    draft.append(
        table,
        KeyHashFilter(dedup_keys, existing_df, incoming_df).lacking_key(
            incoming_df, existing_df, dedup_keys
        ),
    )


def merge_reconciled(store: TableStore) -> None:
    """Clean newly staged rows and append those not already in the reconciled tables.

    A source corrected by a reload or reset since the last run is rebuilt, because duplicates of a
    deleted row may have been dropped in its favor. Other sources' files are not rewritten.
    """
    with store.publish() as draft:
        watermark = draft.marks.get(RECONCILED_VERSION_KEY, 0)
        pending_sources = [
            s
            for s in SOURCES.values()
            if not watermark or _has_staged_changes(draft, s, watermark)
        ]
        if pending_sources:
            run_concurrently(
                store.spark,
                partial(_reconcile_staged_changes, draft, watermark),
                pending_sources,
            )
            draft.marks[RECONCILED_VERSION_KEY] = draft.version


def _read_new_reconciled_rows(snapshot: Snapshot, after_version: int) -> CleanTables:
    def read_new_rows(source_name: str) -> DataFrame:
        return snapshot.read_added(SOURCES[source_name].reconciled_table, after_version)

    return CleanTables(snapshot.spark, read_new_rows, has_repeats=False)


def _read_reconciled_changes(previous: Snapshot, current: Snapshot) -> CleanTables:
    """Read the sales fact's reconciled input rows inserted or deleted between two snapshots."""

    def symmetric_difference(source_name: str) -> DataFrame:
        old_df, new_df = (
            snapshot.read(SOURCES[source_name].reconciled_table)
            for snapshot in (previous, current)
        )
        diff_df = (
            old_df.unionByName(new_df)
            .groupBy(*new_df.columns)
            .count()
            .where("count = 1")
        )
        return materialize(diff_df.drop("count"))

    corrected_sources = sorted(
        corrected_since(current, previous.version) & set(INPUTS[SALES])
    )
    diff_dfs = run_concurrently(current.spark, symmetric_difference, corrected_sources)
    return _read_new_reconciled_rows(current, previous.version).with_rows(
        dict(zip(corrected_sources, diff_dfs))
    )


def _merge_dimensions(
    draft: Transaction, after_version: int, load_date: date, load_no: int
) -> None:
    # Use staged rows because reconciliation drops a move back to an old address as a duplicate.
    staged_changes = product_inputs = _read_staged_changes(draft, after_version)
    if _has_staged_changes(draft, _TRANSLATION, after_version):
        product_inputs = CleanTables.from_staging(draft.spark, draft.read)
    translation_df = draft.read(_TRANSLATION.reconciled_table)
    incremental_star = StarBuilder(_read_new_reconciled_rows(draft, after_version))
    merges = [
        partial(
            merge_addresses,
            draft,
            staged_changes.rows(CUSTOMER.source),
            CUSTOMER,
            load_date,
        ),
        partial(
            merge_addresses,
            draft,
            staged_changes.rows(SELLER.source),
            SELLER,
            load_date,
        ),
        partial(
            upsert_products,
            draft,
            product_inputs.rows("products"),
            translation_df,
            load_no,
        ),
        partial(add_members, draft, "dim_date", incremental_star.dimension("dim_date")),
        partial(
            add_members, draft, "dim_payment", incremental_star.dimension("dim_payment")
        ),
    ]
    run_concurrently(draft.spark, lambda merge: merge(), merges)


def merge_warehouse(store: TableStore, load_date: date) -> None:
    """Merge changed rows into the dimensions and then the fact table, in one transaction.

    Dimension rows are never deleted, and retained sales keep their address versions.
    """
    with store.publish() as draft:
        watermark = draft.marks.get(MERGED_VERSION_KEY, 0)
        if draft.marks[RECONCILED_VERSION_KEY] < watermark:
            return
        if any(draft.changed_since(table, watermark) for table in STAR_TABLES):
            # Another load type has overwritten tables from unknown inputs, so reprocess all rows.
            watermark = 0
        load_no = draft.marks.get(MERGED_LOAD, 0) + 1
        steps = [
            partial(_merge_dimensions, draft, watermark, load_date, load_no),
            lambda: (
                _read_reconciled_changes(store.snapshot(watermark), draft)
                if watermark
                else None
            ),
        ]
        _, changes = run_concurrently(store.spark, lambda step: step(), steps)
        dimensions = {name: draft.read(name) for name in DIMENSIONS}
        full_star = StarBuilder(
            CleanTables.from_reconciled(draft), load_date, dimensions
        )
        merge_sales(draft, full_star, changes, load_no)
        verify_referential_integrity(draft.read_added(SALES, draft.base.version), draft)
        draft.marks.update(
            {MERGED_VERSION_KEY: draft.version, MERGED_DATE_KEY: load_date.isoformat()}
        )


def _count_rule_violations(snapshot: Snapshot, after_version: int) -> DataFrame:
    def read_merged_rows(table: str) -> DataFrame:
        df = snapshot.read_added(table, after_version)
        return df.where("is_current") if "is_current" in df.columns else df

    return check_tables(
        read_merged_rows, {table: SUITES[table].transformed for table in STAR_TABLES}
    )


def _count_rows_written(snapshot: Snapshot, after_version: int) -> DataFrame:
    written_df = union_all(
        snapshot.read_added(table, after_version).select(
            lit(layer).alias("layer"), lit(table).alias("table_name")
        )
        for layer, tables in _TABLES_BY_LAYER.items()
        for table in tables
    )
    return written_df.groupBy("layer", "table_name").agg(
        count("*").alias("rows_written")
    )


def write_merge_report(store: TableStore) -> None:
    """Run quality checks on rows written since the last report and log row counts per table."""
    with store.publish() as draft:
        watermark = draft.marks.get(REPORTED_VERSION_KEY, 0)
        if draft.marks[MERGED_VERSION_KEY] < watermark:
            return
        load_columns = [
            lit(draft.marks[MERGED_LOAD]).alias("load_no"),
            lit(date.fromisoformat(draft.marks[MERGED_DATE_KEY])).alias("load_date"),
        ]
        checks_df = draft.append(
            CHECK_LOG,
            _count_rule_violations(draft, watermark).select(*load_columns, "*"),
        )
        violations_df = checks_df.groupBy("table_name").agg(
            F.sum("violations").alias("rule_violations")
        )
        row_counts_df = _count_rows_written(draft, watermark)
        run_log_df = row_counts_df.join(violations_df, "table_name", "left")
        draft.append(
            RUN_LOG,
            run_log_df.select(*load_columns, *row_counts_df.columns, "rule_violations"),
        )
        draft.marks[REPORTED_VERSION_KEY] = draft.version


def merge_staged(store: TableStore, load_date: date) -> DataFrame:
    """Merge newly staged rows into all layers and return the full nightly run log.

    Customers and sellers get a new version when their address changes (SCD Type 2), products are
    overwritten (SCD Type 1), and sales are recomputed only for the affected orders.
    """
    log.info("merging into the reconciled tables")
    merge_reconciled(store)
    log.info("merging into the warehouse")
    merge_warehouse(store, load_date)
    log.info("checking the merged rows")
    write_merge_report(store)
    return store.read(RUN_LOG)


def run_nightly_load(
    store: TableStore, deliveries: Deliveries, load_date: date, reload: bool = False
) -> DataFrame:
    """Stage and merge pending deliveries, warning about invalid ones.

    With ``reload``, corrected deliveries also replace already loaded files of the same name, and
    the rows from the replaced files are retracted from every layer.
    """
    log.info("staging new deliveries")
    run_staging(store, deliveries, fail_fast=False, reload=reload)
    return merge_staged(store, load_date)

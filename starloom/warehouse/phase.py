"""Pipeline phase that publishes the star schema, either as one version or one table at a time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from starloom.errors import EmptyResultError, OrphanedSalesError
from starloom.functions.arithmetic import zero_if_null
from starloom.operators.frames import (
    create_literal_df,
    explode_structs,
    named_struct,
    union_all,
)
from starloom.quality.suites import write_load_report
from starloom.reconcile.tables import CleanTables
from starloom.session import run_concurrently
from starloom.sources.store import Snapshot, TableStore
from starloom.warehouse.facts import LOOKUPS
from starloom.warehouse.load import (
    TableLoadResult,
    load_sales,
    load_table,
    prepare_star_for_table,
    verify_table,
)
from starloom.warehouse.star import (
    DEFAULT_LOAD_DATE,
    DIMENSIONS,
    INPUTS,
    QUARANTINE,
    SALES,
    STAR_TABLES,
    StarBuilder,
)

LOAD_NO = "warehouse_load_no"
PUBLISHED = "PUBLISHED"
REFUSED_EMPTY = "REFUSED_EMPTY"
REFUSED_ORPHANS = "REFUSED_ORPHANS"

# Large source tables that are each read by a dimension, the sales fact and their quality reports.
_SHARED_SOURCES = ("orders", "order_items", "customers", "order_payments")


def load_warehouse(
    store: TableStore,
    tables: CleanTables,
    load_date: date = DEFAULT_LOAD_DATE,
    strict: bool = False,
) -> list[TableLoadResult]:
    """Write the five dimensions, then the sales fact, each followed by its quality report.

    All writes are committed atomically. Readers keep the previous version if any step fails, a
    table would be emptied, a foreign key is violated, or a sale would be quarantined in ``strict``
    mode. Quality warnings never block the load. The store's ``LOAD_NO`` marker counts published
    loads.
    """
    spark = store.spark
    tables.require(INPUTS[SALES])
    tables = tables.cleaned_once(_SHARED_SOURCES)
    with store.publish() as draft:
        source_star = StarBuilder(tables, load_date)
        dimension_results = run_concurrently(
            spark, partial(load_table, draft, source_star), DIMENSIONS
        )
        results = {result.table: result for result in dimension_results}
        star = StarBuilder(
            tables,
            load_date,
            stored={result.table: result.loaded for result in dimension_results},
        )

        def write_report(table: str) -> None:
            write_load_report(draft, source_star, results[table])

        def load_and_verify_sales() -> None:
            results[SALES] = load_sales(draft, star, strict)
            checks = [write_report, partial(verify_table, draft)]
            run_concurrently(spark, lambda check: check(SALES), checks)

        steps = [
            load_and_verify_sales,
            *[partial(write_report, table) for table in DIMENSIONS],
        ]
        run_concurrently(spark, lambda step: step(), steps)
        draft.marks[LOAD_NO] = draft.marks.get(LOAD_NO, 0) + 1
    return list(results.values())


@dataclass(frozen=True)
class ReloadResult:
    """Result of a single table reload. ``outcome`` is ``PUBLISHED`` or the rejection reason."""

    table_name: str
    offered_rows: int
    orphan_rows: int
    outcome: str


def reload_table(
    store: TableStore,
    tables: CleanTables,
    table: str,
    load_date: date = DEFAULT_LOAD_DATE,
    strict: bool = False,
) -> ReloadResult:
    """Overwrite one table of a published star schema, leaving the others unchanged.

    Dimension surrogate keys are stable across load dates. A reload that would empty the table or
    orphan any sales is rolled back, and the result reports the reason.
    """
    if any(
        run_concurrently(
            store.spark, lambda name: tables.rows(name).isEmpty(), INPUTS[table]
        )
    ):
        return ReloadResult(table, 0, 0, REFUSED_EMPTY)
    try:
        with store.publish() as draft:
            result = load_table(
                draft,
                prepare_star_for_table(draft, tables, table, load_date),
                table,
                strict,
            )
            verify_table(draft, table)
    except EmptyResultError:
        return ReloadResult(table, 0, 0, REFUSED_EMPTY)
    except OrphanedSalesError as error:
        return ReloadResult(
            table, result.loaded_rows, error.orphan_rows, REFUSED_ORPHANS
        )
    return ReloadResult(table, result.loaded_rows, 0, PUBLISHED)


def count_table_rows(snapshot: Snapshot) -> DataFrame:
    """Return the row count of each table in the star schema."""
    return union_all(
        snapshot.read(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in STAR_TABLES
    )


def summarize_key_usage(snapshot: Snapshot) -> DataFrame:
    """Count each table's rows, distinct keys, rows referenced by sales and quarantined rows."""
    primary_keys = [
        snapshot.read(name).select(
            lit(name).alias("table_name"),
            col("surrogate_key").alias("key"),
            lit("row").alias("kind"),
        )
        for name in STAR_TABLES
    ]
    foreign_keys = snapshot.read(SALES).select(
        explode_structs(
            named_struct(table_name=dimension, key=col(f"{name}_key"), kind="pointer")
            for name, dimension in LOOKUPS.items()
        )
    )
    quarantined = snapshot.read(QUARANTINE).select(
        lit(SALES).alias("table_name"), lit("quarantined").alias("kind")
    )
    table_names = create_literal_df(
        snapshot.spark, [named_struct(table_name=name) for name in STAR_TABLES]
    )
    kinds = ("row", "pointer", "quarantined")
    key_counts = (
        union_all([*primary_keys, foreign_keys, quarantined, table_names])
        .groupBy("table_name", "key")
        .agg(*[count_if(col("kind") == kind).alias(kind) for kind in kinds])
    )
    referenced_count = zero_if_null(F.sum(when(col("pointer") > 0, col("row"))))
    return key_counts.groupBy("table_name").agg(
        F.sum("row").alias("row_count"),
        count_if(col("row") > 0).alias("distinct_keys"),
        when(col("table_name") != SALES, referenced_count).alias("referenced_rows"),
        F.sum("quarantined").alias("quarantined_rows"),
    )

"""SCD Type 2 history for customers and sellers, with a new version for each address change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from starloom.errors import LoadError
from starloom.functions.keys import later_version_key
from starloom.operators.dedup import keep_last
from starloom.operators.frames import any_column_differs
from starloom.operators.joins import null_safe_semi_join, as_of_join, with_stored_row
from starloom.quality.constraints import HISTORY_CONSTRAINTS, count_violations
from starloom.reconcile.recipes import ARRIVED_AT
from starloom.sources.monthly import MonthPartitionedTable
from starloom.sources.scratch import materialize
from starloom.sources.store import Transaction
from starloom.warehouse.dimensions import (
    NATURAL_KEY,
    Party,
    build_initial_versions,
    with_natural_key,
)


def verify_history(table: str, versions: DataFrame) -> None:
    """Raise ``LoadError`` if a key has multiple current rows or a period ends before it starts."""
    violation_counts = count_violations(table, versions, HISTORY_CONSTRAINTS).collect()
    failures = [
        f"{row.constraint_name} ({row.violations})"
        for row in violation_counts
        if row.violations
    ]
    if failures:
        raise LoadError(f"{table} would violate {', '.join(failures)}")


def build_address_history(rows: DataFrame, party: Party) -> DataFrame:
    """Build the full address history from cleaned staging rows that are not yet deduplicated.

    Each arrival date is treated as one load and deduplicated to the latest row per key. This limits
    each window partition to one row per day, regardless of how many input rows the key has.
    """
    dated_rows = with_natural_key(rows, party.id_column).withColumn(
        "load_date", col(ARRIVED_AT).cast("date")
    )
    daily_versions = build_initial_versions(
        keep_last(dated_rows, [NATURAL_KEY, "load_date"]), party, col("load_date")
    )
    window = Window.partitionBy(NATURAL_KEY).orderBy("valid_from")
    changes = daily_versions.withColumn(
        "before", lag(struct(*party.address)).over(window)
    ).where(any_column_differs(party.address, "before"))
    valid_to = lead("valid_from").over(window)
    version_no = row_number().over(window)
    version_key = when(version_no > 1, later_version_key(NATURAL_KEY, "valid_from"))
    return changes.select(
        coalesce(version_key, "surrogate_key").alias("surrogate_key"),
        NATURAL_KEY,
        version_no.alias("version_no"),
        *party.address,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def rebuild_history(draft: Transaction, rows: DataFrame, party: Party) -> DataFrame:
    """Write a party's full history to ``<dimension>_history`` and validate it."""
    table = f"{party.dimension}_history"
    versions = draft.replace(table, build_address_history(rows, party))
    verify_history(table, versions)
    return versions


def merge_addresses(
    draft: Transaction, rows: DataFrame, party: Party, load_date: date
) -> None:
    """Merge one load into the SCD Type 2 dimension, partitioned by month of ``valid_from``.

    The latest row per key is used. Unchanged addresses are skipped, so the merge is idempotent. A
    second change on the same load date updates that date's version instead of adding another. Only
    versions of keys present in the load are compared and validated.
    """
    latest = keep_last(with_natural_key(rows, party.id_column), [NATURAL_KEY])
    incoming = build_initial_versions(latest, party, lit(load_date))
    table = MonthPartitionedTable(party.dimension, ["surrogate_key"], "valid_from")
    if party.dimension not in draft:
        verify_history(party.dimension, table.replace(draft, incoming))
        return
    incoming = materialize(incoming)
    existing = materialize(
        null_safe_semi_join(draft.read(party.dimension), incoming, [NATURAL_KEY])
    )
    joined = with_stored_row(incoming, existing.where("is_current"), [NATURAL_KEY])
    needs_new_version = col("stored.valid_from") != load_date
    version_key = when(needs_new_version, later_version_key(NATURAL_KEY, "valid_from"))
    changes = joined.where(any_column_differs(party.address, "stored")).withColumn(
        "surrogate_key", coalesce(version_key, "stored.surrogate_key", "surrogate_key")
    )
    end_dated = col("stored").withField("valid_to", lit(load_date))
    expired_version = when(
        needs_new_version, end_dated.withField("is_current", lit(False))
    )
    versions = array_compact(array(struct(*incoming.columns), expired_version))
    upserts = materialize(changes.select(inline(versions)))
    unchanged = existing.join(upserts, "surrogate_key", "left_anti")
    verify_history(party.dimension, upserts.unionByName(unchanged))
    table.revise(draft, upserts)


def sellers_as_of_sale(sales: DataFrame, seller_versions: DataFrame) -> DataFrame:
    """Join each sale to the seller's address as of the purchase date.

    Sales that predate the seller's history fall back to the earliest version.
    """
    join_key = "seller_natural_key"
    attributes = ("version_no", "seller_city", "seller_state")
    versions = seller_versions.select(
        col(NATURAL_KEY).alias(join_key), "valid_from", *attributes
    )
    dated_sales = materialize(sales.select(NATURAL_KEY, join_key, "purchase_date"))
    version = coalesce("as_of", "earliest")
    return as_of_join(
        dated_sales, versions, join_key, "purchase_date", "valid_from"
    ).select(
        *dated_sales.columns,
        *[version[name].alias(name) for name in attributes],
        isnull("as_of").alias("before_first_version"),
        (col("latest.seller_state") != version["seller_state"]).alias(
            "state_changed_since"
        ),
    )

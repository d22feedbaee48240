"""Load individual star schema tables within a transaction."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if

from starloom.errors import EmptyResultError, MissingKeysError
from starloom.reconcile.tables import CleanTables
from starloom.sources.store import Transaction
from starloom.warehouse.facts import ORDER_COLUMNS, QUARANTINE_REASON
from starloom.warehouse.integrity import verify_referential_integrity
from starloom.warehouse.star import (
    DIMENSIONS,
    INPUTS,
    ORDERS,
    SALES,
    STORED_SALES,
    FactDetail,
    StarBuilder,
)

log = logging.getLogger(__name__)

# Store marker indicating that no stored sale still needs the default payment key backfilled.
DEFAULT_PAYMENT_LINKED = "sales_default_payment_linked"


@dataclass(frozen=True)
class TableLoadResult:
    """Row counts and output of a single table load.

    ``transformed_rows`` is counted during the write. ``transformed`` reads those rows back,
    including quarantined ones, while ``loaded`` reads only the rows in the target table.
    """

    table: str
    transformed_rows: int
    transformed: DataFrame
    loaded: DataFrame
    quarantined_rows: int = 0
    rows_without_payment: int = 0

    @property
    def loaded_rows(self) -> int:
        """The number of rows in ``loaded``."""
        return self.transformed_rows - self.quarantined_rows


class _RowCounter:
    """Counts rows during a write using an ``Observation``, avoiding a second pass."""

    def __init__(self, **conditions: Column):
        self._observation = Observation()
        self._counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, count("*").alias("rows"), *self._counts)

    def __getitem__(self, name: str) -> int:
        return self._observation.get[name]


def prepare_star_for_table(
    draft: Transaction, tables: CleanTables, table: str, load_date: date
) -> StarBuilder:
    """Validate a table's inputs and return its builder. Sales join to the dimensions in ``draft``."""
    tables.require(INPUTS[table])
    stored_dimensions = [
        name for name in DIMENSIONS if table == SALES and name in draft
    ]
    return StarBuilder(
        tables, load_date, {name: draft.read(name) for name in stored_dimensions}
    )


def _require_non_empty(draft: Transaction, result: TableLoadResult) -> TableLoadResult:
    if not result.loaded_rows and result.table in draft.base:
        raise EmptyResultError(f"{result.table} would be left without rows")
    return result


def load_table(
    draft: Transaction, star: StarBuilder, table: str, strict: bool = False
) -> TableLoadResult:
    """Overwrite a dimension or fact table with the rows built by ``star``.

    Raise ``EmptyResultError`` if an empty result would overwrite a published table.
    """
    if table == SALES:
        return load_sales(draft, star, strict)
    df = (
        star.orders(*FactDetail).select(*ORDER_COLUMNS)
        if table == ORDERS
        else star.dimension(table)
    )
    counter = _RowCounter()
    written = draft.replace(table, counter.watch(df))
    return _require_non_empty(
        draft, TableLoadResult(table, counter["rows"], written, written)
    )


def load_sales(
    draft: Transaction, star: StarBuilder, strict: bool = False
) -> TableLoadResult:
    """Overwrite the sales fact and its quarantine table in one pass.

    Sales missing a product, customer, seller or purchase date key are quarantined with a reason.
    If ``strict``, any such sale raises ``MissingKeysError``, which aborts the transaction.
    """
    is_valid = col(QUARANTINE_REASON).isNull()
    counter = _RowCounter(
        quarantined=~is_valid, unpaid=is_valid & col("payment_key").isNull()
    )
    transformed = STORED_SALES.replace(draft, counter.watch(star.stored_candidates()))
    draft.marks.pop(DEFAULT_PAYMENT_LINKED, None)
    quarantined_count = counter["quarantined"]
    missing_payment_count = counter["unpaid"]
    if strict and quarantined_count:
        raise MissingKeysError(quarantined_count)
    log.info(
        "%s: %d rows quarantined, %d without a payment key",
        SALES,
        quarantined_count,
        missing_payment_count,
    )
    result = TableLoadResult(
        SALES,
        counter["rows"],
        transformed,
        draft.read(SALES),
        quarantined_count,
        missing_payment_count,
    )
    return _require_non_empty(draft, result)


def verify_table(draft: Transaction, table: str) -> None:
    """Verify referential integrity between sales and dimensions after ``table`` is overwritten."""
    if SALES in draft and table != ORDERS:
        verify_referential_integrity(
            draft.read(SALES), draft, DIMENSIONS if table == SALES else [table]
        )

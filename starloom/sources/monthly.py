"""Tables partitioned by month, so that updates rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, when

from starloom.functions.dates import month_start
from starloom.operators.frames import create_empty_df, union_all
from starloom.operators.joins import KeyHashFilter, null_safe_semi_join, lacking_key
from starloom.sources.store import Transaction, Snapshot

UNDATED = "undated"

# Rewrites of up to this many rows are compacted into one file per month.
_SMALL_ROW_COUNT = 10_000


def month_partition(date_column: Column | str) -> Column:
    """Return a date's partition value: the first day of its month, or ``UNDATED`` if null."""
    return coalesce(month_start(date_column).cast("string"), lit(UNDATED))


def list_month_partitions(df: DataFrame, date_column: str) -> list[str]:
    """Return the sorted partition values in ``df``. Only one row per month is collected."""
    return sorted(
        month
        for (month,) in df.select(month_partition(date_column)).distinct().collect()
    )


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A table partitioned by the month of ``day`` and upserted by ``key``.

    Rows with a non-null ``reason`` are routed to ``side_table``; the main table omits that column.
    Both tables are read and written together, so a row can move between them.
    """

    name: str
    key: Sequence[str]
    day: str
    side_table: str | None = None
    reason: str | None = None

    @property
    def names(self) -> list[str]:
        """Names of the main table and its side table, if any."""
        return [self.name, self.side_table] if self.side_table else [self.name]

    def read(self, snapshot: Snapshot, months: Sequence[str]) -> DataFrame:
        """Read the given month partitions without opening files in any others."""
        return union_all(snapshot.read_partitions(name, months) for name in self.names)

    def matching(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Return any stored rows that match ``df`` by key within its month partitions.

        The result has at least the columns of ``df``.
        """
        empty_df = create_empty_df(snapshot.spark, df.schema)
        if self.name not in snapshot:
            return empty_df
        existing = self.read(snapshot, list_month_partitions(df, self.day))
        return union_all([null_safe_semi_join(existing, df, self.key), empty_df])

    def replace(self, transaction: Transaction, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` without a shuffle, and return the written rows."""
        transaction.drop(self.names)
        return self._write(transaction, df)

    def append(self, transaction: Transaction, df: DataFrame) -> DataFrame:
        """Append rows to their month partitions, and return the written rows."""
        # Rebalance so that small partitions get one file and large ones get evenly sized files.
        rebalanced = df.withColumn("_month", month_partition(self.day)).hint(
            "rebalance", "_month"
        )
        return self._write(transaction, rebalanced.drop("_month"))

    def revise(
        self, transaction: Transaction, new: DataFrame, old: DataFrame | None = None
    ) -> None:
        """Upsert ``new`` by key, rewriting the affected month partitions.

        ``old`` must contain every stored row that is deleted or moves to another month or table.
        Both inputs are read several times, so they should be materialized. Large partitions are
        rewritten without shuffling the unchanged rows.
        """
        changes = new if old is None else union_all([new, old])
        partition_dfs = []
        if self.name in transaction:
            affected_partitions = (
                changes.select(self._route(), month_partition(self.day))
                .distinct()
                .collect()
            )
            if not affected_partitions:
                return
            for name in self.names:
                if months := [
                    month for table, month in affected_partitions if table == name
                ]:
                    partition_dfs.append(transaction.read_partitions(name, months))
                    transaction.drop_partitions(name, months)
        is_small = union_all([new, *partition_dfs]).count() <= _SMALL_ROW_COUNT
        merged = new
        if partition_dfs:
            existing = union_all(partition_dfs)
            anti_join = (
                lacking_key
                if is_small
                else KeyHashFilter(self.key, existing, changes).lacking_key
            )
            merged = union_all([new, anti_join(existing, changes, self.key)])
        write = self.append if is_small else self._write
        write(transaction, merged)

    def _write(self, transaction: Transaction, df: DataFrame) -> DataFrame:
        columns = dict.fromkeys(self.names, df.columns)
        columns[self.name] = [name for name in df.columns if name != self.reason]
        return transaction.distribute(
            self.name, df, self._route(), columns, month_partition(self.day)
        )

    def _route(self) -> Column:
        if not self.side_table:
            return lit(self.name)
        return when(isnull(self.reason), self.name).otherwise(self.side_table)

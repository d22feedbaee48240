"""Access to the nine cleaned sources for downstream phases."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from starloom.functions.keys import digest
from starloom.operators.dedup import ROW_NO
from starloom.operators.joins import KeyHashFilter, null_safe_semi_join
from starloom.operators.validation import require_non_empty
from starloom.reconcile.recipes import ARRIVED_AT, clean, deduplicate_source
from starloom.session import run_concurrently
from starloom.sources.registry import SOURCES
from starloom.sources.scratch import materialize_densely
from starloom.sources.store import Snapshot
from starloom.sources.tables import read_table

# The sources whose rows belong to an order.
ORDER_SOURCES = ("order_items", "orders", "order_payments", "order_reviews")

# Up to this many order id hashes fit under Spark's default broadcast threshold.
_MOST_SIEVED_ORDERS = 2_000_000


class CleanTables:
    """Cleaned DataFrames by source name. Each source is loaded lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        has_repeats: bool = True,
        remembered: dict[Hashable, DataFrame] | None = None,
    ):
        self.spark = spark
        self._read = cache(read)
        self._has_repeats = has_repeats
        self._remembered = remembered

    @classmethod
    def from_staging(
        cls, spark: SparkSession, read: Callable[[str], DataFrame]
    ) -> CleanTables:
        """Clean staging tables on the fly, using ``read`` to load each one by name."""
        return cls(spark, lambda name: clean(name, read(SOURCES[name].staging_table)))

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> CleanTables:
        """Clean the staging tables in ``data_dir`` on the fly."""
        return cls.from_staging(spark, lambda table: read_table(spark, data_dir, table))

    @classmethod
    def from_reconciled(cls, snapshot: Snapshot) -> CleanTables:
        """Read the reconciled tables that an earlier phase has published."""
        return cls(
            snapshot.spark,
            lambda name: snapshot.read(SOURCES[name].reconciled_table),
            has_repeats=False,
        )

    def rows(self, source_name: str) -> DataFrame:
        """Return cleaned rows without deduplicating, avoiding a shuffle where duplicates are harmless."""
        return self._read(source_name)

    def reconciled(self, source_name: str) -> DataFrame:
        """Return cleaned, deduplicated rows."""
        df = self.rows(source_name)
        return deduplicate_source(source_name, df) if self._has_repeats else df

    def reconciled_columns(
        self, source_name: str, *columns: str, **computed: Column
    ) -> DataFrame:
        """Select source and ``computed`` columns of distinct rows, shuffling the rest only as a hash."""
        df = self.rows(source_name)
        selected_cols = [
            *columns,
            *[value.alias(name) for name, value in computed.items()],
        ]
        if not self._has_repeats:
            return df.select(*selected_cols)
        other_cols_json = to_json(
            struct(*df.drop(ROW_NO, ARRIVED_AT, *columns).columns)
        )
        return (
            df.select(*selected_cols, digest(other_cols_json).alias("digest"))
            .distinct()
            .drop("digest")
        )

    def cleaned_once(self, source_names: Sequence[str]) -> CleanTables:
        """Return these tables with the given sources materialized, unless already reconciled."""
        if not self._has_repeats:
            return self
        materialized_dfs = run_concurrently(
            self.spark, materialize_densely, map(self.rows, source_names)
        )
        return self.with_rows(dict(zip(source_names, materialized_dfs, strict=True)))

    def remembering(self) -> CleanTables:
        """Return a copy that caches ``derived`` results for reuse across loads."""
        return CleanTables(self.spark, self.rows, self._has_repeats, remembered={})

    def derived(
        self,
        name: Hashable,
        source_names: Sequence[str],
        derive: Callable[[], DataFrame],
    ) -> DataFrame:
        """Return ``derive()``, cached by name and source DataFrames if ``remembering`` is enabled."""
        if self._remembered is None:
            return derive()
        cache_key = (name, *map(self.rows, source_names))
        if cache_key not in self._remembered:
            self._remembered[cache_key] = materialize_densely(derive())
        return self._remembered[cache_key]

    def with_rows(self, overrides: Mapping[str, DataFrame]) -> CleanTables:
        """Return a copy that uses ``overrides`` as the cleaned rows of the given sources."""

        def read(source_name: str) -> DataFrame:
            return (
                overrides[source_name]
                if source_name in overrides
                else self.rows(source_name)
            )

        return CleanTables(self.spark, read, self._has_repeats, self._remembered)

    def about_orders(self, order_ids_df: DataFrame) -> CleanTables:
        """Return a copy limited to the orders in ``order_ids_df``, which should be materialized.

        If the ids are few enough to broadcast, a hash filter drops nearly all unrelated items,
        payments, reviews and customers on read. Any that remain match no order, and removing them
        would cost an extra shuffle. Reference tables are not filtered.
        """
        if order_ids_df.count() > _MOST_SIEVED_ORDERS:
            matched_orders_df = null_safe_semi_join(
                self.rows("orders"), order_ids_df, ["order_id"]
            )
            return self.with_rows({"orders": materialize_densely(matched_orders_df)})
        order_filter = KeyHashFilter(["order_id"], order_ids_df)
        filtered_dfs = {
            name: order_filter.inside(self.rows(name)) for name in ORDER_SOURCES
        }
        filtered_dfs["orders"] = materialize_densely(
            null_safe_semi_join(filtered_dfs["orders"], order_ids_df, ["order_id"])
        )
        filtered_dfs["customers"] = KeyHashFilter(
            ["customer_id"], filtered_dfs["orders"]
        ).inside(self.rows("customers"))
        return self.with_rows(filtered_dfs)

    def where(self, condition: Column) -> CleanTables:
        """Return a copy with every source filtered by ``condition``, such as an arrival time range."""
        return CleanTables(
            self.spark, lambda name: self.rows(name).where(condition), self._has_repeats
        )

    def require(self, source_names: Iterable[str]) -> None:
        """Raise if any of the given sources is empty or lacks required columns."""
        run_concurrently(
            self.spark,
            lambda name: require_non_empty(self.rows(name), name),
            source_names,
        )

"""Skew-tolerant joins against tables with few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, isnotnull, last, struct

from starloom.operators.frames import union_all
from starloom.sources.scratch import materialize

# Skew threshold: a key with more rows than this shouldn't be processed by a single task.
CROWD = 100_000


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup_df`` with few rows per key.

    Spark broadcasts ``lookup_df`` if it is below the broadcast threshold. Otherwise, it splits the
    partition of a hot key across tasks, but only if the join doesn't share its shuffle with an
    upstream or downstream step. A plain join next to an aggregation or another join on the same key
    does share it, leaving the hot key in one task. The join condition here requires its own
    partitioning, so the skew join optimization always applies.

    The join is null-safe: filter null keys out of ``lookup_df`` if they must not match.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    predicates = [f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()]
    # Always true for matching keys. It only distinguishes this join from lookups into other tables.
    tag = crc32(",".join(lookup_df.columns).encode())
    predicates.append(
        f"hash(`{key[0]}` IS NULL, {tag}) = hash(`{key_aliases[key[0]]}` IS NULL, {tag})"
    )
    condition = expr(" AND ".join(predicates))
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def has_skewed_key(rows: DataFrame, key: str) -> bool:
    """Return whether any key may exceed ``CROWD`` rows. Only hashes and counts are shuffled."""
    return not rows.groupBy(F.hash(key)).count().where(col("count") > CROWD).isEmpty()


def null_safe_semi_join(
    rows: DataFrame, others: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``others`` (null-safe semi join)."""
    return lookup_join(rows, others.select(*key).distinct(), key, "left_semi")


def lacking_key(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key doesn't occur in ``others`` (null-safe anti join)."""
    return lookup_join(rows, others.select(*key).distinct(), key, "left_anti")


class KeyHashFilter:
    """Hash-based prefilter for rows whose key may occur in all of the given tables.

    It stores a 32-bit hash per key, so many more keys fit in a broadcast. Only the candidate rows
    returned by ``inside`` then need an exact join; the rest avoid the shuffle.
    Pass the largest table first: it only needs a scan as long as the others are small.
    """

    def __init__(
        self, key: Sequence[Column | str], largest_df: DataFrame, *others: DataFrame
    ):
        def cast_key(key_col: Column | str) -> Column:
            is_name = isinstance(key_col, str)
            return (
                col(key_col).try_cast(largest_df.schema[key_col].dataType)
                if is_name
                else key_col
            )

        self._hash = F.hash(*map(cast_key, key))
        hashes = largest_df.select(self._hash.alias("_sieve")).distinct()
        for other_df in others:
            other_hashes = other_df.select(self._hash.alias("_sieve")).distinct()
            hashes = hashes.join(other_hashes, "_sieve", "left_semi")
        self._hashes = materialize(hashes)

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in all the tables, plus any hash collisions."""
        return rows.join(self._hashes, self._hash == col("_sieve"), "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``inside`` filters out."""
        return rows.join(self._hashes, self._hash == col("_sieve"), "left_anti")

    def lacking_key(
        self, rows: DataFrame, others: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Anti-join ``rows`` with ``others``. The filter must be built from these two tables."""
        false_positives = lacking_key(self.inside(rows), self.inside(others), key)
        return self.outside(rows).unionByName(false_positives)


def with_stored_row(
    changes_df: DataFrame, stored_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the matching row, or null, as the struct ``stored``. Both inputs need unique keys."""
    return changes_df.join(
        stored_df.select(*key, struct("*").alias("stored")), list(key), how
    )


def get_matched_stored_rows(joined_df: DataFrame) -> DataFrame:
    """Return the stored rows matched by ``with_stored_row``."""
    return joined_df.where(isnotnull("stored")).select("stored.*")


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, date_col: str, valid_from_col: str
) -> DataFrame:
    """Add the ``as_of``, ``earliest`` and ``latest`` versions of each row's key as structs.

    ``as_of`` is the version in effect on the row's ``date_col``, null before the first one. A key
    has at most one version per date. Versions are resolved once per distinct key and date, so each
    window partition is bounded by the number of dates and the join never fans out.
    """
    timeline = union_all(
        [
            versions.select(
                key, col(valid_from_col).alias(date_col), struct("*").alias("_version")
            ),
            rows.select(key, date_col).distinct(),
        ]
    )
    key_window = Window.partitionBy(key).orderBy(date_col, col("_version").isNull())
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved_df = timeline.withColumns(
        {
            "as_of": last("_version", ignorenulls=True).over(running_window),
            "earliest": first("_version", ignorenulls=True).over(full_window),
            "latest": last("_version", ignorenulls=True).over(full_window),
        }
    )
    return lookup_join(
        rows,
        resolved_df.where(col("_version").isNull()).drop("_version"),
        [key, date_col],
    )

"""Referential integrity checks that every published version of the star schema must pass."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from starloom.errors import OrphanedSalesError
from starloom.operators.frames import explode_structs, named_struct, union_all
from starloom.operators.joins import null_safe_semi_join
from starloom.sources.scratch import materialize
from starloom.sources.store import Snapshot
from starloom.warehouse.dimensions import NATURAL_KEY
from starloom.warehouse.facts import LOOKUPS
from starloom.warehouse.star import DIMENSIONS, SALES, STAR_TABLES

_MEMBER_KEY_COLUMNS = ["dimension", "surrogate_key"]


def count_orphaned(
    sales: DataFrame, snapshot: Snapshot, dimensions: Collection[str] = DIMENSIONS
) -> int:
    """Count sales with a non-null foreign key that is missing from the stored ``dimensions``."""
    stored_dimensions = [name for name in dimensions if name in snapshot]
    if not stored_dimensions:
        return 0
    key_structs = [
        named_struct(dimension=name, surrogate_key=col(f"{role}_key"))
        for role, name in LOOKUPS.items()
        if name in stored_dimensions
    ]
    foreign_keys = sales.select(NATURAL_KEY, explode_structs(key_structs)).where(
        isnotnull("surrogate_key")
    )
    dimension_keys = union_all(
        snapshot.read(name).select(lit(name).alias("dimension"), "surrogate_key")
        for name in stored_dimensions
    )
    # Only distinct keys are shuffled, unless some are missing and their sales have to be counted.
    missing_keys = materialize(
        foreign_keys.select(*_MEMBER_KEY_COLUMNS)
        .distinct()
        .join(dimension_keys, _MEMBER_KEY_COLUMNS, "left_anti")
    )
    if missing_keys.isEmpty():
        return 0
    return (
        null_safe_semi_join(foreign_keys, missing_keys, _MEMBER_KEY_COLUMNS)[
            [NATURAL_KEY]
        ]
        .distinct()
        .count()
    )


def verify_referential_integrity(
    sales: DataFrame, snapshot: Snapshot, dimensions: Collection[str] = DIMENSIONS
) -> None:
    """Raise ``OrphanedSalesError`` if ``count_orphaned`` finds any orphaned sales."""
    if orphan_count := count_orphaned(sales, snapshot, dimensions):
        raise OrphanedSalesError(orphan_count)


class ForeignKeyAuditor:
    """Counts orphaned sales incrementally across successive snapshots.

    Stored files are immutable, so a validated foreign key is rechecked only when the directories
    of the fact or dimension table change.
    """

    def __init__(self):
        self._sound: dict[str, list[str]] = {}

    def count_orphaned(self, snapshot: Snapshot) -> int:
        """Count the snapshot's sales with a foreign key that is missing from its dimension."""
        folders = {
            name: snapshot.folders(name) for name in STAR_TABLES if name in snapshot
        }
        changed_tables = [
            name for name in folders if folders[name] != self._sound.get(name)
        ]
        dimensions_to_check = DIMENSIONS if SALES in changed_tables else changed_tables
        orphan_count = count_orphaned(
            snapshot.read(SALES), snapshot, dimensions_to_check
        )
        self._sound = {} if orphan_count else folders
        return orphan_count

"""Input and argument validation that runs before a job modifies any data."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from starloom.errors import InvalidInputError


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> None:
    """Raise ``InvalidInputError`` if required columns are missing, listing all of them."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise InvalidInputError(
            f"{table_name} lacks required columns: {', '.join(missing_cols)}"
        )


def require_non_empty(df: DataFrame, table_name: str) -> None:
    """Raise ``InvalidInputError`` on an empty table, which would otherwise wipe downstream data."""
    if df.isEmpty():
        raise InvalidInputError(f"{table_name} has no rows")


def select_names(
    selected: Collection[str] | None, available: Collection[str]
) -> list[str]:
    """Return the selected names (all if ``None``) in ``available`` order; raise on unknown ones."""
    if selected is None:
        return list(available)
    unknown = sorted(set(selected) - set(available))
    if unknown:
        raise ValueError(
            f"unknown names: {', '.join(unknown)}; choose from {', '.join(available)}"
        )
    return [name for name in available if name in selected]

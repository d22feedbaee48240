"""Assign rows to incremental loads by arrival date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit

from starloom.functions.dates import arrived_before
from starloom.warehouse.star import DEFAULT_LOAD_DATE

LOAD_DATES = (date(2024, 1, 1), date(2024, 7, 1), DEFAULT_LOAD_DATE)


@dataclass(frozen=True)
class Load:
    """An incremental load and its arrival window. A bound of ``None`` means unbounded."""

    load_no: int
    load_date: date
    since: date | None
    before: date | None

    def knows(self) -> Column:
        """Return a predicate matching rows from this load and all earlier loads."""
        return arrived_before(self.before) if self.before else lit(True)

    def brings(self) -> Column:
        """Return a predicate matching rows from this load only."""
        return (
            self.knows() & ~arrived_before(self.since) if self.since else self.knows()
        )


def scheduled_loads(load_dates: Sequence[date]) -> list[Load]:
    """Return loads numbered from 1 whose windows cover all arrival dates without overlap."""
    if list(load_dates) != sorted(set(load_dates)):
        raise ValueError("load dates must rise")
    bounds = [None, *load_dates[:-1], None]
    return [
        Load(index + 1, load_date, bounds[index], bounds[index + 1])
        for index, load_date in enumerate(load_dates)
    ]

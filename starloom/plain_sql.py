"""Reference implementations in plain DuckDB SQL, used by the tests to verify job results.

Each package keeps its statements in ``sql/``, one per file. They follow the business rules
literally and ignore scale, so they share no optimizations with the Spark code. A statement declares
its dependencies in a ``-- needs: a, b`` line. These become materialized CTEs, unless they contain
an ``-- inline`` line to allow predicate pushdown.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PREFIX = "-- needs:"

# The regular expressions that statements refer to as ${padding}, ${number} and ${time}.
_PATTERNS = {
    "padding": r"^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$",
    "number": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "time": r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
}


def _load_sql(name: str) -> str:
    return Template(_SQL_FILES[name].read_text(encoding="utf-8")).safe_substitute(
        _PATTERNS
    )


def _get_dependency_graph(name: str) -> dict[str, list[str]]:
    lines = [
        line
        for line in _load_sql(name).splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    direct_deps = [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    graph = {name: direct_deps}
    for dep in direct_deps:
        graph.update(_get_dependency_graph(dep))
    return graph


def _build_cte(name: str) -> str:
    sql = _load_sql(name)
    mode = "NOT MATERIALIZED" if "-- inline" in sql.splitlines() else "MATERIALIZED"
    return f"{name} AS {mode} (\n{sql})"


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    cte_names = TopologicalSorter(_get_dependency_graph(name)).static_order()
    ctes = ",\n".join(map(_build_cte, cte_names))
    return f"WITH {ctes}\nSELECT * FROM {name}"

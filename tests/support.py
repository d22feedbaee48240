"""Helpers for building small test inputs and comparing results."""

import csv
import io
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from threading import get_ident

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.plain_sql import statement
from starloom.sources.registry import SOURCES
from starloom.sources.store import TableStore

ARRIVAL_TIME = datetime(2023, 6, 1)


class Crash(Exception):
    """A simulated failure partway through a job."""


class CrashingStore(TableStore):
    """A store that raises ``Crash`` before its ``nth`` commit, or after it if ``after`` is set."""

    def __init__(self, store, nth=1, after=False):
        super().__init__(store.spark, store.root)
        self._left, self._after = nth, after

    @contextmanager
    def publish(self):
        self._left -= 1
        with super().publish() as transaction:
            yield transaction
            if self._left == 0 and not self._after:
                raise Crash
        if self._left == 0:
            raise Crash


@dataclass(frozen=True)
class JobRun:
    """The output rows of a built-in job for a given data directory."""

    job_name: str
    data_dir: str
    rows: list[dict]

    def plain_result(self, name):
        return plain_result(name, read_tables(self.data_dir))


def parametrize_job_runs(job_names, folders):
    """Parametrize the ``run`` fixture with a ``JobRun`` for each job and data directory fixture."""
    job_names = [job_names] if isinstance(job_names, str) else job_names
    cases = [(name, folder) for name in job_names for folder in folders]
    return pytest.mark.parametrize("run", cases, indirect=True, ids="-".join)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(row_type)), row_type
    )


def to_dicts(rows):
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def to_sorted_tuples(rows, *columns):
    """Return the rows as sorted tuples, with nulls last."""
    values = [tuple(row[name] for name in columns or row) for row in to_dicts(rows)]
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


def index_by_key(rows, *keys):
    """Index the rows by the given key columns, asserting that the key is unique."""
    rows = to_dicts(rows)
    index = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(index) == len(rows)
    return index


def evaluate_expression(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    input_df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    result_df = input_df.select("position", column_fn(col("value")).alias("result"))
    return [
        row["result"]
        for row in sorted(to_dicts(result_df), key=lambda row: row["position"])
    ]


def assert_same_rows(actual, expected):
    """Assert that columns and rows match in any order, comparing floats with a tolerance."""

    def sort_rows(rows):
        def sort_key(row):
            values = [row[name] for name in sorted(row)]
            return [
                (value is None, 0 if isinstance(value, float) else value)
                for value in values
            ]

        return sorted(to_dicts(rows), key=sort_key)

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == {
            name: approx_if_float(value) for name, value in expected_row.items()
        }
    assert len(actual) == len(expected)


def staging_table(source_name, rows, arrivals=None):
    """Build a staging table from string rows, padding short rows with nulls.

    All sources except geolocation also get a sequential ``row_no`` and an ``arrived_at`` column.
    """
    columns = SOURCES[source_name].columns
    schema = pa.schema([(name, pa.string()) for name in columns])
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=False)) for row in rows], schema
    )
    if source_name == "geolocation":
        return table
    arrived_at = pa.array(arrivals or [ARRIVAL_TIME] * len(rows), pa.timestamp("us"))
    row_no = pa.array(range(1, len(rows) + 1), pa.int64())
    return table.add_column(0, "row_no", row_no).append_column("arrived_at", arrived_at)


def csv_text(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def make_sellers_csv(*seller_ids):
    records = [[seller_id, "01001", "Itu", "SP"] for seller_id in seller_ids]
    return csv_text([SOURCES["sellers"].columns, *records])


def read_staged_seller_ids(store):
    return [
        seller_id
        for _, seller_id in to_sorted_tuples(
            store.read("stg_sellers"), "row_no", "seller_id"
        )
    ]


@contextmanager
def unreadable(folders):
    """Temporarily corrupt the Parquet files in ``folders`` so that reading them fails."""
    backups = {
        file: file.read_bytes()
        for path in folders
        for file in Path(path).glob("*.parquet")
    }
    assert backups
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def make_delivery_table(files, first_file_no=1, arrivals=None):
    """Build a sequentially numbered delivery table from (source name, file name, text) tuples."""
    source_names, file_names, texts = zip(*files, strict=True)
    return pa.table(
        {
            "file_no": range(first_file_no, first_file_no + len(files)),
            "source_name": source_names,
            "file_name": file_names,
            "arrived_at": arrivals or [ARRIVAL_TIME] * len(files),
            "csv_text": texts,
        }
    )


def write_tables(data_dir, tables):
    """Write Arrow tables as Parquet files in ``data_dir`` and return its path."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_tables(data_dir):
    return {path.stem: pq.read_table(path) for path in Path(data_dir).glob("*.parquet")}


def plain_result(name, tables):
    """Run the named reference SQL query on Arrow tables with DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        cursor = connection.execute(statement(name))
        columns = [description[0] for description in cursor.description]
        return [dict(zip(columns, row, strict=True)) for row in cursor.fetchall()]


def get_final_plan(df):
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_shuffles(df):
    """Return the column names and partitioning description of each shuffle in the initial plan."""
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffles.append(
                (set(node.schema().fieldNames()), node.outputPartitioning().toString())
            )
    return shuffles


def record_calls(monkeypatch, target, name):
    """Spy on a function, returning a list that records positional args of this thread's calls."""
    calls = []
    original = getattr(target, name)
    thread_id = get_ident()

    def spy(*args, **kwargs):
        if get_ident() == thread_id:
            calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls

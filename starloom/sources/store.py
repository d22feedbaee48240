"""Versioned, file-based table storage with atomic commits.

Spark writes every result to a new directory. A small versioned JSON manifest then lists each
table's directories, and readers use the latest manifest. A job's output and its progress markers
therefore become visible atomically. Nothing is overwritten or deleted, so a failed job leaves
only orphaned directories that no manifest references.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.errors import StorageError
from starloom.operators.frames import create_literal_df, create_empty_df, named_struct
from starloom.sources.filesystem import Folder
from starloom.sources.scratch import COMPACT_PARQUET_OPTIONS, new_scratch_path

STORE_SETTING = "spark.starloom.store"

# A table name with an optional namespace such as quality/. It is used in paths and view names.
_TABLE_NAME = re.compile(r"([a-z]\w*/)?[a-z]\w*", re.ASCII | re.IGNORECASE)

FORMAT_OPTIONS = {
    "parquet": COMPACT_PARQUET_OPTIONS,
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "dateFormat": "yyyy-MM-dd",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


@dataclass(frozen=True)
class TablePart:
    """A directory of a table's data files, and the version that added its rows."""

    folder: str
    version: int
    partition: str | None = None


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema, file format and parts (oldest first)."""

    schema: dict
    file_format: str = "parquet"
    parts: Sequence[TablePart] = ()


class Snapshot:
    """A consistent view of all tables at one version, unaffected by later commits."""

    def __init__(
        self,
        store: TableStore,
        version: int,
        tables: Mapping[str, TableMetadata],
        marks: Mapping,
    ):
        self.spark = store.spark
        self.root = store.root
        self.version = version
        self.tables = dict(tables)
        self.marks = dict(marks)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return the table's data directories, for tools that read the files directly."""
        return [f"{self.root}/{part.folder}" for part in self._table(name).parts]

    def contents(self) -> DataFrame:
        """Return one row per table and directory, with the version that added its rows."""
        if not self.tables:
            raise StorageError(f"nothing is published under {self.root}")
        entries = [
            named_struct(table_name=name, version=part.version, folder=folder)
            for name, table in sorted(self.tables.items())
            for part, folder in zip(table.parts, self.folders(name), strict=True)
        ]
        return create_literal_df(self.spark, entries)

    def create_views(self) -> None:
        """Register each table as a Spark SQL temporary view; ``quality/x`` becomes ``quality_x``."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name.replace("/", "_"))

    def changed_since(self, name: str, version: int) -> bool:
        """Return whether the table exists and was written to after ``version``."""
        return name in self and any(
            part.version > version for part in self.tables[name].parts
        )

    def read(self, name: str) -> DataFrame:
        """Read the full table."""
        table = self._table(name)
        return self._scan(table, table.parts)

    def read_added(self, name: str, after_version: int) -> DataFrame:
        """Read the rows added after ``after_version``, without opening older files."""
        table = self._table(name)
        return self._scan(
            table, [part for part in table.parts if part.version > after_version]
        )

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the table or, if it is missing, return no rows with the schema of ``template_df``."""
        return (
            self.read(name)
            if name in self
            else create_empty_df(self.spark, template_df.schema)
        )

    def read_partitions(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, plus any unpartitioned rows."""
        table = self._table(name)
        selected = {*partitions, None}
        return self._scan(
            table, [part for part in table.parts if part.partition in selected]
        )

    def _table(self, name: str) -> TableMetadata:
        if name not in self.tables:
            raise StorageError(f"there is no table {name} under {self.root}")
        return self.tables[name]

    def _scan(self, table: TableMetadata, parts: Sequence[TablePart]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not parts:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.root}/{part.folder}" for part in parts]
        options = FORMAT_OPTIONS[table.file_format]
        return self.spark.read.load(paths, table.file_format, schema, **options)


class Transaction(Snapshot):
    """The uncommitted next version. Its changes are visible only to its own reads."""

    def __init__(self, store: TableStore, base: Snapshot):
        super().__init__(store, base.version + 1, base.tables, base.marks)
        self.base = base

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        part = TablePart(self._write(name, df, file_format), self.version)
        self.tables[name] = TableMetadata(
            df.schema.jsonValue(), file_format, parts=[part]
        )
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        part = TablePart(self._write(name, df), self.version)
        return self._scan(self._extend(name, df, [part]), [part])

    def rewrite(
        self,
        name: str,
        versions: Collection[int],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the parts from ``versions`` using ``filter_fn``, preserving their versions."""
        table = self._table(name)

        def rewrite_part(part: TablePart) -> TablePart:
            return replace(
                part, folder=self._write(name, filter_fn(self._scan(table, [part])))
            )

        parts = [
            rewrite_part(part) if part.version in versions else part
            for part in table.parts
        ]
        self.tables[name] = replace(table, parts=parts)

    def drop(self, names: Iterable[str]) -> None:
        """Drop tables from this version. They remain available in earlier versions."""
        for name in names:
            self.tables.pop(name, None)

    def drop_partitions(self, name: str, partitions: Collection[str]) -> None:
        """Drop the given partitions, plus any unpartitioned rows, from this version."""
        table = self._table(name)
        dropped = {*partitions, None}
        parts = [part for part in table.parts if part.partition not in dropped]
        self.tables[name] = replace(table, parts=parts)

    def restore(self, names: Iterable[str]) -> None:
        """Roll back this transaction's changes to the given tables."""
        for name in names:
            self.drop([name])
            if name in self.base:
                self.tables[name] = self.base.tables[name]

    def distribute(
        self,
        dir_name: str,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        partition: Column | None = None,
    ) -> DataFrame:
        """Append each row to its ``target_table`` in a single pass and return all written rows.

        ``columns_by_table`` maps each table to its columns; ``dir_name`` is their shared output
        directory. If ``partition`` is given, each table gets one directory per partition value.
        """
        partition_cols = {"table": target_table} | (
            {} if partition is None else {"partition": partition}
        )
        folder = self._write(
            dir_name, df.withColumns(partition_cols), by=list(partition_cols)
        )
        table_dirs = self._subfolders(folder)
        written_parts = []
        for name, columns in columns_by_table.items():
            part_dirs = {None: table_dirs[name]} if name in table_dirs else {}
            if part_dirs and partition is not None:
                part_dirs = self._subfolders(table_dirs[name])
            parts = [
                TablePart(path, self.version, value)
                for value, path in part_dirs.items()
            ]
            self._extend(name, df.select(*columns), parts)
            written_parts += parts
        return self._scan(TableMetadata(df.schema.jsonValue()), written_parts)

    def _extend(
        self, name: str, template_df: DataFrame, parts: Sequence[TablePart]
    ) -> TableMetadata:
        table = self.tables.get(name) or TableMetadata(template_df.schema.jsonValue())
        schema = StructType.fromJson(table.schema)
        new_fields = [
            field for field in template_df.schema if field.name not in schema.names
        ]
        merged_schema = StructType([*schema, *new_fields]).jsonValue()
        self.tables[name] = TableMetadata(merged_schema, parts=[*table.parts, *parts])
        return self.tables[name]

    def _write(
        self,
        dir_name: str,
        df: DataFrame,
        file_format: str = "parquet",
        by: list[str] | None = None,
    ) -> str:
        if not _TABLE_NAME.fullmatch(dir_name):
            raise StorageError(f"{dir_name!r} is not a valid table name")
        folder = f"{dir_name}/v{self.version}-{uuid.uuid4().hex[:12]}"
        options = FORMAT_OPTIONS[file_format]
        df.write.save(f"{self.root}/{folder}", file_format, partitionBy=by, **options)
        return folder

    def _subfolders(self, folder: str) -> dict[str, str]:
        """Map each partition value to its ``column=value`` subdirectory of ``folder``."""
        names = Folder(self.spark, f"{self.root}/{folder}").names()
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


class TableStore:
    """Versioned tables under one root directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = Folder(spark, f"{self.root}/versions")

    @classmethod
    def temporary(cls, spark: SparkSession) -> TableStore:
        """Create an empty store on shared storage that is deleted when the application ends."""
        return cls(spark, new_scratch_path(spark))

    @classmethod
    def for_jobs(cls, spark: SparkSession) -> TableStore:
        """Return the store configured by ``STORE_SETTING``, or a temporary one if it is unset."""
        root = spark.conf.get(STORE_SETTING, None)
        return cls(spark, root) if root else cls.temporary(spark)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at ``version`` (the latest by default). A new store is at version 0."""
        manifest_files = self._versions.names()
        if version is not None and _manifest_name(version) not in manifest_files:
            raise StorageError(f"there is no version {version} under {self.root}")
        if not manifest_files:
            return Snapshot(self, 0, {}, {})
        manifest_file = (
            manifest_files[-1] if version is None else _manifest_name(version)
        )
        manifest = json.loads(self._versions.read_text(manifest_file))
        tables = {
            name: TableMetadata(
                **{**table, "parts": [TablePart(**part) for part in table["parts"]]}
            )
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self, manifest["version"], tables, manifest["marks"])

    def read(self, name: str) -> DataFrame:
        """Read a table's latest version. Use a snapshot for consistent reads across tables."""
        return self.snapshot().read(name)

    @contextmanager
    def publish(self) -> Iterator[Transaction]:
        """Yield a transaction for the next version and commit it unless the block raises."""
        txn = Transaction(self, self.snapshot())
        yield txn
        if (txn.tables, txn.marks) == (txn.base.tables, txn.base.marks):
            return
        manifest = {
            "version": txn.version,
            "marks": txn.marks,
            "tables": {name: asdict(table) for name, table in txn.tables.items()},
        }
        if not self._versions.create_text(
            _manifest_name(txn.version), json.dumps(manifest)
        ):
            raise StorageError(
                f"another job published version {txn.version} of {self.root}"
            )

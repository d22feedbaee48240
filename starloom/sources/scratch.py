"""Working space on the shared storage that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet, where they outlive any executor. Each
application works in a subfolder of its own making, which is removed when the application ends.
Loops give their results back earlier, with ``discard`` or ``short_lived_results``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import StorageError
from starloom.sources.filesystem import TempFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# IDs and keys are random strings over a small alphabet, which Snappy can't compress.
# Dictionary encoding them isn't worth the time, so a small page size forces an early fallback.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 32 * 1024,
}

# Small row groups let multiple tasks read a single task's output in parallel.
_ROWS_PER_GROUP = 100_000

_TEMP_FOLDERS: dict[str, TempFolder] = {}
_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)
_SCOPED_MATERIALIZATIONS: ContextVar[list[DataFrame]] = ContextVar("short_lived")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise StorageError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
    )


def _get_temp_folder(spark: SparkSession) -> TempFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _TEMP_FOLDERS:
        _TEMP_FOLDERS[checkpoint_dir] = TempFolder(spark, checkpoint_dir)
    return _TEMP_FOLDERS[checkpoint_dir]


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the application's temporary directory."""
    return _get_temp_folder(spark).new_child()[0]


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    path, cleanup = _get_temp_folder(spark).new_child()
    writer = rows.write.option("parquet.block.row.count.limit", _ROWS_PER_GROUP)
    writer.options(**(options or {})).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _CLEANUP_CALLBACKS[materialized_df] = cleanup
    _SCOPED_MATERIALIZATIONS.get([]).append(materialized_df)
    return materialized_df


def materialize_densely(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, with compression tuned for large results of mostly IDs and keys."""
    return materialize(rows, options=COMPACT_PARQUET_OPTIONS)


def release_materialized(df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result. No-op for any other DataFrame."""
    if cleanup := _CLEANUP_CALLBACKS.pop(df, None):
        cleanup()


@contextmanager
def short_lived_results() -> Iterator[None]:
    """On exit, release every DataFrame that this thread materialized inside the block."""
    materialized_dfs: list[DataFrame] = []
    token = _SCOPED_MATERIALIZATIONS.set(materialized_dfs)
    try:
        yield
    finally:
        _SCOPED_MATERIALIZATIONS.reset(token)
        for df in materialized_dfs:
            release_materialized(df)

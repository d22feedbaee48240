"""Readers for input tables, stored in a data directory as ``<name>.parquet`` files or directories.

Batch jobs can also use the root of a table store as their data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starloom.sources.filesystem import Folder
from starloom.sources.store import TableStore

BATCH_BYTES_PER_CORE = 256 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full table as a batch DataFrame."""
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).exists():
        return spark.read.parquet(path)
    return TableStore(spark, data_dir).read(name)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that caps micro-batches by ``files_per_batch`` or, if unset, bytes per core."""
    if files_per_batch is None:
        cores = spark.sparkContext.defaultParallelism
        return spark.readStream.option(
            "maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE
        )
    if files_per_batch <= 0:
        raise ValueError("files_per_batch must be positive")
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream, including files added later."""
    path = f"{data_dir}/{name}.parquet"
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        spark.read.parquet(path).schema
    )
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or glob, so match the single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.parquet(path)

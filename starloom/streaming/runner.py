"""Exactly-once streaming writes to a table store, and shared helpers for stateful jobs.

These jobs don't use watermarks. Rows can arrive weeks late and must still be counted, so state is
kept on disk, in RocksDB or in tables, and late data is never dropped.

Updated tables are partitioned by month, and each micro-batch reads and rewrites only the partitions
containing its keys. When a key's partition can't be derived from the row, it comes from the state
store, which holds each key's ``PARTITION_DATE``: the date recorded when the key was first seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnull, lit, struct

from starloom.operators.frames import union_all
from starloom.operators.joins import (
    get_matched_stored_rows,
    lookup_join,
    with_stored_row,
)
from starloom.sources.monthly import MonthPartitionedTable
from starloom.sources.scratch import materialize, short_lived_results
from starloom.sources.store import Transaction, TableStore

PARTITION_DATE = "home_day"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use off-heap RocksDB state for queries started in this block, unless configured otherwise."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def process_available_batches(
    stream: DataFrame,
    store: TableStore,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each micro-batch of data that arrived since the job last ran.

    After a crash, the last batch is replayed with the same batch ID. A batch's intermediate
    results are deleted when it ends.
    """
    writer = (
        stream.writeStream.foreachBatch(short_lived_results()(process_batch))
        .outputMode("update")
        .option("checkpointLocation", f"{store.root}/streams/{job_name}")
        .trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _use_rocksdb_state_store(store.spark):
        query = writer.start()
    query.awaitTermination()


def publish_batches(
    stream: DataFrame,
    store: TableStore,
    job_name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
) -> None:
    """Run ``apply_batch`` on each available micro-batch and commit its changes exactly once.

    The batch ID is committed with the changes, so replays are detected. Each batch is materialized
    first, so its state is updated once however often ``apply_batch`` reads it, and its joins run in
    the store's session with adaptive query execution, which a stateful stream's session disables.
    """
    marker_key = f"{job_name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark requires even a replayed batch to be fully consumed in order to commit its state.
        materialized_df = materialize(batch_df, store.spark)
        with store.publish() as txn:
            if batch_id > txn.marks.get(marker_key, -1):
                apply_batch(txn, materialized_df)
                txn.marks[marker_key] = batch_id

    process_available_batches(stream, store, job_name, commit_batch)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, this uses an aggregation, so duplicates are combined before the
    shuffle. A row is new as long as all its occurrences have the same batch timestamp.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .where("_new")
        .drop("_new")
    )


def aggregate_by_key(
    stream: DataFrame, key: str, time_col: str, *aggregates: Column
) -> DataFrame:
    """Emit ``PARTITION_DATE`` and the running ``aggregates`` for each key in a micro-batch."""
    batch_time_and_date = struct(
        current_timestamp(), col(time_col).cast("date").alias("day")
    )
    partition_date = F.min("_sighting")["day"].alias(PARTITION_DATE)
    return (
        stream.withColumn("_sighting", batch_time_and_date)
        .groupBy(key)
        .agg(partition_date, *aggregates)
    )


def publish_partitioned_batches(
    stream: DataFrame,
    partition_dates: DataFrame,
    store: TableStore,
    job_name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
) -> None:
    """Like ``publish_batches``, joining in ``PARTITION_DATE`` from an ``aggregate_by_key`` stream."""
    join_keys = partition_dates.drop(PARTITION_DATE).columns

    def join_and_apply(txn: Transaction, batch_df: DataFrame) -> None:
        rows = batch_df.where(isnull("_is_home")).select(*stream.columns)
        apply_batch(
            txn,
            materialize(
                lookup_join(
                    rows,
                    batch_df.where("_is_home").select(*partition_dates.columns),
                    join_keys,
                )
            ),
        )

    combined_stream = union_all(
        [stream, partition_dates.withColumn("_is_home", lit(True))]
    )
    publish_batches(combined_stream, store, job_name, join_and_apply)


def upsert_first_rows(
    txn: Transaction, table: MonthPartitionedTable, df: DataFrame, order_col: str
) -> DataFrame:
    """Upsert and return the rows that are new or have a smaller ``order_col`` than the stored row.

    ``df`` must have one row per key. The result's ``stored`` struct holds the replaced row, or null.
    """
    should_upsert = isnull("stored") | (col(order_col) < col("stored")[order_col])
    df = materialize(df) if table.name in txn else df
    upserts = materialize(
        with_stored_row(df, table.matching(txn, df), table.key).where(should_upsert)
    )
    table.revise(txn, upserts.drop("stored"), get_matched_stored_rows(upserts))
    return upserts


def add_to_totals(
    txn: Transaction, table_name: str, deltas: DataFrame, date_col: str
) -> None:
    """Add ``deltas`` to a table with one row per ``date_col``, summing all other columns."""
    measure_fields = [field for field in deltas.schema if field.name != date_col]
    combined = union_all([txn.read_or_empty(table_name, deltas), deltas])
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in measure_fields
    ]
    txn.replace(table_name, combined.groupBy(date_col).agg(*sum_exprs))

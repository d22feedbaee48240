"""Row numbering, and helpers for joining plans computed on narrow rows back to full documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from starloom.operators.dedup import keep_first
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

# Keys with more plan rows than this are split across tasks. Affects performance only.
REPEATS_PER_TASK = 20_000

# The default JSON formats truncate timestamps to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def pack_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(*columns, struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    fields = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed_df.select(
        *[col("row")[name].alias(name) for name in fields], *extra_cols
    )


def _metadata_json(row: Column) -> Column:
    return to_json(row.dropFields("text"), _JSON_TIMESTAMP_OPTIONS)


def document_key(*extra_cols: Column) -> Column:
    """Build a join ``key`` from doc_id, a hash of the text and ``extra_cols``."""
    digest = xxhash64(isnull("text"), "text").alias("digest")
    return struct("doc_id", digest, *extra_cols).alias("key")


def row_key() -> Column:
    """Build a join ``key`` that matches rows that are identical in every column."""
    return document_key(xxhash64(_metadata_json(struct("*"))).alias("others"))


def join_documents(plan: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join ``plan`` to ``docs`` on ``key``, adding the matching document as a ``row`` struct.

    Texts are shuffled only once. Documents are deduplicated by key, keeping the one whose non-text
    columns sort first. The job fails if a planned document is no longer in ``docs``.
    """
    # Cast up front: an implicit cast in the join would stop Spark reusing the partitioning by key.
    key = key.cast(plan.schema["key"].dataType).alias("key")
    row = col("row")
    joined_df = plan.join(
        keep_first(pack_rows(docs, key), ["key"], [_metadata_json(row)]), "key", "left"
    )
    missing_doc_error = raise_error(
        "the documents changed between two reads; write them down first"
    )
    return joined_df.withColumn("row", coalesce(row, missing_doc_error))


def join_skewed_documents(plan: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Like ``join_documents``, but salt hot keys to handle an arbitrarily skewed plan.

    Adaptive query execution misses this skew because plan rows are tiny until the text is joined.
    Each hot key is split into salt buckets, and its document is replicated once per bucket.
    """
    plan = materialize(plan)
    num_salts = ceil(count("*") / REPEATS_PER_TASK).alias("_runs")
    hot_keys = materialize(plan.groupBy("key").agg(num_salts).where("_runs > 1"))
    num_partitions = hot_keys.agg(F.sum("_runs")).first()[0]
    if not num_partitions:
        return join_documents(plan, docs, key)
    salt = explode(sequence(lit(0), col("_runs") - 1)).alias("_run")
    replicated_docs = join_documents(hot_keys, docs, key).select("key", "row", salt)
    salted_df = with_position(
        lookup_join(plan, hot_keys, ["key"], "left_semi"), ["key"], [], "_run"
    )
    salted_df = salted_df.withColumn("_run", floor(col("_run") / REPEATS_PER_TASK))
    # Force a sort-merge join: broadcasting the plan would put all of a key's buckets in one task.
    salted_df = salted_df.repartition(num_partitions, "key", "_run").hint("merge")
    hot_df = salted_df.join(replicated_docs, ["key", "_run"]).drop("_run")
    return join_documents(
        lookup_join(plan, hot_keys, ["key"], "left_anti"), docs, key
    ).unionByName(hot_df)


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each group.

    Range partitioning spreads large groups across tasks, and only per-partition counts are combined
    to compute offsets. Rows that tie on ``order_by`` get distinct numbers.
    """
    partitioned_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = partitioned_df.repartitionByRange(
        *group_cols, *order_by, "_origin"
    ).drop("_origin")
    numbered_df = materialize(
        partitioned_df.sortWithinPartitions(*group_cols, *order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        numbered_df.groupBy("_range", *group_cols)
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            "_range", *group_cols, (running_count - 1 - col("_last")).alias("_offset")
        )
    )
    joined_df = lookup_join(numbered_df, offsets, ["_range", *group_cols])
    return joined_df.select(
        *df.columns, (col("_serial") + col("_offset")).alias(output_col)
    )

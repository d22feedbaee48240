"""Helpers for constructing and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, create_map, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def named_struct(**fields: object) -> Column:
    """Build a struct from columns or literals, using the keywords as field names."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator column that emits one row per struct, with its fields as columns."""
    return inline(array(*structs))


def create_literal_df(spark: SparkSession, structs: Iterable[Column]) -> DataFrame:
    """Create a small DataFrame of literal rows in the JVM, to avoid starting a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_structs(structs))


def create_literal_map(entries: Mapping[str, object]) -> Column:
    """Create a literal map column for small lookups without a join."""
    return create_map(*[lit(part) for entry in entries.items() for part in entry])


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def any_column_differs(columns: Sequence[str], struct_col: str) -> Column:
    """Check whether any of ``columns`` differs from its field in ``struct_col`` (null-safe)."""
    return struct(*columns) != struct(*[f"{struct_col}.{name}" for name in columns])

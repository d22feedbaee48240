"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from starloom.operators.joins import lookup_join
from starloom.sources.scratch import release_materialized, materialize


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )
    return lookup_join(edges, min_neighbours, [node_col])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _with_min_neighbour(edges, "low")
    return joined_df.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined_df = _with_min_neighbour(edges, "high")
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        bool_or(col("end") == "high").alias("is_leaf"), count("*").alias("edges")
    )
    return nodes.where("is_leaf AND edges > 1").isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``, which itself has no row.

    Alternates the two star operations of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until convergence. Long chains need only logarithmically many iterations, the
    number of edges never grows, and no node's neighbours are collected in one task.
    """
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    edges = materialize(
        df.where(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release_materialized(previous_edges)
    return edges.select(col("high").alias("node"), col("low").alias("component"))

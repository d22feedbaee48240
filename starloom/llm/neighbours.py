"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Vectors are range-partitioned and sorted along each curve. Each query is scored against a window
of vectors around its key on every curve, and the top candidates are merged and ranked exactly.

The required window size depends on the data: small for clustered vectors, but a large part of the
table for uniformly distributed ones. It is therefore calibrated by running a brute-force search
on a bounded sample of queries and taking the smallest window that reaches the target recall. Each
additional curve narrows the windows but shuffles every vector again, so the same calibration
also determines how many curves to search.

A missed neighbour would affect every duplicate of a query vector, so the most frequent duplicates
also use brute force. Duplicate stored vectors are only indexed if they can reach the top k.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from starloom.llm.hilbert import compute_curve_keys
from starloom.operators.dedup import keep_first
from starloom.operators.joins import null_safe_semi_join, lacking_key, lookup_join
from starloom.operators.ordering import with_running_totals
from starloom.sources.scratch import release_materialized, materialize

log = logging.getLogger(__name__)

_MIN_BLOCK_ROWS = 32
# Maximum number of scores a task holds in memory at once.
_MAX_SCORES_PER_BATCH = 1 << 20
# Shuffling a vector to its block costs about as much as scoring it against this many queries.
_SHUFFLE_COST = 1000
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the index and for window size calibration."""

    # Maximum number of curves to search.
    curves: int = 8
    # The window is calibrated to reach ``recall`` on ``probes`` queries sampled by hash.
    recall: float = 0.95
    probes: int = 256
    # Number of rows to scan on each side of a query. If set, all curves are searched.
    window: int | None = None
    # Approximate limit on both the vectors and the queries that a task compares at once.
    block_rows: int = 4096
    seed: int = 0
    min_curves: int = 3
    # Maximum number of duplicated query vectors to search exactly, most frequent first.
    exact_queries: int = 256


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the first finite, non-zero ``vector`` for each ``vec_id``, in array sort order."""
    vectors = df.select(
        col(id_column).cast("long").alias("vec_id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_vectors = vectors.where(isnotnull("vec_id") & is_finite & is_nonzero)
    return keep_first(valid_vectors, ["vec_id"], ["vector"])


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per distinct vector; the rest can never reach the top k."""
    all_vectors = materialize(vectors)
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    capped_vectors = materialize(
        all_vectors.withColumn("copy", duplicate_rank)
        .where(f"copy <= {k}")
        .drop("copy")
    )
    release_materialized(all_vectors)
    return capped_vectors


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding each to ``dimensions``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, column) indices of each row's top ``k`` scores; lower columns win ties."""
    threshold = np.partition(scores, -k, axis=1)[:, -k]
    row_idx, col_idx = np.divmod(
        np.flatnonzero(scores >= threshold[:, None]), scores.shape[1]
    )
    is_tie = scores[row_idx, col_idx] == threshold[row_idx]
    tie_counts = np.bincount(row_idx[is_tie])
    candidate_counts = np.bincount(row_idx)
    remaining_ties = np.cumsum(tie_counts)[row_idx] - np.cumsum(is_tie)
    keep_mask = ~is_tie | (remaining_ties >= (candidate_counts - k)[row_idx])
    return row_idx[keep_mask], col_idx[keep_mask]


def _top_k_block_matches(
    queries: pa.Table, block: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top ``k`` matches in a block, breaking ties by smallest vec_id."""
    if not len(queries) or not len(block):
        return pa.schema(
            {"query_id": "int64", "vec_id": "int64", "score": "double"}
        ).empty_table()
    block = block.sort_by("vec_id")
    query_matrix = _to_padded_matrix(queries["vector"], dimensions)
    block_matrix = _to_padded_matrix(block["vector"], dimensions)
    # Matrix multiplication may round identical vectors differently, so deduplicate them first.
    unique_vectors, inverse_idx = np.unique(block_matrix, axis=0, return_inverse=True)
    k = min(k, len(block))
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(block))
    matches = []
    for offset in range(0, len(query_matrix), batch_size):
        # Overflow to both +inf and -inf produces NaN, which is ranked last.
        scores = np.fmax(
            query_matrix[offset : offset + batch_size] @ unique_vectors.T, -np.inf
        )
        query_idx, vector_idx = _top_k_indices(scores.take(inverse_idx, axis=1), k)
        # Recompute scores pairwise so that a pair gets the same score in every block.
        exact_scores = (
            query_matrix[offset + query_idx] * block_matrix[vector_idx]
        ).sum(axis=1)
        ids = queries["vec_id"].take(offset + query_idx), block["vec_id"].take(
            vector_idx
        )
        matches.append(pa.table([*ids, exact_scores], ["query_id", "vec_id", "score"]))
    return pa.concat_tables(matches)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` distinct matches. Tasks prune the rest before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", dense_rank().over(rank_window))
    return ranked.where(col("rank") <= k).distinct()


def _brute_force_search(
    vectors: DataFrame, queries: pa.Table, k: int, dimensions: int, block_rows: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pa.table(batch).to_batches(block_rows):
                yield from _top_k_block_matches(
                    queries, pa.table(block), k, dimensions
                ).to_batches()

    return _rank_matches(vectors.mapInArrow(search_partition, _MATCH_SCHEMA), k)


def _compute_curve_positions(
    vectors: DataFrame, queries: DataFrame, dimensions: int, search: SearchConfig
) -> DataFrame:
    """Compute each vector's and query's ``position`` per curve: the count of preceding vectors."""

    def compute_keys(batch: pa.Array) -> pa.Array:
        keys = compute_curve_keys(
            _to_padded_matrix(batch, dimensions), search.curves, search.seed
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * search.curves, keys.ravel()
        )

    combined = vectors.withColumn("stored", lit(1)).unionByName(
        queries.withColumn("stored", lit(0))
    )
    keyed = combined.withColumn(
        "keys", arrow_udf(compute_keys, "array<long>")("vector")
    ).drop("vector")
    entries = materialize(keyed).selectExpr(
        "vec_id", "stored", "posexplode(keys) AS (curve, key)"
    )
    # Sort a query before stored vectors with the same key, placing it next to their smallest ids.
    running_totals = with_running_totals(
        entries, ["curve"], ["key", "stored", "vec_id"], {"stored": col("stored")}
    )
    position = (col("running_stored") - col("stored")).alias("position")
    return materialize(running_totals.select("vec_id", "stored", "curve", position))


def _calibrate_windows(
    ground_truth: DataFrame, positions: DataFrame, search: SearchConfig
) -> dict[int, int]:
    """Map each number of curves to the window size needed to reach the target recall."""
    query_positions = positions.where("stored = 0").selectExpr(
        "vec_id asked_as", "curve", "position centre"
    )
    sort_columns = ["query_id", "vec_id", "curve"]
    pairs = (
        ground_truth.where("query_id != vec_id")
        .join(positions.where("stored = 1"), "vec_id")
        .join(query_positions, ["asked_as", "curve"])
        .selectExpr(*sort_columns, "abs(position - centre) AS gap")
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_columns])
    )
    gaps = pairs["gap"].to_numpy() if len(pairs) else np.zeros(search.curves, np.int64)
    min_gaps = np.minimum.accumulate(gaps.reshape(-1, search.curves), axis=1)
    return dict(
        enumerate(np.quantile(min_gaps, search.recall, 0, method="higher").tolist(), 1)
    )


def _choose_search_params(
    window_sizes: dict[int, int], queries_per_row: float, min_curves: int
) -> tuple[int, int]:
    """Return the number of curves and window size that minimise shuffle and scoring cost."""

    def cost_per_row(num_curves: int) -> float:
        return num_curves * (
            _SHUFFLE_COST + 2 * window_sizes[num_curves] * queries_per_row
        )

    num_curves = min(
        range(min(min_curves, len(window_sizes)), len(window_sizes) + 1),
        key=cost_per_row,
    )
    return num_curves, window_sizes[num_curves]


def _search_windows(
    vectors: DataFrame,
    queries: DataFrame,
    positions: DataFrame,
    window_size: int,
    k: int,
    dimensions: int,
    block_rows: int,
) -> DataFrame:
    """Split the curves into blocks and score each query against the blocks its window overlaps."""
    block_size = min(max(window_size // 2, _MIN_BLOCK_ROWS), block_rows)
    position = col("position")
    block_key = ["curve", "block"]
    bounds = greatest(position - window_size, lit(0)), position + window_size
    block_id = explode(
        sequence(*[floor(bound / block_size) for bound in bounds])
    ).alias("block")
    query_positions = positions.where("stored = 0")
    # Salt hot blocks to limit skew: replicate each one and spread its queries across the replicas.
    num_replicas = ceil(count("*") / block_rows).alias("copies")
    replica_counts = materialize(
        query_positions.select("curve", block_id).groupBy(*block_key).agg(num_replicas)
    )
    query_blocks = lookup_join(
        query_positions.join(queries, "vec_id").select("*", block_id),
        replica_counts,
        block_key,
    )
    query_blocks = query_blocks.withColumn("copy", pmod(xxhash64("vec_id"), "copies"))
    vector_positions = positions.where("stored = 1").withColumn(
        "block", floor(position / block_size)
    )
    vector_blocks = lookup_join(
        vector_positions, replica_counts, block_key, "inner"
    ).join(vectors, "vec_id")
    vector_blocks = vector_blocks.withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
        columns = [*block_key, "copy", "vec_id", "vector"]
        return df.select(*columns).toDF(*columns).groupBy(*block_key, "copy")

    def search_block(query_table: pa.Table, block: pa.Table) -> pa.Table:
        return _top_k_block_matches(query_table, block, k, dimensions)

    return (
        group_by_block(query_blocks)
        .cogroup(group_by_block(vector_blocks))
        .applyInArrow(search_block, _MATCH_SCHEMA)
    )


def _expand_to_duplicate_queries(
    matches: DataFrame, query_mapping: DataFrame
) -> DataFrame:
    """Join each query to the matches of its canonical query, identified by ``asked_as``."""
    canonical_matches = matches.selectExpr("query_id AS asked_as", "vec_id", "score")
    return lookup_join(query_mapping, canonical_matches, ["asked_as"], "inner")


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: query_id, rank, vec_id, score.

    Both inputs need an integer id and a numeric array column. A query never matches the row with
    its own id, and matches all other rows if there are at most ``k``. Scores are exact, in double
    precision, and ties are broken by smallest id.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero, or contain a
    null or non-finite value. For duplicate ids, the first valid vector in array sort order is used.
    Vectors are zero-padded to the longest length. Identical query vectors are searched once, and
    the most frequent duplicates use exact search. Other columns are ignored. The result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Fetch one extra candidate, since a query may match its own row.
    num_candidates, window_size = k + 1, search.window
    vectors = _limit_duplicate_vectors(
        select_valid_vectors(embeddings, id_column, vector_column), num_candidates
    )
    valid_queries = materialize(select_valid_vectors(queries, id_column, vector_column))
    unique_queries = materialize(
        valid_queries.groupBy("vector").agg(
            F.min("vec_id").alias("asked_as"), count("*").alias("uses")
        )
    )
    query_mapping = lookup_join(valid_queries, unique_queries, ["vector"]).selectExpr(
        "vec_id AS query_id", "asked_as"
    )
    frequent_queries = unique_queries.where("uses > 1").orderBy(
        desc("uses"), "asked_as"
    )
    frequent_queries = materialize(frequent_queries.limit(search.exact_queries))
    query_exprs = "asked_as AS vec_id", "vector"
    approx_queries = lacking_key(
        unique_queries, frequent_queries, ["asked_as"]
    ).selectExpr(*query_exprs)
    max_size_df = (
        vectors.select("vector")
        .union(unique_queries.select("vector"))
        .agg(F.max(size("vector")))
    )
    dimensions = max_size_df.first()[0] or 1

    def search_exact(query_subset: DataFrame) -> DataFrame:
        query_table = query_subset.selectExpr(*query_exprs).toArrow()
        return _brute_force_search(
            vectors, query_table, num_candidates, dimensions, search.block_rows
        )

    positions = _compute_curve_positions(vectors, approx_queries, dimensions, search)
    if window_size is None:
        # Sample queries rather than distinct vectors, so each vector is weighted by its frequency.
        sample = lacking_key(query_mapping, frequent_queries, ["asked_as"])
        sample = materialize(
            sample.orderBy(xxhash64("query_id"), "query_id").limit(search.probes)
        )
        ground_truth = materialize(
            search_exact(null_safe_semi_join(unique_queries, sample, ["asked_as"]))
        )
        window_sizes = _calibrate_windows(
            _expand_to_duplicate_queries(ground_truth, sample), positions, search
        )
        queries_per_row = approx_queries.count() / max(vectors.count(), 1)
        num_curves, window_size = _choose_search_params(
            window_sizes, queries_per_row, search.min_curves
        )
        log.info(
            "searching %d rows on either side along %d curves", window_size, num_curves
        )
        positions = positions.where(col("curve") < num_curves)
    matches = _search_windows(
        vectors,
        approx_queries,
        positions,
        max(window_size, num_candidates),
        num_candidates,
        dimensions,
        search.block_rows,
    )
    top_matches = _rank_matches(matches, num_candidates)
    if not frequent_queries.isEmpty():
        top_matches = top_matches.unionByName(search_exact(frequent_queries))
    neighbours = (
        _expand_to_duplicate_queries(top_matches, query_mapping)
        .where("query_id != vec_id")
        .drop("asked_as")
    )
    return _rank_matches(neighbours, k).select("query_id", "rank", "vec_id", "score")

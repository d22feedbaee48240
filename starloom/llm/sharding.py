"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Documents start in evenly filled shards, in hash order. Each pass proposes moving a document to
the shard that holds most of its neighbours, and quotas per pair of shards admit the best moves
that keep every shard within its capacity. Small unlinked documents can go in any shard, so they
are assigned last to balance shard sizes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sha2,
    shiftleft,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from starloom.llm.rows import (
    join_skewed_documents,
    pack_rows,
    row_key,
    unpack_rows,
    with_position,
)
from starloom.llm.texts import utf8
from starloom.operators.frames import create_literal_df, explode_structs, named_struct
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_running_totals
from starloom.sources.scratch import release_materialized, materialize

# Fraction by which a shard's capacity exceeds the mean shard size.
BALANCE_TOLERANCE = 0.01
MAX_PASSES = 10
# Capped because the demand for every pair of shards is collected to the driver.
MAX_SHARDS = 1024

_NODE_COLUMNS = ["doc_id", "size", "degree"]
_ROUTE_COLUMNS = ["shard", "wish"]


def text_size(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 for null), plus 1 for the trailing separator."""
    return octet_length(utf8(text_col)).cast("long") + 1


def text_digest(text_col: str = "text") -> Column:
    """Return the text's SHA-256 digest, treating null as empty."""
    return unhex(sha2(utf8(text_col), 256))


def build_group_edges(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each document (``left``) to its group's smallest doc_id (``right``), ignoring nulls."""
    members = docs.select(
        col("doc_id").alias("left"), col(group_col).alias("group")
    ).dropna()
    id_ranges = members.groupBy("group").agg(
        F.min("left").alias("right"), F.max("left").alias("last")
    )
    edges = lookup_join(members, id_ranges.where("right < last"), ["group"], "inner")
    return edges.select("left", "right")


def _allocate_to_least_loaded(loads: np.ndarray, amount: float) -> np.ndarray:
    """Return each shard's share of ``amount``, filling the least loaded shards first."""
    target_load = np.min(
        (amount + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    )
    return np.maximum(target_load - loads, 0)


def _assign_by_cumulative_size(
    df: DataFrame, order_by: list[Column | str], allocations: np.ndarray
) -> DataFrame:
    """Add ``shard`` by bucketing the midpoint of each row's cumulative size range."""
    shards = np.flatnonzero(allocations > 0).tolist() or [0]
    upper_bounds = np.cumsum(allocations)
    midpoint = col("running_size") - col("size") / 2

    def bisect_shards(candidates: list[int]) -> Column:
        if len(candidates) == 1:
            return lit(candidates[0])
        lower = candidates[: len(candidates) // 2]
        upper = candidates[len(candidates) // 2 :]
        return when(
            midpoint < float(upper_bounds[lower[-1]]), bisect_shards(lower)
        ).otherwise(bisect_shards(upper))

    tagged_df = df.withColumn("origin", spark_partition_id())
    cumulative_df = with_running_totals(
        tagged_df, [], [*order_by, "origin"], {"size": col("size")}
    )
    return cumulative_df.select(*df.columns, bisect_shards(shards).alias("shard"))


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, pass_index: int
) -> DataFrame:
    """Add each node's ``cut`` edge count, the ``gain`` of its best move and its target shard (``wish``).

    To stop two neighbours from just swapping shards, a node only moves towards a higher-ranked
    neighbour. Rank favours high degree in even passes and low degree in odd passes.
    """
    signed_degree = col("degree") * (-1) ** pass_index
    rank = shiftleft(signed_degree, 20) + pmod(
        xxhash64("doc_id", lit(pass_index)), 1 << 20
    )
    neighbours = assignments.select(
        col("doc_id").alias("neighbour"), "shard", rank.alias("rank")
    )
    vote_counts = (
        lookup_join(edges, neighbours, ["neighbour"], "inner")
        .groupBy("doc_id", "shard")
        .agg(count("*").alias("votes"), F.max("rank").alias("leader"))
        .groupBy("doc_id")
        .agg(
            map_from_entries(collect_list(struct("shard", "votes"))).alias("votes_of"),
            F.max(struct("votes", "leader", "shard")).alias("best"),
            F.sum("votes").alias("votes"),
        )
    )
    current_shard_votes = coalesce(col("votes_of")[col("shard")], lit(0))
    gain = col("best.votes") - current_shard_votes
    should_move = (gain > 0) & (col("best.leader") > rank)
    return assignments.join(vote_counts, "doc_id", "left").select(
        *_NODE_COLUMNS,
        "shard",
        when(should_move, col("best.shard")).otherwise(col("shard")).alias("wish"),
        gain.alias("gain"),
        F.abs("best.leader").alias("crowd"),
        coalesce(col("votes") - current_shard_votes, lit(0)).alias("cut"),
    )


def _compute_move_quotas(
    demand: Mapping[tuple[int, int], int], loads: np.ndarray, capacity: float
) -> dict[tuple[int, int], float]:
    """Return the byte quota per (source, target) route: even swaps plus a share of spare capacity."""
    swaps = {
        (src, dst): min(size, demand.get((dst, src), 0))
        for (src, dst), size in demand.items()
    }
    swapped_in, unmet_demand = Counter(), Counter()
    for route, size in demand.items():
        swapped_in[route[1]] += swaps[route]
        unmet_demand[route[1]] += size - swaps[route]
    quotas = {}
    for route, size in demand.items():
        headroom = capacity - loads[route[1]]
        if headroom >= 0:
            accepted_fraction = min(1, headroom / max(unmet_demand[route[1]], 1))
            quotas[route] = float(
                swaps[route] + accepted_fraction * (size - swaps[route])
            )
        else:
            quotas[route] = float(
                swaps[route] * max(0, 1 + headroom / max(swapped_in[route[1]], 1))
            )
    return quotas


def _apply_moves(
    proposals: DataFrame, quotas: Mapping[tuple[int, int], float]
) -> DataFrame:
    """Apply the proposed moves, limiting routes in ``quotas`` to the highest-gain moves that fit.

    Ties on gain favour smaller groups, so that one very large group cannot fragment all the others.
    """
    if not quotas:
        return proposals.select(*_NODE_COLUMNS, col("wish").alias("shard"))
    routes = [
        named_struct(shard=src, wish=dst, quota=quota)
        for (src, dst), quota in quotas.items()
    ]
    joined_df = lookup_join(
        proposals, create_literal_df(proposals.sparkSession, routes), _ROUTE_COLUMNS
    )
    priority_order = [desc("gain"), "crowd", "size", "doc_id"]
    limited_moves = with_running_totals(
        joined_df.where(isnotnull("quota")),
        _ROUTE_COLUMNS,
        priority_order,
        {"size": col("size")},
    )
    all_moves = joined_df.where(isnull("quota")).unionByName(
        limited_moves, allowMissingColumns=True
    )
    shard = when(col("running_size") > col("quota"), col("shard")).otherwise(
        col("wish")
    )
    return materialize(all_moves.select(*_NODE_COLUMNS, shard.alias("shard")))


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    max_passes: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return the assignment with the fewest cut edges across all passes, and its shard loads."""
    best_df = None
    best_cut = np.inf
    best_pass = 0
    materialized_dfs = set()
    for pass_index in range(max_passes + 1):
        proposals = materialize(_propose_moves(assignments, edges, pass_index))
        route_stats = (
            proposals.groupBy(*_ROUTE_COLUMNS)
            .agg(F.sum("size"), F.sum("cut"), F.max("gain"))
            .collect()
        )
        loads, demand, cut, can_improve = np.zeros(shards), {}, 0, False
        for src, dst, size, route_cut, gain in route_stats:
            loads[src] += size
            cut = cut + route_cut
            can_improve = can_improve or bool(gain)
            if dst != src:
                demand[src, dst] = size
        if cut < best_cut:
            best_df = proposals
            best_loads = loads
            best_cut = cut
            best_pass = pass_index
        materialized_dfs |= {assignments, proposals}
        for stale_df in materialized_dfs - {best_df, proposals}:
            release_materialized(stale_df)
        if not can_improve or pass_index in (best_pass + 2, max_passes):
            break
        quotas = _compute_move_quotas(demand, loads, capacity)
        assignments = _apply_moves(
            proposals,
            {route: quota for route, quota in quotas.items() if quota < demand[route]},
        )
    return best_df.select("doc_id", "shard"), best_loads


def assign_shards(
    df: DataFrame,
    links: DataFrame,
    shards: int,
    tolerance: float = BALANCE_TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row number per shard in doc_id order.

    ``df`` must have ``doc_id`` and ``size``. Drop text columns first, since all columns are shuffled.
    ``links`` holds doc_id pairs as ``left`` and ``right``. Shards are balanced by size, so a group
    that is larger than a shard is split. The result is deterministic.

    Null and negative sizes count as 0. Links are deduplicated, and self-links and links to null or
    unknown ids are ignored. Every row gets its own slot. Linked rows that share a doc_id move
    together unless they exceed shard capacity; rows with a null doc_id take the last slots. A single
    oversized row is never split. Existing ``shard`` and ``slot`` columns are replaced, and all other
    columns are preserved. Empty input returns an empty DataFrame.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must lie between 1 and {MAX_SHARDS}")
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    packed_df = pack_rows(df, "doc_id", size)
    total_size, mean_size = (
        value or 0 for value in packed_df.agg(F.sum("size"), avg("size")).first()
    )
    capacity = (1 + tolerance) * total_size / shards

    left, right = col("left"), col("right")
    both_directions = [
        named_struct(doc_id=left, neighbour=right),
        named_struct(doc_id=right, neighbour=left),
    ]
    edges = materialize(
        links.where(left != right).select(explode_structs(both_directions)).distinct()
    )
    nodes = (
        packed_df.select("doc_id", "size")
        .unionByName(edges, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"), count("neighbour").alias("degree"))
        .where(isnotnull("doc_id") & (col("size") <= capacity))
        .where((col("degree") > 0) | (col("size") > 2 * mean_size))
    )
    nodes = materialize(nodes)
    allocations = _allocate_to_least_loaded(
        np.zeros(shards), nodes.agg(F.sum("size")).first()[0] or 0
    )
    initial_df = materialize(
        _assign_by_cumulative_size(nodes, [xxhash64("doc_id"), "doc_id"], allocations)
    )
    assignments, loads = _propagate_labels(
        initial_df, edges, shards, capacity, max_passes
    )

    joined_df = materialize(lookup_join(packed_df, assignments, ["doc_id"]))
    order_by = [asc_nulls_last("doc_id"), xxhash64(to_json("row"))]
    unassigned_df = joined_df.where(isnull("shard")).drop("shard")
    newly_assigned_df = _assign_by_cumulative_size(
        unassigned_df,
        [xxhash64("doc_id"), *order_by],
        _allocate_to_least_loaded(loads, total_size - loads.sum()),
    )
    sharded_df = materialize(
        joined_df.where(isnotnull("shard")).unionByName(newly_assigned_df)
    )
    return unpack_rows(
        with_position(sharded_df, ["shard"], order_by, "slot"), "shard", "slot"
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, links: DataFrame | None = None
) -> None:
    """Write all rows and their ``slot`` to a new Parquet dataset at ``path``, partitioned by shard.

    If ``links`` is omitted, documents with identical text are linked. A large shard is written by
    multiple tasks, and each file holds a contiguous, sorted range of slots.
    """
    metadata_cols = (
        row_key(),
        "doc_id",
        text_size().alias("size"),
        text_digest().alias("digest"),
    )
    metadata_df = materialize(docs.select(*metadata_cols))
    links = build_group_edges(metadata_df, "digest") if links is None else links
    plan = assign_shards(metadata_df.drop("digest"), links, shards).select(
        "key", "shard", "slot"
    )
    sharded_df = unpack_rows(
        join_skewed_documents(plan, docs, row_key()), "shard", "slot"
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)

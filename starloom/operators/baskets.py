"""Exact co-occurrence statistics of items in baskets, without expanding the largest baskets.

A basket of n items produces n² pairs, so one huge basket would dominate a plain self-join. An
item's largest basket is therefore never expanded for that item: its contribution is derived from
its size or from a membership lookup. This is prefix filtering, as used in set-similarity joins.
Centrality is computed without generating pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.functions.arithmetic import zero_if_null
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

# Items per side of a tile. The tiles of one basket are distributed across tasks.
TILE_SIZE = 256
CHECKPOINT_INTERVAL = 4


def _join_basket_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join ``left_df`` and ``right_df`` on basket, returning pairs as structs ``a`` and ``b``.

    If a basket has many members on either side, its pairs are partitioned into a grid of tiles.
    """

    def count_tiles(members: DataFrame, axis: str) -> DataFrame:
        tile_count = ceil(F.count("*") / TILE_SIZE).alias(f"{axis}s")
        return members.where(col("size") > TILE_SIZE).groupBy("basket").agg(tile_count)

    row_tiles = count_tiles(left_df, "row")
    column_tiles = count_tiles(right_df, "column")
    grid_sizes = materialize(row_tiles.join(column_tiles, "basket", "full"))

    def assign_tiles(
        members: DataFrame, alias: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        num_buckets, num_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (hash_axis, replica_axis)
        )
        return lookup_join(members, grid_sizes, ["basket"]).select(
            "basket",
            struct(*members.drop("basket", "size").columns).alias(alias),
            pmod(xxhash64("item"), num_buckets).alias(hash_axis),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_axis),
        )

    left_tiled = assign_tiles(left_df, "a", "row", "column")
    right_tiled = assign_tiles(right_df, "b", "column", "row")
    return left_tiled.join(right_tiled, ["basket", "row", "column"])


class BasketIndex:
    """Materialized index of basket membership, with numeric IDs for baskets and items.

    ``items`` has one row per item: its ``name``, ID (``item``), basket count (``baskets``),
    ``largest`` basket and ``link_weight``, the sum of its co-occurrences.
    """

    def __init__(self, rows: DataFrame, basket_col: str, item_col: str):
        basket_items = materialize(
            rows.select(basket_col, col(item_col).alias("name")).distinct()
        )
        basket_sizes = basket_items.groupBy(basket_col).agg(F.count("*").alias("size"))
        self._sizes = materialize(
            basket_sizes.withColumn("basket", monotonically_increasing_id())
        )
        with_size_df = lookup_join(basket_items, self._sizes, [basket_col])
        item_stats = with_size_df.groupBy("name").agg(
            F.count("*").alias("baskets"),
            count_if(col("size") > 1).alias("shared_baskets"),
            F.sum(col("size") - 1).alias("link_weight"),
            F.max(struct("size", "basket")).alias("largest"),
        )
        self.items = materialize(
            item_stats.withColumn("item", monotonically_increasing_id())
        )
        multi_item_df = lookup_join(
            with_size_df.where(col("size") > 1), self.items, ["name"]
        )
        self._members = materialize(
            multi_item_df.select("basket", "size", "item", "largest")
        )
        self._expanded = self._members.where(col("basket") != col("largest.basket"))

    def count(self) -> int:
        """Return the number of baskets, including single-item baskets."""
        return self._sizes.count()

    def repeated_pairs(self) -> DataFrame:
        """Return ``item_a``, ``item_b`` and their ``shared`` basket count, where it exceeds one.

        Of a pair's common baskets only the largest can be the largest basket of either item. It is
        checked with a membership lookup, and all the others are expanded for both items.
        """
        a, b = col("a"), col("b")
        a_has_smaller_basket = a.largest <= b.largest
        pair_counts = (
            _join_basket_pairs(self._expanded, self._expanded)
            .where(a["item"] < b["item"])
            .groupBy(
                a["item"].alias("item_a"),
                b["item"].alias("item_b"),
                least(a.largest, b.largest)["basket"].alias("basket"),
                when(a_has_smaller_basket, b["item"])
                .otherwise(a["item"])
                .alias("item"),
            )
            .count()
        )
        members = self._members.select("basket", "item", lit(1).alias("present"))
        shared_count = col("count") + zero_if_null("present")
        return (
            lookup_join(pair_counts, members, ["basket", "item"])
            .where(shared_count > 1)
            .select("item_a", "item_b", shared_count.alias("shared"))
        )

    def neighbour_counts(self) -> DataFrame:
        """Return ``items`` that share a basket, with their count of distinct co-occurring items."""
        members = self._members.select("basket", "size", "item")
        pairs = _join_basket_pairs(self._expanded, members).select(
            col("a.item").alias("owner"), "a.largest.basket", "b.item"
        )
        extra_neighbours = lookup_join(
            pairs.distinct(), members, ["basket", "item"], "left_anti"
        )
        extra_counts = extra_neighbours.groupBy(col("owner").alias("item")).count()
        return (
            self.items.where(col("link_weight") > 0)
            .join(extra_counts, "item", "left")
            .withColumn(
                "neighbour_count", col("largest.size") - 1 + zero_if_null("count")
            )
        )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute the PageRank ``score`` of each linked ``item``, weighted by shared baskets.

        Scores propagate from items to their baskets and back. A synthetic basket per item, with a
        negative weight, cancels the item's contribution to its own score.
        """
        linked_items = self.items.where(col("link_weight") > 0)
        uniform_score = 1 / max(linked_items.count(), 1)
        out_weight = (1 / col("link_weight")).alias("pour")
        basket_edges = lookup_join(
            self._members, linked_items.select("item", out_weight), ["item"]
        ).select("item", "basket", "pour", lit(1).alias("draw"))
        self_loop_corrections = linked_items.select(
            "item",
            (-1 - col("item")).alias("basket"),
            out_weight,
            (-col("shared_baskets")).alias("draw"),
        )
        edges = materialize(union_all([basket_edges, self_loop_corrections]))
        scores = linked_items.select("item", lit(uniform_score).alias("score"))
        for iteration in range(1, iterations + 1):
            basket_scores = (
                lookup_join(edges, scores, ["item"])
                .groupBy("basket")
                .agg(F.sum(col("score") * col("pour")).alias("held"))
            )
            incoming_score = F.sum(col("held") * col("draw"))
            scores = (
                lookup_join(edges, basket_scores, ["basket"])
                .groupBy("item")
                .agg(
                    ((1 - damping) * uniform_score + damping * incoming_score).alias(
                        "score"
                    )
                )
            )
            if iteration % CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
        return scores

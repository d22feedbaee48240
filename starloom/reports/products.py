"""Market basket analysis of co-purchased products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, struct

from starloom.functions.arithmetic import ratio
from starloom.operators.baskets import BasketIndex
from starloom.operators.joins import lookup_join

_PRODUCT = "product_natural_key"


def find_product_pairs(sales: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    baskets = BasketIndex(sales, "order_id", _PRODUCT)
    pairs = baskets.repeated_pairs()
    for side in ("a", "b"):
        products = baskets.items.select(
            col("item").alias(f"item_{side}"), struct("name", "baskets").alias(side)
        )
        pairs = lookup_join(pairs, products, [f"item_{side}"])
    product_a = least("a", "b")
    product_b = greatest("a", "b")
    pair_orders = col("shared")
    confidence = ratio(pair_orders, product_a["baskets"])
    return pairs.select(
        product_a["name"].alias("product_a"),
        product_b["name"].alias("product_b"),
        pair_orders.alias("pair_orders"),
        product_a["baskets"].alias("orders_a"),
        product_b["baskets"].alias("orders_b"),
        confidence.alias("confidence_ab"),
        ratio(pair_orders, product_b["baskets"]).alias("confidence_ba"),
        ratio(confidence * baskets.count(), product_b["baskets"]).alias("lift"),
    )


def compute_product_pagerank(
    sales: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the product co-purchase graph. Scores sum to 1."""
    baskets = BasketIndex(sales, "order_id", _PRODUCT)
    scores = baskets.neighbour_counts().join(
        baskets.page_rank(iterations, damping), "item"
    )
    return scores.select(col("name").alias(_PRODUCT), "neighbour_count", "score")

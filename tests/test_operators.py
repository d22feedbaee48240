"""Compare operators with brute-force results and check their query plans under key skew."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when, xxhash64

from starloom.errors import InvalidInputError
from starloom.operators.calendar import fill_calendar
from starloom.operators.dedup import deduplicate_rows, keep_first, keep_last
from starloom.operators.frames import any_column_differs
from starloom.operators.graph import connected_components
from starloom.operators.joins import (
    null_safe_semi_join,
    lacking_key,
    lookup_join,
    as_of_join,
)
from starloom.operators.ordering import (
    exact_median,
    with_previous_row,
    with_running_totals,
)
from starloom.operators.similarity import edit_distance_join
from starloom.operators.validation import require_columns, select_names
from starloom.reports.products import compute_product_pagerank, find_product_pairs
from tests.support import (
    assert_same_rows,
    index_by_key,
    to_dicts,
    get_final_plan,
    make_df,
    to_sorted_tuples,
)


@pytest.fixture
def many_tasks(configure):
    """Simulate large inputs: disable auto-broadcast and coalescing, and lower skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.fixture
def groups():
    """Return values by group key: one hot key, a null key, and many keys with one to three rows."""
    rng = random.Random(5)
    sizes = {"hot": 200, None: 7, **{f"g{n}": n % 3 + 1 for n in range(30)}}
    return {
        name: [rng.randint(-20, 20) for _ in range(size)]
        for name, size in sizes.items()
    }


@pytest.fixture
def grouped_rows(spark, groups):
    rows = [
        (name, *entry) for name, values in groups.items() for entry in enumerate(values)
    ]
    return make_df(spark, "name string, position int, value int", reversed(rows))


def test_deduplication_orders_by_row_number_and_is_null_safe(spark):
    rows = [
        (3, "a", "x"),
        (1, "a", None),
        (2, "a", None),
        (5, None, "y"),
        (4, None, "z"),
    ]
    rows = make_df(spark, "row_no int, key string, value string", rows)
    assert to_sorted_tuples(deduplicate_rows(rows), "row_no") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    assert to_sorted_tuples(keep_first(rows, ["key"])) == [
        (1, "a", None),
        (4, None, "z"),
    ]
    assert to_sorted_tuples(keep_last(rows, ["key"])) == [(3, "a", "x"), (5, None, "y")]


def test_keep_first_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(1000).select(
        col("id").alias("row_no"), (col("id") % 2).alias("key")
    )
    pre_shuffle_plan = get_final_plan(keep_first(df, ["key"])).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.fixture
def skewed(spark, many_tasks):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 999).alias("key")
    return spark.range(60_000, numPartitions=8).select(key, xxhash64("id").alias("x"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partitions_between_aggregations(skewed, how):
    joined_df = lookup_join(
        skewed, skewed.where("key < 900").groupBy("key").count(), ["key"], how
    )
    aggregated_df = joined_df.groupBy("key").agg(
        *[F.max(name) for name in joined_df.columns]
    )
    assert "skew=true" in get_final_plan(aggregated_df)


def test_chained_lookup_joins_on_same_key_all_split_skewed_partitions(skewed):
    grouped = skewed.groupBy("key")
    joined_df = lookup_join(
        lookup_join(skewed, grouped.count(), ["key"]), grouped.min("x"), ["key"]
    )
    assert (
        get_final_plan(
            joined_df.agg(*[F.max(name) for name in joined_df.columns])
        ).count("skew=true")
        == 2
    )


def test_semi_and_anti_joins_do_not_duplicate_rows(spark):
    left_df = make_df(spark, "key string", [("a",), ("b",), (None,), ("",)])
    right_df = make_df(spark, "key string", [("a",), ("a",), (None,)])
    assert to_sorted_tuples(null_safe_semi_join(left_df, right_df, ["key"])) == [
        ("a",),
        (None,),
    ]
    assert to_sorted_tuples(lacking_key(left_df, right_df, ["key"])) == [("",), ("b",)]


def test_any_column_differs_is_null_safe(spark):
    rows = [(1, None, {"a": 1, "b": None}), (2, None, {"a": 2, "b": 0}), (3, 0, None)]
    rows = make_df(spark, "a int, b int, stored struct<a: int, b: int>", rows)
    assert to_sorted_tuples(
        rows.where(any_column_differs(["a", "b"], "stored")), "a"
    ) == [(2,), (3,)]


def test_previous_rows_are_found_across_partitions(many_tasks, groups, grouped_rows):
    lagged_df = with_previous_row(grouped_rows, ["name"], "position", ["value"])
    actual = {
        key: row["previous"]
        for key, row in index_by_key(lagged_df, "name", "position").items()
    }
    assert actual == {
        (name, position): {"value": values[position - 1]} if position else None
        for name, values in groups.items()
        for position in range(len(values))
    }


def test_running_totals_accumulate_across_partitions(many_tasks, groups, grouped_rows):
    totals_df = with_running_totals(
        grouped_rows, ["name"], ["position"], {"sum": col("value")}
    )
    expected = [
        {
            "name": name,
            "position": position,
            "running_sum": running_sum,
            "total_sum": sum(values),
        }
        for name, values in groups.items()
        for position, running_sum in enumerate(accumulate(values))
    ]
    assert_same_rows(totals_df.select(*expected[0]), expected)


@pytest.mark.parametrize("bucket_width", [0.3, 7, 1000])
def test_medians_are_exact_at_any_bucket_width(groups, grouped_rows, bucket_width):
    expected = [
        {"name": name, "median": float(statistics.median(v))}
        for name, v in groups.items()
    ]
    assert_same_rows(
        exact_median(grouped_rows, ["name"], "value", bucket_width), expected
    )


def test_as_of_join_returns_effective_version(spark):
    days = [date(2024, 1, day) for day in range(1, 8)]
    versions = [("a", days[1], 1), ("a", days[4], 2)]
    versions = make_df(spark, "key string, since date, no int", versions)
    df = make_df(
        spark,
        "key string, day date",
        [*[("a", day) for day in days * 2], ("b", days[0])],
    )
    joined_df = as_of_join(df, versions, "key", "day", "since")
    actual_df = joined_df.select(
        "key", "day", array("as_of.no", "earliest.no", "latest.no")
    )
    version_by_day = dict(zip(days, [None, 1, 1, 1, 2, 2, 2], strict=True))
    assert to_sorted_tuples(actual_df) == [
        *[("a", day, [version_by_day[day], 1, 2]) for day in sorted(days * 2)],
        ("b", days[0], [None] * 3),
    ]


def test_calendar_has_every_day_for_every_group(spark):
    start_date = date(2024, 2, 27)
    daily_sales = [
        ("a", start_date, 1),
        ("b", start_date + timedelta(3), 2),
        ("b", start_date + timedelta(9), 0),
    ]
    daily_sales = make_df(spark, "name string, day date, sold int", daily_sales)
    filled_rows = to_sorted_tuples(
        fill_calendar(daily_sales, "day", col("sold") > 0, ["name"])
    )
    assert [sold for _, _, sold in filled_rows] == [1, 0, 0, 0, 0, 0, 0, 2]
    assert fill_calendar(daily_sales, "day", lit(False)).isEmpty()


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(300), 300)
    components = [chain, range(1000, 1100), [2000, 2001, 2002]]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(1099, leaf) for leaf in range(1000, 1099)],
    ]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2001), (3000, 3000)]
    actual_df = connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    assert dict(to_sorted_tuples(actual_df)) == {
        n: min(nodes) for nodes in components for n in nodes if n != min(nodes)
    }


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    words = sorted(
        {"".join(rng.choices("abç", k=rng.randint(1, 9))) for _ in range(160)}
    )
    left_df = make_df(spark, "g int, a string", [(1, word) for word in words])
    right_df = make_df(
        spark, "g int, b string", [(2, "a"), *[(1, word) for word in words]]
    )
    joined_df = edit_distance_join(left_df, "a", right_df, "b", ["g"], max_edits)
    distances = {(a, b, edit_distance(a, b)) for a in words for b in words}
    assert set(to_sorted_tuples(joined_df, "a", "b", "edits")) == {
        d for d in distances if d[2] <= max_edits
    }


@pytest.fixture
def baskets():
    """Return many small baskets and two overlapping baskets that exceed the tile size."""
    rng = random.Random(8)
    products = [f"p{i:03d}" for i in range(420)]
    small_baskets = [rng.choices(products[:40], k=rng.randint(1, 5)) for _ in range(80)]
    return [
        *small_baskets,
        products[:300],
        products[20:30] + products[160:],
        ["lonely"],
    ]


def baskets_to_sales_df(spark, baskets):
    rows = [
        (f"o{i}", product) for i, basket in enumerate(baskets) for product in basket
    ]
    return make_df(spark, "order_id string, product_natural_key string", rows)


def count_product_pairs(baskets):
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )


def test_repeated_product_pairs_match_brute_force_counts(spark, baskets):
    actual = to_sorted_tuples(
        find_product_pairs(baskets_to_sales_df(spark, baskets)),
        "product_a",
        "product_b",
        "pair_orders",
    )
    assert actual == sorted(
        (*pair, n) for pair, n in count_product_pairs(baskets).items() if n > 1
    )


def test_product_pagerank_matches_brute_force(spark, baskets):
    adjacency = defaultdict(dict)
    for (a, b), weight in count_product_pairs(baskets).items():
        adjacency[a][b] = adjacency[b][a] = weight
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        contributions = {
            product: scores[product] / sum(edges.values())
            for product, edges in adjacency.items()
        }
        scores = {
            product: 0.15 / len(adjacency)
            + 0.85
            * sum(contributions[neighbour] * edges[neighbour] for neighbour in edges)
            for product, edges in adjacency.items()
        }
    expected = [
        {
            "product_natural_key": product,
            "neighbour_count": len(edges),
            "score": scores[product],
        }
        for product, edges in adjacency.items()
    ]
    assert_same_rows(
        compute_product_pagerank(baskets_to_sales_df(spark, baskets)), expected
    )


def test_large_order_does_not_cause_pair_explosion(spark):
    all_products = [f"p{i}" for i in range(60_000)]
    sales_df = baskets_to_sales_df(spark, [all_products, ["p1", "p2"]])
    assert to_sorted_tuples(find_product_pairs(sales_df), "product_a", "product_b") == [
        ("p1", "p2")
    ]
    pagerank_df = compute_product_pagerank(sales_df, iterations=1)
    assert {row["neighbour_count"] for row in to_dicts(pagerank_df)} == {
        len(all_products) - 1
    }


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(InvalidInputError, match="orders lacks required columns: a, b"):
        require_columns(spark.range(1), ["a", "id", "b"], "orders")


def test_select_names_preserves_canonical_order_and_rejects_unknown_names():
    assert select_names(None, "abc") == ["a", "b", "c"]
    assert select_names(["c", "a"], "abc") == ["a", "c"]
    assert select_names([], "abc") == []
    with pytest.raises(ValueError, match="unknown names: x"):
        select_names(["a", "x"], "abc")

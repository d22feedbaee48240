"""Sales reports by location, category and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    weekofyear,
    when,
    year,
)

from starloom.functions.arithmetic import MONEY_TOTAL, mean, money_sum, ratio
from starloom.functions.dates import is_weekend, month_index, month_start, week_start
from starloom.operators.calendar import fill_calendar
from starloom.operators.frames import explode_structs, named_struct
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_running_totals
from starloom.sources.scratch import materialize
from starloom.warehouse.dimensions import PARTIES
from starloom.warehouse.facts import is_late

_LOCATION_LEVELS = ("region", "state", "city")
_GRAINS = ["total", *_LOCATION_LEVELS]

# Maps each role-playing date of the fact table to its weekly count column.
_WEEKLY_COUNTS = {
    "purchase_date": "purchased_items",
    "shipping_limit_date": "due_items",
    "estimated_delivery_date": "promised_items",
    "delivered_date": "delivered_items",
}


def _item_aggregates() -> list[Column]:
    return [
        count("*").alias("item_count"),
        money_sum("price").alias("revenue"),
        money_sum("freight_value").alias("freight"),
    ]


def _rollup_aggregates() -> list[Column]:
    return [
        F.sum("item_count").alias("item_count"),
        money_sum("revenue").alias("revenue"),
        money_sum("freight").alias("freight"),
    ]


def rollup_by_location(sales: DataFrame) -> DataFrame:
    """Roll up sales to city, state, region and total, by customer address and by seller address."""
    party_locations = explode_structs(
        named_struct(
            party=party.name,
            member=col(f"{party.name}_natural_key"),
            **{level: col(f"{party.name}_{level}") for level in _LOCATION_LEVELS},
        )
        for party in PARTIES
    )
    order_totals = materialize(
        sales.select(party_locations, "order_id", "price", "freight_value")
        .groupBy("party", *_LOCATION_LEVELS, "member", "order_id")
        .agg(*_item_aggregates())
    )
    group_keys = ["party", *_LOCATION_LEVELS]
    grouping_sets = [group_keys[:depth] for depth in range(1, len(group_keys) + 1)]
    # Each member has one address, so member counts are additive across levels. Order counts aren't.
    member_rollup = (
        order_totals.groupBy(*group_keys, "member")
        .agg(*_rollup_aggregates())
        .groupingSets(grouping_sets, *group_keys)
        .agg(count("*").alias("member_count"), *_rollup_aggregates())
    )
    order_counts = order_totals.groupingSets(grouping_sets, *group_keys).agg(
        count_distinct("order_id").alias("order_count")
    )
    depth = sum(isnotnull(level).cast("int") for level in _LOCATION_LEVELS)
    return lookup_join(member_rollup, order_counts, group_keys).select(
        "party",
        lit(_GRAINS)[depth].alias("grain"),
        *_LOCATION_LEVELS,
        *("item_count", "order_count", "member_count", "revenue", "freight"),
    )


def cube_by_category_and_payment(sales: DataFrame) -> DataFrame:
    """Build a sales cube over category, payment type and year. Null marks a subtotal.

    An order has one payment type and one year, so it can only be double-counted across categories.
    The large input is therefore expanded to two grouping sets, and only the aggregates to all eight.
    """
    category = "category_name_en"
    order_columns = ["payment_type", "purchase_year"]
    review_aggregates = [
        F.sum(name).alias(name) for name in ("score_sum", "score_count")
    ]
    order_totals = (
        sales.fillna({"payment_type": "none"})
        .withColumn("purchase_year", year("purchase_date"))
        .groupingSets(
            [["order_id", *order_columns, category], ["order_id", *order_columns]],
            *("order_id", *order_columns, category),
        )
        .agg(
            *_item_aggregates(),
            F.sum("review_score").alias("score_sum"),
            count("review_score").alias("score_count"),
        )
    )
    cube_cells = order_totals.groupBy(category, *order_columns).agg(
        count("*").alias("order_count"), *_rollup_aggregates(), *review_aggregates
    )
    grouping_sets = [
        [category, *subset]
        for subset in (order_columns, order_columns[:1], order_columns[1:], [])
    ]
    return (
        cube_cells.groupingSets(grouping_sets, category, *order_columns)
        .agg(
            F.sum("order_count").alias("order_count"),
            *_rollup_aggregates(),
            *review_aggregates,
        )
        .select(
            category,
            *order_columns,
            *("item_count", "order_count", "revenue", "freight"),
            ratio(col("score_sum"), col("score_count")).alias("mean_review"),
        )
    )


def compute_monthly_category_growth(sales: DataFrame) -> DataFrame:
    """Compute revenue per category and month, with its share, growth and year-to-date total."""
    category = "category_name_en"
    revenue = col("revenue")
    monthly = sales.groupBy(
        category, month_start("purchase_date").alias("purchase_month")
    ).agg(money_sum("price").alias("revenue"))
    category_window = Window.partitionBy(category).orderBy(
        month_index("purchase_month")
    )
    ytd_window = Window.partitionBy(category, year("purchase_month")).orderBy(
        "purchase_month"
    )
    month_window = Window.partitionBy("purchase_month")

    def compute_growth(months: int) -> Column:
        return (
            ratio(
                revenue,
                F.sum(revenue).over(category_window.rangeBetween(-months, -months)),
            )
            - 1
        )

    return monthly.select(
        "*",
        ratio(revenue, F.sum(revenue).over(month_window)).alias("month_share"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        F.sum(revenue).over(ytd_window).cast(MONEY_TOTAL).alias("year_to_date"),
    )


def compute_daily_trend(
    sales: DataFrame, revenue_days: int = 7, customer_days: int = 28
) -> DataFrame:
    """Compute daily sales per customer region, with rolling revenue and distinct customer counts.

    A purchase marks a customer as active until their next purchase, for at most ``customer_days``.
    A running sum of start (+1) and end (-1) events gives an exact distinct count using only two
    events per customer and purchase day.
    """
    region = "customer_region"
    day = col("purchase_date")
    purchases = sales.groupBy(region, "customer_natural_key", day).agg(
        count_distinct("order_id").alias("orders"), money_sum("price").alias("spent")
    )
    next_purchase = lead(day).over(
        Window.partitionBy(region, "customer_natural_key").orderBy(day)
    )
    start_event = named_struct(
        sale_date=day, active=1, orders=col("orders"), spent=col("spent")
    )
    end_event = named_struct(sale_date=col("until"), active=-1, orders=0, spent=0)
    daily = (
        purchases.withColumn(
            "until", least(next_purchase, date_add(day, customer_days))
        )
        .select(region, explode_structs([start_event, end_event]))
        .groupBy(region, "sale_date")
        .agg(*[F.sum(name).alias(name) for name in ("active", "orders", "spent")])
    )
    region_window = Window.partitionBy(region).orderBy("sale_date")
    rolling_revenue = F.sum("spent").over(
        region_window.rowsBetween(1 - revenue_days, 0)
    )
    return fill_calendar(daily, "sale_date", col("orders") > 0, [region]).select(
        region,
        "sale_date",
        is_weekend("sale_date").alias("is_weekend"),
        col("orders").alias("order_count"),
        col("spent").cast(MONEY_TOTAL).alias("revenue"),
        rolling_revenue.cast(MONEY_TOTAL).alias(f"revenue_{revenue_days}d"),
        F.sum("active").over(region_window).alias(f"customers_{customer_days}d"),
    )


def compute_weekly_workload(sales: DataFrame) -> DataFrame:
    """Count items purchased, due to ship, due to arrive and delivered per Monday-Sunday week."""
    role = col("role")
    return (
        sales.unpivot([], list(_WEEKLY_COUNTS), "role", "day")
        .where(isnotnull("day"))
        .withColumn("week_start", week_start("day"))
        .groupBy("week_start")
        .agg(
            weekofyear("week_start").alias("week_of_year"),
            *[
                count_if(role == name).alias(alias)
                for name, alias in _WEEKLY_COUNTS.items()
            ],
            count_if((role == "purchase_date") & is_weekend("day")).alias(
                "weekend_purchases"
            ),
        )
    )


def get_top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per category and year, with their revenue share."""
    group_keys = ["category_name_en", "purchase_year"]
    products = materialize(
        sales.withColumn("purchase_year", year("purchase_date"))
        .groupBy(*group_keys, "product_natural_key")
        .agg(
            money_sum("price").alias("revenue"),
            count("*").alias("item_count"),
            count_distinct("seller_natural_key").alias("seller_count"),
        )
    )
    # Use this window only for ranking, so each task can apply the top-N limit before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("revenue"), "product_natural_key"
    )
    ranked = products.withColumn("product_rank", row_number().over(rank_window))
    totals = products.groupBy(*group_keys).agg(F.sum("revenue").alias("total"))
    return (
        ranked.where(col("product_rank") <= top_n)
        .join(totals, group_keys)
        .select(
            *group_keys,
            *(
                "product_rank",
                "product_natural_key",
                "revenue",
                "item_count",
                "seller_count",
            ),
            ratio(col("revenue"), col("total")).alias("category_share"),
        )
    )


def rank_sellers(sales: DataFrame) -> DataFrame:
    """Rank sellers by revenue, with order and customer counts, late rate and mean review score."""
    seller_keys = ["seller_natural_key", "seller_state"]
    order_columns = [
        "order_id",
        "customer_natural_key",
        "review_score",
        is_late().alias("late"),
    ]
    seller_metrics = (
        sales.groupBy(*seller_keys, *order_columns)
        .agg(F.sum("price").alias("price"))
        .groupBy(*seller_keys)
        .agg(
            money_sum("price").alias("revenue"),
            count("*").alias("order_count"),
            count_distinct("customer_natural_key").alias("customer_count"),
            mean(col("late").cast("int")).alias("late_share"),
            mean("review_score").alias("mean_review"),
        )
    )
    sort_order = [desc("revenue"), col("seller_natural_key")]
    measures = {"sellers": lit(1), "revenue": col("revenue")}
    return with_running_totals(seller_metrics, [], sort_order, measures).select(
        *seller_metrics.columns,
        col("running_sellers").alias("revenue_rank"),
        ratio(col("running_revenue"), col("total_revenue")).alias("cumulative_share"),
    )


def compute_trade_flows(sales: DataFrame) -> DataFrame:
    """Aggregate sales by seller state and customer state, with revenue net of the reverse flow."""
    states = ("seller_state", "customer_state")
    revenue = col("revenue")
    flows = sales.groupBy(*states).agg(
        *_item_aggregates(), count_distinct("order_id").alias("order_count")
    )
    inbound_revenue = F.sum(revenue).over(Window.partitionBy("customer_state"))
    bilateral_revenue = F.sum(revenue).over(
        Window.partitionBy(least(*states), greatest(*states))
    )
    is_intrastate = col("seller_state") == col("customer_state")
    reverse_revenue = when(is_intrastate, revenue).otherwise(
        bilateral_revenue - revenue
    )
    return flows.select(
        *states,
        *("item_count", "order_count", "revenue"),
        ratio(col("freight"), revenue).alias("freight_ratio"),
        ratio(revenue, inbound_revenue).alias("destination_share"),
        (revenue - reverse_revenue).cast(MONEY_TOTAL).alias("net_revenue"),
    )


def estimate_amount_quantiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the min, max and approximate quantiles of price and freight per category.

    The estimates use mergeable sketches, so no single task has to hold all of a category's values.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    category = "category_name_en"
    amounts = sales.unpivot(
        category, ["price", "freight_value"], "measure_name", "amount"
    )
    estimates = percentile_approx(
        "amount", list(quantiles.values()), round(1 / rank_error)
    )
    return amounts.groupBy(category, "measure_name").agg(
        count("*").alias("item_count"),
        F.min("amount").alias("min_value"),
        F.max("amount").alias("max_value"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )

"""Product recommendations per customer and demand forecasts per category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.functions.arithmetic import zero_if_null
from starloom.functions.dates import iso_weekday
from starloom.models.regression import PREDICTION_DECIMALS, fit_linear
from starloom.operators.calendar import fill_calendar
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_running_totals
from starloom.sources.scratch import materialize

_CUSTOMER = "customer_natural_key"
_PRODUCT = "product_natural_key"

# Weight, in purchases, of the global prior used to smooth each customer's category affinity.
CATEGORY_PRIOR_WEIGHT = 3.0

# Best-seller rankings are joined by page, and most customers need only the first. To avoid skew on
# that join key, it is salted and each page is replicated for the salts that need it.
_PAGE_SIZE = 32
_PURCHASES_PER_SALT = 100_000
_MIN_SALTS = 8


def _best_seller_pages(purchases_by_list: DataFrame) -> DataFrame:
    """Rank each list's products by buyer count and collect them into ``entries`` per ``page``."""
    popularity = purchases_by_list.groupBy("list", _PRODUCT).agg(
        count("*").alias("buyers")
    )
    measures = {"places": lit(1), "buyers": col("buyers")}
    ranked = with_running_totals(
        popularity, ["list"], [desc("buyers"), _PRODUCT], measures
    )
    rank = col("running_places")
    page = ceil(rank / _PAGE_SIZE).alias("page")
    entries = collect_list(struct(rank.alias("place"), _PRODUCT, "buyers"))
    return ranked.groupBy("list", page, "total_buyers").agg(entries.alias("entries"))


def recommend_products(
    sales: DataFrame, categories: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products, ranked by purchase likelihood.

    The score is the customer's affinity for the product's ``category``, smoothed towards the global
    prior, times the product's share of the category's buyers. It is monotonic in popularity within
    a category, and across all categories the customer has never bought from. The best products are
    therefore always within the first ``top_n`` + already purchased entries of the overall ranking
    or of the customer's own categories, which avoids scoring the whole catalogue per customer.
    """
    customer_products = sales.select(_CUSTOMER, _PRODUCT).distinct()
    purchases = materialize(lookup_join(customer_products, categories, [_PRODUCT]))
    num_purchases = max(purchases.count(), 1)
    # Count each purchase in both its category ranking and the overall ranking (null list key).
    purchases_by_list = purchases.withColumn(
        "list", explode(array("category", lit(None)))
    )
    max_rank = col("owned") + top_n
    num_salts = _MIN_SALTS + num_purchases // _PURCHASES_PER_SALT
    customer_pages = (
        purchases_by_list.groupBy(_CUSTOMER, "list")
        .agg(count("*").alias("owned"))
        .withColumn("page", explode(sequence(lit(1), ceil(max_rank / _PAGE_SIZE))))
        .withColumn("salt", pmod(xxhash64(_CUSTOMER), num_salts))
    )
    customer_pages = materialize(customer_pages)
    join_keys = ["list", "page", "salt"]
    required_pages = customer_pages.select(*join_keys).distinct()
    salted_pages = lookup_join(
        required_pages, _best_seller_pages(purchases_by_list), ["list", "page"], "inner"
    )
    affinity = when(isnotnull("list"), col("owned") / col("total_buyers"))
    score = col("buyers") * (
        zero_if_null(affinity) + CATEGORY_PRIOR_WEIGHT / num_purchases
    )
    candidates = (
        lookup_join(customer_pages, salted_pages, join_keys, "inner")
        .withColumn(
            "entries", F.filter("entries", lambda entry: entry["place"] <= max_rank)
        )
        .select(_CUSTOMER, "list", "owned", "total_buyers", inline("entries"))
        .groupBy(_CUSTOMER, _PRODUCT)
        .agg(F.max(score).alias("score"))
        .join(purchases, [_CUSTOMER, _PRODUCT], "left_anti")
    )
    rank = row_number().over(
        Window.partitionBy(_CUSTOMER).orderBy(desc("score"), _PRODUCT)
    )
    ranked = candidates.select(_CUSTOMER, rank.alias("product_rank"), _PRODUCT, "score")
    return ranked.where(col("product_rank") <= top_n)


def forecast_demand(
    sales: DataFrame,
    start_date: date,
    horizon_days: int = 28,
    half_life_days: float = 120,
) -> DataFrame:
    """Return forecast and actual item counts per category and day, starting at ``start_date``.

    Individual categories are too noisy to fit separately. Trend and weekly seasonality are fitted
    on the daily total, then allocated by category share. Both steps weight recent days more.
    """
    category_col = "category_name_en"
    day = col("forecast_date")
    daily_sales = materialize(
        sales.groupBy(category_col, col("purchase_date").alias("forecast_date")).agg(
            count("*").alias("items")
        )
    )
    history = daily_sales.where(day < start_date)
    day_offset = datediff(day, lit(start_date))
    recency_weight = greatest(F.pow(2.0, day_offset / half_life_days), lit(1e-12))
    daily_totals = history.groupBy(day).agg(F.sum("items").alias("items"))
    train_df = fill_calendar(daily_totals, "forecast_date", lit(True))
    features = [day_offset, *[iso_weekday(day) == weekday for weekday in range(2, 8)]]
    total_forecast = greatest(
        fit_linear(train_df, features, col("items"), recency_weight).prediction, lit(0)
    )

    weighted_items = F.sum(col("items") * recency_weight)
    total_weighted_items = history.agg(weighted_items).first()[0]
    forecast_dates = sequence(
        lit(start_date), lit(start_date + timedelta(days=horizon_days - 1))
    )
    return (
        history.groupBy(category_col)
        .agg((weighted_items / total_weighted_items).alias("share"))
        .withColumn("forecast_date", explode(forecast_dates))
        .join(daily_sales, [category_col, "forecast_date"], "left")
        .select(
            category_col,
            day,
            zero_if_null("items").alias("actual_items"),
            F.round(total_forecast * col("share"), PREDICTION_DECIMALS).alias(
                "forecast_items"
            ),
        )
    )

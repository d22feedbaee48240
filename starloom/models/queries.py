"""Queries that train and apply models on a published warehouse or a directory of staging tables.

Queries that take a date train only on data before it and predict from that date onwards. They
return the actual outcome alongside each prediction so that accuracy can be evaluated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.models import anomalies, catalogue, demand, logistics, reviews
from starloom.reports.places import compute_zip_centroids, with_distance
from starloom.warehouse.dimensions import NATURAL_KEY, deduplicate_products
from starloom.warehouse.star import FactDetail, StarBuilder, open_star

TRAINING_CUTOFF = date(2024, 7, 1)


def _load_centroids(star: StarBuilder) -> DataFrame:
    return compute_zip_centroids(star.tables.reconciled("geolocation"))


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer zip code prefixes into eight delivery zones, each with a centre."""
    star = open_star(spark, data_dir)
    return logistics.cluster_delivery_zones(
        _load_centroids(star), star.tables.reconciled("customers")
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict at purchase time which orders will miss their estimated delivery date."""
    star = open_star(spark, data_dir)
    items = star.tables.rows("order_items")
    sellers = star.tables.rows("sellers")
    return logistics.predict_late_deliveries(
        star.orders(FactDetail.CUSTOMER),
        items,
        sellers,
        _load_centroids(star),
        cutoff_date,
    )


def freight_cost_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate each item's freight from its size and route, to validate or impute charges."""
    star = open_star(spark, data_dir)
    sales = star.sales(FactDetail.MEASURES)
    sellers = star.tables.rows("sellers")
    return logistics.estimate_freight(
        with_distance(sales, sellers, _load_centroids(star)), cutoff_date
    )


def review_sentiment_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which reviews are negative from the comment text alone."""
    order_reviews = open_star(spark, data_dir).tables.reconciled("order_reviews")
    return reviews.predict_negative_reviews(order_reviews, cutoff_date)


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring topics from negative reviews and count them per category and month."""
    star = open_star(spark, data_dir)
    return reviews.complaints_by_category(
        star.tables.reconciled("order_reviews"),
        star.tables.rows("order_items"),
        star.dimension("dim_product"),
    )


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categories from product measures, including holdout predictions for evaluation."""
    return catalogue.impute_categories(
        open_star(spark, data_dir).tables.rows("products")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff_date: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend to every customer ten products that they haven't bought yet."""
    star = open_star(spark, data_dir)
    categories = deduplicate_products(star.tables.rows("products")).select(
        col(NATURAL_KEY).alias("product_natural_key"),
        col("product_category_name").alias("category"),
    )
    history = star.sales().where(col("purchase_date") < cutoff_date)
    return demand.recommend_products(history, categories)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast the daily number of items sold in every category for four weeks."""
    return demand.forecast_demand(
        open_star(spark, data_dir).sales(FactDetail.CATEGORY), start_date
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score orders for price, freight, payment and timing anomalies, and report the top signal."""
    tables = open_star(spark, data_dir).tables
    return anomalies.score_orders(
        tables.rows("orders"),
        tables.rows("order_items"),
        tables.reconciled("order_payments"),
        tables.rows("products"),
    )

"""Business report entry points that read a published warehouse or a folder of staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import customers, deliveries, payments, places, products, sales
from starloom.warehouse.star import FactDetail, open_star


def _sales(spark: SparkSession, data_dir: str, *details: FactDetail) -> DataFrame:
    return open_star(spark, data_dir).sales(*details)


def _read_orders_with_address(spark: SparkSession, data_dir: str) -> DataFrame:
    star = open_star(spark, data_dir)
    return star.with_customer(star.orders(FactDetail.CUSTOMER))


def geo_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by region, state and city with subtotals, for customers and for sellers."""
    return sales.rollup_by_location(
        _sales(spark, data_dir, FactDetail.CUSTOMER, FactDetail.SELLER)
    )


def category_payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by category, payment type and year, with all subtotals."""
    details = (FactDetail.CATEGORY, FactDetail.PAYMENT, FactDetail.REVIEW)
    return sales.cube_by_category_and_payment(_sales(spark, data_dir, *details))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with its share, growth and year-to-date total."""
    return sales.compute_monthly_category_growth(
        _sales(spark, data_dir, FactDetail.CATEGORY)
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per customer region, with 7-day revenue and 28-day distinct customers."""
    return sales.compute_daily_trend(_sales(spark, data_dir, FactDetail.CUSTOMER))


def weekly_date_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per week by purchase, shipping limit, estimated and actual delivery date."""
    return sales.compute_weekly_workload(_sales(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category and year."""
    return sales.get_top_products(_sales(spark, data_dir, FactDetail.CATEGORY))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue, with customer count, late rate, reviews and cumulative share."""
    return sales.rank_sellers(
        _sales(spark, data_dir, FactDetail.SELLER, FactDetail.REVIEW)
    )


def state_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and freight ratio for each pair of seller state and customer state."""
    return sales.compute_trade_flows(
        _sales(spark, data_dir, FactDetail.CUSTOMER, FactDetail.SELLER)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of price and freight per category."""
    return sales.estimate_amount_quantiles(_sales(spark, data_dir, FactDetail.CATEGORY))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly payment totals by payment type and number of installments."""
    star = open_star(spark, data_dir)
    return payments.compute_monthly_payment_mix(
        star.orders(), star.tables.reconciled("order_payments")
    )


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payment total to its items, making it additive at the item grain."""
    star = open_star(spark, data_dir)
    return payments.allocate_payments(
        star.sales(), star.tables.reconciled("order_payments")
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact delivery time percentiles and late orders per customer state and month."""
    return deliveries.summarize_delivery_times(
        _read_orders_with_address(spark, data_dir)
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by delivery delay band."""
    return deliveries.summarize_scores_by_delay(
        open_star(spark, data_dir).orders(FactDetail.REVIEW)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders for each day."""
    return deliveries.compute_daily_backlog(open_star(spark, data_dir).orders())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(
        open_star(spark, data_dir).orders(FactDetail.CUSTOMER)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(_sales(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per state and month, with totals across both dimensions."""
    return customers.estimate_distinct_customers(
        _read_orders_with_address(spark, data_dir)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster person IDs that are linked by shared customer IDs."""
    return customers.find_identity_clusters(
        open_star(spark, data_dir).tables.rows("customers")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeatedly co-purchased product pairs, with confidence and lift."""
    return products.find_product_pairs(_sales(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank centrality in the co-purchase graph."""
    return products.compute_product_pagerank(_sales(spark, data_dir))


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median coordinates and most frequent city and state for each ZIP prefix."""
    return places.compute_zip_centroids(
        open_star(spark, data_dir).tables.reconciled("geolocation")
    )


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight and delivery time by distance between seller and customer."""
    star = open_star(spark, data_dir)
    centroids = places.compute_zip_centroids(star.tables.reconciled("geolocation"))
    sales_with_distance = places.with_distance(
        star.sales(), star.tables.rows("sellers"), centroids
    )
    return places.summarize_freight_by_distance(sales_with_distance)


def city_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled customer city names."""
    read_reconciled = open_star(spark, data_dir).tables.reconciled
    return places.suggest_city_spellings(
        read_reconciled("customers"), read_reconciled("geolocation")
    )

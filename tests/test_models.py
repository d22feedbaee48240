"""Test models for holdout accuracy, target leakage and valid output on edge-case data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, date_sub, lit, when

from starloom.models import queries
from starloom.models.logistics import estimate_freight
from starloom.models.queries import TRAINING_CUTOFF
from starloom.models.reviews import OTHER_COMPLAINTS
from tests.marketplace import odd_tables, make_clean_tables
from tests.support import (
    index_by_key,
    to_dicts,
    plain_result,
    read_tables,
    parametrize_job_runs,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def sales(large_sample_dir):
    return plain_result("described_sales", read_tables(large_sample_dir))


def compute_roc_auc(rows, label_col, score_col):
    rows = pd.DataFrame(to_dicts(rows))
    assert rows[score_col].between(0, 1).all()
    positive_count = rows[label_col].sum()
    positive_ranks = rows[score_col].rank()[rows[label_col]]
    return (positive_ranks.mean() - (positive_count + 1) / 2) / (
        len(rows) - positive_count
    )


@parametrize_job_runs("late_delivery_model", ["large_sample_dir"])
def test_late_delivery_model_meets_auc_threshold(run):
    predictions = run.rows
    assert compute_roc_auc(predictions, "is_late", "late_probability") >= 0.70


@parametrize_job_runs("review_sentiment_model", ["large_sample_dir"])
def test_sentiment_model_meets_auc_threshold(run):
    predictions = run.rows
    assert compute_roc_auc(predictions, "is_negative", "negative_probability") >= 0.85


@parametrize_job_runs("freight_cost_model", ["large_sample_dir"])
def test_freight_model_beats_median_baseline(run, sales):
    predictions = index_by_key(run.rows, "natural_key")
    assert set(predictions) == {
        s["natural_key"] for s in sales if s["purchase_date"] >= TRAINING_CUTOFF
    }
    charges = {
        s["natural_key"]: float(s["freight_value"])
        for s in sales
        if s["freight_value"] > 0
    }
    train_median = np.median(
        [charge for key, charge in charges.items() if key not in predictions]
    )
    holdout = [
        (charges[key], row) for key, row in predictions.items() if key in charges
    ]
    model_error = sum(abs(charge - row["predicted_freight"]) for charge, row in holdout)
    assert model_error <= 0.65 * sum(
        abs(charge - train_median) for charge, _ in holdout
    )


def test_freight_model_extrapolates_to_heavy_parcels_despite_outliers(spark):
    row_id = col("id")
    weight_kg = when(row_id < 2, 101 + 29 * row_id).otherwise(row_id % 40)
    sales_df = spark.range(600).select(
        row_id.alias("natural_key"),
        when(row_id % 50 == 7, 90_000)
        .otherwise(8 + 2 * weight_kg)
        .alias("freight_value"),
        date_sub(lit(TRAINING_CUTOFF), (row_id >= 2).cast("int")).alias(
            "purchase_date"
        ),
        (1000 * weight_kg).alias("product_weight_g"),
        *[
            lit(10).alias(f"product_{dimension}_cm")
            for dimension in ("length", "height", "width")
        ],
        (row_id % 97 + 1).alias("price"),
        (row_id % 89).alias("distance_km"),
    )
    predictions = to_sorted_tuples(
        estimate_freight(sales_df, TRAINING_CUTOFF), "predicted_freight"
    )
    assert [freight for (freight,) in predictions] == pytest.approx(
        [210, 268], rel=0.05
    )


@parametrize_job_runs("product_category_imputation", ["large_sample_dir"])
def test_category_imputation_meets_holdout_accuracy_threshold(run):
    rows = run.rows
    holdout = [row for row in rows if row["split_name"] == "test"]
    assert (
        np.mean([row["predicted_category"] == row["known_category"] for row in holdout])
        >= 0.45
    )


@parametrize_job_runs("product_recommendations", ["large_sample_dir"])
def test_recommendations_beat_popularity_baseline(run, sales):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(set)
    for sale in sales:
        purchases = (
            train_purchases
            if sale["purchase_date"] < TRAINING_CUTOFF
            else holdout_purchases
        )
        purchases[sale["customer_natural_key"]].add(sale["product_natural_key"])
    for row in run.rows:
        recommendations[row["customer_natural_key"]].add(row["product_natural_key"])
    assert all(
        len(recommendations[customer] - purchased) == 10
        for customer, purchased in train_purchases.items()
    )

    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    model_hits = sum(
        bool(recommendations[customer] & holdout_purchases[customer])
        for customer in train_purchases
    )
    baseline_hits = sum(
        not holdout_purchases[customer].isdisjoint(
            islice((p for p in popular_products if p not in purchased), 10)
        )
        for customer, purchased in train_purchases.items()
    )
    assert model_hits > baseline_hits


@parametrize_job_runs("category_demand_forecast", ["large_sample_dir"])
def test_forecast_beats_seasonal_naive_baseline(run, sales):
    daily_sales = Counter(
        (sale["category_name_en"], sale["purchase_date"]) for sale in sales
    )
    model_error = baseline_error = 0
    for category, day, actual, forecast in to_sorted_tuples(run.rows):
        assert actual == daily_sales[category, day]
        lag_weeks = (day - date(2024, 10, 1)).days // 7 + 1
        model_error += abs(actual - forecast)
        baseline_error += abs(
            actual - daily_sales[category, day - timedelta(weeks=lag_weeks)]
        )
    assert model_error <= 0.9 * baseline_error


@parametrize_job_runs("delivery_zones", ["large_sample_dir"])
def test_delivery_zones_converge_to_compact_clusters(run):
    zones_pdf = pd.DataFrame(run.rows)
    points = zones_pdf[["lat", "lng"]].to_numpy()
    assigned_centroids = zones_pdf[["zone_lat", "zone_lng"]].to_numpy()
    weights = zones_pdf["customer_rows"].to_numpy()
    centroids = np.unique(assigned_centroids, axis=0)
    assert set(zones_pdf["zone_no"]) == set(range(8)) and len(centroids) == 8
    distances = np.linalg.norm(points - assigned_centroids, axis=1)
    for centroid in centroids:
        assert (distances <= np.linalg.norm(points - centroid, axis=1) + 1e-6).all()
        in_cluster = (assigned_centroids == centroid).all(axis=1)
        assert (
            math.dist(centroid, np.average(points[in_cluster], 0, weights[in_cluster]))
            <= 0.05
        )
    distances_to_mean = np.linalg.norm(points - np.average(points, 0, weights), axis=1)
    assert weights @ distances**2 <= 0.2 * weights @ distances_to_mean**2


def test_each_distinct_location_gets_a_zone_when_locations_are_few(spark, tmp_path):
    points = [
        ("1", "-10", "-40"),
        ("2", "-10", "-40"),
        ("3", "-10.001", "-40"),
        ("4", "0", "-60"),
    ]
    customers = [("c", "u", prefix) for prefix in "12345"]
    data_dir = write_tables(
        tmp_path, make_clean_tables(geolocation=points, customers=customers)
    )
    zones = dict(
        to_sorted_tuples(
            queries.delivery_zones(spark, data_dir), "zip_code_prefix", "zone_no"
        )
    )
    assert zones.pop("1") == zones["2"]
    assert sorted(zones.values()) == [0, 1, 2]


def make_tables_with_overrides(table_name, mask, **overrides):
    """Return the edge-case tables with column overrides applied to one table's masked rows."""
    table = odd_tables()[table_name]
    for name, value in overrides.items():
        column_index = table.column_names.index(name)
        table = table.set_column(
            column_index, name, pc.if_else(mask, value, table[name])
        )
    return odd_tables() | {table_name: table}


def build_order_mask(table_name, order_ids):
    staged_ids = odd_tables()[table_name]["order_id"].to_pylist()
    return [(order_id or "").strip() in order_ids for order_id in staged_ids]


def assert_same_predictions(before, after, key_col, prediction_col):
    before, after = (
        dict(to_sorted_tuples(rows, key_col, prediction_col))
        for rows in (before, after)
    )
    assert before and all(0 <= value < math.inf for value in before.values())
    assert after == pytest.approx(before, abs=1e-4)


@parametrize_job_runs("late_delivery_model", ["odd_dir"])
def test_late_delivery_model_has_no_target_leakage(spark, run, tmp_path):
    before = run.rows
    holdout_mask = build_order_mask("stg_orders", {row["order_id"] for row in before})
    overrides = {"order_status": "lost", "order_delivered_customer_date": "2030-01-01"}
    data_dir = write_tables(
        tmp_path, make_tables_with_overrides("stg_orders", holdout_mask, **overrides)
    )
    after = queries.late_delivery_model(spark, data_dir)
    assert_same_predictions(before, after, "order_id", "late_probability")


@parametrize_job_runs("freight_cost_model", ["odd_dir"])
def test_freight_model_has_no_target_leakage(spark, run, tmp_path):
    before = run.rows
    holdout_mask = build_order_mask(
        "stg_order_items", {row["natural_key"].split("-")[0] for row in before}
    )
    modified_tables = make_tables_with_overrides(
        "stg_order_items", holdout_mask, freight_value="999"
    )
    after = queries.freight_cost_model(spark, write_tables(tmp_path, modified_tables))
    assert_same_predictions(before, after, "natural_key", "predicted_freight")


def test_sentiment_depends_only_on_full_review_text(spark, tmp_path):
    # The review comments are synthetic.
    train_comments = [("1", "veio quebrado"), ("5", "chegou perfeito")] * 5
    holdout_comments = [
        ("5", "Veio QUEBRADO"),
        ("1", "veio quebrado"),
        ("3", "zzz"),
        ("3", "..."),
    ]
    holdout_comments += [
        ("3", "zzz " * 20_000 + word) for word in ("quebrado", "perfeito")
    ]
    reviews = [
        (f"r{i}", "o1", score, None, message, creation_date)
        for creation_date, comments in (
            ("2024-01-01", train_comments),
            ("2024-07-01", holdout_comments),
        )
        for i, (score, message) in enumerate(comments)
    ]
    data_dir = write_tables(tmp_path, make_clean_tables(order_reviews=reviews))
    predictions = to_sorted_tuples(queries.review_sentiment_model(spark, data_dir))
    mixed_case, lowercase, out_of_vocab, no_tokens, long_negative, long_positive = (
        row[-1] for row in predictions
    )
    assert mixed_case == lowercase > out_of_vocab == no_tokens == 0.5
    assert long_negative > 0.5 > long_positive


@parametrize_job_runs("product_category_imputation", ["odd_dir"])
def test_edge_case_products_get_category_from_training_set(run):
    rows = run.rows
    train_categories = {
        row["known_category"] for row in rows if row["split_name"] == "train"
    }
    assert len(rows) == len(plain_result("dim_product", odd_tables()))
    assert {row["predicted_category"] for row in rows} <= train_categories


@parametrize_job_runs("product_recommendations", ["odd_dir"])
def test_recommends_top_ten_unless_fewer_candidates_exist(run):
    train_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for sale in plain_result("fact_sale_item", odd_tables()):
        if sale["purchase_date"] < TRAINING_CUTOFF:
            train_purchases[sale["customer_natural_key"]].add(
                sale["product_natural_key"]
            )
    for customer, *entry in to_sorted_tuples(run.rows):
        recommendations[customer].append(entry)
    for customer, purchased in train_purchases.items():
        candidates, entries = (
            set().union(*train_purchases.values()) - purchased,
            recommendations[customer],
        )
        assert [rank for rank, _, _ in entries] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({product for _, product, _ in entries} & candidates) == len(entries)
        assert entries == sorted(entries, key=lambda entry: -entry[2])


@parametrize_job_runs("category_demand_forecast", ["odd_dir"])
def test_edge_case_sales_get_finite_four_week_forecast(run):
    rows = run.rows
    assert set(Counter(row["category_name_en"] for row in rows).values()) == {28}
    assert all(0 <= row["forecast_items"] < math.inf for row in rows)


def test_injected_anomalies_are_flagged_with_correct_signal(spark, tmp_path):
    orders, items, payments = [("bare",)], [], []
    for i in range(60):
        order_id = {0: "price", 1: "paid_share", 2: "transit_time"}.get(i, f"o{i}")
        price = 9000 if order_id == "price" else 90 + i % 7
        amount_paid = 1 if order_id == "paid_share" else price + 10
        delivery_date = (
            "2024-12-01" if order_id == "transit_time" else f"2024-03-0{6 + i % 3}"
        )
        timestamps = ("2024-03-01", "2024-03-02", "2024-03-03", delivery_date)
        orders.append((order_id, "c1", "delivered", *timestamps))
        items.append((order_id, "1", "p1", "s1", None, str(price), "10"))
        payments.append((order_id, "1", "voucher", "1", str(amount_paid)))
    tables = make_clean_tables(
        orders=orders, order_items=items, order_payments=payments
    )
    scored = index_by_key(
        queries.order_anomaly_scores(spark, write_tables(tmp_path, tables)), "order_id"
    )
    flagged = {
        key: row["main_signal"] for key, row in scored.items() if row["is_anomaly"]
    }
    assert flagged == {name: name for name in ("price", "paid_share", "transit_time")}
    assert (len(scored), scored["bare"]["anomaly_score"]) == (61, 0)


@parametrize_job_runs("order_anomaly_scores", ["odd_dir"])
def test_every_edge_case_order_gets_finite_anomaly_score(run):
    scores = dict(to_sorted_tuples(run.rows, "order_id", "anomaly_score"))
    assert set(scores) == {
        order["order_id"] for order in plain_result("fact_order", odd_tables())
    }
    assert all(0 <= score < math.inf for score in scores.values())


def test_injected_complaints_are_extracted_as_topics(spark, tmp_path):
    # The comments are synthetic. "minha compra" is common in both positive and negative reviews.
    comments = [("1", "Minha compra, caixa amassada!")] * 6
    comments += [("2", "cor errada. minha compra")] * 4
    comments += [
        ("1", "horrível"),
        ("1", None),
        *[("5", "minha compra, tudo certo")] * 20,
    ]
    reviews = [
        (f"r{i}", "o1", score, None, message, "2024-03-06")
        for i, (score, message) in enumerate(comments)
    ]
    reviews.append(("lost", None, "1", "COR ERRADA", None, None))
    data_dir = write_tables(tmp_path, make_clean_tables(order_reviews=reviews))
    columns = (
        "category_name_en",
        "review_month",
        "topic",
        "review_count",
        "negative_reviews",
    )
    assert to_sorted_tuples(
        queries.review_complaint_topics(spark, data_dir), *columns
    ) == [
        ("books", date(2024, 3, 1), OTHER_COMPLAINTS, 1, 11),
        ("books", date(2024, 3, 1), "caixa amassada", 6, 11),
        ("books", date(2024, 3, 1), "cor errada", 4, 11),
        ("unknown", None, "cor errada", 1, 1),
    ]

"""Freight cost estimation, late delivery prediction and delivery zone clustering."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    datediff,
    dayofmonth,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    log2,
    month,
    struct,
    when,
)

from starloom.functions.arithmetic import zero_if_null
from starloom.models.regression import (
    PREDICTION_DECIMALS,
    fit_linear,
    with_missing_indicator,
)
from starloom.operators.joins import lookup_join
from starloom.reports.places import ZIP_PREFIX, with_distance
from starloom.sources.scratch import materialize
from starloom.warehouse.dimensions import NATURAL_KEY
from starloom.warehouse.facts import is_late

Point = tuple[float, float]

# Volumetric weight divisor that carriers apply to bulky parcels.
CUBIC_CM_PER_KG = 6000
# A measure gets full weight up to this multiple of its 95th percentile.
OUTLIER_FACTOR = 12.0
# Iteratively reweighted least squares gives a Huber loss that is linear beyond this relative error.
ROBUST_FIT_ITERATIONS = 3
HUBER_DELTA = 0.25

# Shrinkage prior: a seller's mean residual gets half weight at this many orders.
SELLER_PRIOR_ORDERS = 3


def _plausibility_weight(
    measure: Column, baseline: float, outlier_factor: float
) -> Column:
    """Downweight likely data entry errors, from 1 at the outlier threshold to 0 at 4 times that."""
    log2_excess = log2(greatest(measure / (outlier_factor * baseline), lit(1.0)))
    return when(measure > 0, greatest(1 - log2_excess / 2, lit(0.0))).otherwise(0.0)


def estimate_freight(
    sales_with_distance: DataFrame,
    cutoff_date: date,
    outlier_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Predict freight from size, price and distance for sales on or after ``cutoff_date``.

    The model is additive, like a carrier tariff, and no input is dropped or clipped. Each measure
    is split by its plausibility weight into a linear term and a log term, so the cost of extreme
    parcels is learned from the data. A robust loss, initialised from a log-scale fit, limits the
    influence of outlier charges.
    """
    dimensions = [
        col(f"product_{dim}_cm").cast("double") for dim in ("length", "height", "width")
    ]
    measures = {
        "kg": col("product_weight_g") / 1000,
        "bulk_kg": math.prod(dimensions) / CUBIC_CM_PER_KG,
        "insured": col("price").cast("double"),
    }
    parcels = materialize(
        sales_with_distance.select(
            *(NATURAL_KEY, "freight_value", "purchase_date"),
            *[when(value > 0, value).alias(name) for name, value in measures.items()],
            (col("distance_km") / 1000).alias("distance"),
        )
    )
    freight = col("freight_value").cast("double")
    is_before_cutoff = col("purchase_date") < cutoff_date
    train_df = parcels.where(is_before_cutoff & (freight > 0))
    distance = col("distance")

    weighted_measures, features = {}, with_missing_indicator(distance)
    for name, quantiles in zip(
        measures, train_df.approxQuantile(list(measures), [0.95], 1e-4)
    ):
        plausibility = _plausibility_weight(
            col(name), float(f"{max(quantiles, default=1):.2g}"), outlier_factor
        )
        weighted_measures[name] = plausibility * col(name)
        features += [
            weighted_measures[name],
            1 - plausibility,
            (1 - plausibility) * log1p(name),
        ]
    chargeable_kg = greatest(weighted_measures["kg"], weighted_measures["bulk_kg"])
    features += [
        chargeable_kg,
        chargeable_kg * distance,
        when(distance.isNull(), chargeable_kg),
    ]

    log_features = [log1p(feature.cast("double")) for feature in features]
    initial_estimate = exp(fit_linear(train_df, log_features, log(freight)).prediction)
    train_df = train_df.withColumn("rough", initial_estimate)
    estimate = col("rough")
    for _ in range(ROBUST_FIT_ITERATIONS):
        relative_error = F.abs(freight - estimate) / col("rough")
        weight = col("rough") ** -2 / greatest(relative_error, lit(HUBER_DELTA))
        estimate = fit_linear(train_df, features, freight, weight).prediction
    prediction = F.round(greatest(estimate, lit(0.0)), PREDICTION_DECIMALS)
    return parcels.where(~is_before_cutoff).select(
        NATURAL_KEY, "freight_value", prediction.alias("predicted_freight")
    )


def _with_seller_delay_effect(shipments: DataFrame, residual: Column) -> DataFrame:
    """Add ``slowness``: the seller's leave-one-out mean ``residual``, shrunk towards zero."""
    with_residuals = shipments.withColumn("residual", residual)
    seller_stats = (
        with_residuals.where(col("seller_natural_key") != "")
        .groupBy("seller_natural_key")
        .agg(F.sum("residual").alias("residuals"), count("residual").alias("orders"))
    )
    num_other_orders = zero_if_null("orders") - isnotnull("residual").cast("int")
    delay_effect = (col("residuals") - zero_if_null("residual")) / (
        num_other_orders + SELLER_PRIOR_ORDERS
    )
    return lookup_join(with_residuals, seller_stats, ["seller_natural_key"]).withColumn(
        "slowness", delay_effect
    )


def _route_features() -> list[Column]:
    """Return distance features and half-month indicators for seasonality."""
    distance = col("distance")
    half_month = 2 * month("purchase_date") - (dayofmonth("purchase_date") <= 15).cast(
        "int"
    )
    return [
        *with_missing_indicator(distance),
        log1p(distance),
        *[half_month == n for n in range(2, 25)],
    ]


def _mean_per_item(col_name: str) -> Column:
    weight = when(isnotnull(col_name), col("items"))
    return (F.sum(col(col_name) * weight) / F.sum(weight)).alias(col_name)


def predict_late_deliveries(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    centroids: DataFrame,
    cutoff_date: date,
) -> DataFrame:
    """Predict late delivery probability for delivered orders placed on or after ``cutoff_date``.

    Late orders are rare, so the model regresses log delivery time on distance, season and seller
    history, using all earlier orders. The probability is the tail of the error distribution beyond
    the estimated delivery date. Predictions use only features available at purchase time.
    """
    is_before_cutoff = col("purchase_date") < cutoff_date
    log_days = col("log_days")
    is_train = is_before_cutoff & (col("delivery_days") >= 0)
    promised_days = greatest(
        datediff("estimated_delivery_date", "purchase_date"), lit(0)
    )
    delivered_orders = materialize(
        orders.where(isnotnull("purchase_date") & is_late().isNotNull()).select(
            "order_id",
            "purchase_date",
            "customer_zip_code_prefix",
            is_late().alias("is_late"),
            when(is_train, log1p("delivery_days")).alias("log_days"),
            log1p(promised_days + 0.5).alias("log_promise"),
        )
    )
    grouped_items = items.groupBy(
        "order_id", col("seller_id").alias("seller_natural_key")
    )
    order_sellers = lookup_join(
        grouped_items.agg(count("*").alias("items")),
        delivered_orders,
        ["order_id"],
        "inner",
    )
    shipments = materialize(
        with_distance(order_sellers, sellers, centroids)
        .withColumn("distance", col("distance_km") / 1000)
        .select(
            "order_id",
            "purchase_date",
            log_days,
            "seller_natural_key",
            "items",
            "distance",
        )
    )
    route_features = _route_features()
    baseline = fit_linear(
        shipments.where(log_days.isNotNull()), route_features, log_days
    ).prediction
    order_features = (
        _with_seller_delay_effect(shipments, log_days - baseline)
        .groupBy("order_id")
        .agg(_mean_per_item("distance"), _mean_per_item("slowness"))
    )
    features_df = materialize(delivered_orders.join(order_features, "order_id", "left"))
    model = fit_linear(
        features_df.where(log_days.isNotNull()),
        [*route_features, col("slowness")],
        log_days,
    )
    # Model the errors as a logistic distribution whose standard deviation matches the RMSE.
    scale = max(model.root_mean_squared_error, 0.01) * math.sqrt(3) / math.pi
    probability = 1 / (1 + exp((col("log_promise") - model.prediction) / scale))
    return features_df.where(~is_before_cutoff).select(
        "order_id",
        "is_late",
        F.round(probability, PREDICTION_DECIMALS).alias("late_probability"),
    )


def _nearest_centre(centres: list[Point]) -> Column:
    """Return a struct of the nearest centre's ``squared_distance``, ``zone_no`` and coordinates."""
    candidates = [
        struct(
            ((col("lat") - lat) ** 2 + (col("lng") - lng) ** 2).alias(
                "squared_distance"
            ),
            lit(zone_no).alias("zone_no"),
            lit(lat).alias("zone_lat"),
            lit(lng).alias("zone_lng"),
        )
        for zone_no, (lat, lng) in enumerate(centres)
    ]
    return array_min(array(*candidates))


def _run_kmeans(
    prefixes: DataFrame, centres: list[Point], num_zones: int, tolerance: float
) -> list[Point]:
    """Run weighted k-means to convergence, reseeding missing clusters at the farthest points."""
    weight = col("customer_rows")
    weighted_means = [
        (F.sum(col(axis) * weight) / F.sum(weight)).alias(axis)
        for axis in ("lat", "lng")
    ]
    while True:
        assignments = prefixes.withColumn("zone", _nearest_centre(centres))
        farthest_point = F.max(struct("zone.squared_distance", "lat", "lng")).alias(
            "remotest"
        )
        clusters = (
            assignments.groupBy("zone.zone_no")
            .agg(*weighted_means, farthest_point)
            .collect()
        )
        outlier = max(cluster.remotest for cluster in clusters)
        previous_centres = [centres[cluster.zone_no] for cluster in clusters]
        centres = [(cluster.lat, cluster.lng) for cluster in clusters]
        if len(clusters) < num_zones and outlier.squared_distance > 1e-20:
            centres.append((outlier.lat, outlier.lng))
        elif max(map(math.dist, previous_centres, centres)) <= tolerance:
            return sorted(previous_centres)


def cluster_delivery_zones(
    centroids: DataFrame,
    customers: DataFrame,
    num_zones: int = 8,
    tolerance: float = 0.001,
) -> DataFrame:
    """Cluster customer zip code prefixes with k-means, weighted by customer row count.

    No zone is empty, and each centre lies within ``tolerance`` degrees of its zone's mean.
    """
    weights = customers.groupBy(col("customer_zip_code_prefix").alias(ZIP_PREFIX)).agg(
        count("*").alias("customer_rows")
    )
    prefixes = materialize(
        centroids.select(ZIP_PREFIX, "lat", "lng").join(weights, ZIP_PREFIX)
    )
    centres = [(0.0, 0.0)]
    if not prefixes.isEmpty():
        points = prefixes.withColumn("features", array_to_vector(array("lat", "lng")))
        kmeans = KMeans(
            k=num_zones, weightCol="customer_rows", tol=tolerance, maxIter=50, seed=1
        )
        initial_centres = [
            (float(lat), float(lng)) for lat, lng in kmeans.fit(points).clusterCenters()
        ]
        centres = _run_kmeans(prefixes, initial_centres, num_zones, tolerance)
    assignments = prefixes.withColumn("zone", _nearest_centre(centres))
    return assignments.select(
        *prefixes.columns, "zone.zone_no", "zone.zone_lat", "zone.zone_lng"
    )

"""Geographic reports: ZIP prefix centroids, shipping distances and city spelling corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    struct,
    when,
)

from starloom.functions.arithmetic import mean, money_sum
from starloom.functions.geography import UNKNOWN_STATE, distance_km
from starloom.functions.text import UNKNOWN, is_filled
from starloom.operators.dedup import keep_first
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import exact_median
from starloom.operators.similarity import edit_distance_join
from starloom.sources.scratch import materialize
from starloom.warehouse.dimensions import NATURAL_KEY, SELLER, with_natural_key

ZIP_PREFIX = "zip_code_prefix"

# Brazil's bounding box, in degrees. Coordinates outside it are swapped, sign-flipped or zero.
COUNTRY_BOUNDING_BOX = {"lat": (-34, 6), "lng": (-74, -34)}

# Gives 4,000 buckets per bounding box axis, each with a million possible coordinate values.
_BUCKET_DEGREES = 0.01


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the median reconciled coordinates and most frequent city for each ZIP prefix."""
    column_names = [name.removeprefix("geolocation_") for name in geolocation.columns]
    # Materialize before filtering, or predicate pushdown would re-parse the text for each filter.
    points = materialize(geolocation.toDF(*column_names)).where(is_filled(ZIP_PREFIX))
    for axis, bounds in COUNTRY_BOUNDING_BOX.items():
        points = points.where(col(axis).between(*bounds))
    coordinates = points.unpivot(
        ZIP_PREFIX, list(COUNTRY_BOUNDING_BOX), "axis", "degrees"
    )
    medians = (
        exact_median(coordinates, [ZIP_PREFIX, "axis"], "degrees", _BUCKET_DEGREES)
        .groupBy(ZIP_PREFIX)
        .agg(
            *[
                F.max(when(col("axis") == a, col("median"))).alias(a)
                for a in COUNTRY_BOUNDING_BOX
            ]
        )
    )
    most_frequent_city = F.min(struct(-col("count"), "city", "state")).alias("place")
    cities = (
        points.groupBy(ZIP_PREFIX, "city", "state")
        .count()
        .groupBy(ZIP_PREFIX)
        .agg(F.sum("count").alias("point_count"), most_frequent_city)
    )
    return cities.join(medians, ZIP_PREFIX).select(
        ZIP_PREFIX, "point_count", *COUNTRY_BOUNDING_BOX, "place.city", "place.state"
    )


def _with_coordinates(df: DataFrame, centroids: DataFrame, party: str) -> DataFrame:
    join_key = f"{party}_{ZIP_PREFIX}"
    coordinates = centroids.select(
        col(ZIP_PREFIX).alias(join_key),
        *[col(a).alias(f"{party}_{a}") for a in COUNTRY_BOUNDING_BOX],
    )
    return lookup_join(df, coordinates, [join_key])


def with_distance(df: DataFrame, sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``distance_km`` from the seller's first address to the customer's address.

    The distance is null if either location is unknown. ``df`` must contain
    ``seller_natural_key`` and ``customer_zip_code_prefix``.
    """
    centroids = materialize(centroids.select(ZIP_PREFIX, *COUNTRY_BOUNDING_BOX))
    origins = keep_first(
        with_natural_key(sellers, SELLER.id_column), [NATURAL_KEY]
    ).select(col(NATURAL_KEY).alias("seller_natural_key"), "seller_zip_code_prefix")
    routes = lookup_join(
        df, _with_coordinates(origins, centroids, "seller"), ["seller_natural_key"]
    )
    coordinates = [
        col(f"{party}_{axis}")
        for party in ("seller", "customer")
        for axis in COUNTRY_BOUNDING_BOX
    ]
    return _with_coordinates(routes, centroids, "customer").withColumn(
        "distance_km", distance_km(*coordinates)
    )


def summarize_freight_by_distance(
    sales_with_distance: DataFrame, band_km: int = 250
) -> DataFrame:
    """Aggregate freight and delivery time by ``distance_km`` band (null for unknown distances)."""
    band = (floor(col("distance_km") / band_km) * band_km).cast("int")
    delivery_days = datediff("delivered_date", "purchase_date")
    return sales_with_distance.groupBy(band.alias("band_km")).agg(
        count("*").alias("item_count"),
        money_sum("freight_value").alias("freight"),
        avg("distance_km").alias("mean_km"),
        mean(when(delivery_days >= 0, delivery_days)).alias("mean_delivery_days"),
    )


def suggest_city_spellings(
    customers: DataFrame, geolocation: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest corrections for customer city names by fuzzy matching against geolocation data.

    The best match is the most frequent spelling in the same state within ``max_edits`` edits.
    Cities that already equal their best match are omitted.
    """

    def count_spellings(
        df: DataFrame, prefix: str, city_alias: str, count_alias: str
    ) -> DataFrame:
        state = col(f"{prefix}_state")
        city = col(f"{prefix}_city")
        is_known_location = (state != UNKNOWN_STATE) & ~city.isin("", UNKNOWN)
        return (
            df.groupBy(state.alias("customer_state"), city.alias(city_alias))
            .agg(count_if(is_known_location).alias(count_alias))
            .where(col(count_alias) > 0)
        )

    customer_cities = count_spellings(
        customers, "customer", "customer_city", "customer_rows"
    )
    reference_cities = count_spellings(
        geolocation, "geolocation", "suggested_city", "support"
    )
    candidates = edit_distance_join(
        customer_cities,
        "customer_city",
        reference_cities,
        "suggested_city",
        ["customer_state"],
        max_edits,
    )
    sort_order = [desc("support"), "edits", "suggested_city"]
    city_keys = ["customer_state", "customer_city"]
    return (
        keep_first(candidates, city_keys, sort_order)
        .where(col("edits") > 0)
        .select(*city_keys, "suggested_city", "edits", "support", "customer_rows")
    )

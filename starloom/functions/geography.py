"""Brazilian address normalization and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    lit,
    radians,
    sin,
    sqrt,
    upper,
    when,
)

from starloom.functions.text import UNKNOWN, fold_to_ascii, is_ascii, label, trim

UNKNOWN_STATE = "XX"
EARTH_RADIUS_KM = 6371.0

# Brazil's five regions and their 27 federative units.
REGIONS = {
    "norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "centro_oeste": ("DF", "GO", "MS", "MT"),
    "sudeste": ("ES", "MG", "RJ", "SP"),
    "sul": ("PR", "RS", "SC"),
}
STATES = tuple(state for states in REGIONS.values() for state in states)


def city_name(raw: Column) -> Column:
    """Normalize a city name by trimming, lowercasing and stripping accents."""
    name = label(raw)
    return when(is_ascii(raw), name).otherwise(fold_to_ascii(name))


def is_state_code(raw: Column) -> Column:
    """Return true for any two-letter code. This checks the format, not that the state exists."""
    return upper(trim(raw)).rlike(r"\A[A-Z]{2}\z")


def state_code(raw: Column) -> Column:
    """Normalize a state code to two uppercase letters, or ``XX`` if it is null or malformed."""
    return when(is_state_code(raw), upper(trim(raw))).otherwise(UNKNOWN_STATE)


def region_of(state: Column) -> Column:
    """Map a normalized state code to its region, defaulting to ``unknown``."""
    matches = [when(state.isin(*states), region) for region, states in REGIONS.items()]
    return coalesce(*matches, lit(UNKNOWN))


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Return the haversine distance between two points in degrees, or null if any input is null."""
    haversine = sin(radians(lat_b - lat_a) / 2) ** 2 + (
        cos(radians(lat_a)) * cos(radians(lat_b)) * sin(radians(lng_b - lng_a) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )

"""Cleaning rules for each source. Cleaning only transforms values; it never drops rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from starloom.functions.coercion import AMOUNT, COORDINATE, INTEGER, TIME, coerce
from starloom.functions.geography import UNKNOWN_STATE, city_name, region_of, state_code
from starloom.functions.payments import payment_type
from starloom.functions.text import label, trim
from starloom.operators.dedup import ROW_NO, deduplicate_rows, keep_first
from starloom.operators.validation import require_columns
from starloom.sources.registry import SOURCES

ARRIVED_AT = "arrived_at"


@dataclass(frozen=True)
class CleaningRules:
    """The cleaning rules for one source. Columns without a rule pass through unchanged.

    ``text`` maps string columns to normalisers and ``types`` maps other columns to target types.
    ``derived`` adds columns computed from the cleaned ones. With ``unique_by``, deduplication keeps
    the first row per value of that column instead of removing only exact duplicates.
    """

    text: Mapping[str, Callable[[Column], Column]]
    types: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)
    derived: Callable[[], dict[str, Column]] = dict
    unique_by: str | None = None

    def cleaned(self, name: str) -> Column:
        """Return the expression that cleans a staged column."""
        value = col(name)
        if name in self.types:
            value = coerce(value, self.types[name])
        elif name in self.text:
            value = self.text[name](value)
        return value.alias(self.renames.get(name, name))


def _clean_comment(raw: Column) -> Column:
    return coalesce(trim(raw), lit(""))


def _derive_region_and_state_flag(party: str) -> dict[str, Column]:
    state = col(f"{party}_state")
    return {
        f"{party}_region": region_of(state),
        "state_valid_flag": state != UNKNOWN_STATE,
    }


def _derive_score_flag() -> dict[str, Column]:
    in_range = col("review_score").between(1, 5)
    return {"review_score_valid_flag": coalesce(in_range, lit(False))}


CLEANING_RULES = {
    "customers": CleaningRules(
        text={"customer_city": city_name, "customer_state": state_code},
        derived=partial(_derive_region_and_state_flag, "customer"),
    ),
    "sellers": CleaningRules(
        text={"seller_city": city_name, "seller_state": state_code},
        derived=partial(_derive_region_and_state_flag, "seller"),
    ),
    "orders": CleaningRules(
        text={"order_id": trim, "customer_id": trim, "order_status": label},
        types={
            "order_purchase_timestamp": TIME,
            "order_approved_at": TIME,
            "order_delivered_carrier_date": TIME,
            "order_delivered_customer_date": TIME,
            "order_estimated_delivery_date": TIME,
        },
    ),
    "order_items": CleaningRules(
        text={"order_id": trim, "product_id": trim, "seller_id": trim},
        types={
            "order_item_id": INTEGER,
            "shipping_limit_date": TIME,
            "price": AMOUNT,
            "freight_value": AMOUNT,
        },
    ),
    "order_payments": CleaningRules(
        text={"order_id": trim, "payment_type": payment_type},
        types={
            "payment_sequential": INTEGER,
            "payment_installments": INTEGER,
            "payment_value": AMOUNT,
        },
    ),
    "order_reviews": CleaningRules(
        text={
            "review_id": trim,
            "order_id": trim,
            "review_comment_title": _clean_comment,
            "review_comment_message": _clean_comment,
        },
        types={
            "review_score": INTEGER,
            "review_creation_date": TIME,
            "review_answer_timestamp": TIME,
        },
        derived=_derive_score_flag,
    ),
    "products": CleaningRules(
        text={"product_id": trim, "product_category_name": label},
        types={
            "product_name_length": INTEGER,
            "product_description_lenght": INTEGER,
            "product_photos_qty": INTEGER,
            "product_weight_g": AMOUNT,
            "product_length_cm": AMOUNT,
            "product_height_cm": AMOUNT,
            "product_width_cm": AMOUNT,
        },
        renames={"product_description_lenght": "product_description_length"},
    ),
    "product_category_translation": CleaningRules(
        text={"product_category_name": label, "product_category_name_english": label},
        unique_by="product_category_name",
    ),
    "geolocation": CleaningRules(
        text={"geolocation_city": city_name, "geolocation_state": state_code},
        types={"geolocation_lat": COORDINATE, "geolocation_lng": COORDINATE},
    ),
}


@cache
def _build_cleaning_expressions(
    source_name: str,
) -> tuple[list[Column], dict[str, Column]]:
    """Build a source's cleaned and derived columns. Cached because it takes hundreds of JVM calls."""
    rules = CLEANING_RULES[source_name]
    return [
        rules.cleaned(name) for name in SOURCES[source_name].columns
    ], rules.derived()


def clean(source_name: str, staged_df: DataFrame) -> DataFrame:
    """Clean a staged batch or streaming DataFrame, preserving ``row_no`` and ``arrived_at``."""
    source = SOURCES[source_name]
    input_cols = staged_df.columns
    for alias, name in source.spellings.items():
        if alias in input_cols and name not in input_cols:
            staged_df = staged_df.withColumnRenamed(alias, name)
    require_columns(staged_df, source.columns, source.staging_table)
    lineage_cols = [name for name in (ROW_NO, ARRIVED_AT) if name in input_cols]
    cleaned_cols, derived_cols = _build_cleaning_expressions(source_name)
    return staged_df.select(*lineage_cols, *cleaned_cols).withColumns(derived_cols)


def deduplicate_source(source_name: str, cleaned_df: DataFrame) -> DataFrame:
    """Build the reconciled table by removing rows that are duplicates after cleaning."""
    df = cleaned_df.drop(ARRIVED_AT)
    unique_by = CLEANING_RULES[source_name].unique_by
    if unique_by:
        return keep_first(df, [unique_by]).select(*SOURCES[source_name].columns, ROW_NO)
    return deduplicate_rows(df)

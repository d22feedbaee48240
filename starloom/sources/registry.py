"""Registry of the nine marketplace data sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Source:
    """Definition of an input data source.

    ``file_hint`` is the file name substring that identifies the source. ``spellings`` maps known
    column name aliases to their canonical names in ``columns``.
    """

    name: str
    file_hint: str
    columns: tuple[str, ...]
    spellings: Mapping[str, str] = field(default_factory=dict)

    @property
    def staging_table(self) -> str:
        """Name of the table that holds the raw source data as strings."""
        return f"stg_{self.name}"

    @property
    def reconciled_table(self) -> str:
        """Name of the table that holds the cleaned and typed source data."""
        return f"rcl_{self.name}"


# Required columns for each source. Spellings match the source systems.
_ALL_SOURCES = (
    Source(
        name="customers",
        file_hint="customers",
        columns=(
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        ),
    ),
    Source(
        name="sellers",
        file_hint="sellers",
        columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    ),
    Source(
        name="orders",
        file_hint="orders",
        columns=(
            "order_id",
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
    ),
    Source(
        name="order_items",
        file_hint="order_items",
        columns=(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "shipping_limit_date",
            "price",
            "freight_value",
        ),
    ),
    Source(
        name="order_payments",
        file_hint="order_payments",
        columns=(
            "order_id",
            "payment_sequential",
            "payment_type",
            "payment_installments",
            "payment_value",
        ),
    ),
    Source(
        name="order_reviews",
        file_hint="order_reviews",
        columns=(
            "review_id",
            "order_id",
            "review_score",
            "review_comment_title",
            "review_comment_message",
            "review_creation_date",
            "review_answer_timestamp",
        ),
    ),
    Source(
        name="products",
        file_hint="products",
        columns=(
            "product_id",
            "product_category_name",
            "product_name_length",
            "product_description_lenght",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        ),
        spellings={
            "product_name_lenght": "product_name_length",
            "product_description_length": "product_description_lenght",
        },
    ),
    Source(
        name="product_category_translation",
        file_hint="translation",
        columns=("product_category_name", "product_category_name_english"),
    ),
    Source(
        name="geolocation",
        file_hint="geolocation",
        columns=(
            "geolocation_zip_code_prefix",
            "geolocation_lat",
            "geolocation_lng",
            "geolocation_city",
            "geolocation_state",
        ),
    ),
)

SOURCES = {source.name: source for source in _ALL_SOURCES}

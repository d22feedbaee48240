"""SCD Type 1 dimension upserts and detection of late-arriving dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, lit, when

from starloom.functions.arithmetic import zero_if_null
from starloom.operators.dedup import ROW_NO, keep_last
from starloom.operators.frames import (
    any_column_differs,
    explode_structs,
    named_struct,
    union_all,
)
from starloom.operators.joins import (
    null_safe_semi_join,
    lacking_key,
    lookup_join,
    with_stored_row,
)
from starloom.reconcile.recipes import ARRIVED_AT
from starloom.reconcile.tables import CleanTables
from starloom.sources.scratch import materialize
from starloom.sources.store import Transaction
from starloom.warehouse.dimensions import (
    NATURAL_KEY,
    PRODUCT_ATTRIBUTES,
    prepare_product_entries,
    translate_products,
    with_natural_key,
)

PRODUCTS = "dim_product"

# Entities referenced by order items, mapped to their source table and join key.
LISTED_ENTITIES = {
    "product": ("products", "product_id"),
    "seller": ("sellers", "seller_id"),
}


def upsert_products(
    draft: Transaction, products: DataFrame, translation: DataFrame, load_no: int
) -> None:
    """Upsert one load into the product dimension, preserving existing keys.

    The latest row per product is used. Unchanged products are skipped, so the load is idempotent.
    New products are appended; the table is rewritten only when an existing product is updated.
    """
    latest = translate_products(
        keep_last(prepare_product_entries(products), [NATURAL_KEY]), translation
    )
    current_load = lit(load_no)
    incoming = latest.withColumns(
        {
            "inserted_load": current_load,
            "changed_load": current_load,
            "update_count": lit(0),
        }
    )
    if PRODUCTS not in draft:
        draft.replace(PRODUCTS, incoming)
        return
    incoming = materialize(incoming)
    # Align the schemas: a dimension written by a full load has no load audit columns yet.
    existing = union_all([draft.read(PRODUCTS), incoming.limit(0)])
    joined = with_stored_row(
        incoming, null_safe_semi_join(existing, incoming, [NATURAL_KEY]), [NATURAL_KEY]
    )
    is_new = isnull("stored")
    changes = joined.where(
        any_column_differs(PRODUCT_ATTRIBUTES, "stored")
    ).withColumns(
        {
            "inserted_load": when(is_new, current_load).otherwise(
                col("stored.inserted_load")
            ),
            "update_count": when(is_new, 0).otherwise(
                zero_if_null("stored.update_count") + 1
            ),
        }
    )
    changes = materialize(changes.select(*incoming.columns))
    if not changes.where("update_count > 0").isEmpty():
        draft.replace(
            PRODUCTS, lacking_key(existing, changes, [NATURAL_KEY]).unionByName(changes)
        )
    elif not changes.isEmpty():
        draft.append(PRODUCTS, changes)


def add_members(draft: Transaction, table: str, members: DataFrame) -> None:
    """Append missing members to an insert-only dimension, such as the date dimension."""
    existing = draft.read_or_empty(table, members)
    new_members = materialize(lacking_key(members, existing, ["surrogate_key"]))
    if table not in draft or not new_members.isEmpty():
        draft.append(table, new_members)


def find_late_arriving_members(staged: CleanTables) -> DataFrame:
    """Find products and sellers that are missing or arrived after items that reference them."""
    id_columns = [id_column for _, id_column in LISTED_ENTITIES.values()]
    items = (
        staged.rows("order_items").select(ROW_NO, ARRIVED_AT, *id_columns).distinct()
    )
    references = explode_structs(
        named_struct(entity=entity, natural_key=col(id_column))
        for entity, (_, id_column) in LISTED_ENTITIES.items()
    )
    join_keys = ["entity", NATURAL_KEY]
    reference_counts = (
        items.select(ARRIVED_AT, references)
        .where(col(NATURAL_KEY) != "")
        .groupBy(*join_keys, ARRIVED_AT)
        .count()
    )
    first_arrivals = union_all(
        with_natural_key(staged.rows(source_name), id_column)
        .groupBy(lit(entity).alias("entity"), NATURAL_KEY)
        .agg(F.min(ARRIVED_AT).alias("listed_at"))
        for entity, (source_name, id_column) in LISTED_ENTITIES.items()
    )
    listed_at = col("listed_at")
    wait_days = datediff(listed_at.cast("date"), col("first_needed_at").cast("date"))
    return (
        lookup_join(reference_counts, first_arrivals, join_keys)
        .where(listed_at.isNull() | (col(ARRIVED_AT) < listed_at))
        .groupBy(*join_keys)
        .agg(
            F.min(ARRIVED_AT).alias("first_needed_at"),
            F.min(listed_at).alias("listed_at"),
            F.sum("count").alias("waiting_rows"),
        )
        .withColumn("wait_days", wait_days)
    )

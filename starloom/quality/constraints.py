"""Checks for database-style constraints that file-based tables don't enforce."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from starloom.functions.arithmetic import zero_if_null
from starloom.functions.text import is_filled
from starloom.operators.frames import (
    create_literal_df,
    explode_structs,
    named_struct,
    union_all,
)
from starloom.warehouse.facts import LOOKUPS
from starloom.warehouse.star import SALES

MAX_TEXT_LENGTH = 255
SMALL_INTEGER_RANGE = (-32768, 32767)


def _count_duplicates(value: Column, condition: Column) -> Column:
    return count_if(condition) - count_distinct(when(condition, struct(value)))


# Constraint type -> aggregate expression that counts its violations in a column.
VIOLATION_COUNTS: Mapping[str, Callable[[Column], Column]] = {
    "not_null": lambda value: count_if(value.isNull()),
    "unique": lambda value: _count_duplicates(value, lit(True)),
    "one_current": lambda value: _count_duplicates(value, col("is_current")),
    "valid_period": lambda value: count_if(value < col("valid_from")),
    "max_length": lambda value: count_if(length(value) > MAX_TEXT_LENGTH),
    "small_integer": lambda value: count_if(~value.between(*SMALL_INTEGER_RANGE)),
}


@dataclass(frozen=True)
class Constraint:
    """A single-column constraint whose ``kind`` is a key of ``VIOLATION_COUNTS``."""

    kind: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    """A child column whose values should all exist in a parent table's column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def _not_null(*columns: str) -> list[Constraint]:
    return [Constraint("not_null", column) for column in columns]


HISTORY_CONSTRAINTS = (
    Constraint("one_current", "natural_key"),
    Constraint("valid_period", "valid_to"),
)
_UNIQUE_KEY = Constraint("unique", "natural_key")

RECONCILED_CONSTRAINTS = {
    "customers": _not_null("customer_id", "customer_unique_id"),
    "sellers": _not_null("seller_id"),
    "orders": _not_null("order_id", "customer_id"),
    "order_items": _not_null("order_id", "product_id", "seller_id"),
    "order_payments": _not_null("order_id"),
    "order_reviews": _not_null("review_id", "order_id"),
    "products": _not_null("product_id"),
}
STAR_CONSTRAINTS = {
    "dim_customer": [*HISTORY_CONSTRAINTS, Constraint("max_length", "customer_city")],
    "dim_seller": [*HISTORY_CONSTRAINTS, Constraint("max_length", "seller_city")],
    "dim_product": [_UNIQUE_KEY, Constraint("max_length", "category_name_en")],
    "dim_date": [_UNIQUE_KEY],
    "dim_payment": [Constraint("small_integer", "payment_installments")],
    SALES: [_UNIQUE_KEY, Constraint("small_integer", "order_item_id")],
}

_GEOLOCATION_ZIP_PREFIX = ("geolocation", "geolocation_zip_code_prefix")
RECONCILED_FOREIGN_KEYS = (
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("order_payments", "order_id", "orders", "order_id"),
    ForeignKey("order_reviews", "order_id", "orders", "order_id"),
    ForeignKey(
        "products",
        "product_category_name",
        "product_category_translation",
        "product_category_name",
    ),
    ForeignKey("customers", "customer_zip_code_prefix", *_GEOLOCATION_ZIP_PREFIX),
    ForeignKey("sellers", "seller_zip_code_prefix", *_GEOLOCATION_ZIP_PREFIX),
)
STAR_FOREIGN_KEYS = tuple(
    ForeignKey(SALES, f"{name}_key", dimension, "surrogate_key")
    for name, dimension in LOOKUPS.items()
)


def count_violations(
    table: str, df: DataFrame, constraints: Iterable[Constraint]
) -> DataFrame:
    """Return one row per constraint with its violation count, in a single pass over ``df``."""
    result_structs = [
        named_struct(
            table_name=table,
            constraint_name=constraint.kind,
            column_name=constraint.column,
            violations=VIOLATION_COUNTS[constraint.kind](col(constraint.column)),
            checked_rows=count("*"),
        )
        for constraint in constraints
    ]
    return df.agg(array(*result_structs).alias("lines")).select(inline("lines"))


def count_orphans(
    foreign_keys: Sequence[ForeignKey],
    read_child: Callable[[str], DataFrame],
    read_parent: Callable[[str], DataFrame],
) -> DataFrame:
    """Count the total, empty-key and orphaned child rows for each foreign key.

    Both sides are unioned and aggregated by value instead of joined, so duplicate keys don't
    cause fan-out and hot keys don't cause task skew.
    """
    child_structs = defaultdict(list)
    parent_structs = defaultdict(list)
    for key_no, key in enumerate(foreign_keys):
        child_value = col(key.child_column)
        parent_value = col(key.parent_column)
        child_structs[key.child_table].append(
            named_struct(key_no=key_no, value=child_value, is_child=True)
        )
        parent_structs[key.parent_table].append(
            named_struct(key_no=key_no, value=parent_value, is_child=False)
        )
    value_dfs = [
        read_child(name).select(explode_structs(structs))
        for name, structs in child_structs.items()
    ]
    value_dfs += [
        read_parent(name).select(explode_structs(structs))
        for name, structs in parent_structs.items()
    ]
    placeholder_rows = [
        named_struct(key_no=key_no) for key_no in range(len(foreign_keys))
    ]
    value_counts_df = (
        union_all(
            [*value_dfs, create_literal_df(value_dfs[0].sparkSession, placeholder_rows)]
        )
        .groupBy("key_no", "value")
        .agg(
            count_if("is_child").alias("rows"), bool_and("is_child").alias("unmatched")
        )
    )
    is_orphan = is_filled("value") & col("unmatched")
    count_exprs = {
        "child_rows": F.sum("rows"),
        "empty_rows": zero_if_null(F.sum(when(~is_filled("value"), col("rows")))),
        "orphan_rows": zero_if_null(F.sum(when(is_orphan, col("rows")))),
        "orphan_values": count_if(is_orphan),
    }
    key_counts_df = value_counts_df.groupBy("key_no").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    label_columns = [
        lit([getattr(key, name) for key in foreign_keys])[col("key_no")].alias(name)
        for name in ("child_table", "child_column", "parent_table")
    ]
    return key_counts_df.select(*label_columns, *count_exprs)

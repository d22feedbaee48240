"""Data profiling for load inputs: column statistics and what each step changes or drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    equal_null,
    exists,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from starloom.functions.arithmetic import distinct_sketch, zero_if_null
from starloom.functions.coercion import coerce
from starloom.functions.geography import (
    UNKNOWN_STATE,
    STATES,
    is_state_code,
    state_code,
)
from starloom.functions.payments import NOT_DEFINED, installment_count
from starloom.functions.text import UNKNOWN, is_blank, trim
from starloom.operators.frames import (
    create_literal_df,
    explode_structs,
    named_struct,
    union_all,
)
from starloom.operators.joins import lookup_join
from starloom.reconcile.recipes import CLEANING_RULES
from starloom.sources.registry import SOURCES
from starloom.warehouse.dimensions import PARTIES, PRODUCT_MEASURES
from starloom.warehouse.star import StarBuilder

# Address column prefix for each source that contains addresses.
ADDRESS_PREFIXES = {
    "customers": "customer",
    "sellers": "seller",
    "geolocation": "geolocation",
}


def profile_address_cleaning(source_name: str, staged_df: DataFrame) -> DataFrame:
    """Return one row counting the nulls, invalid states and duplicates in address cleaning."""
    prefix = ADDRESS_PREFIXES[source_name]
    cleaning_rules = CLEANING_RULES[source_name]
    city = col(f"{prefix}_city")
    state = col(f"{prefix}_state")
    conditions = {
        "input_rows": lit(True),
        "null_cities": city.isNull(),
        "null_states": state.isNull(),
        "invalid_states": ~is_state_code(state),
        "xx_states": state_code(state) == UNKNOWN_STATE,
        "unknown_regions": ~state_code(state).isin(*STATES),
    }
    # Group by the cleaned values to compute the metrics and the output row count in one pass.
    grouped_df = staged_df.groupBy(
        *map(cleaning_rules.cleaned, SOURCES[source_name].columns)
    ).agg(*[count_if(condition).alias(name) for name, condition in conditions.items()])
    return grouped_df.agg(
        lit(source_name).alias("job_name"),
        *[zero_if_null(F.sum(name)).alias(name) for name in conditions],
        (zero_if_null(F.sum("input_rows")) - count("*")).alias("duplicates_removed"),
        count("*").alias("output_rows"),
    )


def _profile_keys(
    table: str, df: DataFrame, key: Column, is_incomplete: Column
) -> DataFrame:
    keys_df = df.select(
        key.cast("string").alias("key"), is_incomplete.alias("incomplete")
    )
    valid_key = nullif("key", lit(""))
    return keys_df.agg(
        lit(table).alias("table_name"),
        count("*").alias("input_rows"),
        count_if(isnull("key")).alias("null_keys"),
        count_if(col("key") == "").alias("blank_keys"),
        count_if("incomplete").alias("incomplete_rows"),
        (count(valid_key) - count_distinct(valid_key)).alias("duplicates_removed"),
        count_distinct(valid_key).alias("output_rows"),
    )


def profile_dimension_inputs(star: StarBuilder) -> DataFrame:
    """Count the input rows that each dimension load drops for null, blank or duplicate keys.

    ``incomplete_rows`` counts rows with a missing or defaulted attribute.
    """
    read_reconciled = star.tables.reconciled
    translation_df = read_reconciled("product_category_translation")
    products_df = lookup_join(
        read_reconciled("products"), translation_df, ["product_category_name"]
    )
    is_untranslated = coalesce("product_category_name_english", lit("")).isin(
        "", UNKNOWN
    )
    has_null_measure = exists(array(*PRODUCT_MEASURES), isnull)
    installments = installment_count("payment_installments")
    inputs = {
        "dim_date": (star.referenced_days, col("full_date"), lit(False)),
        "dim_product": (
            products_df,
            col("product_id"),
            is_untranslated | has_null_measure,
        ),
        "dim_payment": (
            read_reconciled("order_payments"),
            concat_ws("|", "payment_type", installments),
            (col("payment_type") == NOT_DEFINED)
            | ~equal_null("payment_installments", installments),
        ),
    }
    for party in PARTIES:
        has_unknown_address = array_contains(array(*party.address), UNKNOWN)
        inputs[party.dimension] = (
            read_reconciled(party.source),
            trim(party.id_column),
            has_unknown_address,
        )
    return union_all(_profile_keys(table, *args) for table, args in inputs.items())


def profile_type_coercion(source_name: str, staged_df: DataFrame) -> DataFrame:
    """Count successful and failed casts per typed column, with the most common failing value."""
    column_types = CLEANING_RULES[source_name].types
    unpivoted_df = staged_df.select(
        explode_structs(
            named_struct(
                column_name=name,
                is_null=isnull(name),
                lost_value=when(coerce(col(name), target_type).isNull(), col(name)),
            )
            for name, target_type in column_types.items()
        )
    )
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    placeholder_rows = [
        named_struct(column_name=name, count=0) for name in column_types
    ]
    row_count = col("count")
    cast_failed = col("lost_value").isNotNull()
    frequency_sort_key = when(cast_failed, struct(-row_count, "lost_value"))
    return (
        union_all(
            [counts_df, create_literal_df(staged_df.sparkSession, placeholder_rows)]
        )
        .groupBy(
            lit(SOURCES[source_name].staging_table).alias("table_name"), "column_name"
        )
        .agg(
            F.sum(row_count).alias("total_rows"),
            zero_if_null(F.sum(when(col("is_null"), row_count))).alias("null_rows"),
            zero_if_null(F.sum(when(~col("is_null") & ~cast_failed, row_count))).alias(
                "converted_rows"
            ),
            zero_if_null(F.sum(when(cast_failed, row_count))).alias("lost_rows"),
            min_by("lost_value", frequency_sort_key).alias("top_lost_value"),
            zero_if_null(F.max(when(cast_failed, row_count))).alias("top_lost_rows"),
        )
    )


def profile_text_columns(table: str, df: DataFrame) -> DataFrame:
    """Profile string columns: exact null and blank counts, max length, approximate cardinality."""
    column_profiles = [
        named_struct(
            table_name=table,
            column_name=name,
            row_count=count("*"),
            null_count=count_if(isnull(name)),
            blank_count=count_if(is_blank(name)),
            max_length=F.max(length(name)),
            distinct_estimate=hll_sketch_estimate(distinct_sketch(name)),
        )
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    return df.agg(array(*column_profiles).alias("lines")).select(inline("lines"))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find trimmed values that make up at least ``min_support`` of a column's non-blank rows.

    A fixed-size frequent-items sketch yields at most 2 / ``min_support`` candidates per column with
    no false negatives. A second pass counts only those, so the long tail is never shuffled.
    """

    def find_in_column(name: str) -> DataFrame:
        value = col("key_value")
        values_df = df.select(trim(name).alias("key_value")).where(value != "")
        candidates = values_df.freqItems(["key_value"], min_support / 2).first()[0]
        counts_df = values_df.groupBy(
            when(value.isin(candidates), value).alias("key_value")
        ).count()
        entry = struct(value, col("count").alias("rows_estimate"))
        return (
            counts_df.agg(
                collect_list(entry).alias("entries"), F.sum("count").alias("total_rows")
            )
            .select(lit(name).alias("column_name"), inline("entries"), "total_rows")
            .where(value.isNotNull())
            .where(col("rows_estimate") / col("total_rows") >= min_support)
        )

    return union_all(find_in_column(name) for name in columns)

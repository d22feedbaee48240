"""Declarative data quality rules, evaluated on any table in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    count_if,
    create_map,
    inline,
    isnull,
    lit,
    map_entries,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from starloom.functions.arithmetic import zero_if_null
from starloom.functions.coercion import compare_number
from starloom.functions.text import is_blank
from starloom.operators.frames import named_struct, union_all

MISSING_COLUMN = -1
ALL_COLUMNS = "*"
DUPLICATE_KEY_CHECK = "duplicate_business_keys"
COLUMN_CHECKS = (
    "null_required",
    "empty_required",
    "domain_violations",
    "range_violations",
)


@dataclass(frozen=True)
class Range:
    """An inclusive range. A bound of ``None`` leaves that side unbounded."""

    minimum: float | None = None
    maximum: float | None = None


@dataclass(frozen=True)
class Metric:
    """A custom metric that counts the rows whose ``column`` satisfies ``condition``."""

    column: str
    condition: Callable[[Column], Column]


@dataclass(frozen=True)
class Rules:
    """The data quality rules for one table.

    ``required`` columns are checked for nulls and blank strings. ``key`` is checked for duplicates,
    treating nulls as equal. Nulls pass ``domains`` and ``ranges``, and non-numeric strings also
    pass ``ranges``. A rule on a missing column reports -1.
    """

    required: Sequence[str] = ()
    key: Sequence[str] = ()
    domains: Mapping[str, Sequence[object]] = field(default_factory=dict)
    ranges: Mapping[str, Range] = field(default_factory=dict)
    metrics: Mapping[str, Metric] = field(default_factory=dict)


def _is_blank(schema: StructType, name: str) -> Column:
    return (
        is_blank(name) if isinstance(schema[name].dataType, StringType) else lit(False)
    )


def _is_out_of_range(schema: StructType, name: str, bounds: Range) -> Column:
    value = col(name)
    is_numeric = isinstance(schema[name].dataType, NumericType)
    low, high = bounds.minimum, bounds.maximum
    out_of_range = lit(False)
    if low is not None:
        out_of_range |= (
            value < low if is_numeric else compare_number(value.cast("string"), low) < 0
        )
    if high is not None:
        out_of_range |= (
            value > high
            if is_numeric
            else compare_number(value.cast("string"), high) > 0
        )
    return out_of_range


def compute_quality_metrics(
    df: DataFrame, rules: Rules, weight_col: str | None = None
) -> DataFrame:
    """Return one row with the ``rows`` count, a ``checks`` struct and a ``metrics`` map.

    If ``weight_col`` is given, each row counts as that many identical rows.
    """
    schema = df.schema

    def count_where(condition: Column) -> Column:
        return (
            zero_if_null(F.sum(when(condition, col(weight_col))))
            if weight_col
            else count_if(condition)
        )

    def count_for_column(name: str, condition: Callable[[str], Column]) -> Column:
        return (
            count_where(condition(name))
            if name in schema.names
            else lit(MISSING_COLUMN)
        )

    def to_map(counts: Mapping[str, Column]) -> Column:
        entries = [
            part for name, value in counts.items() for part in (lit(name), value)
        ]
        return create_map(*entries).cast("map<string,bigint>")

    def count_per_column(
        names: Sequence[str], condition: Callable[[str], Column]
    ) -> Column:
        return to_map({name: count_for_column(name, condition) for name in names})

    def count_metric(metric: Metric) -> Column:
        return count_for_column(metric.column, lambda name: metric.condition(col(name)))

    row_count = count_where(lit(True))
    if not rules.key:
        duplicate_count = lit(0)
    elif set(rules.key) <= set(schema.names):
        # Wrap the key in a struct so that keys with null fields still count as distinct values.
        duplicate_count = row_count - count_distinct(struct(*rules.key))
    else:
        duplicate_count = lit(MISSING_COLUMN)
    checks = named_struct(
        null_required=count_per_column(rules.required, isnull),
        empty_required=count_per_column(
            rules.required, lambda name: _is_blank(schema, name)
        ),
        duplicate_business_keys=duplicate_count.cast("bigint"),
        domain_violations=count_per_column(
            list(rules.domains), lambda name: ~col(name).isin(*rules.domains[name])
        ),
        range_violations=count_per_column(
            list(rules.ranges),
            lambda name: _is_out_of_range(schema, name, rules.ranges[name]),
        ),
    )
    metrics = to_map(
        {name: count_metric(metric) for name, metric in rules.metrics.items()}
    )
    return df.agg(
        row_count.alias("rows"), checks.alias("checks"), metrics.alias("metrics")
    )


def build_check_result(
    check_name: str, column_name: Column | str, measured: Column
) -> Column:
    """Build a struct holding the result of one check."""
    return named_struct(
        check_name=check_name, column_name=column_name, measured=measured
    )


def flatten_checks(checks: Column, rules: Rules) -> Column:
    """Flatten ``checks`` into an array with one ``build_check_result`` struct per rule and column."""

    def build_column_results(check_name: str) -> Column:
        entries = map_entries(checks[check_name])
        return transform(
            entries,
            lambda entry: build_check_result(check_name, entry.key, entry.value),
        )

    results = [build_column_results(check_name) for check_name in COLUMN_CHECKS]
    if rules.key:
        results.append(
            array(
                build_check_result(
                    DUPLICATE_KEY_CHECK, ALL_COLUMNS, checks[DUPLICATE_KEY_CHECK]
                )
            )
        )
    return concat(*results)


def check_tables(
    read_table: Callable[[str], DataFrame], rules_by_table: Mapping[str, Rules]
) -> DataFrame:
    """Return each rule's violation count, including zeros. ``read_table`` loads a table by name."""
    result_dfs = (
        compute_quality_metrics(read_table(name), table_rules).select(
            lit(name).alias("table_name"),
            inline(flatten_checks(col("checks"), table_rules)),
            col("rows").alias("checked_rows"),
        )
        for name, table_rules in rules_by_table.items()
    )
    return union_all(result_dfs).withColumnRenamed("measured", "violations")

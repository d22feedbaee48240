"""Validity, completeness, consistency and uniqueness scores from JSON quality reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    reverse,
    size,
    to_json,
    transform,
    try_divide,
    try_parse_json,
    when,
)

from starloom.functions.arithmetic import PERCENTAGE, percentage
from starloom.operators.dedup import keep_last
from starloom.operators.frames import explode_structs, named_struct
from starloom.operators.ordering import with_previous_row
from starloom.quality.rules import COLUMN_CHECKS, DUPLICATE_KEY_CHECK
from starloom.sources.store import Transaction

SUMMARY = "quality/dq_metrics_summary"
SUMMARY_CSV = "exports/dq_metrics_summary"
SCORES = ("validity", "completeness", "consistency", "uniqueness")
ROW_COUNTS = ("source_rows", "transformed_rows", "loaded_rows")

# Shared by all reports. Maps allow any column names, and variants distinguish numbers from strings.
REPORT_SCHEMA = f"""struct<
    job_name: string,
    loaded_table_name: string,
    status: string,
    counts: struct<{", ".join(f"{name}: bigint" for name in ROW_COUNTS)}>,
    transformed_checks: struct<
        {DUPLICATE_KEY_CHECK}: variant,
        {", ".join(f"{name}: map<string, variant>" for name in COLUMN_CHECKS)}
    >,
    extra_metrics: map<string, variant>
>"""

# Measurements that fit this type are scored exactly; all others fall back to double precision.
_EXACT_DECIMAL_TYPE = "decimal(28,9)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_reports(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each single-line or multiline JSON report in ``paths`` into one ``report_json`` row."""
    files_df = spark.read.text(paths, wholetext=True, pathGlobFilter="*.json")
    return files_df.withColumnRenamed("value", "report_json")


def _parse_reports(reports_df: DataFrame) -> DataFrame:
    """Add the struct ``report``, which is null unless the text is exactly one JSON object."""
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    wrapped_json = concat(lit("["), "report_json", lit(', {"status": "end"}]'))
    array_schema = f"array<{REPORT_SCHEMA}>"
    # Variant parsing rejects duplicate keys even though they are valid JSON, so fall back to from_json.
    fallback_values = from_json(wrapped_json, array_schema, _STRICT_JSON_OPTIONS)
    values = coalesce(
        try_parse_json(wrapped_json).try_cast(array_schema), fallback_values
    )
    is_single_object = (size("values") == 2) & (get("values", 1)["status"] == "end")
    report = when(is_single_object, get("values", 0))
    return reports_df.withColumn("values", values).withColumn("report", report)


def _parse_measurement(value: Column) -> Column:
    """Return a non-negative JSON number as a string, otherwise null (-1 marks a missing column)."""
    text = to_json(value)
    return when(text.try_cast("double") >= 0, text)


def _parse_measurements(counts: Column) -> Column:
    """Return a map's valid measurements as an array, using the last value of any duplicate key."""
    reversed_keys = reverse(map_keys(counts))

    def parse_if_last(value: Column, index: Column) -> Column:
        return when(
            array_position(reversed_keys, reversed_keys[index]) == index + 1,
            _parse_measurement(value),
        )

    valid_values = array_compact(transform(reverse(map_values(counts)), parse_if_last))
    return coalesce(valid_values, array().cast("array<string>"))


def _sum_measurements(measurements: Column, numeric_type: str) -> Column:
    """Sum the measurements as ``numeric_type``, returning null on overflow."""

    def add(acc: Column, value: Column) -> Column:
        return (acc + value.try_cast(numeric_type)).try_cast(numeric_type)

    return aggregate(measurements, lit(0).cast(numeric_type), add)


def _valid_percentage(violation_counts: Column, total_count: Column) -> Column:
    """Return the percentage of ``total_count`` that remains after subtracting all violations."""
    approximate = 100 - try_divide(
        100 * _sum_measurements(violation_counts, "double"), total_count
    )
    exact = percentage(
        total_count - _sum_measurements(violation_counts, _EXACT_DECIMAL_TYPE),
        total_count,
    )
    is_representable = isnotnull(approximate.try_cast(PERCENTAGE))
    return when(is_representable, coalesce(exact, approximate.try_cast(PERCENTAGE)))


def score_reports(reports_df: DataFrame) -> DataFrame:
    """Replace ``report_json`` with the report's row counts, four percentage scores and status.

    A report that is invalid JSON or has no counts gets the status UNREADABLE and null values. A
    score is null if the report has no applicable rules or no rows.
    """
    passthrough_cols = [name for name in reports_df.columns if name != "report_json"]
    report = col("report")
    checks = report["transformed_checks"]
    is_readable = report["counts"].isNotNull()
    metrics_df = _parse_reports(reports_df).select(
        *passthrough_cols,
        when(is_readable, report["job_name"]).alias("job_name"),
        when(is_readable, report["loaded_table_name"]).alias("table_name"),
        when(is_readable, report["status"]).otherwise("UNREADABLE").alias("status"),
        is_readable.alias("readable"),
        "report.counts.*",
        *[_parse_measurements(checks[name]).alias(name) for name in COLUMN_CHECKS],
        _parse_measurement(checks[DUPLICATE_KEY_CHECK]).alias(DUPLICATE_KEY_CHECK),
        _parse_measurements(report["extra_metrics"]).alias("extra_metrics"),
    )
    row_count = col("transformed_rows")
    loaded_count = col("loaded_rows")
    job_name = col("job_name")
    rule_count = size("domain_violations") + size("range_violations")
    penalties = _sum_measurements(col("extra_metrics"), "double")
    violation_counts = concat("domain_violations", "range_violations")
    missing_counts = concat("null_required", "empty_required")
    scores = {
        "validity": _valid_percentage(violation_counts, row_count * rule_count),
        "completeness": _valid_percentage(
            missing_counts, row_count * size("null_required")
        ),
        "consistency": (
            when(
                penalties == 0,
                percentage(
                    when(loaded_count > row_count, row_count).otherwise(loaded_count),
                    row_count,
                ),
            )
            .when(
                penalties < row_count,
                _valid_percentage(col("extra_metrics"), row_count),
            )
            .otherwise(percentage(lit(0), row_count))
        ),
        "uniqueness": _valid_percentage(array(DUPLICATE_KEY_CHECK), row_count),
    }
    table_type = (
        when(job_name.contains("dim_"), "dimension")
        .when(job_name.contains("fact_"), "fact")
        .when(col("readable"), "unknown")
    )
    return metrics_df.select(
        *passthrough_cols,
        "job_name",
        "table_name",
        table_type.alias("table_type"),
        *ROW_COUNTS,
        *[scores[name].alias(f"{name}_pct") for name in SCORES],
        "status",
    )


def summarize_runs(reports_df: DataFrame) -> DataFrame:
    """Score the latest report for each run and file name."""
    # Score before deduplicating so that a few numbers are shuffled instead of the JSON text.
    scored_df = score_reports(
        reports_df.select("run_id", "file_name", "report_no", "report_json")
    )
    return keep_last(scored_df, ["run_id", "file_name"], ["report_no"])


def write_summary(transaction: Transaction, summary_df: DataFrame) -> DataFrame:
    """Write scores as a typed table and as CSV with a header, and return the table."""
    written_df = transaction.replace(SUMMARY, summary_df)
    transaction.replace(SUMMARY_CSV, written_df, "csv")
    return written_df


def find_score_regressions(
    summary_df: DataFrame, tolerance: Decimal = Decimal("1.00")
) -> DataFrame:
    """Return scores that fell by more than ``tolerance`` points from the table's previous score."""
    scores_df = summary_df.select(
        "file_name",
        "run_id",
        "report_no",
        explode_structs(
            named_struct(score_name=name, score_pct=col(f"{name}_pct"))
            for name in SCORES
        ),
    ).where(col("score_pct").isNotNull())
    lagged_df = with_previous_row(
        scores_df, ["file_name", "score_name"], "report_no", ["run_id", "score_pct"]
    )
    score_drop = col("previous.score_pct") - col("score_pct")
    return lagged_df.where(score_drop > tolerance).select(
        "file_name",
        "score_name",
        "run_id",
        col("previous.run_id").alias("previous_run_id"),
        "score_pct",
        col("previous.score_pct").alias("previous_pct"),
        score_drop.try_cast("decimal(9,2)").alias("drop_points"),
    )

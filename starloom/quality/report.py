"""Data quality report comparing the source and output of a single table load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    first,
    inline,
    lit,
    map_values,
    struct,
    when,
)

from starloom.operators.frames import explode_structs, named_struct, union_all
from starloom.quality.rules import (
    DUPLICATE_KEY_CHECK,
    ALL_COLUMNS,
    Rules,
    build_check_result,
    flatten_checks,
    compute_quality_metrics,
)


@dataclass(frozen=True)
class QualitySuite:
    """Data quality rules for a load's source and transformed rows.

    ``source_weight`` names a source column holding the number of rows that each row represents.
    """

    table: str
    source: Rules
    transformed: Rules
    source_weight: str | None = None

    @property
    def job_name(self) -> str:
        """The job name that identifies the report."""
        return f"dq_{self.table}"


def _derive_status(
    checks: Column, transformed_rows: Column, loaded_rows: Column
) -> Column:
    """Warn on count mismatches, missing values and duplicates; domain and range violations only lower scores."""
    violation_counts = concat(
        map_values(checks["null_required"]),
        map_values(checks["empty_required"]),
        array(checks[DUPLICATE_KEY_CHECK]),
    )
    has_issues = (loaded_rows != transformed_rows) | (array_max(violation_counts) > 0)
    return when(has_issues, "WARNING").otherwise("OK")


def build_report(
    suite: QualitySuite,
    source_df: DataFrame,
    transformed_df: DataFrame,
    loaded_df: DataFrame,
    transformed_rows: int | None = None,
) -> DataFrame:
    """Build the report as a single nested row, ready to be written as JSON.

    If ``transformed_df`` was read back from files, pass the pre-write row count as
    ``transformed_rows`` so that rows lost during the write are detected.
    """
    metrics_by_stage = {
        "source": compute_quality_metrics(source_df, suite.source, suite.source_weight),
        "transformed": compute_quality_metrics(transformed_df, suite.transformed),
        "loaded": loaded_df.agg(count("*").alias("rows")),
    }
    unioned_df = union_all(
        df.select(struct("*").alias(stage)) for stage, df in metrics_by_stage.items()
    )
    metrics_df = unioned_df.agg(
        *[first(stage, ignorenulls=True).alias(stage) for stage in metrics_by_stage]
    )
    source_count = col("source.rows")
    loaded_count = col("loaded.rows")
    transformed_count = coalesce(lit(transformed_rows), col("transformed.rows"))
    return metrics_df.select(
        lit(suite.job_name).alias("job_name"),
        lit(datetime.now(UTC).isoformat()).alias("generated_at"),
        lit(suite.table).alias("loaded_table_name"),
        named_struct(
            source_rows=source_count,
            transformed_rows=transformed_count,
            loaded_rows=loaded_count,
            source_to_transformed_delta=transformed_count - source_count,
            transformed_to_loaded_delta=loaded_count - transformed_count,
        ).alias("counts"),
        col("source.checks").alias("source_checks"),
        col("transformed.checks").alias("transformed_checks"),
        col("transformed.metrics").alias("extra_metrics"),
        _derive_status(
            col("transformed.checks"), transformed_count, loaded_count
        ).alias("status"),
    )


def flatten_report(suite: QualitySuite, report_df: DataFrame) -> DataFrame:
    """Flatten a report to one row per stage (``side``), check and column, each with the status."""

    def build_row_count_result(stage: str) -> Column:
        return array(
            build_check_result("rows", ALL_COLUMNS, col(f"counts.{stage}_rows"))
        )

    metric_results = [
        array(build_check_result(name, metric.column, col("extra_metrics")[name]))
        for name, metric in suite.transformed.metrics.items()
    ]
    results_by_stage = {
        "source": [flatten_checks(col("source_checks"), suite.source)],
        "transformed": [
            flatten_checks(col("transformed_checks"), suite.transformed),
            *metric_results,
        ],
        "loaded": [],
    }
    exploded_stages = explode_structs(
        named_struct(side=stage, lines=concat(build_row_count_result(stage), *results))
        for stage, results in results_by_stage.items()
    )
    return report_df.select(exploded_stages, "status").select(
        "side", inline("lines"), "status"
    )

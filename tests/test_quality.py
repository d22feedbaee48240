"""Tests for data quality rules, report statuses, scores and constraints. Malformed reports are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from starloom.quality.constraints import (
    HISTORY_CONSTRAINTS,
    Constraint,
    count_violations,
)
from starloom.quality.report import QualitySuite, build_report
from starloom.quality.rules import Metric, Range, Rules, compute_quality_metrics
from starloom.quality.scores import SCORES, read_reports, score_reports
from starloom.quality.suites import SUITES
from tests.support import to_dicts, make_df, to_sorted_tuples


def compute_quality_scores(spark, *reports):
    json_reports = [
        entry if isinstance(entry, str) else json.dumps(entry) for entry in reports
    ]
    scores_df = score_reports(
        make_df(spark, "no int, report_json string", enumerate(json_reports))
    )
    return [
        row[1:]
        for row in to_sorted_tuples(
            scores_df, "no", *[f"{name}_pct" for name in SCORES], "status"
        )
    ]


def report(rows=100, loaded=100, extra_metrics=None, **checks):
    return {
        "job_name": "dq_dim_date",
        "status": "OK",
        "counts": {
            "source_rows": rows,
            "transformed_rows": rows,
            "loaded_rows": loaded,
        },
        "transformed_checks": checks,
        "extra_metrics": extra_metrics or {},
    }


def test_rules_count_nulls_blanks_duplicates_and_violations(spark):
    rows = [("a", "1"), *[("a", None), (None, "5")] * 2, (" ", "x"), ("", "5.01")]
    rules = Rules(
        required=["name", "absent"],
        key=["name", "score"],
        domains={"name": ["a"], "absent": ["a"]},
        ranges={"score": Range(1, 5), "absent": Range(0)},
        metrics={"fives": Metric("score", lambda score: score == "5")},
    )
    metrics = compute_quality_metrics(
        make_df(spark, "name string, score string", rows), rules
    ).first()
    assert metrics.asDict(recursive=True) == {
        "rows": 7,
        "checks": {
            "null_required": {"name": 2, "absent": -1},
            "empty_required": {"name": 2, "absent": -1},
            "duplicate_business_keys": 2,
            "domain_violations": {"name": 2, "absent": -1},
            "range_violations": {"score": 1, "absent": -1},
        },
        "metrics": {"fives": 2},
    }


@pytest.mark.parametrize(("key", "duplicates"), [([], 0), (["id", "absent"], -1)])
def test_duplicate_check_requires_all_key_columns(spark, key, duplicates):
    checks = compute_quality_metrics(spark.range(3), Rules(key=key)).first().checks
    assert checks.duplicate_business_keys == duplicates


@pytest.mark.parametrize(
    ("keys", "loaded_rows", "status"),
    [
        (["a", "outside"], 2, "OK"),
        (["a", " "], 2, "WARNING"),
        (["a", None], 2, "WARNING"),
        (["a", "a"], 2, "WARNING"),
        (["a", "b"], 1, "WARNING"),
    ],
)
def test_warns_only_on_missing_values_duplicates_and_dropped_rows(
    spark, keys, loaded_rows, status
):
    rules = Rules(required=["key", "absent"], key=["key"], domains={"key": ["a", "b"]})
    source_df = make_df(spark, "key string", [(None,), (None,)])
    transformed_df = make_df(spark, "key string", [(key,) for key in keys])
    suite = QualitySuite("dim_x", rules, rules)
    report_df = build_report(suite, source_df, transformed_df, spark.range(loaded_rows))
    assert to_dicts(report_df)[0]["status"] == status


def test_clean_load_scores_100_on_all_applicable_checks(spark):
    # (source rows, loaded rows, expected validity score) for a full, production-size load.
    loads = {
        "dim_customer": (99_441, 96_096, 100),
        "dim_date": (718, 717, None),
        "dim_payment": (103_886, 28, 100),
        "dim_product": (32_951, 32_951, None),
        "dim_seller": (3_095, 3_095, 100),
        "fact_sale_item": (112_650, 112_650, 100),
    }
    report_rows, expected = [], []
    for table, (source_rows, loaded_rows, validity) in loads.items():
        rules = SUITES[table].transformed
        checked_columns = (rules.required, rules.required, rules.domains, rules.ranges)
        check_names = (
            "null_required",
            "empty_required",
            "domain_violations",
            "range_violations",
        )
        checks = {
            name: dict.fromkeys(columns, 0)
            for name, columns in zip(check_names, checked_columns, strict=True)
        }
        table_report = report(
            loaded_rows, loaded_rows, duplicate_business_keys=0, **checks
        )
        table_report["counts"]["source_rows"] = source_rows
        table_report.update(job_name=f"dq_{table}", loaded_table_name=table)
        report_rows.append((json.dumps(table_report),))
        table_type = "dimension" if table.startswith("dim") else "fact"
        counts = source_rows, loaded_rows, loaded_rows
        expected.append(
            (f"dq_{table}", table, table_type, *counts, validity, 100, 100, 100, "OK")
        )
    assert (
        to_sorted_tuples(
            score_reports(make_df(spark, "report_json string", report_rows))
        )
        == expected
    )


def test_scores_ignore_missing_columns_and_round_half_up(spark):
    report_with_violations = report(
        400,
        360,
        null_required={"a": 1, "b": 0, "absent": -1},
        empty_required={"a": 2, "b": 0, "absent": -1},
        domain_violations={"a": 4, "absent": -1},
        range_violations={"b": 12},
        duplicate_business_keys=-1,
    )
    assert compute_quality_scores(spark, report_with_violations) == [
        (98, Decimal("99.63"), 90, None, "OK")
    ]


def test_extra_metrics_override_consistency_score(spark):
    metric_sets = [
        {"a": 4.5, "b": 0.5, "c": "9", "d": -1, "e": True},
        {"a": 500},
        {"a": 0},
    ]
    scores = compute_quality_scores(
        spark, *[report(100, 90, extra_metrics=metrics) for metrics in metric_sets]
    )
    assert [consistency for _, _, consistency, _, _ in scores] == [95, 0, 90]


def test_scores_handle_extreme_metric_values(spark):
    penalties = [
        {"a": 1e20},
        {"a": 1e-12},
        {"a": 1e308, "b": 1e308},
        {"a": -1e-12},
        {"a": -1e20},
    ]
    scores = compute_quality_scores(
        spark, *[report(10, 5, extra_metrics=metrics) for metrics in penalties]
    )
    assert [consistency for _, _, consistency, _, _ in scores] == [0, 100, 0, 50, 50]
    extreme_reports = [
        report(row_count, null_required={"a": 1e20, "b": 0})
        for row_count in (10**18, 10)
    ]
    assert [
        completeness
        for _, completeness, *_ in compute_quality_scores(spark, *extreme_reports)
    ] == [-4900, None]


def test_duplicate_json_keys_use_last_value(spark):
    report_json = json.dumps(
        report(null_required={"a": 50, "b": 1, "c": 3}, duplicate_business_keys=7)
    )
    duplicate_key_json = '{"status": "old", ' + report_json[1:].replace('"c"', '"a"')
    malformed_reports = (
        duplicate_key_json[:-1],
        duplicate_key_json + "]",
        duplicate_key_json.replace('"', "'"),
    )
    assert compute_quality_scores(spark, duplicate_key_json, *malformed_reports) == [
        (None, 98, 100, 93, "OK"),
        *[(None, None, None, None, "UNREADABLE")] * 3,
    ]


def test_empty_tables_and_malformed_reports_have_null_scores(spark):
    valid_json = json.dumps(report())
    malformed = [
        valid_json[:-1],
        valid_json + " x",
        f"{valid_json},{valid_json}",
        "",
        "null",
        "[]",
        '{"counts": 3}',
    ]
    assert compute_quality_scores(
        spark, report(0, 0, duplicate_business_keys=0), *malformed
    ) == [
        (None, None, None, None, status)
        for status in ["OK", *["UNREADABLE"] * len(malformed)]
    ]


def test_reads_multiline_json_reports_with_different_columns(spark, tmp_path):
    for column, null_count in (("a", 1), ("b", 2)):
        report_json = json.dumps(report(null_required={column: null_count}), indent=2)
        (tmp_path / f"{column}.json").write_text(report_json)
    (tmp_path / "summary.csv").write_text("not a report")
    scores_df = score_reports(read_reports(spark, str(tmp_path)))
    assert to_sorted_tuples(scores_df, "completeness_pct") == [(98,), (99,)]


def test_counts_database_constraint_violations(spark):
    earlier_date = date(2024, 1, 1)
    later_date = date(2024, 2, 1)
    history_df = make_df(
        spark,
        "natural_key string, valid_from date, valid_to date, is_current boolean, no int",
        [
            ("a", later_date, earlier_date, False, 32767),
            ("a", earlier_date, None, True, 32768),
            ("a", later_date, None, True, -32769),
            ("é" * 255, later_date, later_date, False, None),
            ("é" * 256, later_date, None, True, 0),
        ],
    )
    constraints = [
        *HISTORY_CONSTRAINTS,
        Constraint("unique", "natural_key"),
        Constraint("max_length", "natural_key"),
        Constraint("small_integer", "no"),
        Constraint("not_null", "no"),
    ]
    violations_df = count_violations("dim_x", history_df, constraints)
    assert dict(to_sorted_tuples(violations_df, "constraint_name", "violations")) == {
        "one_current": 1,
        "valid_period": 1,
        "unique": 2,
        "max_length": 1,
        "small_integer": 2,
        "not_null": 1,
    }

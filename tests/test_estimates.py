"""Check that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import index_by_key, parametrize_job_runs, to_sorted_tuples

FOLDERS = ["odd_dir", "large_sample_dir"]


def with_approx_counts(exact_rows, exact_col, estimate_col):
    for row in exact_rows:
        exact_count = row.pop(exact_col)
        yield row | {estimate_col: pytest.approx(exact_count, rel=0.05, abs=3)}


@parametrize_job_runs("approx_distinct_customers", FOLDERS)
def test_approx_distinct_customers_within_tolerance(run):
    exact_rows = run.plain_result("exact_distinct_customers")
    key_cols = ("customer_state", "purchase_month")
    expected = index_by_key(
        with_approx_counts(exact_rows, "customers", "customers_estimate"), *key_cols
    )
    assert index_by_key(run.rows, *key_cols) == expected


@parametrize_job_runs("approx_staging_profile", FOLDERS)
def test_approx_staging_profile_within_tolerance(run):
    exact_rows = run.plain_result("exact_staging_profile")
    key_cols = ("table_name", "column_name")
    expected = index_by_key(
        with_approx_counts(exact_rows, "distinct_values", "distinct_estimate"),
        *key_cols
    )
    assert index_by_key(run.rows, *key_cols) == expected


@parametrize_job_runs("approx_dominant_keys", FOLDERS)
def test_approx_dominant_keys_match_exact_counts(run):
    exact_rows = run.plain_result("exact_key_counts")
    heavy_hitters = [
        row for row in exact_rows if row["key_rows"] * 200 >= row["total_rows"]
    ]
    key_cols = ("column_name", "key_value", "total_rows")
    assert to_sorted_tuples(run.rows, *key_cols, "rows_estimate") == to_sorted_tuples(
        heavy_hitters, *key_cols, "key_rows"
    )


@parametrize_job_runs("approx_price_quantiles", FOLDERS)
def test_approx_price_quantiles_within_rank_error(run):
    amounts_by_group = defaultdict(list)
    for sale in run.plain_result("described_sales"):
        for measure in ("price", "freight_value"):
            amounts_by_group[sale["category_name_en"], measure].append(sale[measure])
    actual = index_by_key(run.rows, "category_name_en", "measure_name")
    assert set(actual) == set(amounts_by_group)
    for group, row in actual.items():
        values = sorted(amounts_by_group[group])
        assert row["item_count"] == len(values)
        assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(values) - 0.005
                <= quantile
                <= upper_rank / len(values) + 0.005
            )

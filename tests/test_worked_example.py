"""Test jobs against a small marketplace dataset with hand-calculated expected results."""

from datetime import date

import pytest
from tests.support import index_by_key, parametrize_job_runs, to_sorted_tuples

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


@parametrize_job_runs("coercion_losses", ["worked_dir"])
def test_coercion_losses_reports_most_frequent_lost_value(run):
    metrics = "total_rows null_rows converted_rows lost_rows top_lost_value top_lost_rows".split()
    losses = [row for row in run.rows if row["lost_rows"]]
    assert len(run.rows) == 24
    assert to_sorted_tuples(losses, "column_name", *metrics) == [
        ("freight_value", 11, 3, 5, 3, "1,50", 2)
    ]


@parametrize_job_runs("geo_drilldown", ["worked_dir"])
def test_geo_drilldown_rolls_up_customer_and_seller_totals(run):
    city_totals = {
        ("customer", "sudeste", "SP", "sao paulo"): (3, 2, 1, 60, 6),
        ("customer", "nordeste", "AL", "maceio"): (1, 1, 1, 40, 8),
        ("seller", "nordeste", "AL", "maceio"): (3, 2, 1, 60, 6),
        ("seller", "sudeste", "SP", "itu"): (1, 1, 1, 40, 8),
    }
    expected = {
        (*key[:depth], *[None] * (4 - depth), grain): (
            (4, 3, 2, 100, 14) if depth == 1 else totals
        )
        for key, totals in city_totals.items()
        for depth, grain in enumerate(("total", "region", "state", "city"), 1)
    }
    columns = "party region state city grain item_count order_count member_count revenue freight"
    assert {
        row[:5]: row[5:] for row in to_sorted_tuples(run.rows, *columns.split())
    } == expected


@parametrize_job_runs("category_payment_cube", ["worked_dir"])
def test_category_payment_cube_includes_all_subtotals(run):
    cube = index_by_key(run.rows, "category_name_en", "payment_type", "purchase_year")
    expected = {
        (None, None, None): (4, 3, 100, 14, pytest.approx(10 / 3)),
        ("books", None, None): (3, 3, 80, 12, 3.75),
        (None, "ticket", 2023): (2, 1, 30, 3, 2.5),
        ("books", "none", 2024): (1, 1, 30, 3, None),
    }
    measures = "item_count order_count revenue freight mean_review".split()
    assert len(cube) == 22
    assert {
        key: to_sorted_tuples([cube[key]], *measures)[0] for key in expected
    } == expected

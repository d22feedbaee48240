"""Edge case tests for reports and payment matching, with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from starloom.reports.customers import find_identity_clusters, compute_rfm_scores
from starloom.reports.deliveries import compute_daily_backlog
from starloom.reports.payments import allocate_payments
from starloom.reports.sales import compute_daily_trend, compute_monthly_category_growth
from starloom.streaming.payments import match_on_time_payments
from tests.support import index_by_key, make_df, to_sorted_tuples

NEW_YEAR = date(2024, 1, 1)
PAYMENT = (
    "order_id string, payment_sequential int, payment_type string, payment_installments int,"
    " payment_value decimal(10,2)"
)


def day(offset):
    return None if offset is None else NEW_YEAR + timedelta(days=offset)


def make_sales_df(spark, rows):
    """Build a sales DataFrame from (customer, day offset, price) tuples, one order per row."""
    schema = (
        "order_id int, customer_natural_key string, purchase_date date, price decimal(10,2),"
        " customer_region string, category_name_en string"
    )
    sales = [
        (order_id, customer, day(offset), Decimal(price), "sul", "books")
        for order_id, (customer, offset, price) in enumerate(rows)
    ]
    return make_df(spark, schema, sales)


def test_allocations_sum_exactly_to_payment_total(spark):
    prices_by_order = {
        "thirds": [5, 5, 5],
        "refund": [1, 1],
        "free": [0, -3],
        "mixed": [-1, 3],
        "due": [4],
    }
    payment_totals = {
        "thirds": "100.00",
        "refund": "-0.05",
        "free": "7.00",
        "mixed": "9.99",
    }
    sales_df = make_df(
        spark,
        "natural_key string, order_id string, order_item_id int, price decimal(10,2)",
        [
            (f"{order_id}-{item_id}", order_id, item_id, Decimal(price))
            for order_id, item_prices in prices_by_order.items()
            for item_id, price in enumerate(item_prices, 1)
        ],
    )
    payments = [
        (1, order_id, 1, "ticket", 1, Decimal(value))
        for order_id, value in payment_totals.items()
    ]
    allocated_df = allocate_payments(
        sales_df, make_df(spark, f"row_no int, {PAYMENT}", payments)
    )
    allocations = to_sorted_tuples(allocated_df, "natural_key", "allocated_payment")
    assert {key: str(amount) for key, amount in allocations} == {
        "thirds-1": "33.34",
        "thirds-2": "33.33",
        "thirds-3": "33.33",
        "refund-1": "-0.02",
        "refund-2": "-0.03",
        "free-1": "3.50",
        "free-2": "3.50",
        "mixed-1": "0.00",
        "mixed-2": "9.99",
        "due-1": "None",
    }


def test_customer_is_counted_once_per_rolling_28_day_window(spark):
    sales_df = make_sales_df(
        spark, [("a", 0, 1), ("a", 10, 2), ("b", 0, 4), ("c", 40, 8)]
    )
    trend = index_by_key(compute_daily_trend(sales_df), "sale_date")
    assert len(trend) == 41
    assert [trend[day(n)]["customers_28d"] for n in (10, 27, 28, 37, 38, 40)] == [
        2,
        2,
        1,
        1,
        0,
        1,
    ]
    assert [trend[day(n)]["revenue_7d"] for n in (6, 7, 10)] == [5, 0, 2]


def test_growth_is_null_when_comparison_month_is_missing(spark):
    sales_df = make_sales_df(
        spark, [("a", 0, 10), ("a", 31, 15), ("a", 100, 30), ("a", 366, 5)]
    )
    growth_df = compute_monthly_category_growth(sales_df)
    assert to_sorted_tuples(
        growth_df, "purchase_month", "month_growth", "year_growth", "year_to_date"
    ) == [
        (date(2024, 1, 1), None, None, 10),
        (date(2024, 2, 1), 0.5, None, 25),
        (date(2024, 4, 1), None, None, 55),
        (date(2025, 1, 1), None, -0.5, 5),
    ]


def test_tied_customers_get_equal_rfm_scores(spark):
    sales_df = make_sales_df(
        spark, [("a", 0, 5), ("b", 1, 5), ("c", 2, 5), ("d", 3, 9), ("e", 4, -1)]
    )
    score_columns = ("recency_score", "frequency_score", "monetary_score")
    assert to_sorted_tuples(
        compute_rfm_scores(sales_df), "customer_natural_key", *score_columns
    ) == [
        ("a", 1, 1, 2),
        ("b", 2, 1, 2),
        ("c", 3, 1, 2),
        ("d", 4, 1, 5),
        ("e", 5, 1, 1),
    ]


def test_order_stays_in_backlog_until_day_before_delivery(spark):
    timelines = [
        ("delivered", 0, 3, 1),
        ("shipped", 1, None, 0),
        ("delivered", 4, 4, 9),
    ]
    timelines += [("canceled", 0, None, 0), ("delivered", 2, 1, 0)]
    orders_df = make_df(
        spark,
        "order_status string, purchase_date date, delivered_date date,"
        " estimated_delivery_date date",
        [(status, *map(day, offsets)) for status, *offsets in timelines],
    )
    backlog = to_sorted_tuples(
        compute_daily_backlog(orders_df),
        "backlog_date",
        "open_orders",
        "overdue_orders",
    )
    assert [counts for _, *counts in backlog] == [
        [1, 0],
        [2, 1],
        [2, 2],
        [1, 1],
        [1, 1],
    ]


def test_blank_ids_do_not_link_identity_clusters(spark):
    id_pairs = [
        ("c1", "b"),
        (" c1", "c "),
        ("c2", "c"),
        ("c2", "a"),
        ("", "a"),
        ("", "z"),
        ("c3", ""),
    ]
    customers_df = make_df(
        spark, "customer_id string, customer_unique_id string", id_pairs
    )
    assert to_sorted_tuples(find_identity_clusters(customers_df)) == [
        *[(unique_id, "a", 3, 2) for unique_id in "abc"],
        ("z", "z", 1, 0),
    ]


def test_on_time_payment_window_includes_purchase_time_and_deadline(spark):
    purchased_at = datetime(2024, 1, 3, 12)
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    arrivals_by_order = {
        "early": [purchased_at - microsecond],
        "at_once": [purchased_at],
        "just": [purchased_at + week],
        "late": [purchased_at + week + microsecond],
        "repeated": [
            purchased_at - week,
            purchased_at + microsecond,
            purchased_at + week,
        ],
    }
    payments = [
        (order_id, 1, "ticket", 1, Decimal(5), arrived_at)
        for order_id, arrival_times in arrivals_by_order.items()
        for arrived_at in arrival_times
    ]
    orders = [(order_id, purchased_at) for order_id in arrivals_by_order]
    matches_df = match_on_time_payments(
        make_df(spark, "order_id string, purchased_at timestamp_ntz", orders),
        make_df(spark, f"{PAYMENT}, arrived_at timestamp_ntz", payments),
        week,
    )
    assert to_sorted_tuples(matches_df, "order_id", "paid", "first_payment_at") == [
        ("at_once", 5, purchased_at),
        ("early", 0, None),
        ("just", 5, purchased_at + week),
        ("late", 0, None),
        ("repeated", 5, purchased_at + microsecond),
    ]

"""Tests for column functions. The malformed values are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, lit

from starloom.functions import coercion, dates, geography, payments, text
from starloom.functions.arithmetic import ratio, rounded_ratio
from starloom.functions.keys import surrogate_key
from tests.support import to_dicts, evaluate_expression, make_df


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def to_amount(value):
    return coercion.to_decimal(value, coercion.AMOUNT)


def test_trim_strips_only_unicode_whitespace(spark):
    cases = {
        "\ta b\n": "a b",
        "\u00a0a\u3000": "a",
        " \r\n": "",
        "\u200ba": "\u200ba",
        None: None,
    }
    assert_maps(spark, text.trim, cases)


def test_null_is_neither_blank_nor_filled(spark):
    assert_maps(spark, text.is_blank, {None: False, "": True, "\t": True, "x": False})
    assert_maps(spark, text.is_filled, {None: False, "": False, "\t": False, "x": True})


def test_city_name_normalizes_case_accents_and_whitespace(spark):
    cases = {
        " São Paulo ": "sao paulo",
        "SA\u0303O PAULO": "sao paulo",
        "AÇAÍ ÑÜ": "acai nu",
        "ß æ œ ø ł đ": "ss ae oe o l d",
        "Æ Œ Ø Ł Đ": "ae oe o l d",
        "東京": "東京",
        "  ": "",
        None: "unknown",
    }
    assert_maps(spark, geography.city_name, cases)


def test_state_code_validates_format_only(spark):
    cases = {
        " sp ": "SP",
        "ZZ": "ZZ",
        "S1": "XX",
        "BR-SP": "XX",
        "SÃ": "XX",
        "": "XX",
        None: "XX",
    }
    assert_maps(spark, geography.state_code, cases)


def test_every_state_has_one_region(spark):
    assert len(set(geography.STATES)) == 27
    cases = {
        "SP": "sudeste",
        "DF": "centro_oeste",
        "RS": "sul",
        "ZZ": "unknown",
        "XX": "unknown",
    }
    assert_maps(spark, geography.region_of, cases)


def test_payment_types_fall_back_to_not_defined(spark):
    cases = {
        "Boleto ": "ticket",
        "ticket": "ticket",
        "pix": "not_defined",
        None: "not_defined",
    }
    assert_maps(spark, payments.payment_type, cases)
    assert_maps(
        spark, payments.installment_count, {None: 0, -3: 0, 0: 0, 999: 999}, "int"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_coercion_rounds_valid_values_and_nulls_invalid_values(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {" 12\u00a0": "12", "1e3": "1000", ".5": "0.5", "5.": "5", "24.995": "25"}
    valid |= {
        "-0.005": "-0.01",
        "+99999999.99": "99999999.99",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid = [
        "1.5d",
        "2f",
        "nan",
        "inf",
        "",
        ".",
        "0x1F",
        "1_0",
        "1,5",
        "١٢",
        "1e",
        "1 2",
        None,
    ]
    invalid += ["99999999.995", "1e999999999999"]
    cases = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, to_amount, cases)
    integer_cases = {
        "3.0": 3,
        "1E2": 100,
        "2.5": 3,
        "-2.5": -3,
        "2147483647": 2**31 - 1,
        "3e9": None,
    }
    assert_maps(spark, coercion.to_integer, integer_cases)


def test_rounding_matches_python_decimal_on_random_inputs(spark):
    rng = random.Random(3)
    raw_values = [
        f"{rng.uniform(-999, 999):.{rng.randrange(45)}f}e{rng.randint(-6, 5)}"
        for _ in range(500)
    ]
    cases = {
        raw: Decimal(raw).quantize(Decimal("0.01"), ROUND_HALF_UP) for raw in raw_values
    }
    assert_maps(spark, to_amount, cases)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    cases = {
        " 2023-05-07 10:56:33\n": datetime(2023, 5, 7, 10, 56, 33),
        "2024-02-29": datetime(2024, 2, 29),
        # This local time falls in a daylight saving gap in America/Sao_Paulo.
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
    }
    invalid = [
        "07/05/2023",
        "2023",
        "2023-02-29",
        "2023-05-07 24:00:00",
        "2023-05-07T10:56:33",
    ]
    invalid += ["2023-5-7", "2023-05-07 10:56:33.5", "0000-01-01", "", None]
    assert_maps(spark, coercion.to_time, cases | dict.fromkeys(invalid))


def test_durations_ignore_daylight_saving_time(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    midnight = lit("2023-03-12").cast("timestamp_ntz")
    cases = {datetime(2023, 3, 12, hour, 30): 3600 * hour + 1800 for hour in range(5)}
    assert_maps(
        spark, lambda ts: dates.seconds_between(midnight, ts), cases, "timestamp_ntz"
    )


def test_compare_number_is_exact_at_any_magnitude(spark):
    zero_cases = {
        "-1e-400": -1,
        "-0.0": 0,
        "1e-400": 1,
        "1e400": 1,
        "abc": None,
        None: None,
    }
    assert_maps(spark, lambda value: coercion.compare_number(value, 0), zero_cases)
    five_cases = {
        "5.00000000000000000001": 1,
        "0.5e1": 0,
        "4.99999999999999999999": -1,
        "5d": None,
    }
    assert_maps(spark, lambda value: coercion.compare_number(value, 5), five_cases)


def test_calendar_functions_follow_iso_weeks(spark):
    def build_week_attributes(day):
        monday = dates.date_to_int(dates.week_start(day))
        return array(dates.iso_weekday(day), dates.is_weekend(day).cast("int"), monday)

    def get_expected_attributes(day):
        monday = day - timedelta(days=day.weekday())
        return [day.isoweekday(), day.isoweekday() > 5, int(f"{monday:%Y%m%d}")]

    days = [date(2022, 12, 25) + timedelta(days=offset) for offset in range(14)]
    assert_maps(
        spark,
        build_week_attributes,
        {day: get_expected_attributes(day) for day in days},
        "date",
    )


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    pairs = [(1, 8), (-1, 8), (1, -8), (2, 3), (4_999_999_999, 10**12), (0, 7)]
    df = make_df(spark, "a bigint, b bigint", pairs)
    for row in to_dicts(df.withColumn("q", rounded_ratio(col("a"), col("b"), 9, 2))):
        exact = Fraction(row["a"], row["b"]) * 100
        assert row["q"] * 100 == math.copysign(
            math.floor(abs(exact) + Fraction(1, 2)), exact
        )


def test_division_by_zero_returns_null(spark):
    assert evaluate_expression(spark, lambda zero: ratio(lit(1), zero), [0], "int") == [
        None
    ]
    assert evaluate_expression(
        spark, lambda zero: rounded_ratio(lit(1), zero, 9, 2), [0], "int"
    ) == [None]


def test_distance_km_returns_great_circle_distance(spark):
    def distance_from_origin(longitude):
        return geography.distance_km(lit(0.0), lit(0.0), lit(0.0), longitude)

    actual = evaluate_expression(
        spark, distance_from_origin, [0.0, 90.0, 180.0, None], "double"
    )
    assert actual == pytest.approx([0, 6371 * math.pi / 2, 6371 * math.pi, None])


def test_surrogate_keys_are_deterministic(spark):
    key_a, key_b, repeated_key_a = evaluate_expression(
        spark, surrogate_key, ["a", "b", "a"]
    )
    assert key_a == repeated_key_a != key_b


def test_trim_handles_leading_and_trailing_whitespace_independently(spark):
    whitespace = [
        chr(code)
        for code in (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x2003, 0x2028, 0x3000)
    ]
    affixes = [
        "",
        *whitespace,
        "\x00",
        "\x1f",
        "!",
        "~",
        "\x7f",
        "\x80",
        "à",
        "\u200b",
        "😀",
    ]
    raw_values = {
        prefix + middle + suffix
        for prefix in affixes
        for middle in ("", "a b")
        for suffix in affixes
    }
    df = spark.createDataFrame(
        [(value,) for value in (*raw_values, None)], "raw string"
    )
    expected = {value: value.strip("".join(whitespace)) for value in raw_values} | {
        None: None
    }
    assert dict(df.select("raw", text.trim("raw")).collect()) == expected

"""Tests for column expressions: feed parsing, rounding, labels and date/time arithmetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barwright.functions import numbers, parsing, prices, times
from tests.builders import at, make_df, collect_ordered, only


def apply_column_function(function, data_type, values):
    df = make_df(f"place int, value {data_type}", enumerate(values))
    return collect_ordered(
        df.withColumn("result", function(col("value"))), "result", by="place"
    )


def assert_maps(function, data_type, expected: dict):
    assert (
        dict(zip(expected, apply_column_function(function, data_type, expected)))
        == expected
    )


def test_parse_number_is_strict():
    valid = {
        "1": 1.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "3.1E6": 3.1e6,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "nan",
        "inf",
        "1f",
        "0x1p3",
        "12,5",
        "$9",
        "1e999",
        "7\n",
        "٣",
    ]
    assert_maps(parsing.parse_number, "string", valid | dict.fromkeys(invalid))


def test_parse_whole_number_preserves_precision_and_truncates_toward_zero():
    assert_maps(
        parsing.parse_whole_number,
        "string",
        {
            "4200.75": 4200,
            "-0.9": 0,
            "-7.9": -7,
            ".99999999999999999999": 0,
            "0e99999999999": 0,
            "3.1e6": 3_100_000,
            "1234e-2": 12,
            "9007199254740993.5": 9007199254740993,
            "9.223372036854775807e18": 2**63 - 1,
            "-9223372036854775808": -(2**63),
            "9223372036854775808": None,
            "1e400": None,
            "1.2M": None,
        },
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,20}(\.[0-9]{0,20})?(e[+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_parse_whole_number_matches_exact_decimal_arithmetic(texts):
    exact = [int(Decimal(text)) for text in texts]
    expected = [value if -(2**63) <= value < 2**63 else None for value in exact]
    assert (
        apply_column_function(parsing.parse_whole_number, "string", texts) == expected
    )


def test_doubles_outside_bigint_range_become_null():
    values = [7.9, -7.9, 2.0**63, -1e19, math.nan, -math.inf, None]
    assert apply_column_function(parsing.truncate_to_whole, "double", values) == [
        7,
        -7,
        *[None] * 5,
    ]


def test_exchange_date_is_parsed_without_timezone_conversion():
    valid = ["2025-03-10", "2025-03-10T00:00:00+09:00", "2025-03-10 23:59:00-11:00"]
    invalid = [
        "2025-02-29",
        "2025-3-10",
        "10/03/2025",
        "2025-03-10x",
        "0000-01-01",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, date(2025, 3, 10)) | dict.fromkeys(invalid)
    assert_maps(parsing.parse_day, "string", expected)


def test_parse_instant_requires_utc_offset():
    assert_maps(
        parsing.parse_instant,
        "string",
        {
            "2025-03-10 09:35:00-05:00": at("14:35"),
            "2025-03-10T14:35:00.1234567Z": at("14:35:00.123456"),
            "2025-03-10T14:35:00": None,
            "2025-03-10T25:00:00Z": None,
            "2025-03-10T14:35:00+99:00": None,
            "NaT": None,
        },
    )


def test_headers_are_normalized_to_column_names():
    expected = {
        "Symbol": "Ticker",
        "symbol": "symbol",
        "GICS Sub-Industry": "GICS_Sub_Industry",
    }
    assert_maps(parsing.column_name, "string", expected | {None: None})


def test_rounds_half_away_from_zero_despite_floating_point_error():
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        0.125 - 1e-12: 0.13,
        0.125 - 1e-6: 0.12,
        None: None,
    }
    assert_maps(lambda value: numbers.round_half_away(value, 2), "double", expected)


def test_labels_and_gauge_propagate_nulls():
    assert_maps(
        prices.return_direction, "double", {0.1: "gain", 0.0: "loss", None: None}
    )
    zero_as_gain = {0.0: "gain", -0.1: "loss", None: None}
    assert_maps(
        lambda value: prices.return_direction(value, True), "double", zero_as_gain
    )
    assert_maps(
        prices.range_gauge, "double", {99.9: 99, -3.0: 0, 1e30: 100, None: None}
    )


def test_channel_position_with_asymmetric_bands():
    bar = make_df(
        "close double, kc_lower double, kc_upper double", [(12.0, 10.0, 18.0)]
    )
    assert only(bar.select(prices.channel_position().alias("place"))) == {"place": 25.0}


def test_dates_and_buckets_use_utc_before_and_after_epoch():
    post_epoch = at("23:59:59.999999")
    pre_epoch = at("1969-12-31 23:58:30.5")
    assert_maps(
        times.utc_date,
        "timestamp",
        {post_epoch: post_epoch.date(), pre_epoch: pre_epoch.date()},
    )
    expected = {
        post_epoch: at("23:55"),
        at("10:05"): at("10:05"),
        pre_epoch: at("1969-12-31 23:55"),
    }
    assert_maps(lambda value: times.bucket_start(value, "5m"), "timestamp", expected)


def test_duration_parsing_and_period_arithmetic():
    assert times.parse_duration("90m") == timedelta(minutes=90)
    assert times.period_start(datetime(2025, 3, 31), "1mo") == at("2025-02-28")
    assert times.subtract_months(date(2024, 8, 31), 6) == date(2024, 2, 29)


@pytest.mark.parametrize("text", ["", "0m", "5", "-5m", "5 minutes", "1mo"])
def test_parse_duration_rejects_invalid_or_variable_length_intervals(text):
    with pytest.raises(ValueError):
        times.parse_duration(text)

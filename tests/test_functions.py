"""Boundary-value tests for column expressions."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, records, utc
from tunetable.functions import numbers, text, times
from tunetable.session import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that an expression maps each input to its expected result, with ANSI mode on and off."""

    def assert_results(expression, cases: dict, sql_type: str = "string"):
        input_df = make_df(spark, f"value {sql_type}", [(value,) for value in cases])
        results = records(input_df.withColumn("result", expression(F.col("value"))))
        assert {row["value"]: row["result"] for row in results} == cases

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_results


def test_trim_name_strips_only_leading_and_trailing_unicode_whitespace(check):
    inner_spaces = "a" + " " * 100_000 + "b"
    cases = {"\t A b　﻿\n": "A b", "  \x0b\f\r": "", "​a\x85": "​a\x85", None: None}
    check(text.trim_name, {**cases, inner_spaces: inner_spaces})


def test_defaults_replace_null_and_empty_strings(check):
    check(
        lambda value: text.default_if_empty(value, "album"),
        {None: "album", "": "album", " ": " ", "0": "0"},
    )


def test_parse_integer(check):
    valid = {
        "85": 85,
        "-1": -1,
        "85.0": 85,
        "8.5e1": 85,
        "+7": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        "",
        " 1",
        "1\n",
        "1.5",
        "1d",
        "high",
        "NaN",
        str(2**63),
        "1e999999999",
        None,
    ]
    check(
        lambda value: numbers.parse_integer(value, "bigint"),
        valid | dict.fromkeys(invalid),
    )


def test_parse_decimal_rounds_exact_input_half_up(check):
    cases = {
        "0.6545": Decimal("0.655"),
        "0.65449999": Decimal("0.654"),
        "6.545e-1": Decimal("0.655"),
        "9.9995": None,
    }
    check(lambda value: numbers.parse_decimal(value, "decimal(4,3)"), cases)


def test_parsers_handle_extreme_exponents_and_long_digit_strings(check):
    tiny = ["1e-999999999", "1e-20000000", "0." + "0" * 100_000 + "1"]
    zero = ["0e50", "-0.0e99999999999", "0e-999999999"]
    huge = ["1e20000000", "1e" + "9" * 400, "9" * 100_000]
    fifty = ["5" + "0" * 60 + "e-59", "0." + "0" * 60 + "5e62"]
    common_cases = (
        dict.fromkeys(zero, 0) | dict.fromkeys(huge) | dict.fromkeys(fifty, 50)
    )
    check(
        lambda value: numbers.parse_decimal(value, "decimal(6,3)"),
        common_cases | dict.fromkeys(tiny, 0),
    )
    check(
        lambda value: numbers.parse_integer(value, "int"),
        common_cases | dict.fromkeys(tiny) | {"-1.20e2": -120},
    )
    signs = dict.fromkeys(zero, 0) | dict.fromkeys(tiny, 1) | {"-1e-999999999": -1}
    check(lambda value: F.signum(numbers.parse_unrounded(value, 3)), signs)
    timestamps = dict.fromkeys(zero + tiny, utc("1970-01-01T00:00")) | {
        "-1e-999999999": utc("1969-12-31T23:59:59")
    }
    check(times.parse_export_time, timestamps | dict.fromkeys(huge))


def test_parse_float_requires_finite_float32(check):
    invalid = ["1e60", "NaN", "Infinity", "0,64", "1f", "0x1p3", ".", ""]
    check(
        numbers.parse_float,
        {"7.5e-1": 0.75, "-1": -1.0, "+.5": 0.5} | dict.fromkeys(invalid),
    )


def test_parse_digits_rejects_signed_and_out_of_range_values(check):
    check(
        lambda value: numbers.parse_digits(value, 65535),
        {"007": 7, "65535": 65535, "65536": None, "+1": None},
    )


def test_round_half_even(check):
    check(
        lambda value: numbers.round_half_even(value, 2),
        {85.125: 85.12, 85.375: 85.38, 1.015: 1.01},
        "double",
    )


def test_export_times_are_converted_to_utc_and_floored_to_seconds(check):
    valid = {
        "2023-09-01T12:00:00.9+02:00": utc("2023-09-01T10:00:00"),
        "2023-09-01T12:00-0530": utc("2023-09-01T17:30:00"),
        "2023-09-01T12:00:00": utc("2023-09-01T12:00:00"),
        "2023-09-01": utc("2023-09-01T00:00:00"),
        "20230901": utc("2023-09-01T00:00:00"),
        "20230901T120000Z": utc("2023-09-01T12:00:00"),
        "20230901T1230+02": utc("2023-09-01T10:30:00"),
        "2023-09-01T12Z": utc("2023-09-01T12:00:00"),
        "86400000": utc("1970-01-02T00:00:00"),
        "1693569600999": utc("2023-09-01T12:00:00"),
        "-1": utc("1969-12-31T23:59:59"),
    }
    check(
        times.parse_export_time,
        valid
        | dict.fromkeys(["junk", "", "now", "2023-02-30", "12:00:00", "1e18", None]),
    )


def test_parse_event_time_validates_format_and_range(check):
    valid = {
        value: utc(value)
        for value in (
            "1970-01-01 00:00:00",
            "2105-12-31 23:59:59",
            "2024-02-29 02:30:00",
        )
    }
    invalid = [
        "1969-12-31 23:59:59",
        "2106-01-01 00:00:00",
        "2023-02-29 00:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01",
    ]
    check(times.parse_event_time, valid | dict.fromkeys(invalid))


def test_partial_release_dates_default_to_first_day_of_period(check):
    valid = {
        "2012": date(2012, 1, 1),
        "2012-10": date(2012, 10, 1),
        "1000-01-01": date(1000, 1, 1),
    }
    check(
        times.parse_release_date,
        valid | dict.fromkeys(["0000", "2012-13", "2012-1", "2012-10-22T00:00", ""]),
    )


def test_day_and_week_boundaries_use_utc(check):
    sunday_night = utc("2023-12-31T23:59:59.999999")
    before_epoch = utc("1969-12-31T23:59:59.5")
    check(
        times.utc_date,
        {sunday_night: date(2023, 12, 31), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        times.week_start,
        {sunday_night: date(2023, 12, 25), utc("2024-01-01T00:00"): date(2024, 1, 1)},
        "timestamp",
    )


def test_json_includes_null_fields(spark):
    df = make_df(spark, "id string, at timestamp", [(None, utc("2024-01-01T00:00"))])
    assert json.loads(df.select(text.to_json_object("*")).first()[0]) == {
        "id": None,
        "at": "2024-01-01T00:00:00.000Z",
    }

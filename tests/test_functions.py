from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import clock, parsing, text
from starloom.session import settings
from tests.odd_rows import COMPOSED, DECOMPOSED, ms


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a function that evaluates an expression on each dict key, with ANSI mode on and off."""

    def apply_expression(expression, inputs, type_name="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"v {type_name}")
        return dict(df.select("v", expression(F.col("v"))).collect())

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply_expression


def test_parse_integer_accepts_only_valid_integers(evaluate):
    cases = {" +007 ": 7, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(["2147483648", "1.0", "1\n", "", "1e3", "1 2", "٣", None])
    assert evaluate(lambda v: parsing.parse_integer(v, "int"), cases) == cases


def test_parse_number_rounds_half_away_from_zero(evaluate):
    cases = {
        "2.675": Decimal("2.68"),
        "-0.005": Decimal("-0.01"),
        "0." + "4" * 60: Decimal("0.44"),
    }
    cases |= dict.fromkeys(["4,99", ".5", "5.", "NaN", "1d", "1e3", "9" * 17])
    assert evaluate(lambda v: parsing.parse_number(v, "decimal(18,2)"), cases) == cases


def test_parse_time_converts_to_utc(evaluate):
    cases = {
        "2024-03-01 01:00:00+02": dt.datetime(2024, 2, 29, 23),
        "2024-03-10 02:30:00.000001": dt.datetime(2024, 3, 10, 2, 30, 0, 1),
        " 2023-12-31 23:59:59.5-00:30 ": dt.datetime(2024, 1, 1, 0, 29, 59, 500000),
    }
    cases |= dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-01-01",
            "2024-01-01T00:00:00",
            "2024-01-01 00:00:00+99",
        ]
    )
    assert evaluate(parsing.parse_time, cases) == cases


def test_infers_narrowest_type(evaluate):
    cases = {
        "2147483647": "int",
        "0000000000001": "int",
        "-2147483649": "bigint",
        "9223372036854775808": "double",
        "1.0": "double",
        "2024-01-01 00:00:00+01": "timestamp_ntz",
        "2024-02-30 00:00:00": "string",
        "2024-01-01": "string",
        "NaN": "string",
    }
    assert evaluate(parsing.narrowest_type, cases) == cases


def test_epoch_millis_conversions_truncate_and_return_null_on_overflow(evaluate):
    cases = {
        1700000000796: dt.datetime(2023, 11, 14, 22, 13, 20),
        2**63 - 1: None,
        None: None,
    }
    assert (
        evaluate(
            lambda v: clock.millis_to_timestamp(v, clock.SECOND_MS), cases, "bigint"
        )
        == cases
    )
    date_cases = {
        ms("9999-12-31 23:59:59.999"): dt.date.max,
        -1: dt.date(1969, 12, 31),
        2**62: None,
    }
    assert evaluate(clock.date_of, date_cases, "bigint") == date_cases


def test_within_days_uses_exact_day_boundaries(evaluate):
    days = [dt.date(2024, 1, day) for day in (4, 1, 2)]
    cases = dict.fromkeys(
        map(ms, ["2024-01-01", "2024-01-02 23:59:59.999", "2024-01-04"]), True
    )
    cases |= dict.fromkeys(
        map(ms, ["2023-12-31 23:59:59.999", "2024-01-03", "2024-01-05"]), False
    )
    assert evaluate(lambda v: clock.within_days(v, days), cases, "bigint") == cases


def test_millis_round_trip_through_timestamp(evaluate):
    cases = {
        value: value
        for value in (-1, 0, ms("2024-03-10 02:30:00.001"), ms("9999-12-31"))
    }
    assert (
        evaluate(
            lambda v: clock.timestamp_to_millis(clock.millis_to_timestamp(v)),
            cases,
            "bigint",
        )
        == cases
    )


def test_calendar_fields_pair_iso_week_with_calendar_year(evaluate):
    def extract_calendar_fields(millis):
        return F.array(
            *clock.calendar_fields(clock.millis_to_timestamp(millis)).values()
        )

    cases = {
        ms("2018-12-31"): [0, 31, 1, 12, 2018, 1],
        ms("2024-01-07 23"): [23, 7, 1, 1, 2024, 0],
    }
    assert evaluate(extract_calendar_fields, cases, "bigint") == cases


def test_surrogate_key_is_null_if_any_input_is_null(evaluate):
    timestamp = F.expr("TIMESTAMP_NTZ '2023-11-14 22:13:20'")
    cases = {7: hashlib.md5(b"72023-11-14 22:13:20").hexdigest(), None: None}
    assert evaluate(lambda v: text.surrogate_key(v, timestamp), cases, "int") == cases


def test_normalizes_unicode_and_strips_whitespace(evaluate):
    unicode_cases = {DECOMPOSED: COMPOSED, "plain": "plain", None: None}
    assert evaluate(text.composed, unicode_cases) == unicode_cases
    strip_cases = {"\r\n a  b \t": "a  b", " \r": ""}
    assert evaluate(text.strip, strip_cases) == strip_cases

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from skyledger.functions import documents, numbers, times
from skyledger.operators.events import ticker_date
from tests.support import rows, parse_utc


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, input_type, cases):
        input_df = spark.createDataFrame(
            list(enumerate(cases)), f"n int, value {input_type}"
        )
        results = rows(
            input_df.withColumn("result", column_fn(F.col("value"))), "n", "result"
        )
        assert dict(zip(cases, [result for _, result in results])) == cases

    return assert_cases


def test_report_and_sensor_rounding_differ_below_zero(check):
    check(
        numbers.report_degrees_f, "double", {23.3: 74, 2.5: 37, -20.0: -3, None: None}
    )
    check(
        numbers.sensor_degrees_f, "double", {23.3: 74, 2.5: 37, -20.0: -4, 1e300: None}
    )


def test_fixed_point_arithmetic_rounds_half_away_from_zero(check):
    check(
        lambda c: numbers.to_fahrenheit_hundredths(numbers.to_nano_degrees(c)),
        "double",
        {0.025: 3205, 23.3: 7394, -20.025: -405},
    )
    check(
        lambda c: numbers.divide_half_away(c, 10),
        "long",
        {14: 1, 15: 2, -15: -2, -14: -1},
    )


def test_dollars_to_cents_rounds_half_to_even(check):
    cases = {"0.47": 47, "0.465": 46, " 0.475\t": 48, "0": 0, "-0.015": -2}
    check(
        numbers.dollars_to_cents,
        "string",
        cases | dict.fromkeys(["", "n/a", ".5", "1e2", None]),
    )


def test_from_iso_requires_full_timestamp_with_offset(check):
    cases = {
        "2026-11-01T17:20:00.250Z": parse_utc("2026-11-01 17:20:00.25"),
        "2026-11-01T17:20:00-05:00": parse_utc("2026-11-01 22:20"),
    }
    invalid_inputs = [
        "2026-11-01T17:20:00",
        "2026-11-01",
        "2026-02-30T00:00:00Z",
        "pending",
        "",
        None,
    ]
    check(times.from_iso, "string", cases | dict.fromkeys(invalid_inputs))


def test_dst_overlap_uses_earlier_instant_and_gap_shifts_forward(check):
    cases = {
        datetime(2026, 11, 1, 1, 30): parse_utc("2026-11-01 08:30"),
        datetime(2026, 3, 8, 2, 30): parse_utc("2026-03-08 10:30"),
    }
    check(
        lambda local_ts: times.local_to_instant(local_ts, times.PACIFIC),
        "timestamp_ntz",
        cases,
    )


def test_converts_12h_time_to_24h(check):
    cases = {
        "1205 AM": "00:05",
        "1205 pm": "12:05",
        "256 PM": "14:56",
        "1300 PM": None,
        "160 AM": None,
    }
    check(
        lambda text: times.to_24h_time(F.substring_index(text, " ", 1), text),
        "string",
        cases,
    )


def test_parses_date_from_ticker(check):
    invalid_tickers = ["S-26FEB30", "S-26jan31", "S-26XYZ01", "S-26JAN31-B80", None]
    check(
        ticker_date,
        "string",
        {"S-26JAN31": date(2026, 1, 31)} | dict.fromkeys(invalid_tickers),
    )


def test_parse_json_document_requires_exactly_one_valid_json_value(check):
    # Synthetic, intentionally malformed JSON.
    malformed_inputs = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},2',
        '{"a":1}{}',
        '{"a":',
        "{'a':1}",
        "[NaN]",
        "",
        None,
    ]
    cases = {' {"a": 1}\n': '{"a":1}', "[]": "[]"} | dict.fromkeys(malformed_inputs)
    check(lambda text: F.to_json(documents.parse_json_document(text)), "string", cases)


@pytest.mark.parametrize(
    ("declared", "expected"),
    [
        ("string", ["7", None, None, None, None]),
        ("bigint", [None, 7, None, None, None]),
        ("double", [None, 7.0, 7.5, None, None]),
        (documents.TEXT_OR_NUMBER, ["7", "7", "7.5", None, None]),
    ],
)
def test_cast_variant_returns_null_on_type_mismatch(check, declared, expected):
    cases = dict(zip(['"7"', "7", "7.5", "true", "[7]"], expected))
    check(
        lambda text: documents.cast_variant(
            documents.parse_json_document(text), declared
        ),
        "string",
        cases,
    )

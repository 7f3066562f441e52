"""Test column expressions for rounding, wall-clock time, business rules and JSON parsing."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import to_json

from ringledger.functions import numbers, payload, rules, times
from tests.builders import make_df_from_tuples
from tests.compare import to_dicts
from tests.plans import configured


def evaluate(spark, data_type: str, values, column_fn) -> list:
    """Apply ``column_fn`` to a column of ``values`` and return the results in input order."""
    df = make_df_from_tuples(
        spark, f"value {data_type}", [(value,) for value in values]
    )
    return [
        row["result"]
        for row in to_dicts(df.select(column_fn(df.value).alias("result")))
    ]


def assert_converts(spark, convert, expected: dict) -> None:
    results = evaluate(
        spark, "string", expected, lambda text: convert(payload.parse_body(text))
    )
    assert dict(zip(expected, results)) == expected


def test_rounding_uses_double_arithmetic(spark):
    values = [34.5 / 60, 0.125, -0.125, 2.004, None]
    assert evaluate(spark, "double", values, numbers.rounded) == [
        0.57,
        0.13,
        -0.13,
        2.0,
        None,
    ]


def test_floor_division_is_exact_for_large_and_negative_values(spark):
    values = [-8, -7, -1, 0, 6, 7, 2**62 + 3]
    results = evaluate(
        spark, "bigint", values, lambda value: numbers.floor_div(value, 7)
    )
    assert results == [value // 7 for value in values]


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Toronto", "Asia/Kathmandu", "Pacific/Apia"]
)
def test_time_functions_are_independent_of_session_timezone(spark, zone):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 11, 3, 1, 59, 59, 999999),
        datetime(2011, 12, 30, 12),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    reference_fns = {
        times.hour_start: lambda t: t.replace(minute=0, second=0, microsecond=0),
        times.week_start: lambda t: t.date() - timedelta(days=t.weekday()),
        times.month_start: lambda t: date(t.year, t.month, 1),
        times.weekday_number: lambda t: t.isoweekday() % 7,
        times.weekday_name: lambda t: t.strftime("%A"),
        times.epoch_micros: lambda t: (t - datetime(1970, 1, 1))
        // timedelta(microseconds=1),
    }
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        for column_fn, reference_fn in reference_fns.items():
            results = evaluate(spark, "timestamp_ntz", [*timestamps, None], column_fn)
            assert results == [*map(reference_fn, timestamps), None], column_fn.__name__


def test_first_matching_label_rule_takes_precedence(spark):
    expected = {
        "English": "english",
        "FRENCH desk": "french",
        "French / English": "french",
        "French Overflow": "ai",
        "Main English": "ai",
        "Francais": "ai",
        "Billing": "unknown",
        "": "unknown",
        None: "unknown",
    }
    assert evaluate(spark, "string", expected, rules.label_from_description) == [
        *expected.values()
    ]


def test_label_rules_can_be_overridden(spark):
    label_fn = partial(
        rules.label_from_description, rules=[("french", ["francais"]), ("ai", ["ai"])]
    )
    assert evaluate(spark, "string", ["Francais", "AI"], label_fn) == ["french", "ai"]


def test_parse_body_requires_exactly_one_json_value(spark):
    # The malformed bodies are synthetic.
    malformed = [
        None,
        "",
        " ",
        "{oops",
        '{"a": 1} <html>',
        "1, 2",
        "[1]]",
        "[1],0]",
        "[[1]",
    ]
    valid = {
        ' {"a": 1}\n': '{"a":1}',
        "[]": "[]",
        "null": "null",
        '{"a":1,"a":2}': '{"a":2}',
    }
    assert_converts(spark, to_json, dict.fromkeys(malformed) | valid)


def test_as_int_rounds_half_to_even(spark):
    valid = {"90.7": 91, "90.5": 90, "91.5": 92, "-0.5": 0, '" 12.5 "': 12, "1e2": 100}
    invalid = ['"n/a"', '""', '"1d"', '"NaN"', "true", "[1]", "2147483647.5", "null"]
    assert_converts(spark, payload.as_int, valid | dict.fromkeys(invalid))


def test_as_text_accepts_only_strings_and_integers(spark):
    valid = {
        '" 007 "': " 007 ",
        '""': "",
        "-7": "-7",
        "9" * 25: "9" * 25,
        '"null"': "null",
    }
    assert_converts(
        spark, payload.as_text, valid | dict.fromkeys(["1.5", "true", "{}", "null"])
    )


def test_as_wall_time_drops_timezone_offset_without_converting(spark):
    expected_ts = datetime(2024, 3, 10, 2, 30)
    valid = {
        '"2024-03-10T02:30:00-04:00"': expected_ts,
        '"2024-03-10 02:30:00+0545"': expected_ts,
        '"2024-03-10T02:30Z"': expected_ts,
        '"2024-03-10T02:30:00.25Z"': expected_ts.replace(microsecond=250000),
        '"2024-03-10"': datetime(2024, 3, 10),
    }
    invalid = [
        '""',
        '"now"',
        '"2024"',
        "2024",
        '"2024-02-30"',
        '"0000-01-01"',
        '"02:30:00"',
    ]
    assert_converts(spark, payload.as_wall_time, valid | dict.fromkeys(invalid))


def test_get_field_does_not_fall_back_on_explicit_null(spark):
    expected = {
        '{"a": null, "b": 1}': "null",
        '{"b": 1}': "1",
        '{"A": 1}': None,
        "[1]": None,
    }
    assert_converts(
        spark, lambda value: to_json(payload.get_field(value, "a", "b")), expected
    )

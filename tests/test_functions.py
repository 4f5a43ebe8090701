"""Tests for column expressions on boundary and invalid values."""

import csv
import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from flightmarts.functions import csv_lines, json_values, times
from flightmarts.functions.delays import delay_class
from flightmarts.functions.geo import great_circle_km
from flightmarts.functions.numbers import (
    finite_or_null,
    parse_plain_decimal,
    round_half_up,
)
from flightmarts.functions.text import contains_any, strip
from flightmarts.operators.conform import create_small_df
from tests.support import evaluate


def assert_evaluates_to(spark, expression, expected: dict, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


def test_equivalent_timestamp_formats_parse_to_same_utc_time(spark):
    time_in_dst_gap = datetime(2025, 3, 30, 2, 30)
    timestamp_strings = (
        "2025-03-30T02:30:00",
        "2025-03-30T02:30:00.000Z",
        "2025-03-30T02:30:00+00:00",
        "2025-03-30T04:30:00+02:00",
        "2025-03-30T02:00:00-00:30",
        "2025-03-31T02:29:00+23:59",
    )
    assert_evaluates_to(
        spark,
        times.parse_utc("value"),
        dict.fromkeys(timestamp_strings, time_in_dst_gap),
    )


def test_date_parses_to_midnight_and_invalid_timestamp_to_null(spark):
    invalid = (
        "",
        "n/a",
        "2025-02-30T10:00:00",
        "2025-03-30T24:00:00",
        "2025-03-30Z",
        "2025-03-30\n",
    )
    expected = {
        "2025-03-30": datetime(2025, 3, 30),
        "2025-3-30": None,
        **dict.fromkeys(invalid),
    }
    assert_evaluates_to(spark, times.parse_utc("value"), expected)


def test_time_arithmetic_ignores_session_time_zone_dst(spark):
    timestamp = datetime(2025, 3, 30, 2, 34, 56, 789_999)
    derived = F.struct(
        times.hour_start("value"),
        times.floor_time("value", 5),
        times.format_iso_timestamp("value"),
        times.to_epoch_millis("value"),
        times.minutes_between(
            times.to_timestamp_column(timestamp - timedelta(hours=2)), "value"
        ),
        times.session_tz_to_utc(times.utc_to_session_tz("value")),
    )
    assert tuple(evaluate(spark, derived, [timestamp], "timestamp_ntz")[0]) == (
        datetime(2025, 3, 30, 2),
        datetime(2025, 3, 30, 2, 30),
        "2025-03-30T02:34:56+00:00",
        1_743_302_096_789,
        120.0,
        timestamp,
    )


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    timestamp = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert_evaluates_to(
        spark, times.to_timestamp_column(timestamp), {"": datetime(2025, 1, 1, 10)}
    )


def test_out_of_range_epoch_seconds_are_null(spark):
    expected = {-1: datetime(1969, 12, 31, 23, 59, 59), 2**62: None}
    assert_evaluates_to(spark, times.from_epoch_seconds("value"), expected, "bigint")


def test_window_size_must_evenly_divide_a_day(spark):
    with pytest.raises(ValueError, match="divide a day"):
        times.floor_time("value", 7)


def test_parse_plain_decimal_returns_null_for_other_formats(spark):
    invalid = ("6+", "1/2", "1e3", " 5", "5d", "NaN", ".5", "")
    assert_evaluates_to(
        spark,
        parse_plain_decimal("value"),
        {"-12.50": -12.5, "007": 7.0, **dict.fromkeys(invalid)},
    )


def test_nan_and_infinities_become_null(spark):
    values = [math.nan, math.inf, -math.inf, -1e308]
    assert evaluate(spark, finite_or_null("value"), values, "double") == [
        None,
        None,
        None,
        -1e308,
    ]


def test_halves_round_away_from_zero_despite_floating_point_error(spark):
    expected = {0.285: 0.29, 0.28499999999999995: 0.29, -0.285: -0.29, 0.2849: 0.28}
    assert_evaluates_to(spark, round_half_up("value", 2), expected, "double")


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    assert_evaluates_to(
        spark, strip("value"), {"\t a b\r\n": "a b", " x　": "x", " ": "", None: None}
    )


def test_contains_any_matches_substrings_literally(spark):
    expected = {"the r.d.f.": True, "rxdxfx": False, "a (mk": True}
    assert_evaluates_to(spark, contains_any("value", ["r.d.f.", "(mk"]), expected)
    assert_evaluates_to(spark, contains_any("value", []), {"anything": False})


def test_delay_class_upper_bounds_are_inclusive(spark):
    expected = {
        None: "unknown",
        0.0: "early_or_on_time",
        15.0: "minor_delay",
        60.0: "moderate_delay",
        180.0: "significant_delay",
        180.5: "severe_delay",
    }
    df = create_small_df(
        spark, [(delay,) for delay in expected], "delay_minutes double"
    )
    assert dict(df.select("delay_minutes", delay_class()).collect()) == expected


def test_parse_object_accepts_only_well_formed_json_objects(spark):
    # Synthetic documents, deliberately malformed for this test.
    malformed = (
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "{",
    )
    non_objects = ("[{}]", "null", "42", "", None)
    expected = dict.fromkeys([*malformed, *non_objects], False) | {
        " {}\n": True,
        '{"a":1,"a":2}': True,
    }
    assert_evaluates_to(
        spark, json_values.parse_object("value", values=["a"]).isNotNull(), expected
    )


def test_json_converters_distinguish_value_types(spark):
    value = json_values.parse_value("value")
    converters = (
        json_values.as_number,
        json_values.as_numeric,
        json_values.as_whole_number,
        json_values.as_boolean,
    )
    expected = {
        "3.0": (3.0, 3.0, 3, None),
        "1e-7": (1e-7, 1e-7, None, None),
        '"3"': (None, 3.0, None, None),
        '"true"': (None, None, None, None),
        "true": (None, None, None, True),
        "[3]": (None, None, None, None),
    }
    assert_evaluates_to(
        spark, F.struct(*(convert(value) for convert in converters)), expected
    )


def test_csv_parsing_matches_standard_library(spark):
    lines = ['a,"b ""c"", d",', ',"",\\N', 'x\\,"y",z"z', '"a"b,c,"open, to the end']
    fields = csv_lines.split_fields("value")
    unquoted = F.transform(
        fields, lambda raw_field: csv_lines.get_field(F.array(raw_field), 1)
    )
    assert evaluate(spark, unquoted, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_great_circle_distance_handles_antipodes_and_propagates_nulls(spark):
    distance = great_circle_km("value", F.lit(10.0), -F.col("value"), F.lit(-170.0))
    *distances, null_result = evaluate(
        spark, distance, [*map(float, range(-90, 91, 3)), None], "double"
    )
    assert distances == pytest.approx([math.pi * 6371] * 61, abs=0.001)
    assert null_result is None

"""Test column expressions against plain Python. The malformed values are synthetic test data."""

import math
import re
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeloom.functions.dates import (
    WEEKDAYS,
    ntz_to_utc_timestamp,
    utc_timestamp_to_ntz,
    seconds_between,
    wall_clock,
    week_start,
)
from tradeloom.functions.measures import percent, volume_label
from tradeloom.functions.parsing import parse_integer, parse_number, parse_timestamp
from tradeloom.functions.text import (
    MISSING_TOKENS,
    WHITE_SPACE,
    normalize_code,
    normalize_word,
)


def assert_column_function(
    spark, column_fn, cases: dict, input_type: str = "string"
) -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {input_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def reference_parse_number(text: str) -> float | None:
    stripped = text.strip(WHITE_SPACE)
    try:
        value = float(stripped) if re.fullmatch(r"[0-9.eE+-]+", stripped) else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("00123459..eE+- \t\xa0,dx", max_size=7), min_size=150, max_size=200
    )
)
def test_parse_number_matches_python(spark, texts):
    assert_column_function(
        spark, parse_number, {text: reference_parse_number(text) for text in texts}
    )


def test_parse_number_rejects_nonstandard_and_nonfinite_values(spark):
    invalid = [
        "5d",
        "3f",
        "0x1p3",
        "Infinity",
        "1e999",
        "9" * 400,
        "٣",
        "1\x00",
        *MISSING_TOKENS,
    ]
    assert_column_function(
        spark,
        parse_number,
        dict.fromkeys(invalid) | {"1\n": 1.0, "1e-999": 0.0, "+.5E1": 5.0},
    )


def test_parse_integer_accepts_only_int64_literals(spark):
    valid = {
        " +7\t": 7,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    assert_column_function(
        spark,
        parse_integer,
        valid | dict.fromkeys([str(2**63), "1.0", "1e3", "guest", ""]),
    )


def test_parse_timestamp_preserves_wall_clock_time(spark):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "\xa02024-01-01T23:59+99:99\t": datetime(2024, 1, 1, 23, 59),
        "2024-01-01T01:02:03.5Z": datetime(2024, 1, 1, 1, 2, 3, 500_000),
    }
    invalid = [
        "2023-02-29",
        "2024-01-01Z",
        "2024-01-01-05:00",
        "2024-01-01 24:00",
        "2024",
        "now",
    ]
    assert_column_function(
        spark, parse_timestamp, valid | dict.fromkeys([*invalid, *MISSING_TOKENS])
    )


def test_parse_timestamp_accepts_only_years_1678_to_2261(spark):
    years = range(1000, 3000)
    cases = {
        f"{y}-06-01": datetime(y, 6, 1) if 1678 <= y <= 2261 else None for y in years
    }
    assert_column_function(spark, parse_timestamp, cases)


def test_parse_timestamp_supports_additional_formats(spark):
    cases = {
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        " Mar 5, 2024": datetime(2024, 3, 5),
        "2024-03-05": datetime(2024, 3, 5),
        **dict.fromkeys(
            ["31/02/2024 10:00", "1/3/2024 02:30", "10/03/1500 02:30", "soon", ""]
        ),
    }
    assert_column_function(
        spark,
        lambda text: parse_timestamp(text, ["dd/MM/yyyy HH:mm", "MMM d, yyyy"]),
        cases,
    )


def test_normalization_trims_and_converts_case_without_unicode_folding(spark):
    codes = {
        f"{WHITE_SPACE}ö a{WHITE_SPACE}": "Ö A",
        " ": "",
        "NA": None,
        " NA": "NA",
        "na": "NA",
    }
    assert_column_function(spark, normalize_code, codes)
    words = {
        "gold": "gold",
        "\tGOLD": "gold",
        "GОLD": "gоld",
        "null": None,
        "Null": "null",
    }
    assert_column_function(spark, lambda text: normalize_word(text, ["gold"]), words)


@pytest.mark.parametrize("first_day", ["monday", "tuesday", "sunday"])
def test_week_start_is_on_or_before_input_date(spark, first_day):
    days = [date(1969, 12, 25) + timedelta(offset) for offset in range(15)]
    days_into_week = {
        day: (day.weekday() - WEEKDAYS.index(first_day)) % 7 for day in days
    }
    cases = {day: day - timedelta(days_into_week[day]) for day in days}
    assert_column_function(spark, lambda day: week_start(day, first_day), cases, "date")


def test_week_start_rejects_unknown_weekday():
    with pytest.raises(ValueError, match="payday"):
        week_start("timestamp", "payday")


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = datetime(2024, 3, 9, 12)
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1678, 1, 1, 0, 0, 0, 1),
        datetime.max,
    ]
    elapsed = {ts: (ts - start).total_seconds() for ts in timestamps}
    assert_column_function(
        spark,
        lambda end: seconds_between(wall_clock(start), end),
        elapsed,
        "timestamp_ntz",
    )
    round_trip_cases = {ts: ts for ts in timestamps}
    assert_column_function(
        spark,
        lambda ts: utc_timestamp_to_ntz(ntz_to_utc_timestamp(ts)),
        round_trip_cases,
        "timestamp_ntz",
    )


def test_percent_rounds_half_to_even(spark):
    cases = {
        numerator: float(round(Fraction(100 * numerator, 20_000), 2))
        for numerator in range(400)
    }
    assert_column_function(
        spark, lambda numerator: percent(numerator, F.lit(20_000)), cases, "bigint"
    )
    assert_column_function(
        spark, lambda numerator: percent(numerator, F.lit(0)), {0: None}, "bigint"
    )


def test_volume_labels(spark):
    cases = {
        12345.5: "12,346",
        2.5: "2",
        2.500001: "2",
        -1234.6: "-1,235",
        -0.3: "-0",
        -1e-9: "0",
    }
    assert_column_function(spark, volume_label, cases, "double")

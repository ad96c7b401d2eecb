"""Tests for profiling and validation cases not covered by the built-in queries."""

import pytest

from tests.comparison import assert_rows_equal
from tests.helpers import trade
from tradeloom.operators.columns import normalize_headers
from tradeloom.operators.profiling import (
    infer_column_types,
    describe,
    head_tail,
    count_nulls,
)
from tradeloom.operators.validation import FormatRules, build_validation_report


def test_nan_counts_as_null(spark):
    values = [(float("nan"), "a"), (None, "b"), (1.0, None)]
    df = spark.createDataFrame(values, "x double, y string")
    assert_rows_equal(count_nulls(df), [("x", 2, 66.67), ("y", 1, 33.33)])
    assert_rows_equal(
        describe(df, ["x"]), [("x", 1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    )


def test_quartiles_interpolate_between_repeated_values(spark):
    df = spark.createDataFrame([(value,) for value in (1, 1, 2, 4, 4, 12)], "x int")
    assert_rows_equal(
        describe(df, ["x"]), [("x", 6, 4.0, 17.2**0.5, 1.0, 1.25, 3.0, 4.0, 12.0)]
    )


def test_infers_narrowest_compatible_type(spark):
    values = [("1", "1", "2024-01-01", "1"), (" 2", "2.5", None, "2024-01-01")]
    df = spark.createDataFrame(values, ["a", "b", "c", "d"])
    inferred_df = infer_column_types(df, df).select("column_name", "inferred_type")
    assert_rows_equal(
        inferred_df,
        [("a", "bigint"), ("b", "double"), ("c", "timestamp"), ("d", "string")],
    )


def test_head_tail_returns_overlapping_row_once(spark):
    assert_rows_equal(
        head_tail(spark.range(3), "id", count=2),
        [(0, "head"), (1, "head"), (2, "tail")],
    )


def test_headers_are_normalized_unless_they_collide(spark):
    df = spark.createDataFrame([(1, 2)])
    assert normalize_headers(df.toDF(" Price ", "SIDE")).columns == ["price", "side"]
    with pytest.raises(ValueError, match="price"):
        normalize_headers(df.toDF(" Price ", "price"))


def test_validation_short_circuits_on_missing_columns(table_of):
    raw_df = table_of([trade("not_a_date")]).drop("price", "symbol")
    expected = [("missing_columns", "symbol"), ("missing_columns", "price")]
    assert_rows_equal(build_validation_report(raw_df, FormatRules()), expected)


@pytest.mark.parametrize(
    ("rules", "broken"),
    [
        (FormatRules(as_of="2024-09-30"), ["timestamp_in_future", "invalid_quantity"]),
        (FormatRules(as_of="2024-10-01"), ["invalid_quantity"]),
        (
            FormatRules(
                as_of="2024-09-30", forbid_future=False, whole_quantities=False
            ),
            [],
        ),
    ],
)
def test_validation_options(table_of, rules, broken):
    report_df = build_validation_report(
        table_of([trade("2024-10-01", quantity="1.5")]), rules
    )
    assert_rows_equal(report_df.select("rule"), [(rule,) for rule in broken])

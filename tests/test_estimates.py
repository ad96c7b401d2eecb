"""Test sketch-based estimates against exact counts and sorted values."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.comparison import connect_duckdb
from tradeloom.operators import sketches
from tradeloom.queries import estimates
from tradeloom.queries import shared_sql as sql

ACTIVE_CLIENTS_SQL = f"""
WITH {sql.CLEAN_CTES},
seen AS (SELECT DISTINCT symbol, week_start_date AS week, user_id FROM clean WHERE pnl IS NOT NULL)
SELECT symbol, this.week, count(DISTINCT user_id) FILTER (seen.week = this.week),
    count(DISTINCT user_id) FILTER (seen.week >= this.week - 21), count(DISTINCT user_id)
FROM (SELECT DISTINCT symbol, week FROM seen) this JOIN seen USING (symbol)
WHERE seen.week <= this.week GROUP BY ALL
"""
DISTINCT_COUNTS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT count(DISTINCT user_id), count(DISTINCT symbol), count(DISTINCT ({sql.FIELDS})),
    count(DISTINCT ({sql.KEYS})) FILTER (user_id IS NOT NULL AND symbol IS NOT NULL)
FROM clean
"""
SORTED_NUMBERS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT symbol, name, list(value ORDER BY value)
FROM (UNPIVOT (SELECT symbol, quantity, price FROM parsed) ON quantity, price)
WHERE symbol IS NOT NULL GROUP BY ALL
"""
SORTED_LAGS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT source_name, CAST(ingested_at AS DATE), list(lag ORDER BY lag)
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(timestamp)) / 1e6 AS lag FROM clean)
WHERE lag >= 0 GROUP BY ALL
"""


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir) -> str:
    return {"sample": str(data_root / "sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return sorted(connection.sql(query).fetchall())


def assert_quantiles_within_tolerance(
    values: list[float], estimates_by_quantile: dict, slack: float
) -> None:
    actual = list(estimates_by_quantile.values())
    assert actual == sorted(actual)
    for quantile, estimate in estimates_by_quantile.items():
        assert bisect_left(values, estimate) <= (quantile + slack) * len(values) + 1
        assert bisect_right(values, estimate) >= (quantile - slack) * len(values) - 1


def test_quartiles_per_symbol(spark, data_dir):
    rows = sorted(estimates.approx_describe(spark, data_dir).collect())
    for row, (*key, values) in zip(
        rows, run_reference_query(SORTED_NUMBERS_SQL, data_dir), strict=True
    ):
        assert row[:5] == (*key, len(values), values[0], values[-1])
        assert_quantiles_within_tolerance(
            values, {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}, slack=0.001
        )


def test_lag_percentiles(spark, data_dir):
    rows = sorted(estimates.approx_lag_percentiles(spark, data_dir).collect())
    for row, (*key, lags) in zip(
        rows, run_reference_query(SORTED_LAGS_SQL, data_dir), strict=True
    ):
        assert row[:4] == (*key, len(lags), pytest.approx(lags[-1], rel=1e-12))
        assert_quantiles_within_tolerance(
            lags, {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}, slack=0.001
        )


def test_distinct_profile(spark, data_dir):
    (counts,) = run_reference_query(DISTINCT_COUNTS_SQL, data_dir)
    expected = dict(
        zip(["users", "symbols", "trades", "weekly_groups"], counts, strict=True)
    )
    actual = dict(estimates.approx_distinct_profile(spark, data_dir).collect())
    assert actual == pytest.approx(expected, rel=0.04)


def test_active_client_counts_are_exact_at_low_cardinality(spark, data_dir):
    actual = sorted(estimates.approx_active_clients(spark, data_dir).collect())
    assert actual == run_reference_query(ACTIVE_CLIENTS_SQL, data_dir)


def test_high_cardinality_client_estimates_ignore_duplicates_and_row_order(spark):
    # Each of six weeks has 30,000 users, of whom 10,000 are new.
    clean_df = spark.range(180_000).selectExpr(
        "'AAA' AS symbol",
        "date_add(DATE '2024-10-01', int(id div 30000) * 7) AS week_start_date",
        "id % 30000 + id div 30000 * 10000 AS user_id",
    )
    weekly_rows = sorted(sketches.estimate_active_clients(clean_df).collect())
    for week_index, row in enumerate(weekly_rows):
        expected = (
            30_000,
            30_000 + 10_000 * min(week_index, 3),
            30_000 + 10_000 * week_index,
        )
        assert row[2:] == pytest.approx(expected, rel=0.04)
    shuffled_df = (
        clean_df.union(clean_df)
        .repartition(5, "user_id")
        .sortWithinPartitions(F.desc("user_id"))
    )
    assert (
        sorted(sketches.estimate_active_clients(shuffled_df).collect()) == weekly_rows
    )

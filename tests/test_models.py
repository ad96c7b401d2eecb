"""Tests for models, using brute-force references, holdout data and injected anomalies."""

import random
import statistics
from collections import deque
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.helpers import trade
from tradeloom.models.anomalies import score_trades
from tradeloom.models.forecast import forecast_volumes
from tradeloom.models.price_ranges import fit_price_ranges, find_range_violations
from tradeloom.models.segments import FEATURE_COLUMNS, segment_clients
from tradeloom.models.tier_classifier import compute_holdout_accuracy, predict_tiers
from tradeloom.operators.cleaning import clean_trades, parse_trades
from tradeloom.operators.positions import compute_fifo_pnl
from tradeloom.queries import models
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.quality import VALIDATION_REPORT_SQL
from tradeloom.queries.shared import FIRST_WEEK, read_clean, read_raw
from tradeloom.schema import TIERS, WEEK
from tradeloom.sources.inputs import read_table

TEST_WEEKS_SQL = f"""
WITH {sql.CLEAN_CTES},
trained AS (
    SELECT symbol, DATE '2024-12-03' + unnest([0, 7, 14, 21]) AS week_start_date,
        greatest(sum(quantity) FILTER (timestamp >= '2024-10-08') / 8, 0) AS eight_week_mean
    FROM clean WHERE symbol IS NOT NULL AND timestamp >= '2024-07-02' AND timestamp < '2024-12-03'
    GROUP BY symbol
)
SELECT symbol, week_start_date, coalesce(sum(quantity), 0) AS actual_volume, eight_week_mean
FROM trained LEFT JOIN clean USING (symbol, week_start_date) GROUP BY ALL
"""


def reference_sigma_clip(prices: list[float]) -> tuple:
    retained, iterations = prices, 0
    while iterations < 10 and len(retained) > 1:
        mean, max_deviation = (
            statistics.mean(retained),
            3 * statistics.stdev(retained) + 1e-6,
        )
        inliers = [price for price in retained if abs(price - mean) <= max_deviation]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    return (
        iterations,
        len(retained),
        len(prices) - len(retained),
        min(retained),
        max(retained),
        statistics.mean(retained),
    )


def test_price_ranges_match_reference_sigma_clipping(table_of):
    rng = random.Random(5)
    prices_by_symbol = {
        "ALONE": [3.0],
        "FLAT": [1e12 + 0.1] * 30,
        "ENDLESS": [1.0] * 40 + [20.0**power for power in range(1, 14)],
        "NARROW": [1e9 + rng.randint(0, 9) / 100 for _ in range(60)] + [1e9 + 1],
        "SKEWED": [rng.lognormvariate(3, 1) for _ in range(200)] + [1e15],
    }
    rows = [
        trade(symbol=symbol, price=repr(p))
        for symbol, prices in prices_by_symbol.items()
        for p in prices
    ]
    price_ranges = fit_price_ranges(clean_trades(table_of(rows))).drop(WEEK)
    assert_rows_equal(
        price_ranges,
        [
            (symbol, *reference_sigma_clip(prices))
            for symbol, prices in prices_by_symbol.items()
        ],
    )


def test_fifo_pnl_matches_unit_by_unit_reference(table_of):
    rng = random.Random(2)
    rows, expected = [], []
    for user_id, sell_probability in enumerate([0, 0.3, 0.5, 0.8, 1]):
        unit_prices = {"buy": deque(), "sell": deque()}
        for _ in range(40):
            side = "sell" if rng.random() < sell_probability else "buy"
            quantity = rng.randint(1, 9)
            price = rng.randint(-1, 30)
            rows.append(
                trade(
                    user_id=user_id, side=side, quantity=str(quantity), price=str(price)
                )
            )
            unit_prices[side].extend([price] * quantity)
        buys, sells = unit_prices.values()
        gains = [
            sells.popleft() - buys.popleft() for _ in range(min(len(buys), len(sells)))
        ]
        metrics = [
            len(gains),
            sum(gains),
            len(buys) - len(sells),
            sum(buys) - sum(sells),
        ]
        expected.append((user_id, "AAA", *map(float, metrics)))
    assert_rows_equal(compute_fifo_pnl(clean_trades(table_of(rows))), expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_holdout_error_does_not_exceed_eight_week_mean_baseline(
    spark, data_root, scale
):
    clean = read_clean(spark, str(data_root / scale))
    errors = (
        forecast_volumes(clean, FIRST_WEEK, models.LAST_TRAINING_WEEK).errors().first()
    )
    assert errors.model_error <= errors.eight_week_mean_error


def test_holdout_trades_provide_actuals_without_leaking_into_forecast(spark, odd_dir):
    clean = read_clean(spark, odd_dir)
    last_week = models.LAST_TRAINING_WEEK
    forecast = forecast_volumes(clean, FIRST_WEEK, last_week).weeks
    assert_matches_sql(forecast.drop("forecast_volume"), TEST_WEEKS_SQL, odd_dir)
    training_trades = clean.where(F.col(WEEK).between(FIRST_WEEK, last_week))
    training_only_forecast = forecast_volumes(
        training_trades, FIRST_WEEK, last_week
    ).weeks
    assert_rows_equal(forecast.drop("actual_volume"), training_only_forecast)


def test_forecast_ignores_volume_spike_and_is_non_negative(table_of):
    weeks = [date(2024, 7, 2) + timedelta(weeks=offset) for offset in range(16)]
    rows = [
        trade(str(week), quantity="900" if week == weeks[9] else "10") for week in weeks
    ]
    rows += [trade(str(week), symbol="BACK", quantity="-4") for week in weeks]
    forecast = forecast_volumes(
        clean_trades(table_of(rows)), weeks[0], weeks[-1], horizon=1
    )
    assert_rows_equal(
        forecast.weeks.select("symbol", "forecast_volume"),
        [("AAA", 10.0), ("BACK", 0.0)],
    )


def test_tier_classifier_uses_only_behavioural_features_and_training_labels(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    raw = read_raw(spark, data_dir)
    users = read_table(spark, data_dir, "expected_users")
    predictions = predict_tiers(parse_trades(raw), users)
    metrics = compute_holdout_accuracy(predictions).first()
    assert metrics.test_users >= 200
    assert metrics.accuracy >= 0.75

    masked_trades = parse_trades(raw.withColumn("client_type", F.lit("gold")))
    retrained_predictions = predict_tiers(
        masked_trades, users.where("user_id % 5 != 0")
    )
    assert_rows_equal(
        predictions.select("user_id", "predicted_tier"), retrained_predictions
    )


@pytest.mark.parametrize(("tier", "confidence"), [("Gold ", 1.0), ("trial", 1 / 3)])
def test_tier_classifier_handles_one_or_no_valid_label(table_of, tier, confidence):
    users = table_of([{"user_id": 1, "client_type": tier}], "expected_users")
    predictions = predict_tiers(
        parse_trades(table_of([trade(), trade(user_id=2)])), users
    ).collect()
    assert [row.confidence for row in predictions] == [confidence] * 2
    assert {row.predicted_tier for row in predictions} <= set(TIERS)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact(spark, data_root, scale):
    clients = models.client_segments(spark, str(data_root / scale)).toPandas()
    features = clients[list(FEATURE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(clients.segment_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clients.segment_id).mean() >= 0.97
    assert (
        squared_distances[clients.index, clients.segment_id].sum()
        <= 0.5 * (scaled_features**2).to_numpy().sum()
    )


def test_clients_with_identical_features_share_segment(table_of):
    segmented = segment_clients(
        clean_trades(table_of([trade(user_id=1), trade(user_id=2)]))
    )
    assert_rows_equal(segmented, [(1, 0.0, 0.0, 0.0, 0), (2, 0.0, 0.0, 0.0, 0)])


def test_injected_anomalies_are_detected_with_correct_reason(table_of):
    rng = random.Random(4)

    def make_typical_trade(hour: int | None = None, **overrides: object) -> dict:
        quantity = str(rng.randint(80, 120))
        price = f"{rng.uniform(49, 51):.2f}"
        timestamp = f"2024-10-02 {hour or rng.choice([9, 10]):02}:00"
        return trade(timestamp, **{"quantity": quantity, "price": price} | overrides)

    anomalies = {
        "size": make_typical_trade(quantity="10000"),
        "price": make_typical_trade(price="5.01"),
        "time": make_typical_trade(hour=3),
    }
    new_user_trade = make_typical_trade(
        hour=3, user_id=2, symbol="NEW", quantity="10000"
    )
    rows = [
        *(make_typical_trade() for _ in range(1000)),
        new_user_trade,
        *anomalies.values(),
    ]
    scored = score_trades(clean_trades(table_of(rows)), threshold=3)
    expected = [
        (row["row_id"], reason)
        for reason, row in [*anomalies.items(), ("size", new_user_trade)]
    ]
    assert_rows_equal(scored.where("is_anomaly").select("row_id", "reason"), expected)


def test_anomaly_score_and_flag_are_null_with_too_few_trades(table_of):
    scored = score_trades(clean_trades(table_of([trade(), trade(quantity="1e9")])))
    assert_rows_equal(scored.select("anomaly_score", "is_anomaly"), [(None, None)] * 2)


def test_prices_that_overflow_when_squared_are_clipped_and_violations_detected(
    table_of,
):
    prices = [str(10 + cents / 100) for cents in range(30)] + ["1e200", "1e300"]
    expected_by_price = {
        "10": None,
        "10.29": None,
        "20.58": ("above", 2.0),
        "-5": ("below", -0.5),
    }
    rows = [trade(price=price) for price in prices] + [trade("2024-10-22", price="1")]
    clean = clean_trades(
        table_of(
            rows + [trade("2024-10-08", price=price) for price in expected_by_price]
        )
    )
    price_range = fit_price_ranges(clean).where(f"{WEEK} = '2024-10-01'").first()
    assert (
        price_range.removed_count,
        price_range.low_price,
        price_range.high_price,
    ) == (2, 10, 10.29)
    violations = find_range_violations(clean).select("violation", "price_ratio")
    assert_rows_equal(violations, filter(None, expected_by_price.values()))


def test_scored_trades_match_trades_passing_validation(spark, odd_dir):
    scored = models.trade_anomaly_scores(spark, odd_dir).where(
        "anomaly_score BETWEEN 0 AND 1e9"
    )
    valid_trades_sql = (
        f"SELECT row_id FROM trades EXCEPT SELECT row_id FROM ({VALIDATION_REPORT_SQL})"
    )
    assert_matches_sql(scored.select("row_id"), valid_trades_sql, odd_dir)


@pytest.mark.parametrize(
    "query",
    [
        models.symbol_volume_forecast,
        models.tier_classifier,
        models.client_segments,
        models.trade_anomaly_scores,
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, query):
    edge_case_result = query(spark, odd_dir)
    empty_result = query(spark, empty_dir)
    assert edge_case_result.collect()
    assert (empty_result.collect(), empty_result.dtypes) == (
        [],
        edge_case_result.dtypes,
    )

"""Queries that fit models to the trade data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom.models.anomalies import score_trades
from tradeloom.models.baselines import compute_volume_baselines
from tradeloom.models.forecast import forecast_volumes
from tradeloom.models.price_ranges import fit_price_ranges, find_range_violations
from tradeloom.models.segments import segment_clients
from tradeloom.models.tier_classifier import compute_holdout_accuracy, predict_tiers
from tradeloom.operators.cleaning import parse_trades
from tradeloom.operators.validation import FormatRules, filter_valid_trades
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.shared import AS_OF, FIRST_WEEK, read_clean, read_raw
from tradeloom.session import make_scratch_path
from tradeloom.sources.exports import write_extract
from tradeloom.sources.inputs import read_table

log = logging.getLogger(__name__)

LAST_TRAINING_WEEK = date(2024, 11, 26)


def price_range_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an expected price range per symbol and week, for use as a validation rule."""
    return fit_price_ranges(read_clean(spark, data_dir))


_CLIPPING_PASSES = ", ".join(f"""
pass_{pass_no} AS (
    SELECT * REPLACE (coalesce(removed_in, CASE
        WHEN abs(price - avg(price) OVER peers) > 3 * stddev_samp(price) OVER peers + 0.000001
        THEN {pass_no} END) AS removed_in)
    FROM pass_{pass_no - 1} WINDOW peers AS (PARTITION BY symbol, week_start_date, removed_in)
)""" for pass_no in range(1, 11))

PRICE_RANGE_FIT_SQL = f"""
WITH {sql.CLEAN_CTES},
pass_0 AS (
    SELECT symbol, week_start_date, price, CAST(NULL AS INTEGER) AS removed_in
    FROM clean WHERE symbol IS NOT NULL AND price > 0
),
{_CLIPPING_PASSES}
SELECT symbol, week_start_date, coalesce(max(removed_in), 0) AS round_count,
    count(kept) AS kept_count, count(removed_in) AS removed_count,
    min(kept) AS low_price, max(kept) AS high_price, avg(kept) AS mean_price
FROM (SELECT *, CASE WHEN removed_in IS NULL THEN price END AS kept FROM pass_10) GROUP BY ALL
"""


def price_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades priced outside their symbol's fitted range from the previous week."""
    return find_range_violations(read_clean(spark, data_dir))


PRICE_RANGE_VIOLATIONS_SQL = f"""
WITH ranges AS (
    SELECT symbol, week_start_date + 7 AS week_start_date, low_price, high_price
    FROM ({PRICE_RANGE_FIT_SQL})
),
{sql.CLEAN_CTES}
SELECT row_id, symbol, week_start_date, price, low_price, high_price,
    if(price < low_price, 'below', 'above') AS violation,
    price / if(price < low_price, low_price, high_price) AS price_ratio
FROM clean JOIN ranges USING (symbol, week_start_date) WHERE price < low_price OR price > high_price
"""


def smoothed_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's weekly volume to an exponential moving average with spikes capped."""
    return compute_volume_baselines(read_clean(spark, data_dir))


SMOOTHED_VOLUME_BASELINE_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTES},
weeks AS MATERIALIZED (
    SELECT user_id, week_start_date, sum(quantity) AS total_volume,
        row_number() OVER (PARTITION BY user_id ORDER BY week_start_date) AS week_no
    FROM clean WHERE user_id IS NOT NULL AND quantity > 0 GROUP BY user_id, week_start_date
),
tracked AS (
    SELECT *, CAST(NULL AS DOUBLE) AS baseline FROM weeks WHERE week_no = 1
    UNION ALL
    SELECT weeks.*, if(t.week_no = 1, t.total_volume,
        0.75 * t.baseline + 0.25 * least(t.total_volume, 3 * t.baseline))
    FROM tracked t JOIN weeks ON weeks.user_id = t.user_id AND weeks.week_no = t.week_no + 1
)
SELECT * EXCLUDE (week_no), total_volume / baseline AS volume_ratio FROM tracked
"""


def symbol_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's volume for the four December weeks, training on earlier weeks."""
    forecast = forecast_volumes(
        read_clean(spark, data_dir), FIRST_WEEK, LAST_TRAINING_WEEK
    )
    _report(forecast.errors(), "forecast-errors")
    return forecast.weeks.drop("eight_week_mean")


def tier_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on trading behaviour to predict missing client tiers."""
    users_df = read_table(spark, data_dir, "expected_users")
    predictions_df = predict_tiers(parse_trades(read_raw(spark, data_dir)), users_df)
    _report(compute_holdout_accuracy(predictions_df), "tier-accuracy")
    return predictions_df


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by trading behaviour."""
    return segment_clients(read_clean(spark, data_dir))


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trades that pass format validation for anomalies in size, price or hour of day."""
    return score_trades(
        filter_valid_trades(read_raw(spark, data_dir), FormatRules(as_of=AS_OF))
    )


def _report(metrics_df: DataFrame, label: str) -> None:
    """Write and log a model's single row of evaluation metrics."""
    path = make_scratch_path(metrics_df.sparkSession, label)
    log.info("%s, stored in %s", write_extract(metrics_df, path).first().asDict(), path)

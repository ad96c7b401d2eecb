"""Forecasts of each symbol's weekly volume.

The history is first normalised by market volume to adjust for unusually busy or quiet weeks.
Several estimators are then backtested on it. The forecast is the median of the best three,
because backtest rankings are too noisy to rely on a single winner.
"""

import statistics
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.measures import sum_or_zero
from tradeloom.schema import WEEK
from tradeloom.session import checkpoint


@dataclass(frozen=True)
class VolumeEstimator:
    """A weighted average of the mean and median volume of the last ``weeks`` weeks, floored at 0.

    The mean suits symbols that trade steadily; the median is robust to spikes.
    """

    weeks: int
    median_share: float

    def level(self, volumes: Column, known_weeks: Column) -> Column:
        """Estimate weekly volume from the first ``known_weeks`` entries of ``volumes``."""
        count = F.least(known_weeks, F.lit(self.weeks))
        recent = F.sort_array(F.slice(volumes, known_weeks - count + 1, count))
        mean = (
            F.aggregate(recent, F.lit(0.0), lambda total, volume: total + volume)
            / count
        )
        middle = F.floor(count / 2).cast("int")
        median = (recent[middle] + recent[count - 1 - middle]) / 2
        return F.greatest(
            mean * (1 - self.median_share) + median * self.median_share, F.lit(0.0)
        )


EIGHT_WEEK_MEAN = VolumeEstimator(weeks=8, median_share=0.0)
CANDIDATE_ESTIMATORS = (
    EIGHT_WEEK_MEAN,
    VolumeEstimator(weeks=4, median_share=0.5),
    VolumeEstimator(weeks=8, median_share=0.5),
    VolumeEstimator(weeks=8, median_share=1.0),
    VolumeEstimator(weeks=16, median_share=1.0),
)


@dataclass(frozen=True)
class VolumeForecast:
    """The selected estimators, with forecast and actual volumes per symbol and test week."""

    estimators: list[VolumeEstimator]
    weeks: DataFrame

    def errors(self) -> DataFrame:
        """Return one row with the total absolute test error of the model and eight-week mean."""
        actual = F.col("actual_volume")
        return self.weeks.agg(
            F.lit(repr(self.estimators)).alias("model"),
            sum_or_zero(F.abs(F.col("forecast_volume") - actual)).alias("model_error"),
            sum_or_zero(F.abs(F.col("eight_week_mean") - actual)).alias(
                "eight_week_mean_error"
            ),
        )


def forecast_volumes(
    clean_df: DataFrame, first_week: date, last_week: date, horizon: int = 4
) -> VolumeForecast:
    """Train on ``first_week`` through ``last_week`` and forecast the next ``horizon`` weeks.

    Every symbol with a trade in the training weeks gets a forecast. Later trades only supply
    ``actual_volume``. A week without trades has a volume of 0.
    """
    if last_week < first_week:
        raise ValueError("The last training week lies before the first")
    training_weeks = (last_week - first_week).days // 7 + 1
    series = checkpoint(
        _build_weekly_series(clean_df, first_week, training_weeks, horizon)
    )
    series = series.withColumn("levelled", _normalize_by_market_volume(series))
    estimators = _rank_by_backtest_error(series, training_weeks, horizon)[:3]
    known_weeks = F.lit(training_weeks)
    estimates = F.array(
        *(estimator.level(F.col("levelled"), known_weeks) for estimator in estimators)
    )
    forecasts = series.withColumns(
        {
            "forecast_volume": F.sort_array(estimates)[1],
            "eight_week_mean": EIGHT_WEEK_MEAN.level(F.col("history"), known_weeks),
        }
    )
    weeks = forecasts.select(
        "*", F.posexplode("future").alias("ahead", "actual_volume")
    ).select(
        "symbol",
        F.date_add(F.lit(last_week), (F.col("ahead") + 1) * 7).alias(WEEK),
        "actual_volume",
        "forecast_volume",
        "eight_week_mean",
    )
    return VolumeForecast(estimators, weeks)


def _build_weekly_series(
    clean_df: DataFrame, first_week: date, training_weeks: int, horizon: int
) -> DataFrame:
    """Build per-symbol arrays of weekly volume for the training and test periods."""
    week_no = F.col("week_no")
    weekly_volumes = (
        clean_df.withColumn(
            "week_no", F.floor(F.datediff(WEEK, F.lit(first_week)) / 7).cast("int")
        )
        .where(F.isnotnull("symbol") & week_no.between(0, training_weeks + horizon - 1))
        .groupBy("symbol", "week_no")
        .agg(F.sum("quantity").alias("volume"))
    )
    symbols = weekly_volumes.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.struct("week_no", "volume"))).alias(
            "volumes"
        ),
        F.min("week_no").alias("week_no"),
    )

    def get_volumes(start: int, length: int) -> Column:
        week_numbers = F.sequence(F.lit(start), F.lit(start + length - 1))
        return F.transform(
            week_numbers, lambda week: F.coalesce(symbols.volumes[week], F.lit(0.0))
        )

    return symbols.where(week_no < training_weeks).select(
        "symbol",
        get_volumes(0, training_weeks).alias("history"),
        get_volumes(training_weeks, horizon).alias("future"),
    )


def _normalize_by_market_volume(series: DataFrame) -> Column:
    """Rescale the history so that every active week has the median market volume."""
    volumes = series.select(F.posexplode("history").alias("week_no", "volume"))
    totals = volumes.groupBy("week_no").agg(F.sum(F.abs("volume")))
    market_volumes = [total for _, total in sorted(totals.collect())]
    median_volume = statistics.median(
        [total for total in market_volumes if total > 0] or [0.0]
    )
    factors = [median_volume / total if total > 0 else 1.0 for total in market_volumes]
    return F.zip_with("history", F.lit(factors), lambda volume, factor: volume * factor)


def _rank_by_backtest_error(
    series: DataFrame, training_weeks: int, horizon: int
) -> list[VolumeEstimator]:
    """Rank estimators, best first, by a rolling-origin backtest on the history's second half."""
    origins = F.sequence(F.lit(max(training_weeks // 2, 1)), F.lit(training_weeks))
    history = F.col("levelled")
    known_weeks = F.col("known_weeks")
    backtests = series.select(history, F.explode(origins).alias("known_weeks")).select(
        F.array(
            *(
                candidate.level(history, known_weeks)
                for candidate in CANDIDATE_ESTIMATORS
            )
        ).alias("levels"),
        F.slice(history, known_weeks + 1, horizon).alias("outcomes"),
    )
    errors = [
        sum_or_zero(F.abs(F.col("levels")[index] - F.col("outcome")))
        for index in range(len(CANDIDATE_ESTIMATORS))
    ]
    scores = (
        backtests.select("levels", F.explode("outcomes").alias("outcome"))
        .agg(*errors)
        .first()
    )
    return sorted(
        CANDIDATE_ESTIMATORS,
        key=dict(zip(CANDIDATE_ESTIMATORS, scores, strict=True)).get,
    )

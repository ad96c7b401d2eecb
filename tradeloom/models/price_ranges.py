"""Plausible price ranges per symbol and week, fitted by iterative sigma clipping."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.measures import overflow_safe_stddev
from tradeloom.functions.reuse import built_once
from tradeloom.operators.joins import join_lookup
from tradeloom.operators.ordering import RANGE_ID, partition_by_range
from tradeloom.operators.prices import SYMBOL_WEEK_KEYS, is_priced
from tradeloom.schema import WEEK
from tradeloom.session import checkpoint

# Added to the clipping threshold so that floating-point noise never removes a price.
_TOLERANCE = 1e-6


def fit_price_ranges(
    clean_df: DataFrame, num_stddevs: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute the count, range and mean of the prices left after iterative sigma clipping.

    Each pass permanently removes prices more than ``num_stddevs`` sample standard deviations from
    the mean of the remaining prices. ``round_count`` counts the passes that removed prices from
    a group.

    Trades are scanned once to build a price histogram. A group's remaining prices always form an
    interval, so each pass tracks one row per group, and only for groups that have not converged.
    """
    prices = clean_df.where(is_priced()).groupBy(*SYMBOL_WEEK_KEYS, "price")
    histogram = partition_by_range(
        prices.agg(F.count("*").alias("weight")), [*SYMBOL_WEEK_KEYS, "price"]
    )
    keep_all = F.lit(True)
    initial_bounds = _fit(
        histogram.withColumns({"is_kept": keep_all, "low_price": F.lit(0.0)})
    )
    fits = [checkpoint(_refit(histogram, initial_bounds, keep_all))]

    threshold = F.col("deviation") * num_stddevs + _TOLERANCE
    is_inlier = F.abs(F.col("price") - F.col("mean_price")) <= threshold
    for _ in range(max_passes):
        clipped_groups = checkpoint(
            _refit(histogram, fits[-1], is_inlier).where("has_shrunk")
        )
        if clipped_groups.isEmpty():
            break
        fits.append(clipped_groups)

    numbered_fits = [
        fit.withColumn("pass_no", F.lit(pass_no)) for pass_no, fit in enumerate(fits)
    ]
    stat_cols = ("low_price", "high_price", "mean_price")
    return (
        reduce(DataFrame.unionByName, numbered_fits)
        .groupBy(*SYMBOL_WEEK_KEYS)
        .agg(
            F.max("pass_no").alias("round_count"),
            F.min("kept_count").alias("kept_count"),
            (F.max("kept_count") - F.min("kept_count")).alias("removed_count"),
            *(F.max_by(name, "pass_no").alias(name) for name in stat_cols),
        )
    )


def find_range_violations(clean_df: DataFrame) -> DataFrame:
    """Return trades priced strictly outside their symbol's range for the previous week.

    A week is skipped if the previous week has no range. ``price_ratio`` is the price divided by
    the violated bound. Violating trades are still included in the fit for their own week.
    """
    trades = checkpoint(
        clean_df.dropna(subset="symbol").select("row_id", *SYMBOL_WEEK_KEYS, "price")
    )
    next_week = F.date_add(WEEK, 7).alias(WEEK)
    ranges = fit_price_ranges(trades).select(
        "symbol", next_week, "low_price", "high_price"
    )
    price, low, high = map(F.col, ["price", "low_price", "high_price"])
    return (
        join_lookup(trades, checkpoint(ranges), SYMBOL_WEEK_KEYS, spread_by="row_id")
        .where(~price.between(low, high))
        .select(
            *trades.columns,
            low,
            high,
            F.when(price < low, "below").otherwise("above").alias("violation"),
            (price / F.when(price < low, low).otherwise(high)).alias("price_ratio"),
        )
    )


def _refit(histogram: DataFrame, fit: DataFrame, is_kept: Column) -> DataFrame:
    """Refit the groups in ``fit`` on their remaining prices that satisfy ``is_kept``."""
    # Including the range ID in the join key spreads a skewed group across many tasks.
    per_range = fit.withColumn(
        RANGE_ID, F.explode(F.sequence("first_slice", "last_slice"))
    )
    joined = histogram.join(per_range, [*SYMBOL_WEEK_KEYS, RANGE_ID])
    remaining = joined.where("price BETWEEN low_price AND high_price")
    return _fit(remaining.withColumn("is_kept", is_kept))


def _fit(prices: DataFrame) -> DataFrame:
    return prices.groupBy(*SYMBOL_WEEK_KEYS).agg(*_price_aggregates())


@built_once
def _price_aggregates() -> tuple[Column, ...]:
    """Build aggregates that summarise a group's retained prices and flag whether any were clipped.

    For numerical stability, prices are shifted by the previous fit's minimum before squaring.
    Unlike the mean, the minimum is never further from the other prices than 0 is, even with
    extreme outliers.
    """
    price, weight = (
        F.when(F.col("is_kept"), F.col(name)) for name in ("price", "weight")
    )
    count = F.sum(weight)

    def variance(scale: float) -> Column:
        offset = (price - F.col("low_price")) * scale
        total = F.sum(weight * offset)
        sum_of_squares = F.sum(weight * offset * offset) - total / count * total
        return F.greatest(F.try_divide(sum_of_squares, count - 1), F.lit(0.0))

    # Clamp the mean so identical prices equal it exactly; rounding error could clip large ones.
    mean = F.least(
        F.greatest(F.sum(weight * price) / count, F.min(price)), F.max(price)
    )
    return (
        count.alias("kept_count"),
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
        mean.alias("mean_price"),
        overflow_safe_stddev(variance).alias("deviation"),
        F.min(RANGE_ID).alias("first_slice"),
        F.max(RANGE_ID).alias("last_slice"),
        F.bool_or(~F.col("is_kept")).alias("has_shrunk"),
    )

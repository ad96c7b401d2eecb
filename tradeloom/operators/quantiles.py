"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in a single task. This module counts
each value instead, and uses a distributed cumulative sum to find the value at each rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.measures import overflow_safe_stddev
from tradeloom.operators.ordering import RunningAggregate, with_running_aggregates

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **probabilities: float
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, one column per named probability."""
    quantiles = [
        _quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        _build_histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(_value_count(), *quantiles)
    )


def compute_exact_summary(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles per group with non-null values."""
    weighted_value = F.col("value") * F.col("weight")
    histogram_df = _build_histogram(
        df, keys, value_col, total=RunningAggregate(weighted_value, "all")
    )
    mean = F.col("total") / F.col("size")

    def compute_variance(scale: float) -> Column:
        sum_of_squares = F.sum(F.col("weight") * ((F.col("value") - mean) * scale) ** 2)
        return F.try_divide(sum_of_squares, F.sum("weight") - 1)

    return histogram_df.groupBy(*keys).agg(
        _value_count(),
        F.max(mean).alias("mean_value"),
        overflow_safe_stddev(compute_variance).alias("std_value"),
        F.min("value").alias("min_value"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max("value").alias("max_value"),
    )


def _build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, **extra_aggs: RunningAggregate
) -> DataFrame:
    """Return each value's frequency (``weight``), the count ``below`` it and its group ``size``."""
    values_df = df.select(*keys, F.col(value_col).alias("value")).dropna(subset="value")
    counts_df = values_df.groupBy(*keys, "value").agg(F.count("*").alias("weight"))
    weight = F.col("weight")
    aggs = {
        "below": RunningAggregate(weight, "before"),
        "size": RunningAggregate(weight, "all"),
        **extra_aggs,
    }
    return with_running_aggregates(counts_df, keys, ["value"], **aggs).fillna(
        {"below": 0}
    )


def _value_count() -> Column:
    return F.sum("weight").alias("value_count")


def _quantile(probability: float) -> Column:
    position = (F.col("size") - 1) * probability
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col("value")))
    fraction = F.max(position % 1)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )

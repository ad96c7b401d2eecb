"""Approximate aggregates from mergeable sketches, for when exact results cost too much shuffle.

Distinct counts use theta sketches, which retain the smallest hashes seen. The estimate depends
only on the set of values, not on duplicates or order, and is exact at low cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.conditions import any_of
from tradeloom.operators.columns import melt
from tradeloom.operators.monitoring import arrival_lag_seconds
from tradeloom.operators.quality import BATCH_KEYS, with_ingest_date
from tradeloom.operators.quantiles import QUARTILES
from tradeloom.schema import TRADE_FIELDS, WEEK, WEEKLY_KEYS

# A sketch of 2^13 hashes has a standard error of about 1.1%.
SKETCH_LG_NOM_ENTRIES = 13
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_LAG_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def approx_describe(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute count, min, max and approximate quartiles per non-null key and numeric column."""
    values_df = melt(
        df.dropna(subset=key), {name: F.col(name) for name in columns}, "value", [key]
    )
    return values_df.groupBy(key, "column_name").agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *approx_percentiles("value", QUARTILES),
    )


def estimate_lag_percentiles(clean_df: DataFrame) -> DataFrame:
    """Estimate arrival lag percentiles per source and ingest date, excluding negative lags."""
    lags_df = (
        with_ingest_date(clean_df)
        .withColumn("lag", arrival_lag_seconds())
        .where(F.col("lag") >= 0)
    )
    return lags_df.groupBy(*BATCH_KEYS).agg(
        F.count("*").alias("trade_count"),
        F.max("lag").alias("max_lag"),
        *approx_percentiles("lag", _LAG_PERCENTILES),
    )


def estimate_distinct_counts(clean_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct users, symbols, trades and weekly keys without nulls."""
    hash_exprs = {
        "users": _hash_if_complete("user_id"),
        "symbols": _hash_if_complete("symbol"),
        # xxhash64 skips nulls, so also hash a null indicator for each field.
        "trades": F.xxhash64(
            *TRADE_FIELDS, *(F.isnull(field) for field in TRADE_FIELDS)
        ),
        "weekly_groups": _hash_if_complete(*WEEKLY_KEYS),
    }
    hashes_df = clean_df.select(
        *(expr.alias(name) for name, expr in hash_exprs.items())
    )
    estimates_df = hashes_df.agg(
        *(
            F.theta_sketch_estimate(_theta_sketch(name)).alias(name)
            for name in hash_exprs
        )
    )
    return estimates_df.unpivot([], list(hash_exprs), "item", "distinct_estimate")


def estimate_active_clients(clean_df: DataFrame) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct clients per symbol.

    One sketch is built per symbol and week; the longer windows merge those sketches.
    """
    sketches_df = (
        clean_df.dropna(subset=["user_id", "symbol"])
        .groupBy("symbol", WEEK)
        .agg(_theta_sketch("user_id").alias("clients"))
    )
    window = Window.partitionBy("symbol").orderBy(F.unix_date(WEEK))

    def estimate_clients_since(day_offset: int) -> Column:
        merged_sketch = F.theta_union_agg("clients", SKETCH_LG_NOM_ENTRIES).over(
            window.rangeBetween(day_offset, 0)
        )
        return F.theta_sketch_estimate(merged_sketch)

    return sketches_df.select(
        "symbol",
        WEEK,
        F.theta_sketch_estimate("clients").alias("week_clients"),
        estimate_clients_since(-21).alias("four_week_clients"),
        estimate_clients_since(Window.unboundedPreceding).alias("clients_to_date"),
    )


def approx_percentiles(
    value_col: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one approximate percentile per named probability, all from the same sketch."""
    estimates = F.percentile_approx(
        value_col, list(probabilities.values()), PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def _theta_sketch(value_col: str) -> Column:
    return F.theta_sketch_agg(value_col, SKETCH_LG_NOM_ENTRIES)


def _hash_if_complete(*columns: str) -> Column:
    return F.when(~any_of(F.isnull(name) for name in columns), F.xxhash64(*columns))

"""Weekly price statistics per symbol and price outlier detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import join_lookup
from tradeloom.operators.quantiles import compute_exact_quantiles
from tradeloom.schema import TRADE_ORDER, WEEK
from tradeloom.session import checkpoint

SYMBOL_WEEK_KEYS = ("symbol", WEEK)


def is_priced() -> Column:
    """Check whether a clean trade has a non-null symbol and a positive price."""
    return F.isnotnull("symbol") & (F.col("price") > 0)


def compute_weekly_prices(clean_df: DataFrame) -> DataFrame:
    """Compute OHLC prices, the simple average price and VWAP per week and symbol."""
    sort_key = F.struct(*TRADE_ORDER)
    weight = F.when(F.col("quantity") > 0, F.col("quantity"))
    return (
        clean_df.dropna(subset="symbol")
        .groupBy(WEEK, "symbol")
        .agg(
            F.min_by("price", sort_key).alias("open_price"),
            F.max_by("price", sort_key).alias("close_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.avg("price").alias("avg_price"),
            (F.sum(F.col("price") * weight) / F.sum(weight)).alias("weighted_price"),
        )
    )


def price_outliers(
    clean_df: DataFrame, factor: float = 2.0, min_trades: int = 5
) -> DataFrame:
    """Return trades priced more than ``factor`` times above or below their symbol's weekly median.

    Symbol-weeks with fewer than ``min_trades`` priced trades are skipped as too small a sample.
    """
    priced_df = clean_df.where(is_priced()).select("row_id", *SYMBOL_WEEK_KEYS, "price")
    medians_df = compute_exact_quantiles(
        priced_df, SYMBOL_WEEK_KEYS, "price", median_price=0.5
    )
    medians_df = checkpoint(
        medians_df.where(F.col("value_count") >= min_trades).drop("value_count")
    )
    price = F.col("price")
    median = F.col("median_price")
    return (
        join_lookup(priced_df, medians_df, SYMBOL_WEEK_KEYS, spread_by="row_id")
        .where((price > median * factor) | (price < median / factor))
        .select(*priced_df.columns, "median_price")
    )

"""Sketch-based queries. Results are approximate, with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import sketches
from tradeloom.operators.cleaning import parse_fields
from tradeloom.queries.shared import read_clean, read_raw


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantity and price quartiles per symbol."""
    parsed_df = parse_fields(read_raw(spark, data_dir), "symbol", "quantity", "price")
    return sketches.approx_describe(parsed_df, "symbol", ["quantity", "price"])


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of clients, symbols, trades and weekly groups to size a load."""
    return sketches.estimate_distinct_counts(read_clean(spark, data_dir))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative active client counts per symbol."""
    return sketches.estimate_active_clients(read_clean(spark, data_dir))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 ingestion lag per source and day."""
    return sketches.estimate_lag_percentiles(read_clean(spark, data_dir))

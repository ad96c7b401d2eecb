"""Shared input readers and settings for the built-in queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.dates import wall_clock
from tradeloom.operators.cleaning import clean_trades
from tradeloom.sources.inputs import read_table

# The end of the reporting period, and the first and last full weeks within it.
AS_OF = datetime(2025, 1, 1)
FIRST_WEEK = date(2024, 7, 2)
LAST_WEEK = date(2024, 12, 24)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trades from the main channel."""
    return read_table(spark, data_dir, "trades")


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean trades from the main channel."""
    return clean_trades(read_raw(spark, data_dir))


def split_by_arrival(
    df: DataFrame, arrival_col: str, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that arrived before ``cutoff_date`` and those on or after it."""
    is_before_cutoff = F.col(arrival_col) < wall_clock(cutoff_date)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)

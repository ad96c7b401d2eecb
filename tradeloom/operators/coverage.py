"""Check trades against reference tables to find missing data and unexpected keys.

A reference table has one row per key, valid from ``expected_from`` to ``expected_to``. Both bounds
are inclusive and a null bound is open-ended. Trades are aggregated to one row per key and day or
week before any window or join, so even a hot key has at most one row per calendar period.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.conditions import first_matching_label
from tradeloom.functions.dates import week_start
from tradeloom.operators.columns import melt
from tradeloom.schema import WEEK


def is_within_period(day: Column) -> Column:
    """Check whether a date falls within a reference row's expected period."""
    return ~((day < F.col("expected_from")) | (day > F.col("expected_to"))).eqNullSafe(
        True
    )


def missing_source_days(
    raw_df: DataFrame, sources_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the days in the inclusive date range on which an expected source delivered no rows."""
    expected_df = sources_df.select(
        "source_name",
        F.greatest("expected_from", F.lit(start_date)).alias("first"),
        F.least("expected_to", F.lit(end_date)).alias("last"),
    )
    observed_df = raw_df.select("source_name", F.to_date("ingested_at").alias("period"))
    gaps_df = _find_gaps(expected_df, observed_df, "source_name", step_days=1)
    return gaps_df.toDF("source_name", "missing_date", "last_delivery_date")


def missing_symbol_weeks(
    clean_df: DataFrame, symbols_df: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Return the monitored weeks in which an expected symbol has no clean trades."""
    expected_df = _get_expected_week_ranges(symbols_df, "symbol", first_week, last_week)
    observed_df = clean_df.select("symbol", F.col(WEEK).alias("period"))
    return _find_gaps(expected_df, observed_df, "symbol", step_days=7).toDF(
        "symbol", WEEK, "last_traded_week"
    )


def client_silence_spells(
    clean_df: DataFrame, users_df: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Return ranges of consecutive monitored weeks in which an expected user has no clean trades."""
    active_weeks_df = (
        clean_df.where(
            F.col(WEEK).between(week_start(F.lit(first_week)), F.lit(last_week))
        )
        .groupBy("user_id")
        .agg(F.collect_set(WEEK).alias("weeks"))
    )
    expected_df = _get_expected_week_ranges(users_df, "user_id", first_week, last_week)
    range_start = F.col("first")
    range_end = F.col("last")
    traded_weeks = F.filter(
        F.coalesce("weeks", F.array()),
        lambda week: week.between(range_start, range_end),
    )
    # Add a sentinel week just outside each bound so every gap lies between two adjacent elements.
    boundaries = F.array_sort(
        F.concat(
            traded_weeks, F.array(F.date_sub(range_start, 7), F.date_add(range_end, 7))
        )
    )
    boundaries_df = expected_df.join(active_weeks_df, "user_id", "left").withColumn(
        "marks", boundaries
    )
    gaps_df = boundaries_df.select(
        "*", F.posexplode("marks").alias("index", "mark")
    ).select(
        "user_id",
        F.date_add("mark", 7).alias("first_week"),
        F.date_sub(F.get("marks", F.col("index") + 1), 7).alias("last_week"),
        "last",
    )
    return gaps_df.where(F.col("first_week") <= F.col("last_week")).select(
        "user_id",
        "first_week",
        "last_week",
        (F.datediff("last_week", "first_week") / 7 + 1).cast("int").alias("week_count"),
        (F.col("last_week") == range_end).alias("is_ongoing"),
    )


def unexpected_keys(
    clean_df: DataFrame, reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return traded keys that are missing from their reference table or trade outside their period.

    ``reference_tables`` maps a trade column to the table of its expected values.
    """
    key_cols = ["key_kind", "key_value"]
    string_keys = {
        key_kind: F.col(key_kind).cast("string") for key_kind in reference_tables
    }
    daily_df = (
        melt(
            clean_df,
            string_keys,
            "key_value",
            keep=["timestamp"],
            label_name="key_kind",
        )
        .groupBy(*key_cols, F.to_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("trade_count"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    period_cols = ["expected_from", "expected_to"]
    unpivoted_dfs = [
        melt(
            reference_df,
            {key_kind: string_keys[key_kind]},
            "key_value",
            keep=period_cols,
            label_name="key_kind",
        )
        for key_kind, reference_df in reference_tables.items()
    ]
    expected_df = reduce(DataFrame.unionByName, unpivoted_dfs).withColumn(
        "is_listed", F.lit(True)
    )
    problem = first_matching_label(
        {
            "unlisted": F.isnull("is_listed"),
            "outside_period": ~is_within_period(F.col("day")),
        }
    )
    return (
        daily_df.join(expected_df, key_cols, "left")
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .groupBy(*key_cols, "problem")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def _get_expected_week_ranges(
    reference_df: DataFrame, key: str, first_week: date, last_week: date
) -> DataFrame:
    """Return the ``first`` and ``last`` monitored week fully within each key's expected period."""
    range_start = F.greatest(F.date_add("expected_from", 6), F.lit(first_week))
    range_end = F.least(F.date_sub("expected_to", 6), F.lit(last_week))
    ranges_df = reference_df.select(
        key, week_start(range_start).alias("first"), week_start(range_end).alias("last")
    )
    return ranges_df.where(F.col("first") <= F.col("last"))


def _find_gaps(
    expected_df: DataFrame, observed_df: DataFrame, key: str, step_days: int
) -> DataFrame:
    """Return the periods missing from each key's range, each with the last period observed before it."""
    day_numbers = F.sequence(
        F.unix_date("first"), F.unix_date("last"), F.lit(step_days)
    )
    date_spine_df = (
        expected_df.where(F.col("first") <= F.col("last"))
        .select(key, F.explode(day_numbers).alias("day_number"))
        .select(key, F.date_from_unix_date("day_number").alias("period"))
    )
    periods_df = (
        date_spine_df.unionByName(
            observed_df.withColumn("seen", F.col("period")), allowMissingColumns=True
        )
        .groupBy(key, "period")
        .agg(F.max("seen").alias("seen"))
    )
    last_seen = F.max("seen").over(Window.partitionBy(key).orderBy("period"))
    return (
        periods_df.withColumn("last_seen", last_seen)
        .where(F.isnull("seen"))
        .drop("seen")
    )

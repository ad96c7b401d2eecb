"""Trade ingestion monitors: late arrivals, freshness, throughput and week-over-week changes."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.dates import seconds_between, wall_clock, week_start
from tradeloom.functions.measures import DECIMALS, round_amount, sum_or_zero
from tradeloom.operators.cleaning import is_clean, with_parsed_fields
from tradeloom.operators.columns import melt
from tradeloom.operators.coverage import is_within_period
from tradeloom.operators.joins import join_lookup
from tradeloom.operators.weekly import roll_up
from tradeloom.schema import TRADE_FIELDS, WEEK

_JUMP_DIMENSIONS = ("client_type", "symbol")
_JUMP_METRICS = ("total_volume", "trade_count", "total_pnl")


def arrival_lag_seconds() -> Column:
    """Return a clean trade's ingestion lag in seconds; negative if ingested before its event time."""
    return seconds_between(F.col("timestamp"), F.col("ingested_at"))


def summarize_late_arrivals(
    clean_df: DataFrame, sources_df: DataFrame, default_minutes: int = 60
) -> DataFrame:
    """Summarise trades that exceeded their source's delay SLA, by source and arrival week.

    ``default_minutes`` applies to sources with no ``max_delay_minutes`` in ``sources_df``.
    """
    lags_df = clean_df.select(
        "row_id",
        "source_name",
        week_start("ingested_at").alias("arrival_week"),
        arrival_lag_seconds().alias("lag"),
    )
    sla_df = sources_df.select("source_name", "max_delay_minutes")
    lag = F.col("lag")
    late_lag = F.when(
        lag > F.coalesce("max_delay_minutes", F.lit(default_minutes)) * 60.0, lag
    )
    return (
        join_lookup(lags_df, sla_df, ["source_name"], spread_by="row_id", how="left")
        .groupBy("source_name", "arrival_week")
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(lag < 0).alias("early_count"),
            F.count(late_lag).alias("late_count"),
            (F.count(late_lag) / F.count("*")).alias("late_share"),
            F.avg(late_lag).alias("mean_late_seconds"),
            F.max(late_lag).alias("max_late_seconds"),
        )
    )


def source_freshness(
    raw_df: DataFrame,
    sources_df: DataFrame,
    as_of: date | str,
    max_age: timedelta = timedelta(days=1),
) -> DataFrame:
    """Compute the age of each source's latest clean trade and flag expected sources that are stale.

    Trades after ``as_of`` are ignored, so an incorrect future date never makes a source look fresh.
    A source is expected if its period covers the instant just before ``as_of``.
    """
    as_of_time = wall_clock(as_of)
    event_time = F.col("parsed_timestamp")
    latest_trade = F.max(
        F.when(is_clean() & (event_time <= as_of_time), event_time)
    ).alias("latest_trade")
    observed_df = with_parsed_fields(raw_df).groupBy("source_name").agg(latest_trade)
    effective_date = F.to_date(as_of_time - F.lit(timedelta(microseconds=1)))
    expected_df = sources_df.select(
        "source_name", is_within_period(effective_date).alias("is_expected")
    )

    age = seconds_between(F.col("latest_trade"), as_of_time)
    is_expected = F.col("is_expected").eqNullSafe(True)
    return observed_df.join(expected_df, "source_name", "full").select(
        "source_name",
        "latest_trade",
        age.alias("age_seconds"),
        is_expected.alias("is_expected"),
        (is_expected & (age.isNull() | (age > max_age.total_seconds()))).alias(
            "is_stale"
        ),
    )


def week_completeness(
    clean_df: DataFrame, grace_days: Sequence[int] = (0, 1, 3, 7, 14)
) -> DataFrame:
    """Compute the share of each week's trades ingested by the end of each grace period.

    This shows how much late data would be missed by closing a week that many days after it ends.
    """
    days_late = F.datediff("ingested_at", F.date_add(WEEK, 7))
    grace_period_stats = [
        F.struct(
            F.lit(days).alias("wait_days"),
            F.count("*").alias("trade_count"),
            F.count_if(days_late < days).alias("arrived_count"),
            (F.count_if(days_late < days) / F.count("*")).alias("arrived_share"),
        )
        for days in grace_days
    ]
    weekly_df = clean_df.groupBy(WEEK).agg(F.array(*grace_period_stats).alias("waits"))
    return weekly_df.select(WEEK, F.inline("waits"))


def ingest_throughput(raw_df: DataFrame) -> DataFrame:
    """Compute the row count, bytes of trade text and peak hour per source and ingestion date."""
    row_bytes = F.octet_length(F.concat_ws("", *TRADE_FIELDS))
    hourly_df = raw_df.groupBy(
        "source_name",
        F.to_date("ingested_at").alias("ingest_date"),
        F.hour("ingested_at").alias("hour"),
    ).agg(F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes"))
    return hourly_df.groupBy("source_name", "ingest_date").agg(
        F.sum("rows").alias("row_count"),
        F.sum("bytes").alias("byte_count"),
        F.min_by("hour", F.struct(-F.col("rows"), "hour")).alias("peak_hour"),
        F.max("rows").alias("peak_hour_rows"),
    )


def weekly_jumps(totals_df: DataFrame, threshold_percent: int = 50) -> DataFrame:
    """Find weeks where a tier's or symbol's volume, trade count or PnL changes beyond the threshold.

    Only consecutive weeks are compared; a week that follows a gap is never flagged.
    """
    rollup_df = roll_up(totals_df, [WEEK, *_JUMP_DIMENSIONS])
    dimensions = {name: F.col(name) for name in _JUMP_DIMENSIONS}
    series_cols = ["series_kind", "series_key"]
    weekly_df = (
        melt(
            rollup_df,
            dimensions,
            "series_key",
            keep=[WEEK, *_JUMP_METRICS],
            label_name="series_kind",
        )
        .groupBy(*series_cols, WEEK)
        .agg(*(sum_or_zero(metric).alias(metric) for metric in _JUMP_METRICS))
    )
    metrics = {
        metric: round_amount(F.col(metric).cast("double")) for metric in _JUMP_METRICS
    }
    unpivoted_df = melt(
        weekly_df,
        metrics,
        "current_value",
        keep=[*series_cols, WEEK],
        label_name="metric",
    )

    series_window = Window.partitionBy(*series_cols, "metric").orderBy(WEEK)
    is_consecutive = F.datediff(WEEK, F.lag(WEEK).over(series_window)) == 7
    previous_value = F.when(
        is_consecutive, F.lag("current_value").over(series_window)
    ).alias("previous_value")
    lagged_df = unpivoted_df.select(
        *series_cols, "metric", WEEK, previous_value, "current_value"
    )
    return lagged_df.where(
        _exceeds_change_threshold(
            F.col("previous_value"), F.col("current_value"), threshold_percent
        )
    )


def _exceeds_change_threshold(
    previous: Column, current: Column, threshold_percent: int
) -> Column:
    """Check the relative change using decimals, so a change exactly at the threshold is not flagged."""

    def exceeds(old: Column, new: Column) -> Column:
        return F.abs(new - old) * 100 > F.abs(old) * threshold_percent

    decimal_type = f"decimal(26,{DECIMALS})"
    return F.coalesce(
        exceeds(previous.try_cast(decimal_type), current.try_cast(decimal_type)),
        exceeds(previous, current),
    )

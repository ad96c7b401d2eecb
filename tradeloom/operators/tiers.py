"""Client tier changes, inferred from trades."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import wall_clock
from tradeloom.functions.text import normalize_word
from tradeloom.operators.ordering import (
    RunningAggregate,
    previous_row,
    with_running_aggregates,
)
from tradeloom.schema import TIERS, TRADE_ORDER


def get_recorded_tiers(users_df: DataFrame) -> DataFrame:
    """Return the normalized ``known_tier`` of each user whose record has a valid tier."""
    tier = normalize_word(F.col("client_type"), TIERS).alias("known_tier")
    return users_df.select("user_id", tier).where(F.col("known_tier").isin(*TIERS))


def tier_history(clean_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a client's consecutive same-tier trades."""
    one = F.lit(1)
    trades_df = with_running_aggregates(
        clean_df.dropna(subset="user_id").select(
            "user_id", *TRADE_ORDER, "client_type"
        ),
        ["user_id"],
        TRADE_ORDER,
        previous=previous_row("client_type"),
        trade_no=RunningAggregate(one),
        trades=RunningAggregate(one, "all"),
    )
    run_starts_df = trades_df.where(
        ~F.col("previous.client_type").eqNullSafe(F.col("client_type"))
    ).select(
        "user_id",
        "client_type",
        F.col("timestamp").alias("valid_from"),
        (F.col("trades") - F.col("trade_no") + 1).alias("trades_left"),
    )
    # Sorting by remaining trades reverses the order, so the previous row is the next run in time.
    runs_df = with_running_aggregates(
        run_starts_df,
        ["user_id"],
        ["trades_left"],
        next_run=previous_row("valid_from", "trades_left"),
        runs_left=RunningAggregate(one),
        runs=RunningAggregate(one, "all"),
    )
    return runs_df.select(
        "user_id",
        (F.col("runs") - F.col("runs_left") + 1).alias("spell_no"),
        "client_type",
        "valid_from",
        F.col("next_run.valid_from").alias("valid_to"),
        (F.col("trades_left") - F.zeroifnull("next_run.trades_left")).alias(
            "trade_count"
        ),
    )


def tier_mismatches(
    clean_df: DataFrame, users_df: DataFrame, as_of: date | str
) -> DataFrame:
    """Find clients whose latest trade up to ``as_of`` has a different tier from their record."""
    history_df = clean_df.where(
        F.isnotnull("user_id") & (F.col("timestamp") <= wall_clock(as_of))
    )
    latest_df = history_df.groupBy("user_id").agg(
        F.max_by("client_type", F.struct(*TRADE_ORDER)).alias("traded_tier"),
        F.max("timestamp").alias("last_trade_time"),
    )
    joined_df = get_recorded_tiers(users_df).join(latest_df, "user_id")
    return joined_df.where(F.col("known_tier") != F.col("traded_tier"))

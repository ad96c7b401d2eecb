"""Extracts for the volume, symbol and PnL dashboards, derived from weekly totals."""

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.measures import round_amount, sum_or_zero
from tradeloom.operators.ordering import RunningAggregate, with_running_aggregates
from tradeloom.operators.quantiles import compute_exact_quantiles
from tradeloom.operators.reports import descending_order
from tradeloom.operators.weekly import added_measures
from tradeloom.schema import TIERS, WEEK
from tradeloom.session import checkpoint

_MOVING_AVERAGE_WEEKS = 4


def weekly_volume(weekly: DataFrame) -> DataFrame:
    """Return one row per week with volume by tier, active clients and a four-week moving average."""
    volume = F.col("total_volume")
    week_totals_df = weekly.groupBy(WEEK).agg(
        *(
            sum_or_zero(F.when(F.col("client_type") == tier, volume)).alias(
                f"{tier}_volume"
            )
            for tier in TIERS
        ),
        F.sum(volume).alias("total_volume"),
        F.count_distinct("user_id").alias("active_clients"),
    )
    # Replicate each week so its volume also counts towards the following weeks' moving averages.
    exploded_df = week_totals_df.withColumn(
        "age", F.explode(F.lit(list(range(_MOVING_AVERAGE_WEEKS))))
    )
    current_week_metrics = [
        F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
        for name in week_totals_df.drop(WEEK).columns
    ]
    return (
        exploded_df.groupBy(F.date_add(WEEK, F.col("age") * 7).alias(WEEK))
        .agg(
            *current_week_metrics,
            (F.sum(volume) / _MOVING_AVERAGE_WEEKS).alias("four_week_mean"),
        )
        .dropna(subset="active_clients")
    )


def top_symbols(weekly: DataFrame, count: int = 10) -> DataFrame:
    """Return each week's top symbols by volume, with their volume share and previous week's rank."""
    symbol_totals_df = (
        weekly.dropna(subset="symbol")
        .groupBy(WEEK, "symbol")
        .agg(
            F.sum("total_volume").alias("total_volume"),
            F.sum(F.abs("total_volume")).alias("gross"),
        )
    )
    ranked_df = with_running_aggregates(
        checkpoint(symbol_totals_df),
        [WEEK],
        descending_order("total_volume", "symbol"),
        volume_rank=RunningAggregate(F.lit(1)),
        week_volume=RunningAggregate(F.col("total_volume"), "all"),
        week_gross=RunningAggregate(F.col("gross"), "all"),
    )
    rank = F.col("volume_rank").cast("int")
    # Offsetting volumes can leave a floating-point rounding error instead of summing to exactly 0.
    exceeds_tolerance = (
        F.abs("week_volume") > F.col("week_gross") * sys.float_info.epsilon
    )
    week_volume = F.when(exceeds_tolerance, F.col("week_volume"))
    top_symbols_df = ranked_df.where(rank <= count).select(
        WEEK,
        "symbol",
        "total_volume",
        rank.alias("volume_rank"),
        (F.col("total_volume") / week_volume).alias("volume_share"),
    )
    previous_ranks_df = ranked_df.select(
        F.date_add(WEEK, 7).alias(WEEK), "symbol", rank.alias("previous_rank")
    )
    return top_symbols_df.join(previous_ranks_df, [WEEK, "symbol"], "left")


def tier_pnl(weekly: DataFrame) -> DataFrame:
    """Return each tier's weekly and cumulative PnL, and its distribution across clients."""
    keys = ["client_type", WEEK]
    client_pnl_df = checkpoint(
        weekly.dropna(subset=["user_id", "symbol"])
        .groupBy(*keys, "user_id")
        .agg(F.sum("total_pnl").alias("pnl"))
        .select(*keys, "pnl", round_amount("pnl").alias("client_pnl"))
    )
    medians_df = compute_exact_quantiles(
        client_pnl_df, keys, "client_pnl", median_client_pnl=0.5
    )
    totals_df = client_pnl_df.groupBy(*keys).agg(
        F.sum("pnl").alias("pnl"),
        F.count_if(F.col("client_pnl") > 0).alias("gaining_clients"),
        F.count_if(F.col("client_pnl") < 0).alias("losing_clients"),
    )
    cumulative_window = Window.partitionBy("client_type").orderBy(WEEK)
    return totals_df.join(medians_df, keys).select(
        *keys,
        round_amount("pnl").alias("total_pnl"),
        round_amount(F.sum("pnl").over(cumulative_window)).alias("cumulative_pnl"),
        "gaining_clients",
        "losing_clients",
        "median_client_pnl",
    )


def subtotals(weekly: DataFrame) -> DataFrame:
    """Cube the weekly measures and exact client counts by week, tier and symbol.

    The ``by_`` flags distinguish a rolled-up dimension from an actual null symbol. If the input
    has no PnL column, the output omits it too.
    """
    grouping_flags = {"by_week": WEEK, "by_tier": "client_type", "by_symbol": "symbol"}
    if "total_pnl" not in weekly.columns:
        return subtotals(weekly.withColumn("total_pnl", F.lit(0.0))).drop("total_pnl")
    cube_df = weekly.cube(*grouping_flags.values()).agg(
        *((F.grouping(name) == 0).alias(flag) for flag, name in grouping_flags.items()),
        *added_measures(),
        F.count_distinct("user_id").alias("client_count"),
    )
    measures = ["total_volume", "trade_count", "avg_price", "client_count"]
    pnl = round_amount(F.zeroifnull("total_pnl")).alias("total_pnl")
    return cube_df.select(*grouping_flags, *grouping_flags.values(), *measures, pnl)

"""Reports on clients, tiers and symbols.

All reports take totals as input, so they work on both a stored weekly table and per-trade rows.
PnL is omitted if the input has no PnL column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.measures import round_amount, sum_or_zero, volume_label
from tradeloom.operators.ordering import get_top_n, get_top_n_per_group, with_row_number
from tradeloom.schema import WEEK
from tradeloom.session import checkpoint

TOP_CLIENT_COUNT = 3


def descending_order(measure: str, tiebreaker: str) -> list[Column]:
    """Build a descending sort order, rounded to four decimals so float error never breaks a tie."""
    return [round_amount(measure).desc(), F.asc(tiebreaker)]


def client_totals(totals_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum volume, trade count and PnL by ``group_cols`` and non-null user."""
    measures = [F.sum(name).alias(name) for name in ("total_volume", "trade_count")]
    if "total_pnl" in totals_df.columns:
        measures.append(round_amount(sum_or_zero("total_pnl")).alias("total_pnl"))
    return (
        totals_df.dropna(subset="user_id")
        .groupBy(*group_cols, "user_id")
        .agg(*measures)
    )


def rank_clients(totals_df: DataFrame) -> DataFrame:
    """Return each client's totals with a global ``volume_rank``."""
    order = descending_order("total_volume", "user_id")
    return with_row_number(
        checkpoint(client_totals(totals_df)), [], order, "volume_rank"
    )


def top_clients(
    totals_df: DataFrame,
    tier: str = "bronze",
    by: str = "total_volume",
    n: int = TOP_CLIENT_COUNT,
) -> DataFrame:
    """Return a tier's top ``n`` clients by ``total_volume`` or ``total_pnl``, with a ``rank``."""
    clients_df = client_totals(totals_df.where(F.col("client_type") == tier)).drop(
        "trade_count"
    )
    return get_top_n(clients_df, descending_order(by, "user_id"), n, "rank")


def get_top_clients_per_group(
    totals_df: DataFrame, group_cols: Sequence[str], n: int = TOP_CLIENT_COUNT
) -> DataFrame:
    """Return the top ``n`` clients by volume in each group."""
    clients_df = client_totals(totals_df, group_cols).drop("trade_count")
    order = descending_order("total_volume", "user_id")
    top_df = get_top_n_per_group(clients_df, group_cols, order, n, "volume_rank")
    return top_df.select(
        *group_cols, "volume_rank", *clients_df.drop(*group_cols).columns
    )


def volume_by_tier(totals_df: DataFrame) -> DataFrame:
    """Sum weekly volume per tier and add a legend label. Missing weeks are not filled."""
    return totals_df.groupBy("client_type", WEEK).agg(
        F.initcap("client_type").alias("tier_label"),
        F.sum("total_volume").alias("total_volume"),
    )


def volume_by_symbol(totals_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum volume by ``group_cols`` and non-null symbol."""
    non_null_df = totals_df.dropna(subset="symbol")
    return non_null_df.groupBy(*group_cols, "symbol").agg(
        F.sum("total_volume").alias("total_volume")
    )


def rank_symbols(totals_df: DataFrame) -> DataFrame:
    """Return each symbol's volume, ``volume_rank`` and formatted bar chart label."""
    order = descending_order("total_volume", "symbol")
    ranked_df = with_row_number(
        checkpoint(volume_by_symbol(totals_df)), [], order, "volume_rank"
    )
    return ranked_df.withColumn("volume_label", volume_label("total_volume"))

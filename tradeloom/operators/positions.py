"""Client positions and PnL: running balances, mark-to-market valuation and FIFO PnL."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import wall_clock
from tradeloom.functions.measures import is_sale, position_change, round_amount
from tradeloom.operators.joins import join_lookup
from tradeloom.operators.ordering import RunningAggregate, with_running_aggregates
from tradeloom.schema import TRADE_ORDER
from tradeloom.session import checkpoint

POSITION_KEYS = ("user_id", "symbol")


def compute_running_balances(clean_df: DataFrame) -> DataFrame:
    """Compute running cashflow per client and position per client and symbol after each trade."""
    changes_df = clean_df.dropna(subset=POSITION_KEYS).select(
        *POSITION_KEYS, *TRADE_ORDER, "cashflow", position_change().alias("units")
    )
    balances_df = with_running_aggregates(
        changes_df,
        ["user_id"],
        TRADE_ORDER,
        running_pnl=RunningAggregate(F.col("cashflow")),
        running_position=RunningAggregate(F.col("units"), per=("symbol",)),
    )
    amounts = [
        round_amount(name).alias(name) for name in ("running_pnl", "running_position")
    ]
    return balances_df.select("row_id", *POSITION_KEYS, *amounts)


def marked_positions(clean_df: DataFrame, as_of: date | str) -> DataFrame:
    """Value each client's position at ``as_of`` using the symbol's latest positive price."""
    quote = F.when(F.col("price") > 0, F.struct(*TRADE_ORDER, "price"))
    positions_df = checkpoint(
        clean_df.where(
            F.isnotnull("symbol") & (F.col("timestamp") <= wall_clock(as_of))
        )
        .groupBy(*POSITION_KEYS)
        .agg(
            F.sum(position_change()).alias("units"),
            F.sum("cashflow").alias("cash"),
            F.max(quote).alias("quote"),
        )
    )
    last_prices_df = checkpoint(
        positions_df.groupBy("symbol").agg(F.max("quote")["price"].alias("last_price"))
    )
    client_positions_df = positions_df.dropna(subset="user_id")
    return join_lookup(
        client_positions_df, last_prices_df, ["symbol"], spread_by="user_id"
    ).select(
        *POSITION_KEYS,
        round_amount("units").alias("net_quantity"),
        round_amount("cash").alias("cash_pnl"),
        "last_price",
        round_amount(F.col("cash") + F.col("units") * F.col("last_price")).alias(
            "marked_pnl"
        ),
    )


def compute_fifo_pnl(clean_df: DataFrame) -> DataFrame:
    """Compute realised PnL and open cost basis per client and symbol using FIFO matching.

    The n-th unit sold matches the n-th unit bought, so lots need no explicit pairing: running
    totals determine how much of each trade falls within the total matched quantity.
    """
    quantity = F.col("quantity")
    is_sell = F.col("is_sale")
    trades_df = (
        clean_df.dropna(subset=POSITION_KEYS)
        .where(quantity > 0)
        .select(
            *POSITION_KEYS,
            *TRADE_ORDER,
            "quantity",
            "price",
            is_sale().alias("is_sale"),
        )
    )
    buy_quantity = F.when(~is_sell, quantity)
    sell_quantity = F.when(is_sell, quantity)
    aggregates = {
        "bought_before": RunningAggregate(buy_quantity, "before"),
        "sold_before": RunningAggregate(sell_quantity, "before"),
        "bought": RunningAggregate(buy_quantity, "all"),
        "sold": RunningAggregate(sell_quantity, "all"),
    }
    cumulative_df = with_running_aggregates(
        trades_df, POSITION_KEYS, TRADE_ORDER, **aggregates
    ).fillna(0, list(aggregates))

    total_matched = F.least("bought", "sold")
    prior_quantity = F.when(is_sell, F.col("sold_before")).otherwise(
        F.col("bought_before")
    )
    matched_quantity = F.greatest(
        F.lit(0.0), F.least(quantity, total_matched - prior_quantity)
    )
    signed_price = F.when(is_sell, F.col("price")).otherwise(-F.col("price"))
    return cumulative_df.groupBy(*POSITION_KEYS).agg(
        round_amount(F.max(total_matched)).alias("matched_quantity"),
        round_amount(F.sum(matched_quantity * signed_price)).alias("realized_pnl"),
        round_amount(F.max(F.col("bought") - F.col("sold"))).alias("open_quantity"),
        round_amount(F.sum((matched_quantity - quantity) * signed_price)).alias(
            "open_cost"
        ),
    )

"""Price, position and tier queries that provide more detail than the weekly aggregate."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import positions, prices, tiers
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.shared import AS_OF, read_clean

_UNITS = "if(side = 'sell', -quantity, quantity)"


def weekly_symbol_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly OHLC, average and volume-weighted average prices per symbol."""
    return prices.compute_weekly_prices(read_clean(spark, data_dir))


WEEKLY_SYMBOL_PRICES_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT week_start_date, symbol, first(price ORDER BY timestamp, row_id) AS open_price,
    last(price ORDER BY timestamp, row_id) AS close_price, min(price) AS low_price,
    max(price) AS high_price, avg(price) AS avg_price,
    sum(price * quantity) FILTER (quantity > 0) / sum(quantity) FILTER (quantity > 0)
        AS weighted_price
FROM clean WHERE symbol IS NOT NULL GROUP BY ALL
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced above twice or below half their symbol's weekly median."""
    return prices.price_outliers(read_clean(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT row_id, symbol, week_start_date, price, median(price) OVER peers AS median_price
FROM clean WHERE symbol IS NOT NULL AND price > 0
WINDOW peers AS (PARTITION BY symbol, week_start_date)
QUALIFY count(*) OVER peers >= 5 AND (price > 2 * median_price OR price < median_price / 2)
"""


def client_running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's running PnL and position, to trace weekly totals back to trades."""
    return positions.compute_running_balances(read_clean(spark, data_dir))


CLIENT_RUNNING_BALANCES_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT row_id, user_id, symbol,
    round(sum(cashflow) OVER (PARTITION BY user_id ORDER BY timestamp, row_id), 4) AS running_pnl,
    round(sum({_UNITS}) OVER (PARTITION BY user_id, symbol ORDER BY timestamp, row_id), 4)
        AS running_position
FROM clean WHERE user_id IS NOT NULL AND symbol IS NOT NULL
"""


def marked_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark clients' open positions to market at the last price, which cashflow PnL does not do."""
    return positions.marked_positions(read_clean(spark, data_dir), AS_OF)


MARKED_POSITIONS_SQL = f"""
WITH {sql.CLEAN_CTES},
past AS (FROM clean WHERE symbol IS NOT NULL AND timestamp <= '2025-01-01'),
marks AS (
    SELECT symbol, last(price ORDER BY timestamp, row_id) AS last_price
    FROM past WHERE price > 0 GROUP BY symbol
)
SELECT user_id, symbol, round(sum({_UNITS}), 4) AS net_quantity,
    round(sum(cashflow), 4) AS cash_pnl, last_price,
    round(sum(cashflow) + sum({_UNITS}) * last_price, 4) AS marked_pnl
FROM past LEFT JOIN marks USING (symbol) WHERE user_id IS NOT NULL
GROUP BY user_id, symbol, last_price
"""


def fifo_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized PnL per client and symbol using FIFO lot matching."""
    return positions.compute_fifo_pnl(read_clean(spark, data_dir))


FIFO_REALIZED_PNL_SQL = f"""
WITH {sql.CLEAN_CTES},
lots AS (
    SELECT *, if(side = 'sell', 1, -1) AS direction
    FROM clean WHERE user_id IS NOT NULL AND symbol IS NOT NULL AND quantity > 0
),
placed AS (
    SELECT *,
        least(sum(if(direction = 1, quantity, 0)) OVER holding,
              sum(if(direction = 1, 0, quantity)) OVER holding) AS common,
        sum(quantity) OVER (PARTITION BY user_id, symbol, direction ORDER BY timestamp, row_id)
            AS reached,
        least(reached, common) - least(reached - quantity, common) AS used
    FROM lots WINDOW holding AS (PARTITION BY user_id, symbol)
)
SELECT user_id, symbol, round(max(common), 4) AS matched_quantity,
    round(sum(direction * used * price), 4) AS realized_pnl,
    round(-sum(direction * quantity), 4) AS open_quantity,
    round(-sum(direction * (quantity - used) * price), 4) AS open_cost
FROM placed GROUP BY user_id, symbol
"""


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each client's tier history, which explains why a client can appear in several tiers."""
    return tiers.tier_history(read_clean(spark, data_dir))


TIER_HISTORY_SQL = f"""
WITH {sql.CLEAN_CTES},
changes AS (
    SELECT *, client_type IS DISTINCT FROM
        lag(client_type) OVER (PARTITION BY user_id ORDER BY timestamp, row_id) AS starts_run
    FROM clean WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run)
        OVER (PARTITION BY user_id ORDER BY timestamp, row_id) AS spell_no
    FROM changes
)
SELECT user_id, spell_no, client_type, min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY user_id ORDER BY spell_no) AS valid_to,
    count(*) AS trade_count
FROM numbered GROUP BY user_id, spell_no, client_type
"""

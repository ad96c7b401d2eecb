"""Queries that build the dashboard extracts."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import dashboards
from tradeloom.operators.weekly import compute_weekly_totals
from tradeloom.plans.extracts import refresh_extract
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.shared import read_clean
from tradeloom.session import make_scratch_path


def weekly_volume_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the volume extract: a column per tier, active clients and a 4-week moving average."""
    return _run_extract_refresh(spark, data_dir, "weekly_volume")


WEEKLY_VOLUME_DASHBOARD_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT week_start_date,
    sum(if(client_type = 'gold', quantity, 0)) AS gold_volume,
    sum(if(client_type = 'silver', quantity, 0)) AS silver_volume,
    sum(if(client_type = 'bronze', quantity, 0)) AS bronze_volume,
    sum(quantity) AS total_volume, count(DISTINCT user_id) AS active_clients,
    sum(sum(quantity)) OVER (ORDER BY week_start_date RANGE INTERVAL 21 DAYS PRECEDING) / 4
        AS four_week_mean
FROM clean GROUP BY week_start_date
"""


def top_symbols_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the symbol extract: the top ten per week, with volume share and prior-week rank."""
    return _run_extract_refresh(spark, data_dir, "top_symbols")


TOP_SYMBOLS_DASHBOARD_SQL = f"""
WITH {sql.CLEAN_CTES},
ranked AS (
    SELECT week_start_date, symbol, sum(quantity) AS total_volume,
        CAST(row_number() OVER (PARTITION BY week_start_date
            ORDER BY round(total_volume, 4) DESC, symbol) AS INTEGER) AS volume_rank,
        total_volume / nullif(sum(total_volume) OVER (PARTITION BY week_start_date), 0)
            AS volume_share
    FROM clean WHERE symbol IS NOT NULL GROUP BY week_start_date, symbol
)
SELECT this.*, earlier.volume_rank AS previous_rank
FROM ranked this LEFT JOIN ranked earlier
    ON earlier.symbol = this.symbol AND earlier.week_start_date = this.week_start_date - 7
WHERE this.volume_rank <= 10
"""


def pnl_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the PnL extract: weekly and cumulative PnL per tier, and client PnL distribution."""
    return _run_extract_refresh(spark, data_dir, "tier_pnl")


PNL_DASHBOARD_SQL = f"""
WITH {sql.CLEAN_CTES},
clients AS (
    SELECT client_type, week_start_date, user_id, sum(pnl) AS exact, round(exact, 4) AS shown
    FROM clean WHERE pnl IS NOT NULL GROUP BY client_type, week_start_date, user_id
)
SELECT client_type, week_start_date, round(sum(exact), 4) AS total_pnl,
    round(sum(sum(exact)) OVER (PARTITION BY client_type ORDER BY week_start_date), 4)
        AS cumulative_pnl,
    count(*) FILTER (shown > 0) AS gaining_clients, count(*) FILTER (shown < 0) AS losing_clients,
    median(shown) AS median_client_pnl
FROM clients GROUP BY client_type, week_start_date
"""


def dashboard_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube the weekly measures by week, tier and symbol for drill-down."""
    return dashboards.subtotals(compute_weekly_totals(read_clean(spark, data_dir)))


DASHBOARD_SUBTOTALS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT grouping(week_start_date) = 0 AS by_week, grouping(client_type) = 0 AS by_tier,
    grouping(symbol) = 0 AS by_symbol, week_start_date, client_type, symbol,
    sum(quantity) AS total_volume, count(*) AS trade_count, avg(price) AS avg_price,
    count(DISTINCT user_id) AS client_count, round(coalesce(sum(pnl), 0), 4) AS total_pnl
FROM clean GROUP BY CUBE (week_start_date, client_type, symbol) HAVING count(*) > 0
"""


def _run_extract_refresh(spark: SparkSession, data_dir: str, extract: str) -> DataFrame:
    weekly_df = compute_weekly_totals(read_clean(spark, data_dir))
    return refresh_extract(weekly_df, make_scratch_path(spark, "extracts"), extract)

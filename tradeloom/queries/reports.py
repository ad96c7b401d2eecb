"""Reports on clients, tiers and symbols."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.ordering import get_top_n
from tradeloom.operators.reports import (
    TOP_CLIENT_COUNT,
    rank_clients,
    descending_order,
    get_top_clients_per_group,
)
from tradeloom.operators.weekly import as_totals, compute_weekly_totals
from tradeloom.plans.weekly_batch import (
    export_top_clients,
    export_volume_by_symbol,
    export_volume_by_tier,
)
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.shared import read_clean
from tradeloom.schema import WEEK
from tradeloom.session import make_scratch_path

_CLIENT_MEASURES = (
    "sum(quantity) AS total_volume, round(coalesce(sum(pnl), 0), 4) AS total_pnl"
)


def top_bronze_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top three bronze clients by volume, with their PnL, as CSV."""
    weekly_totals = compute_weekly_totals(read_clean(spark, data_dir))
    return export_top_clients(weekly_totals, make_scratch_path(spark, "top-clients"))


TOP_BRONZE_CLIENTS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT user_id, {_CLIENT_MEASURES}
FROM clean WHERE client_type = 'bronze' AND user_id IS NOT NULL GROUP BY user_id
ORDER BY round(total_volume, 4) DESC, user_id LIMIT 3
"""


def top_bronze_by_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top three bronze clients by PnL, with their volume, as CSV."""
    totals = as_totals(read_clean(spark, data_dir))
    report = export_top_clients(
        totals, make_scratch_path(spark, "top-clients"), by="total_pnl"
    )
    return get_top_n(
        report, descending_order("total_pnl", "user_id"), TOP_CLIENT_COUNT, "pnl_rank"
    )


TOP_BRONZE_BY_PNL_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT user_id, {_CLIENT_MEASURES},
    CAST(row_number() OVER (ORDER BY total_pnl DESC, user_id) AS INTEGER) AS pnl_rank
FROM clean WHERE client_type = 'bronze' AND user_id IS NOT NULL GROUP BY user_id
QUALIFY pnl_rank <= 3
"""


def top_clients_by_tier_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three clients by volume for each tier and week."""
    return get_top_clients_per_group(
        as_totals(read_clean(spark, data_dir)), [WEEK, "client_type"]
    )


TOP_CLIENTS_BY_TIER_WEEK_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT week_start_date, client_type,
    CAST(row_number() OVER (PARTITION BY week_start_date, client_type
        ORDER BY round(sum(quantity), 4) DESC, user_id) AS INTEGER) AS volume_rank,
    user_id, {_CLIENT_MEASURES}
FROM clean WHERE user_id IS NOT NULL GROUP BY week_start_date, client_type, user_id
QUALIFY volume_rank <= 3
"""


def client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total volume, trade count and PnL per client, ranked by volume."""
    return rank_clients(as_totals(read_clean(spark, data_dir)))


CLIENT_TOTALS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT user_id, sum(quantity) AS total_volume, count(*) AS trade_count,
    round(coalesce(sum(pnl), 0), 4) AS total_pnl,
    row_number() OVER (ORDER BY round(total_volume, 4) DESC, user_id) AS volume_rank
FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
"""


def weekly_volume_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export traded volume per tier and week for the weekly chart."""
    weekly_totals = compute_weekly_totals(read_clean(spark, data_dir))
    return export_volume_by_tier(
        weekly_totals, make_scratch_path(spark, "volume-by-tier")
    )


WEEKLY_VOLUME_BY_TIER_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT client_type, week_start_date, upper(client_type[1]) || client_type[2:] AS tier_label,
    sum(quantity) AS total_volume
FROM clean GROUP BY ALL
"""


def symbol_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all symbols ranked by descending volume, with labels, for the symbol chart."""
    weekly_totals = compute_weekly_totals(read_clean(spark, data_dir))
    return export_volume_by_symbol(
        weekly_totals, make_scratch_path(spark, "volume-by-symbol")
    )


SYMBOL_VOLUME_RANKING_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT symbol, sum(quantity) AS total_volume,
    row_number() OVER (ORDER BY round(total_volume, 4) DESC, symbol) AS volume_rank,
    if(round(total_volume, 4) < 0, '-', '')
        || format('{{:,}}', CAST(round_even(abs(round(total_volume, 4)), 0) AS BIGINT))
        AS volume_label
FROM clean WHERE symbol IS NOT NULL GROUP BY symbol
"""

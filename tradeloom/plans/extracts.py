"""Refresh the stored extracts that dashboards read."""

from pyspark.sql import DataFrame

from tradeloom.operators import dashboards
from tradeloom.sources.exports import write_extract

EXTRACTS = {
    "weekly_volume": dashboards.weekly_volume,
    "top_symbols": dashboards.top_symbols,
    "tier_pnl": dashboards.tier_pnl,
    "subtotals": dashboards.subtotals,
}


def refresh_extract(weekly: DataFrame, folder: str, name: str) -> DataFrame:
    """Rebuild and overwrite the named extract from the weekly aggregate; return the stored rows."""
    return write_extract(EXTRACTS[name](weekly), f"{folder}/{name}")


def refresh_extracts(weekly: DataFrame, folder: str) -> None:
    """Refresh all extracts, skipping the PnL extract if the table has no PnL column."""
    for name in EXTRACTS:
        if name != "tier_pnl" or "total_pnl" in weekly.columns:
            refresh_extract(weekly, folder, name)

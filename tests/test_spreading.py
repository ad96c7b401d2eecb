"""Tests for repartitioning trades across tasks by week."""

from tests.helpers import trade
from tradeloom.operators.cleaning import clean_trades
from tradeloom.operators.spreading import (
    TASK_ID,
    repartition_by_week,
    collect_trading_days,
)
from tradeloom.schema import TRADE_FIELDS


def test_skewed_week_is_split_across_tasks_with_duplicates_colocated(
    table_of, monkeypatch
):
    monkeypatch.setattr("tradeloom.operators.spreading._ROWS_PER_TASK", 250)
    monkeypatch.setattr("tradeloom.operators.spreading._ROWS_PER_FILE", 1)
    rows = [trade(user_id=i % 1000) for i in range(2000)]
    trades_df = clean_trades(
        table_of([*rows, trade("1700-01-01"), trade("2200-01-01", user_id=None)])
    )
    repartitioned_df = repartition_by_week(trades_df, collect_trading_days(trades_df))
    task_sizes = [
        size for _, size in repartitioned_df.groupBy(TASK_ID).count().collect()
    ]
    assert sum(task_sizes) == 2002 and max(task_sizes) < 350
    assert repartitioned_df.select(TASK_ID, *TRADE_FIELDS).distinct().count() == 1002

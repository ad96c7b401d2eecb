"""Repartition trades so that one shuffle serves both deduplication and week-partitioned writes."""

import json
import math
from collections import Counter
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import week_start
from tradeloom.operators.cleaning import deduplicate
from tradeloom.operators.joins import BROADCAST_THRESHOLD_KEY
from tradeloom.schema import TRADE_FIELDS, WEEK
from tradeloom.session import get_conf_bytes

TASK_ID = "_task"
FINGERPRINT_FIELDS = ("timestamp", "user_id")

_ROWS_PER_TASK = 500_000
# Creating a file takes about as long as writing this many rows.
_ROWS_PER_FILE = 5_000
_BYTES_PER_FINGERPRINT = 32
_IS_NEW = "_is_new"
_WEEK_RANGES_DDL = f"array<struct<{WEEK} date, _first bigint, _length bigint>>"


class TradingDay(NamedTuple):
    """A trading date with its week start and trade count."""

    day: date
    week: date
    trades: int


def collect_trading_days(trades_df: DataFrame) -> list[TradingDay]:
    """Collect trade counts per non-null date, in date order. Reads only ``timestamp``."""
    daily_counts_df = trades_df.groupBy(F.to_date("timestamp").alias("day")).count()
    rows = daily_counts_df.select("day", week_start("day"), "count").collect()
    return sorted(TradingDay(*row) for row in rows if row.day)


def repartition_by_week(trades_df: DataFrame, days: Sequence[TradingDay]) -> DataFrame:
    """Repartition trades so that large weeks are split across tasks and small weeks share one.

    ``days`` must cover every week in the input; its counts only affect load balancing. Duplicates
    get the same ``TASK_ID``, so grouping by that column and writing by week need no further
    shuffle. The output file count is at most the number of tasks plus the number of weeks.
    """
    spark = trades_df.sparkSession
    rows_per_week = Counter()
    for day in days:
        rows_per_week[day.week] += day.trades
    # Assign consecutive offset ranges to the weeks, then split the total evenly across tasks.
    week_ranges, end_offset = [], 0
    for week, row_count in sorted(rows_per_week.items()):
        week_ranges.append(
            {WEEK: str(week), "_first": end_offset, "_length": row_count}
        )
        end_offset += row_count + _ROWS_PER_FILE
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(end_offset / (num_cores * _ROWS_PER_TASK))
    num_tasks = max(1, min(num_waves * num_cores, end_offset // _ROWS_PER_FILE))

    ranges_expr = F.inline(
        F.from_json(F.lit(json.dumps(week_ranges)), _WEEK_RANGES_DDL)
    )
    joined_df = trades_df.join(
        F.broadcast(spark.range(1, numPartitions=1).select(ranges_expr)), WEEK, "left"
    )
    # Colocate a client's trades in the same symbol and hour for better compression and aggregation.
    locality_hash = F.xxhash64(
        "user_id", "symbol", F.to_date("timestamp"), F.hour("timestamp")
    )
    offset = F.col("_first") + F.pmod(locality_hash, F.col("_length"))
    task_id = F.floor(offset / max(end_offset, 1) * num_tasks).cast("int")
    return joined_df.select(*trades_df.columns, task_id.alias(TASK_ID)).repartitionById(
        num_tasks, TASK_ID
    )


def find_duplicate_candidates(
    stored_df: DataFrame, trades_df: DataFrame, days: Sequence[TradingDay]
) -> DataFrame:
    """Filter ``stored_df`` to a superset of the duplicates of ``trades_df`` without shuffling it.

    A few late-arriving trades should not pull in every stored row for their dates, so hashes of
    their ``FINGERPRINT_FIELDS`` are broadcast, starting with the day with the fewest trades, up to
    the broadcast threshold. For the remaining ``days``, every stored trade is kept.
    """
    remaining_bytes = get_conf_bytes(stored_df.sparkSession, BROADCAST_THRESHOLD_KEY)
    overflow_days = []
    for day in sorted(days, key=lambda day: day.trades):
        remaining_bytes -= day.trades * _BYTES_PER_FINGERPRINT
        if remaining_bytes < 0:
            overflow_days.append((day.day - date(1970, 1, 1)).days)
    fits_broadcast = F.isnotnull("timestamp") & ~F.unix_date(
        F.to_date("timestamp")
    ).isin(overflow_days)
    fingerprint = F.when(fits_broadcast, F.xxhash64(*FINGERPRINT_FIELDS)).otherwise(0)
    fingerprints_df = trades_df.select(fingerprint.alias("_mark")).distinct()
    return stored_df.join(
        F.broadcast(fingerprints_df), fingerprint == F.col("_mark"), "left_semi"
    )


def deduplicate_against_stored(
    trades_df: DataFrame,
    stored_df: DataFrame | None,
    days: Sequence[TradingDay],
    keep_least: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated trades that are not yet stored, partitioned by ``repartition_by_week``.

    A single shuffle finds duplicates both within the batch and against the stored trades,
    matching on all seven trade fields.
    """
    combined_df = trades_df.select(
        *TRADE_FIELDS, WEEK, *keep_least, F.lit(True).alias(_IS_NEW)
    )
    if stored_df is not None:
        existing_df = stored_df.select(*TRADE_FIELDS, WEEK, F.lit(False).alias(_IS_NEW))
        combined_df = combined_df.unionByName(existing_df, allowMissingColumns=True)
    deduped_df = deduplicate(
        repartition_by_week(combined_df, days),
        [*keep_least, _IS_NEW],
        dealt_by=[TASK_ID],
    )
    return deduped_df.where(_IS_NEW).drop(_IS_NEW)

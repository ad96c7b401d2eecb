"""Incremental maintenance of a stored weekly table: refresh, upsert and backfill.

All three can run on any ``WeeklyTable``, in any order, using the options it was built with.
Refreshes and upserts share one sequence of load numbers.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.conditions import first_matching_label
from tradeloom.functions.dates import wall_clock
from tradeloom.operators.weekly import WeeklyOptions
from tradeloom.plans.weekly_table import WeeklyTable
from tradeloom.schema import WEEK
from tradeloom.session import checkpoint


class IncrementalWeeklyTable:
    """A weekly table that ingests only the rows that arrived since its last run.

    The watermark is the latest arrival time ingested. It is committed atomically with the rows,
    so a run interrupted at any point can be retried without double counting.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self._table = WeeklyTable.open(spark, path, name=name)

    def read(self) -> DataFrame:
        """Return the weekly rows, each with the ``last_run`` that wrote its week."""
        return self._table.read("last_run")

    def watermark(self) -> str | None:
        """Return the latest arrival time in the table, or ``None`` before the first trade."""
        return self._table.watermark()

    def refresh(
        self,
        raw: DataFrame,
        before: date | str | None = None,
        run_no: int | None = None,
    ) -> None:
        """Add trades that arrived after the watermark, rewriting only weeks with new trades.

        If the source is still being written, set ``before`` to a time up to which it is complete.
        ``run_no`` defaults to the next run number; passing an earlier number is a no-op.
        """
        table = self._table
        next_run = table.stored.last_step() + 1
        run_no = next_run if run_no is None else run_no
        if run_no < next_run:
            return
        ingested_at = F.col("ingested_at")
        if watermark := table.watermark():
            raw = raw.where(ingested_at > wall_clock(watermark))
        if before is not None:
            raw = raw.where(ingested_at < wall_clock(before))
        new_rows = table.totals_of(raw).where(
            F.coalesce(table.is_new("ingested_at"), F.lit(True))
        )
        table.add(checkpoint(table.rows_of(new_rows, load_no=run_no)), run_no)


class ServingTable:
    """A named weekly table maintained by upserting numbered loads of new trades."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self._table = WeeklyTable.open(spark, path, name=name)

    def upsert(self, raw: DataFrame, load_no: int) -> None:
        """Insert new weekly keys and add to the totals of existing ones, using null-safe matching.

        Each load number is applied only once, and a failed load leaves the table unchanged.
        """
        table = self._table
        if not table.stored.has_merged(load_no):
            table.add(
                checkpoint(table.rows_of(table.totals_of(raw), load_no=load_no)),
                load_no,
            )

    def read(self, latest_load: int) -> DataFrame:
        """Return the weekly rows, each labelled with its ``merge_action`` in the latest load."""
        action = first_matching_label(
            {
                "inserted": F.col("first_load") == latest_load,
                "updated": F.col("last_load") == latest_load,
                "unchanged": F.lit(True),
            }
        )
        load_cols = ("first_load", "last_load")
        return (
            self._table.read(*load_cols)
            .withColumn("merge_action", action)
            .drop(*load_cols)
        )


def backfill_weeks(
    raw: DataFrame,
    path: str,
    first_week: date,
    last_week: date,
    options: WeeklyOptions | None = None,
    name: str | None = None,
) -> WeeklyTable:
    """Recompute only the weeks that start between ``first_week`` and ``last_week``, inclusive.

    Stored weeks in the range that no longer have trades are cleared. ``options`` is only required
    for a new table. ``raw`` may also be a clean layer partitioned by week, in which case only the
    partitions within or adjacent to the range are read.
    """
    if last_week < first_week:
        raise ValueError("The last week of a backfill lies before the first")
    table = WeeklyTable.open(raw.sparkSession, path, options, name)
    days = [
        first_week + timedelta(offset)
        for offset in range((last_week - first_week).days + 1)
    ]
    totals = table.totals_of(prune_to_weeks(raw, days))
    rebuilt = checkpoint(
        table.rows_of(totals.where(F.col(WEEK).between(first_week, last_week)))
    )
    watermarks = rebuilt.groupBy(WEEK).agg(F.max("last_arrival")).dropna().collect()
    metadata = table.progress(
        backfilled={str(week): str(ts) for week, ts in watermarks}
    )
    table.stored.replace_partitions(rebuilt, days, metadata)
    return table


def prune_to_weeks(raw: DataFrame, weeks: Collection[date]) -> DataFrame:
    """Prune to the partitions that overlap ``weeks``. Input with no week column is returned as is.

    The input's weeks may start on a different weekday.
    """
    if WEEK not in raw.columns:
        return raw
    week_starts = {
        week + timedelta(offset) for week in weeks for offset in range(-6, 7)
    }
    return raw.where(F.col(WEEK).isin(sorted(week_starts)))

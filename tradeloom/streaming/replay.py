"""Backfill a streaming job's tables by replaying archived data before the job goes live."""

import math
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import wall_clock
from tradeloom.schema import RefusedInputError
from tradeloom.sources.filesystem import Location
from tradeloom.sources.tables import use_concurrent_writers
from tradeloom.streaming.feeds import Feed
from tradeloom.streaming.job import StreamJob

BATCH_BYTES = 1 << 30

_ROWS_PER_FILE = 250_000


def replay(
    job: StreamJob,
    *archives: DataFrame,
    periods: int = 2,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay one archive per feed through a new job and return the job's output.

    Rows are written unchanged to ``landing`` under the job's folder, one arrival-time period at a
    time. After each period, the job resumes from its checkpoint and processes the new data. The
    archives are split into ``periods`` periods of equal size, or more if a period would exceed
    roughly ``batch_bytes``. To go live, start the job on the same landing folder.
    """
    landing_dir = f"{job.folder}/landing"
    if Location(job.spark, job.folder).names():
        raise RefusedInputError(
            f"A replay into {job.folder} would repeat what is already there"
        )
    archives_by_feed = dict(zip(job.feeds, archives, strict=True))
    period_starts = _compute_period_starts(archives_by_feed, periods, batch_bytes)
    queues = [
        _ReplayQueue(feed, df, period_starts, f"{job.folder}/queued")
        for feed, df in archives_by_feed.items()
    ]
    for period in range(len(period_starts) + 1):
        period_landing_dir = job.period_landing(landing_dir, period)
        for queue in queues:
            queue.land(period, period_landing_dir)
        job.catch_up(period_landing_dir)
    return job.read()


class _ReplayQueue:
    """A staged copy of an archive, partitioned by period in one pass for any number of periods.

    Files are kept small so all cores can read a period in parallel, even if one task wrote it.
    """

    def __init__(
        self,
        feed: Feed,
        archive_df: DataFrame,
        period_starts: list[datetime],
        staging_dir: str,
    ):
        self._feed = feed
        self._folder = f"{staging_dir}/{feed.name}"
        self._rows = archive_df.select(*feed.sent_columns()).dropna(subset=feed.arrival)
        with_period_df = self._rows.withColumn(
            "period", _assign_period(F.col(feed.arrival), period_starts)
        )
        writer = with_period_df.write.partitionBy("period").option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )
        with use_concurrent_writers(archive_df.sparkSession):
            writer.parquet(self._folder)

    def land(self, period: int, landing_dir: str) -> None:
        """Add one period's rows to the feed's landing folder."""
        spark, feed = self._rows.sparkSession, self._feed
        partition_dir = Location(spark, f"{self._folder}/period={period}")
        part_files = [
            name for name in partition_dir.names() if name.startswith("part-")
        ]
        if not part_files:
            feed.land(self._rows.limit(0), landing_dir)
        elif feed.lands_as_parquet:
            for name in part_files:
                target_name = name.replace("part-", f"part-{period}-", 1)
                (partition_dir / name).move_to(
                    Location(spark, f"{landing_dir}/{feed.name}/{target_name}")
                )
        else:
            feed.land(
                spark.read.schema(self._rows.schema).parquet(partition_dir.path),
                landing_dir,
            )


def _assign_period(
    arrival: Column, period_starts: list[datetime], offset: int = 0
) -> Column:
    """Return ``offset`` plus the number of period starts <= ``arrival``, using binary search."""
    if not period_starts:
        return F.lit(offset)
    middle = len(period_starts) // 2
    earlier = _assign_period(arrival, period_starts[:middle], offset)
    later = _assign_period(arrival, period_starts[middle + 1 :], offset + middle + 1)
    return F.when(arrival < wall_clock(period_starts[middle]), earlier).otherwise(later)


def _compute_period_starts(
    archives_by_feed: Mapping[Feed, DataFrame], periods: int, batch_bytes: int
) -> list[datetime]:
    """Return the start time of each period after the first, based on bytes received per minute."""
    size_dfs = [
        df.select(feed.arrival, feed.row_bytes(df))
        for feed, df in archives_by_feed.items()
    ]
    arrivals_df = reduce(DataFrame.union, size_dfs).toDF("arrival", "size")
    minute = F.substring(F.col("arrival").cast("string"), 1, len("2000-01-01 00:00"))
    minute_stats = sorted(
        arrivals_df.groupBy(minute).agg(F.min("arrival"), F.sum("size")).collect()
    )
    total_bytes = sum(size for *_, size in minute_stats)
    num_periods = max(periods, math.ceil(total_bytes / batch_bytes))
    period_starts, cumulative_bytes = {}, 0
    for _, first_arrival, size in minute_stats:
        period_starts.setdefault(
            cumulative_bytes * num_periods // total_bytes, first_arrival
        )
        cumulative_bytes += size
    return list(period_starts.values())[1:]

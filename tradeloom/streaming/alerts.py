"""Streaming jobs that monitor sources for late trades, data quality issues and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.dates import ntz_to_utc_timestamp, seconds_between, week_start
from tradeloom.operators.cleaning import clean_trades, is_clean
from tradeloom.operators.ordering import RunningAggregate, with_running_aggregates
from tradeloom.operators.quality import (
    exceeds,
    prepare_for_quality_checks,
    is_missing_key_field,
)
from tradeloom.session import cached
from tradeloom.sources.messages import parse_message_trades
from tradeloom.sources.tables import Table, collect_partition_values
from tradeloom.sources.versioned import VersionedTable
from tradeloom.streaming.feeds import MESSAGES, TRADES
from tradeloom.streaming.job import StreamJob
from tradeloom.streaming.memory import BatchLog, DeduplicatedMessageJob, Snapshot

_LATEST_TRADE_DDL = "source_name string, trade_time timestamp_ntz"
_LATE_DDL = (
    f"message_id bigint, {_LATEST_TRADE_DDL}, newest_seen timestamp_ntz, behind_seconds double, "
    "published_week date"
)
_WINDOW_DDL = (
    "source_name string, window_start timestamp_ntz, row_count bigint, null_rows bigint, "
    "dropped_rows bigint, is_alert boolean, window_week date"
)
_WINDOW_KEYS = ("source_name", "window_start", "window_week")
_WINDOW_COUNTS = ("row_count", "null_rows", "dropped_rows")
_WINDOW_HOURS, _SLIDE_HOURS = 24, 6
_SPAN_DDL = "source_name string, first_at timestamp_ntz, last_at timestamp_ntz"
_SILENCE_DDL = (
    "source_name string, silent_from timestamp_ntz, silent_until timestamp_ntz"
)


class LateTrades(DeduplicatedMessageJob):
    """Appends to ``late`` trades more than ``tolerance`` behind their source's latest trade time.

    Messages are processed in publish order. Trades timestamped after their publish time are
    ignored, so a single bad future timestamp cannot mark all subsequent trades as late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: timedelta = timedelta(days=1)
    ):
        super().__init__(spark, folder)
        self._tolerance = tolerance
        self._newest = Snapshot(spark, f"{folder}/newest", _LATEST_TRADE_DDL)
        self._late = BatchLog(spark, f"{folder}/late", _LATE_DDL, "published_week")

    def write_messages(self, messages: DataFrame, batch_id: int) -> None:
        trade_time = F.col("trade_time")
        order_cols = ["published_at", "message_id"]
        trades = (
            clean_trades(parse_message_trades(messages))
            .select(
                "source_name",
                *order_cols,
                "published_week",
                F.col("timestamp").alias("trade_time"),
            )
            .where(trade_time <= F.col("published_at"))
        )
        # State rows from the previous batch have a null published_at, so they sort first.
        running_max_df = with_running_aggregates(
            trades.unionByName(self._newest.before(batch_id), allowMissingColumns=True),
            ["source_name"],
            order_cols,
            newest_seen=RunningAggregate(trade_time, "before", F.max),
        )
        lag_seconds = seconds_between(trade_time, F.col("newest_seen"))
        late_trades = running_max_df.where(
            lag_seconds > self._tolerance.total_seconds()
        )
        self._late.append(
            late_trades.withColumn("behind_seconds", lag_seconds), batch_id
        )
        latest_times = running_max_df.groupBy("source_name").agg(
            F.max(trade_time).alias("trade_time")
        )
        self._newest.save(latest_times, batch_id)

    def read(self) -> DataFrame:
        return self._late.read().drop("published_week")


class QualityAlerts(StreamJob):
    """Maintains ``windows``, the null and dropped row counts per source and sliding window.

    Windows are 24 hours long and slide every 6 hours. A window with at least ``min_rows`` rows
    alerts if its null rate or drop rate exceeds ``limit_percent``. Each micro-batch adds to the
    stored counts, so late-arriving rows are always included.
    """

    feeds = (TRADES,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit_percent: float = 10,
        min_rows: int = 20,
    ):
        super().__init__(spark, folder)
        self._is_alert = (F.col("row_count") >= min_rows) & (
            exceeds("null_rows", limit_percent) | exceeds("dropped_rows", limit_percent)
        )
        path = f"{folder}/windows"
        self._windows = VersionedTable.declare(spark, path, _WINDOW_DDL, "window_week")

    def prepare(self, trades: DataFrame) -> DataFrame:
        hour = F.hour("ingested_at")
        return prepare_for_quality_checks(trades).select(
            "source_name",
            F.to_date("ingested_at").cast("timestamp_ntz").alias("day"),
            (hour - hour % _SLIDE_HOURS).alias("slot"),
            is_missing_key_field().alias("has_null"),
            is_clean().alias("is_clean"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        slot_counts = batch.groupBy("source_name", "day", "slot").agg(
            F.count("*").alias("row_count"),
            F.count_if("has_null").alias("null_rows"),
            F.count_if(~F.col("is_clean")).alias("dropped_rows"),
        )
        hour_offsets = F.lit(list(range(0, _WINDOW_HOURS, _SLIDE_HOURS)))
        exploded_df = slot_counts.withColumn("age", F.explode(hour_offsets))
        start = F.col("day") + F.make_dt_interval(hours=F.col("slot") - F.col("age"))
        windowed_df = exploded_df.withColumns(
            {"window_start": start, "window_week": week_start(start)}
        )
        with cached(windowed_df.select(*_WINDOW_KEYS, *_WINDOW_COUNTS)) as new_counts:
            if weeks := collect_partition_values(new_counts, "window_week"):
                self._windows.merge(
                    batch_id, weeks, lambda stored: self._add(stored, new_counts)
                )

    def _add(self, stored_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
        grouped = (
            stored_counts.drop("is_alert")
            .unionByName(new_counts)
            .groupBy(*_WINDOW_KEYS)
        )
        totals = grouped.agg(*(F.sum(name).alias(name) for name in _WINDOW_COUNTS))
        return totals.withColumn("is_alert", self._is_alert)

    def read(self) -> DataFrame:
        return self._windows.read().drop("window_week")


class SourceSilence(StreamJob):
    """Maintains ``silences``, the outages in which a source sent nothing for longer than ``limit``.

    An outage still ongoing as of the latest message from any source has a null ``silent_until``.
    State holds only each source's intervals of continuous activity, so duplicate and out-of-order
    messages do not affect the result.
    """

    feeds = (MESSAGES,)

    def __init__(
        self, spark: SparkSession, folder: str, limit: timedelta = timedelta(hours=6)
    ):
        super().__init__(spark, folder)
        self._limit = limit.total_seconds()
        self._spans = Snapshot(spark, f"{folder}/spans", _SPAN_DDL)
        self._silences = Table.declare(spark, f"{folder}/silences", _SILENCE_DDL)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select("source_name", "published_at")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A time bucket as wide as the limit cannot contain an outage, so its min and max suffice.
        bucket = F.floor(
            F.unix_micros(ntz_to_utc_timestamp(F.col("published_at")))
            / (self._limit * 1e6)
        )
        bucket_bounds = batch.groupBy("source_name", bucket.alias("slot")).agg(
            F.min("published_at").alias("first_at"),
            F.max("published_at").alias("last_at"),
        )
        intervals = self._spans.before(batch_id).unionByName(bucket_bounds.drop("slot"))
        merged_intervals = self._spans.save(self._join_up(intervals), batch_id)
        self._silences.replace(self._between(merged_intervals))

    def read(self) -> DataFrame:
        return self._silences.read()

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        """Merge activity intervals that overlap or are at most ``limit`` apart."""
        window = Window.partitionBy("source_name").orderBy("first_at")
        active_until = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        follows_outage = seconds_between(active_until, F.col("first_at")) > self._limit
        return (
            intervals.withColumn("follows_silence", follows_outage)
            .withColumn("span_no", F.count_if("follows_silence").over(window))
            .groupBy("source_name", "span_no")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        )

    def _between(self, intervals: DataFrame) -> DataFrame:
        """Return the outage, if any, that follows each activity interval."""
        latest_time = intervals.agg(F.max("last_at")).scalar()
        resumed_at = F.lead("first_at").over(
            Window.partitionBy("source_name").orderBy("first_at")
        )
        gaps = intervals.withColumns(
            {"silent_from": F.col("last_at"), "silent_until": resumed_at}
        )
        return gaps.where(
            seconds_between(F.col("silent_from"), latest_time) > self._limit
        )

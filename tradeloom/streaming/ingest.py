"""Streaming ingestion jobs for the raw and clean layers."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.conditions import any_of
from tradeloom.functions.dates import wall_clock
from tradeloom.operators.cleaning import clean_trades, parse_trades
from tradeloom.operators.spreading import (
    find_duplicate_candidates,
    collect_trading_days,
    deduplicate_against_stored,
)
from tradeloom.schema import PARSED_FIELDS_DDL, TRADE_FIELDS, WEEK
from tradeloom.session import cached, using_settings
from tradeloom.sources.csv_files import (
    BAD_RECORDS_DDL,
    filter_bad_records,
    parse_records,
    attach_file_headers,
    filter_good_records,
)
from tradeloom.sources.filesystem import Location
from tradeloom.sources.messages import decode_messages
from tradeloom.sources.tables import use_even_splits
from tradeloom.streaming.feeds import BYTES_PER_FILE, FILES, MESSAGES, TRADES
from tradeloom.streaming.job import StreamJob
from tradeloom.streaming.memory import MESSAGE_KEY_DDL, BatchLog, deduplicate_messages

_MESSAGE_DDL = f"{MESSAGE_KEY_DDL}, source_name string, payload string"
_CLEAN_DDL = f"{PARSED_FIELDS_DDL}, {WEEK} date"
_MAX_TIME_RANGES = 64
_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"
# File systems where listing files on the driver is about as fast as listing them in tasks.
_FAST_LISTING_SCHEMES = ("file", "hdfs", "viewfs")


class FeedIngest(StreamJob):
    """Writes deduplicated, parsed messages and their payloads to ``raw``, partitioned by week.

    Malformed messages are retained in ``raw`` and also copied to ``quarantine``.
    """

    feeds = (MESSAGES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        raw_ddl = f"{_MESSAGE_DDL}, is_malformed boolean, {PARSED_FIELDS_DDL}"
        self.raw = BatchLog(spark, f"{folder}/raw", raw_ddl, "published_week")
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", _MESSAGE_DDL, "published_week"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_messages = deduplicate_messages(batch, self.raw, batch_id)
        with cached(parse_trades(decode_messages(new_messages))) as messages:
            self.quarantine.append(messages.where("is_malformed"), batch_id)
            self.raw.append(messages, batch_id)

    def read(self) -> DataFrame:
        return self.raw.read()


class FileLoader(StreamJob):
    """Appends the clean trades from each new CSV file to ``clean``, with their ``file_id``.

    Invalid files and malformed records go to ``quarantine`` instead of failing the stream.
    """

    feeds = (FILES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clean = BatchLog(
            spark, f"{folder}/clean", f"file_id bigint, {_CLEAN_DDL}", WEEK
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", BAD_RECORDS_DDL, "problem"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_records(attach_file_headers(batch))) as records:
            self.quarantine.append(filter_bad_records(records), batch_id)
            self.clean.append(clean_trades(filter_good_records(records)), batch_id)

    def read(self) -> DataFrame:
        return self.clean.read()

    def period_landing(self, landing_dir: str, period: int) -> str:
        """Return a per-period subdirectory of the feed, to avoid listing earlier periods."""
        return f"{landing_dir}/{FILES.name}/period={period}"

    def catch_up(self, landing_dir: str) -> None:
        """Load a backlog of files, avoiding Spark's default of one listing task per file."""
        settings = {
            f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": self.spark.sparkContext.defaultParallelism,
            "spark.sql.files.openCostInBytes": BYTES_PER_FILE,
        }
        if Location(self.spark, landing_dir).scheme() in _FAST_LISTING_SCHEMES:
            settings[f"{_PARTITION_DISCOVERY_PREFIX}.threshold"] = 2**31 - 1
        with using_settings(self.spark, settings):
            super().catch_up(landing_dir)


class CleanDeduplicator(StreamJob):
    """Appends deduplicated clean trades to ``clean``, no matter how late duplicates arrive.

    The clean layer doubles as the deduplication state. Duplicates share a timestamp and the files
    are sorted by timestamp, so only the time ranges covered by the micro-batch are scanned.
    """

    feeds = (TRADES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clean = BatchLog(spark, f"{folder}/clean", _CLEAN_DDL, WEEK, "timestamp")

    def prepare(self, trades: DataFrame) -> DataFrame:
        return clean_trades(trades).select(*TRADE_FIELDS, WEEK)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as trades:
            days = collect_trading_days(trades)
            stored_df = None
            if batch_id:
                stored_df = self.clean.before(batch_id, {day.week for day in days})
                stored_df = find_duplicate_candidates(
                    stored_df.where(build_time_range_filter(trades)), trades, days
                )
            with use_even_splits(trades.sparkSession):
                self.clean.append(
                    deduplicate_against_stored(trades, stored_df, days),
                    batch_id,
                    rebalance=False,
                )

    def read(self) -> DataFrame:
        return self.clean.read()


def build_time_range_filter(trades: DataFrame) -> Column:
    """Build a pushdown filter of a bounded number of ``timestamp`` ranges covering all trades.

    The ranges exclude the widest gaps between hours that contain trades.
    """
    by_hour = trades.groupBy(F.to_date("timestamp"), F.hour("timestamp"))
    ranges = sorted(
        row[2:] for row in by_hour.agg(F.min("timestamp"), F.max("timestamp")).collect()
    )
    if not ranges:
        return F.lit(False)
    gaps = [(prev[1], curr[0]) for prev, curr in pairwise(ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    endpoints = [
        ranges[0][0],
        *(ts for gap in sorted(widest_gaps) for ts in gap),
        ranges[-1][1],
    ]
    bounds = list(map(wall_clock, endpoints))
    return any_of(map(F.col("timestamp").between, bounds[0::2], bounds[1::2]))

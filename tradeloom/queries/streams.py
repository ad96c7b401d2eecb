"""Streaming queries. Each replays stored tables through a job and returns its final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.queries import shared_sql as sql
from tradeloom.schema import TRADE_FIELDS, WEEK
from tradeloom.session import make_scratch_path
from tradeloom.sources.inputs import read_table
from tradeloom.streaming.alerts import LateTrades, QualityAlerts, SourceSilence
from tradeloom.streaming.corrections import CorrectedTotals
from tradeloom.streaming.ingest import CleanDeduplicator, FeedIngest, FileLoader
from tradeloom.streaming.job import StreamJob
from tradeloom.streaming.replay import replay
from tradeloom.streaming.totals import ClosedWeeks, LiveTopClients, LiveWeeklyTable

_CLEAN_MESSAGES = f"{sql.MESSAGE_CTES}, {sql.build_cleaning_ctes('message_trades')}"
_FEED_CLOCK = "(SELECT max(published_at) FROM trade_messages)"


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message feed into the raw layer exactly once, quarantining malformed messages."""
    raw = _replay_stream_job(spark, data_dir, FeedIngest)
    return raw.select(
        "message_id", "source_name", "published_at", "is_malformed", *TRADE_FIELDS
    )


STREAM_FEED_INGEST_SQL = f"""
WITH {_CLEAN_MESSAGES}
SELECT message_id, source_name, published_at, is_malformed, {sql.FIELDS} FROM parsed
"""


def stream_file_loader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files as they arrive and return trade count and volume per file and week."""
    per_file = _replay_stream_job(spark, data_dir, FileLoader).groupBy("file_id", WEEK)
    return per_file.agg(
        F.count("*").alias("trade_count"), F.sum("quantity").alias("total_volume")
    )


STREAM_FILE_LOADER_SQL = f"""
WITH {sql.FILE_CTES}, {sql.build_cleaning_ctes("file_trades")}
SELECT file_id, week_start_date, count(*) AS trade_count, sum(quantity) AS total_volume
FROM clean GROUP BY ALL
"""


def stream_clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate incoming trades, then append them to the clean layer."""
    return _replay_stream_job(spark, data_dir, CleanDeduplicator)


STREAM_CLEAN_DEDUP_SQL = f"""
WITH {sql.CLEAN_CTES} SELECT DISTINCT {sql.FIELDS}, week_start_date FROM clean
"""


def stream_weekly_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the weekly table from the feed, updating past weeks for late-arriving trades."""
    return _replay_stream_job(spark, data_dir, LiveWeeklyTable)


STREAM_WEEKLY_TRADES_SQL = f"WITH {_CLEAN_MESSAGES} {sql.weekly('clean')}"


def stream_closed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each closed week's volume per tier and symbol once, routing late trades separately."""
    return _replay_stream_job(spark, data_dir, ClosedWeeks)


STREAM_CLOSED_WEEKS_SQL = f"""
WITH {_CLEAN_MESSAGES}
SELECT week_start_date, client_type, symbol, sum(quantity) AS total_volume, count(*) AS trade_count
FROM clean WHERE published_at < week_start_date + 8 AND week_start_date + 8 <= {_FEED_CLOCK}
GROUP BY ALL
"""


def stream_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live report of the top three clients by volume in each tier."""
    return _replay_stream_job(spark, data_dir, LiveTopClients)


STREAM_TOP_CLIENTS_SQL = f"""
WITH {_CLEAN_MESSAGES}
SELECT client_type, CAST(row_number() OVER (PARTITION BY client_type
        ORDER BY round(sum(quantity), 4) DESC, user_id) AS INTEGER) AS volume_rank,
    user_id, sum(quantity) AS total_volume, round(coalesce(sum(pnl), 0), 4) AS total_pnl
FROM clean WHERE user_id IS NOT NULL GROUP BY client_type, user_id QUALIFY volume_rank <= 3
"""


def stream_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain corrected weekly totals per tier from separate trade and correction streams."""
    return _replay_stream_job(spark, data_dir, CorrectedTotals)


STREAM_CORRECTIONS_SQL = f"""
WITH {sql.CORRECTED_CTES}, {sql.build_cleaning_ctes("corrected")}
SELECT week_start_date, client_type, sum(quantity) AS total_volume, count(*) AS trade_count
FROM clean GROUP BY ALL
"""


def stream_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades more than a day behind the latest event time seen from their source."""
    return _replay_stream_job(spark, data_dir, LateTrades)


STREAM_LATE_TRADES_SQL = f"""
WITH {_CLEAN_MESSAGES}
SELECT message_id, source_name, timestamp AS trade_time,
    max(timestamp) OVER (PARTITION BY source_name ORDER BY published_at, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen,
    (epoch_us(newest_seen) - epoch_us(timestamp)) / 1e6 AS behind_seconds
FROM clean WHERE timestamp <= published_at QUALIFY behind_seconds > 86400
"""


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor null and drop rates per source over a 24-hour sliding window; alert above 10%."""
    return _replay_stream_job(spark, data_dir, QualityAlerts)


STREAM_QUALITY_ALERTS_SQL = f"""
WITH {sql.CLEAN_CTES},
windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, ingested_at) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM inspected
)
SELECT source_name, window_start, count(*) AS row_count,
    count(*) FILTER ({sql.IS_MISSING_KEY_FIELD}) AS null_rows,
    count(*) FILTER (NOT is_clean) AS dropped_rows,
    row_count >= 20 AND 10 * greatest(null_rows, dropped_rows) > row_count AS is_alert
FROM windowed GROUP BY source_name, window_start
"""


def stream_source_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed outages, where a source sends no messages for more than six hours."""
    return _replay_stream_job(spark, data_dir, SourceSilence)


STREAM_SOURCE_SILENCE_SQL = f"""
SELECT source_name, published_at AS silent_from,
    lead(published_at) OVER (PARTITION BY source_name ORDER BY published_at) AS silent_until
FROM trade_messages
QUALIFY coalesce(silent_until, {_FEED_CLOCK}) > silent_from + INTERVAL 6 HOURS
"""


def _replay_stream_job(
    spark: SparkSession, data_dir: str, job: type[StreamJob]
) -> DataFrame:
    input_dfs = [read_table(spark, data_dir, feed.name) for feed in job.feeds]
    return replay(job(spark, make_scratch_path(spark, "stream")), *input_dfs)

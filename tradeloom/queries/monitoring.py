"""Monitoring queries for late arrivals, freshness, coverage gaps, unexpected keys and anomalies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import coverage, monitoring, tiers
from tradeloom.operators.weekly import as_totals
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.shared import AS_OF, FIRST_WEEK, LAST_WEEK, read_clean, read_raw
from tradeloom.sources.inputs import read_table

FIRST_DAY = date(2024, 7, 1)
LAST_DAY = date(2024, 12, 31)

_EACH_WEEK = (
    "DATE '2024-07-02' + CAST(unnest(range(26)) * 7 AS INTEGER) AS week_start_date"
)
_WEEK_IS_EXPECTED = """coalesce(expected_from <= week_start_date, true)
    AND coalesce(week_start_date + 6 <= expected_to, true)"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share and ingestion lag of late trades per source and arrival week."""
    sources = read_table(spark, data_dir, "expected_sources")
    return monitoring.summarize_late_arrivals(read_clean(spark, data_dir), sources)


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {sql.CLEAN_CTES},
lags AS (
    SELECT source_name, {sql.tuesday_week_start_sql("ingested_at")} AS arrival_week,
        (epoch_us(ingested_at) - epoch_us(timestamp)) / 1e6 AS lag,
        CASE WHEN lag > 60.0 * coalesce(max_delay_minutes, 60) THEN lag END AS late_lag
    FROM clean LEFT JOIN expected_sources USING (source_name)
)
SELECT source_name, arrival_week, count(*) AS trade_count, count(*) FILTER (lag < 0) AS early_count,
    count(late_lag) AS late_count, late_count / trade_count AS late_share,
    avg(late_lag) AS mean_late_seconds, max(late_lag) AS max_late_seconds
FROM lags GROUP BY source_name, arrival_week
"""


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each source's latest trade and flag expected sources that are stale."""
    sources = read_table(spark, data_dir, "expected_sources")
    return monitoring.source_freshness(read_raw(spark, data_dir), sources, AS_OF)


SOURCE_FRESHNESS_SQL = f"""
WITH {sql.CLEAN_CTES},
seen AS (
    SELECT source_name,
        max(timestamp) FILTER (is_clean AND timestamp <= '2025-01-01') AS latest_trade
    FROM parsed GROUP BY source_name
)
SELECT source_name, latest_trade,
    (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(latest_trade)) / 1e6 AS age_seconds,
    listed.source_name IS NOT NULL AND coalesce(expected_from <= '2024-12-31', true)
        AND coalesce(expected_to >= '2024-12-31', true) AS is_expected,
    is_expected AND coalesce(age_seconds > 86400, true) AS is_stale
FROM seen FULL JOIN expected_sources listed USING (source_name)
"""


def week_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure completeness 0 to 14 days after each week ends, to help choose a late-data cutoff."""
    return monitoring.week_completeness(read_clean(spark, data_dir))


WEEK_COMPLETENESS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT week_start_date, wait_days, count(*) AS trade_count,
    count(*) FILTER (ingested_at < week_start_date + 7 + wait_days) AS arrived_count,
    arrived_count / trade_count AS arrived_share
FROM (SELECT *, unnest([0, 1, 3, 7, 14]) AS wait_days FROM clean)
GROUP BY week_start_date, wait_days
"""


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row count, byte count and peak hour per source, for loader capacity planning."""
    return monitoring.ingest_throughput(read_raw(spark, data_dir))


INGEST_THROUGHPUT_SQL = f"""
WITH hours AS (
    SELECT source_name, date_trunc('hour', ingested_at) AS began, count(*) AS arrivals,
        sum(strlen(concat({sql.FIELDS}))) AS bytes
    FROM trades GROUP BY ALL
)
SELECT source_name, CAST(began AS DATE) AS ingest_date, CAST(sum(arrivals) AS BIGINT) AS row_count,
    CAST(sum(bytes) AS BIGINT) AS byte_count,
    CAST(hour(first(began ORDER BY arrivals DESC, began)) AS INTEGER) AS peak_hour,
    max(arrivals) AS peak_hour_rows
FROM hours GROUP BY ALL
"""


def weekly_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect week-over-week changes above 50% in volume, trade count or PnL per tier or symbol."""
    return monitoring.weekly_jumps(as_totals(read_clean(spark, data_dir)))


WEEKLY_JUMPS_SQL = f"""
WITH {sql.CLEAN_CTES},
members AS (
    SELECT *, unnest(['client_type', 'symbol']) AS series_kind,
        unnest([client_type, symbol]) AS series_key
    FROM clean
),
points AS (
    SELECT series_kind, series_key, week_start_date,
        unnest(['total_volume', 'trade_count', 'total_pnl']) AS metric,
        round(unnest([sum(quantity), count(*), coalesce(sum(pnl), 0)]), 4) AS amount
    FROM members WHERE series_key IS NOT NULL GROUP BY series_kind, series_key, week_start_date
),
exact AS (SELECT *, CAST(amount AS DECIMAL(30, 4)) AS figure FROM points)
SELECT series_kind, series_key, metric, this.week_start_date,
    earlier.amount AS previous_value, this.amount AS current_value
FROM exact this JOIN exact earlier USING (series_kind, series_key, metric)
WHERE earlier.week_start_date = this.week_start_date - 7
    AND 2 * abs(this.figure - earlier.figure) > abs(earlier.figure)
"""


def missing_source_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected daily deliveries that never came."""
    sources = read_table(spark, data_dir, "expected_sources")
    return coverage.missing_source_days(
        read_raw(spark, data_dir), sources, FIRST_DAY, LAST_DAY
    )


MISSING_SOURCE_DAYS_SQL = """
WITH seen AS (SELECT DISTINCT source_name, CAST(ingested_at AS DATE) AS day FROM trades),
due AS (
    SELECT *, DATE '2024-07-01' + CAST(unnest(range(184)) AS INTEGER) AS day FROM expected_sources
)
SELECT due.source_name, due.day AS missing_date, seen.day AS last_delivery_date
FROM due ASOF LEFT JOIN seen ON due.source_name = seen.source_name AND due.day >= seen.day
WHERE coalesce(expected_from <= due.day, true) AND coalesce(due.day <= expected_to, true)
    AND seen.day IS DISTINCT FROM due.day
"""


def missing_symbol_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weeks in which an expected symbol has no trades."""
    trades = read_clean(spark, data_dir)
    symbols = read_table(spark, data_dir, "expected_symbols")
    return coverage.missing_symbol_weeks(trades, symbols, FIRST_WEEK, LAST_WEEK)


MISSING_SYMBOL_WEEKS_SQL = f"""
WITH {sql.CLEAN_CTES},
seen AS (SELECT DISTINCT symbol, week_start_date AS last_traded_week FROM clean),
due AS (SELECT *, {_EACH_WEEK} FROM expected_symbols)
SELECT due.symbol, week_start_date, last_traded_week
FROM due ASOF LEFT JOIN seen ON due.symbol = seen.symbol AND week_start_date >= last_traded_week
WHERE {_WEEK_IS_EXPECTED} AND last_traded_week IS DISTINCT FROM week_start_date
"""


def client_silence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactivity periods: consecutive weeks in which an expected client has no trades."""
    trades = read_clean(spark, data_dir)
    users = read_table(spark, data_dir, "expected_users")
    return coverage.client_silence_spells(trades, users, FIRST_WEEK, LAST_WEEK)


CLIENT_SILENCE_SPELLS_SQL = f"""
WITH {sql.CLEAN_CTES},
due AS (
    SELECT user_id, week_start_date, max(week_start_date) OVER (PARTITION BY user_id) AS last_due
    FROM (SELECT *, {_EACH_WEEK} FROM expected_users) WHERE {_WEEK_IS_EXPECTED}
),
silent AS (
    SELECT *, week_start_date - 7 * CAST(
        row_number() OVER (PARTITION BY user_id ORDER BY week_start_date) AS INTEGER) AS spell
    FROM due ANTI JOIN clean USING (user_id, week_start_date)
)
SELECT user_id, min(week_start_date) AS first_week, max(week_start_date) AS last_week,
    CAST(count(*) AS INTEGER) AS week_count, last_week = last_due AS is_ongoing
FROM silent GROUP BY user_id, spell, last_due
"""


def unexpected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, symbols and sources that are unlisted or trade outside their expected period."""
    reference_tables = {
        "user_id": read_table(spark, data_dir, "expected_users"),
        "symbol": read_table(spark, data_dir, "expected_symbols"),
        "source_name": read_table(spark, data_dir, "expected_sources"),
    }
    return coverage.unexpected_keys(read_clean(spark, data_dir), reference_tables)


UNEXPECTED_KEYS_SQL = f"WITH {sql.CLEAN_CTES} " + " UNION ALL ".join(
    f"""
SELECT '{key_col}' AS key_kind, CAST(clean.{key_col} AS VARCHAR) AS key_value,
    if(listed.{key_col} IS NULL, 'unlisted', 'outside_period') AS problem,
    count(*) AS trade_count, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM clean LEFT JOIN expected_{table_suffix} listed ON clean.{key_col} = listed.{key_col}
WHERE clean.{key_col} IS NOT NULL AND (listed.{key_col} IS NULL
    OR CAST(timestamp AS DATE) < expected_from OR CAST(timestamp AS DATE) > expected_to)
GROUP BY ALL"""
    for key_col, table_suffix in (
        ("user_id", "users"),
        ("symbol", "symbols"),
        ("source_name", "sources"),
    )
)


def tier_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose tier on their latest trade differs from the reference table."""
    users = read_table(spark, data_dir, "expected_users")
    return tiers.tier_mismatches(read_clean(spark, data_dir), users, AS_OF)


TIER_MISMATCHES_SQL = f"""
WITH {sql.CLEAN_CTES},
latest AS (
    SELECT user_id, client_type AS traded_tier, timestamp AS last_trade_time
    FROM clean WHERE timestamp <= '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, row_id DESC) = 1
)
SELECT user_id, lower({sql.strip_sql("client_type")}) AS known_tier, traded_tier, last_trade_time
FROM expected_users JOIN latest USING (user_id)
WHERE known_tier IN ('gold', 'silver', 'bronze') AND known_tier <> traded_tier
"""

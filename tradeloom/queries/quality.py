"""Validation, quarantine and quality gates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import quality, validation
from tradeloom.plans.gated_load import GatedLoad
from tradeloom.plans.layers import quarantine_rejects
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.shared import AS_OF, read_raw
from tradeloom.schema import TRADE_FIELDS
from tradeloom.session import make_scratch_path
from tradeloom.sources.csv_files import parse_delivered_trades
from tradeloom.sources.exports import write_extract
from tradeloom.sources.inputs import read_table
from tradeloom.sources.messages import parse_message_trades

RELEASE_RUNS = (date(2024, 10, 31), None)

_IS_BLANK = f"coalesce({sql.strip_sql('timestamp')}, '') = ''"
_FIXED_RULES = """
    p_timestamp IS NULL AS invalid_timestamp_format,
    coalesce(p_price <= 0, true) AS invalid_price,
    coalesce(p_side NOT IN ('buy', 'sell'), true) AS invalid_side,
    coalesce(p_client_type NOT IN ('gold', 'silver', 'bronze'), true) AS invalid_client_type"""


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw trade and violated format rule."""
    rules = validation.FormatRules(as_of=AS_OF)
    return validation.build_validation_report(
        read_raw(spark, data_dir), rules, "row_id"
    )


VALIDATION_REPORT_SQL = f"""
WITH {sql.CLEAN_CTES},
verdicts AS (
    SELECT row_id, {_FIXED_RULES}, p_timestamp > '2025-01-01' AS timestamp_in_future,
        coalesce(p_quantity <= 0 OR p_quantity <> floor(p_quantity), true) AS invalid_quantity
    FROM inspected
)
SELECT rule, row_id, {sql.FIELDS}
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE row_id) INTO NAME rule VALUE is_broken)
JOIN as_read USING (row_id) WHERE is_broken
"""


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per source, allowing future timestamps and fractional quantities."""
    rules = validation.FormatRules(forbid_future=False, whole_quantities=False)
    return validation.validation_summary(read_raw(spark, data_dir), rules)


VALIDATION_SUMMARY_SQL = f"""
WITH {sql.CLEAN_CTES},
verdicts AS (
    SELECT row_id, source_name, {_FIXED_RULES},
        coalesce(p_quantity <= 0, true) AS invalid_quantity
    FROM inspected
)
SELECT source_name, rule, count(*) AS row_count, count(*) FILTER (is_broken) AS violation_count,
    violation_count / row_count AS violation_share, min(row_id) FILTER (is_broken) AS first_row_id
FROM (UNPIVOT verdicts ON COLUMNS('invalid_.*') INTO NAME rule VALUE is_broken)
GROUP BY source_name, rule
"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trades dropped by cleaning, with a rejection reason, so they can be repaired."""
    quarantine = quarantine_rejects(
        read_raw(spark, data_dir), make_scratch_path(spark, "quarantine")
    )
    return quarantine.read().select("row_id", "reason", "source_name", *TRADE_FIELDS)


REJECTED_ROWS_SQL = f"""
WITH {sql.CLEAN_CTES},
reasons AS (
    SELECT row_id, CASE WHEN {_IS_BLANK} THEN 'blank_timestamp'
        WHEN p_timestamp IS NULL THEN 'bad_timestamp' WHEN p_quantity IS NULL THEN 'bad_quantity'
        WHEN p_price IS NULL THEN 'bad_price' ELSE 'unknown_tier' END AS reason
    FROM inspected WHERE NOT is_clean
)
SELECT row_id, reason, source_name, {sql.FIELDS} FROM reasons JOIN trades USING (row_id)
"""


def drop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each cleaning step per ingestion date."""
    return quality.drop_funnel(read_raw(spark, data_dir))


DROP_FUNNEL_SQL = f"""
WITH {sql.CLEAN_CTES},
fates AS (
    SELECT CAST(ingested_at AS DATE) AS ingest_date, CASE WHEN {_IS_BLANK} THEN 1
        WHEN p_timestamp IS NULL OR p_quantity IS NULL OR p_price IS NULL THEN 2
        WHEN NOT is_clean THEN 3
        WHEN row_id NOT IN (SELECT min(row_id) FROM clean GROUP BY {sql.FIELDS}) THEN 4
        ELSE 5 END AS dropped_at
    FROM inspected
)
SELECT ingest_date, step_no,
    ['blank_timestamp', 'unparsed', 'unknown_tier', 'duplicate'][step_no] AS step_name,
    count(*) FILTER (dropped_at >= step_no) AS rows_in,
    count(*) FILTER (dropped_at = step_no) AS rows_dropped,
    rows_dropped / nullif(rows_in, 0) AS dropped_share
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step_no FROM fates) GROUP BY ingest_date, step_no
"""


def daily_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily null and parse error percentages for the key trade fields."""
    return quality.daily_column_quality(read_raw(spark, data_dir))


DAILY_COLUMN_QUALITY_SQL = f"WITH {sql.CLEAN_CTES} " + " UNION ALL ".join(f"""
SELECT CAST(ingested_at AS DATE) AS ingest_date, '{field}' AS column_name, count(*) AS row_count,
    count(*) - count({field}) AS null_count, count({field}) - count(p_{field}) AS error_count,
    {sql.percent("null_count", "row_count")} AS null_percent,
    {sql.percent("error_count", "row_count")} AS error_percent
FROM inspected GROUP BY ingest_date""" for field in quality.KEY_FIELDS)


def unparsed_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse errors by source and value pattern (e.g. decimal commas), with an example."""
    return quality.count_unparsed_patterns(read_raw(spark, data_dir))


UNPARSED_VALUE_SHAPES_SQL = f"WITH {sql.CLEAN_CTES} " + " UNION ALL ".join(
    rf"""
SELECT source_name, '{field}' AS column_name,
    regexp_replace(regexp_replace({field}, '\pL+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS row_count, min(row_id) AS first_row_id, arg_min({field}, row_id) AS example
FROM inspected WHERE {field} IS NOT NULL AND p_{field} IS NULL GROUP BY ALL"""
    for field in quality.TYPED_FIELDS
)


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily batches that pass the null, type and range checks, and hold the rest."""
    loader = GatedLoad(
        spark, make_scratch_path(spark, "gated"), quality.GateLimits(as_of=AS_OF)
    )
    loader.load(read_raw(spark, data_dir))
    return loader.gates.read()


QUALITY_GATED_LOAD_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT source_name, CAST(ingested_at AS DATE) AS ingest_date, count(*) AS row_count,
    count(*) FILTER ({sql.IS_MISSING_KEY_FIELD}) AS null_rows,
    count(*) FILTER ({sql.HAS_PARSE_ERROR}) AS type_rows,
    count(*) FILTER ({sql.IS_OUT_OF_RANGE}) AS range_rows,
    10 * greatest(null_rows, type_rows, range_rows) <= row_count AS passed,
    if(passed, count(*) FILTER (is_clean), 0) AS published_rows
FROM inspected GROUP BY source_name, ingest_date
"""


def held_batch_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each held batch on the first day corrections bring it within quality thresholds."""
    output_dir = make_scratch_path(spark, "gated")
    loader = GatedLoad(spark, output_dir, quality.GateLimits(as_of=AS_OF))
    loader.load(read_raw(spark, data_dir))
    for cutoff_date in RELEASE_RUNS:
        loader.release(read_table(spark, data_dir, "correction_feed"), cutoff_date)
    return write_extract(loader.release_report(), f"{output_dir}/release_report")


HELD_BATCH_RELEASE_SQL = f"""
WITH failing AS (
    SELECT source_name, ingest_date, row_count AS held_rows
    FROM ({QUALITY_GATED_LOAD_SQL}) WHERE NOT passed
),
held AS (
    FROM (SELECT *, CAST(ingested_at AS DATE) AS ingest_date FROM trades)
    SEMI JOIN failing USING (source_name, ingest_date)
),
days AS (
    SELECT source_name, ingest_date, ingest_date AS day FROM failing
    UNION SELECT source_name, ingest_date, greatest(CAST(received_at AS DATE), ingest_date)
    FROM held JOIN correction_feed USING (row_id)
),
daily AS (FROM held JOIN days USING (source_name, ingest_date)),
decided AS (
    SELECT source_name, ingest_date, day, correction_feed.*
    FROM daily JOIN correction_feed USING (row_id)
    WHERE change_type IN ('amend', 'cancel') AND CAST(received_at AS DATE) <= day
    QUALIFY row_number() OVER (
        PARTITION BY row_id, day ORDER BY corrected_at DESC, correction_id DESC) = 1
),
retested AS (
    SELECT source_name, ingest_date, day, {sql.FIELDS} FROM decided WHERE change_type = 'amend'
    UNION ALL
    SELECT source_name, ingest_date, day, {sql.FIELDS}
    FROM daily ANTI JOIN decided USING (row_id, day)
),
{sql.build_cleaning_ctes("retested", "day_")},
tests AS (
    SELECT source_name, ingest_date, day, count(*) FILTER (is_clean) AS clean_rows,
        sum(p_quantity) FILTER (is_clean) AS volume,
        10 * greatest(count(*) FILTER ({sql.IS_MISSING_KEY_FIELD}), count(*) FILTER ({sql.HAS_PARSE_ERROR}),
            count(*) FILTER ({sql.IS_OUT_OF_RANGE})) > count(*) AS fails
    FROM day_inspected GROUP BY source_name, ingest_date, day
),
released AS (
    FROM days LEFT JOIN tests USING (source_name, ingest_date, day) WHERE fails IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY source_name, ingest_date ORDER BY day) = 1
)
SELECT failing.*, day AS release_date, coalesce(clean_rows, 0) AS published_rows,
    coalesce(volume, 0) AS published_volume
FROM failing LEFT JOIN released USING (source_name, ingest_date)
"""


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trade overlap across ingestion channels, which can cause double counting."""
    return quality.channel_overlap(
        {
            "trades": read_raw(spark, data_dir),
            "files": parse_delivered_trades(read_table(spark, data_dir, "trade_files")),
            "messages": parse_message_trades(
                read_table(spark, data_dir, "trade_messages")
            ),
        }
    )


CHANNEL_OVERLAP_SQL = f"""
WITH {sql.ALL_CHANNEL_CTES},
held AS (
    SELECT {sql.FIELDS}, week_start_date, list(channel) AS channels FROM all_clean GROUP BY ALL
)
SELECT week_start_date, 'trades' IN channels AS in_trades, 'files' IN channels AS in_files,
    'messages' IN channels AS in_messages, count(*) AS trade_count, sum(quantity) AS total_volume
FROM held GROUP BY ALL
"""

"""Queries that run the weekly batch in each of its modes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.blanks import BlankTimestampError, find_first_blank_timestamps
from tradeloom.operators.weekly import WeeklyOptions
from tradeloom.plans.weekly_batch import (
    DEFAULT_TABLE_NAME,
    BatchOutputs,
    load_weekly_table,
    run_batch,
    run_file_batch,
    run_strict_batch,
)
from tradeloom.plans.weekly_table import DROP_BLANKS
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.shared import AS_OF, read_raw
from tradeloom.session import make_scratch_path
from tradeloom.sources.inputs import get_table_path


def weekly_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly volume, trade count, average price and PnL per client and symbol."""
    return _build_weekly_table(spark, data_dir, DROP_BLANKS)


WEEKLY_TRADES_SQL = f"WITH {sql.CLEAN_CTES} {sql.weekly('clean')}"


def weekly_trades_monday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly table with Monday-start weeks, including PnL for null users or symbols."""
    options = replace(DROP_BLANKS, first_day="monday", pnl_for_null_keys=True)
    return _build_weekly_table(spark, data_dir, options)


WEEKLY_TRADES_MONDAY_SQL = f"""
WITH {sql.CLEAN_CTES},
from_monday AS (
    SELECT * REPLACE (
        CAST(date_trunc('week', timestamp) AS DATE) AS week_start_date, cashflow AS pnl)
    FROM clean
)
{sql.weekly("from_monday")}
"""


def weekly_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch on CSV deliveries: quarantine, validation, weekly table and reports."""
    outputs = BatchOutputs.under(make_scratch_path(spark, "batch"), DEFAULT_TABLE_NAME)
    deliveries_path = get_table_path(data_dir, "trade_files")
    return run_file_batch(
        spark,
        deliveries_path,
        outputs,
        DROP_BLANKS,
        "deliveries",
        allow_empty=True,
        as_of=AS_OF,
    ).weekly


WEEKLY_ETL_JOB_SQL = f"WITH {sql.FILE_CTES}, {sql.build_cleaning_ctes('file_trades')} {sql.weekly('clean')}"


def weekly_etl_no_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch with PnL excluded from both the table and the reports."""
    outputs = BatchOutputs.under(make_scratch_path(spark, "batch"))
    options = replace(DROP_BLANKS, include_pnl=False)
    return run_batch(read_raw(spark, data_dir), outputs, options).weekly


WEEKLY_ETL_NO_PNL_SQL = f"SELECT * EXCLUDE (total_pnl) FROM ({WEEKLY_TRADES_SQL})"


def weekly_etl_reject_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch in default mode and return the first rows with blank timestamps, if any."""
    raw_df = read_raw(spark, data_dir)
    try:
        run_batch(
            raw_df,
            BatchOutputs.under(make_scratch_path(spark, "batch")),
            WeeklyOptions(),
        )
    except BlankTimestampError as error:
        return error.offenders
    return find_first_blank_timestamps(raw_df.limit(0), ["row_id"])


WEEKLY_ETL_REJECT_BLANKS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT row_id, CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS offender_no
FROM as_read WHERE coalesce({sql.strip_sql("timestamp")}, '') = ''
QUALIFY offender_no <= 5
"""


def weekly_etl_fill_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly table, filling blank timestamps with the ingestion time."""
    options = WeeklyOptions(blank_timestamps="fill", fill_column="ingested_at")
    return _build_weekly_table(spark, data_dir, options)


WEEKLY_ETL_FILL_BLANKS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce({sql.strip_sql(sql.read("timestamp"))}, '') = '' AS is_filled FROM trades
),
filled AS (
    SELECT * REPLACE (if(is_filled, CAST(ingested_at AS VARCHAR), timestamp) AS timestamp)
    FROM marked
),
{sql.build_cleaning_ctes("filled")}
{sql.weekly("clean", "count(*) FILTER (is_filled) AS filled_count")}
"""


def strict_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch on complete rows only, with no tier filter, and validate the result."""
    outputs = BatchOutputs.under(make_scratch_path(spark, "strict-batch"))
    return run_strict_batch(read_raw(spark, data_dir), outputs).weekly


STRICT_WEEKLY_JOB_SQL = f"""
WITH {sql.CLEAN_CTES},
complete AS (FROM (SELECT {sql.FIELDS} FROM as_read) WHERE COLUMNS(*) IS NOT NULL),
{sql.build_cleaning_ctes("complete", "complete_")}
SELECT {sql.KEYS}, coalesce(sum(quantity), 0) AS total_volume,
    round(coalesce(sum(cashflow), 0), 4) AS total_pnl, count(*) AS trade_count
FROM complete_parsed WHERE timestamp IS NOT NULL GROUP BY ALL
"""


def _build_weekly_table(
    spark: SparkSession, data_dir: str, options: WeeklyOptions
) -> DataFrame:
    path = make_scratch_path(spark, "weekly")
    return load_weekly_table(read_raw(spark, data_dir), path, options).read()

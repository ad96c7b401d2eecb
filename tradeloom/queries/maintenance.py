"""Table maintenance queries: incremental loads, backfills, redeliveries and corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.cleaning import clean_trades
from tradeloom.operators.corrections import summarize_correction_outcomes
from tradeloom.operators.quality import reconcile
from tradeloom.plans.corrections import CorrectableTrades, restate_weekly_table
from tradeloom.plans.incremental import (
    IncrementalWeeklyTable,
    ServingTable,
    backfill_weeks,
)
from tradeloom.plans.redelivery import RedeliveryLoader
from tradeloom.plans.weekly_batch import load_weekly_table
from tradeloom.plans.weekly_table import DROP_BLANKS
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.shared import read_raw, split_by_arrival
from tradeloom.session import make_scratch_path
from tradeloom.sources.inputs import read_table

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
REFRESH_CUTOFFS = (date(2024, 10, 1), DECEMBER, date(2024, 12, 24), None)
BACKFILL_WEEKS = (date(2024, 10, 15), date(2024, 11, 5))


def incremental_weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekly table from a watermark in four runs, rewriting only the affected weeks."""
    raw_df = read_raw(spark, data_dir)
    table = IncrementalWeeklyTable(spark, make_scratch_path(spark, "weekly"))
    for run_no, cutoff in enumerate(REFRESH_CUTOFFS, start=1):
        table.refresh(raw_df, before=cutoff, run_no=run_no)
    return table.read()


INCREMENTAL_WEEKLY_REFRESH_SQL = f"""
WITH {sql.CLEAN_CTES},
runs AS (
    SELECT *, CASE WHEN ingested_at < '2024-10-01' THEN 1 WHEN ingested_at < '2024-12-01' THEN 2
        WHEN ingested_at < '2024-12-24' THEN 3 ELSE 4 END AS run_no
    FROM clean
)
{sql.weekly("runs", "max(max(run_no)) OVER (PARTITION BY week_start_date) AS last_run")}
"""


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trades ingested before December into a serving table, then upsert the rest by key."""
    initial_df, increment_df = split_by_arrival(
        read_raw(spark, data_dir), "ingested_at", DECEMBER
    )
    table = ServingTable(
        spark, make_scratch_path(spark, "serving"), name="serving_trades_weekly"
    )
    table.upsert(initial_df, load_no=1)
    table.upsert(increment_df, load_no=2)
    return table.read(latest_load=2)


_MERGE_ACTION = """CASE WHEN min(ingested_at) >= '2024-12-01' THEN 'inserted'
    WHEN max(ingested_at) >= '2024-12-01' THEN 'updated' ELSE 'unchanged' END AS merge_action"""

WAREHOUSE_UPSERT_SQL = f"WITH {sql.CLEAN_CTES} {sql.weekly('clean', _MERGE_ACTION)}"


def week_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly table as of 1 November, then backfill four weeks from all trades."""
    raw_df = read_raw(spark, data_dir)
    path = make_scratch_path(spark, "weekly")
    initial_df, _ = split_by_arrival(raw_df, "ingested_at", NOVEMBER)
    load_weekly_table(initial_df, path, DROP_BLANKS)
    return backfill_weeks(raw_df, path, *BACKFILL_WEEKS, DROP_BLANKS).read()


WEEK_BACKFILL_SQL = f"""
WITH {sql.CLEAN_CTES},
loaded AS (
    FROM clean
    WHERE ingested_at < '2024-11-01' OR week_start_date BETWEEN '2024-10-15' AND '2024-11-05'
)
{sql.weekly("loaded")}
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a weekly table built as of 1 December against all trades to find stale weeks."""
    raw_df = read_raw(spark, data_dir)
    initial_df, _ = split_by_arrival(raw_df, "ingested_at", DECEMBER)
    table = load_weekly_table(
        initial_df, make_scratch_path(spark, "weekly"), DROP_BLANKS
    )
    return reconcile(table.read(), clean_trades(raw_df))


LAYER_RECONCILIATION_SQL = f"""
WITH {sql.CLEAN_CTES},
per_key AS (
    SELECT {sql.KEYS}, user_id IS NULL OR symbol IS NULL AS has_null, count(*) AS trades,
        count(*) FILTER (ingested_at < '2024-12-01') AS loaded
    FROM clean GROUP BY ALL
)
SELECT week_start_date, CAST(sum(trades) AS BIGINT) AS clean_rows,
    count(*) FILTER (NOT has_null) AS clean_groups, count(*) FILTER (loaded > 0) AS stored_rows,
    count(*) FILTER (loaded > 0 AND has_null) AS stored_null_keys,
    CAST(sum(loaded) AS BIGINT) AS stored_trades,
    stored_trades = clean_rows AND stored_rows - stored_null_keys = clean_groups AS in_sync
FROM per_key GROUP BY week_start_date
"""


def file_redelivery_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV deliveries in two runs, with redelivered files replacing their earlier versions."""
    loader = RedeliveryLoader(spark, make_scratch_path(spark, "redelivery"))
    for batch_df in split_by_arrival(
        read_table(spark, data_dir, "trade_files"), "delivered_at", DECEMBER
    ):
        loader.load(batch_df)
    return loader.weekly.read()


FILE_REDELIVERY_RELOAD_SQL = f"""
WITH {sql.FILE_CTES},
newest AS (
    SELECT file_id FROM files WHERE file_status = 'usable'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1
),
counting AS (FROM file_trades SEMI JOIN newest USING (file_id)),
{sql.build_cleaning_ctes("counting")}
{sql.weekly("clean")}
"""


def corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw trades to a table, then merge in amendments and cancellations."""
    table = CorrectableTrades(spark, make_scratch_path(spark, "trades"))
    table.replace(read_raw(spark, data_dir))
    table.merge(read_table(spark, data_dir, "trade_corrections"))
    return table.read()


CORRECTIONS_MERGE_SQL = f"WITH {sql.CORRECTED_CTES} SELECT * FROM corrected"


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each row's correction outcome and the lag from ingestion to correction."""
    corrections_df = read_table(spark, data_dir, "trade_corrections")
    return summarize_correction_outcomes(read_raw(spark, data_dir), corrections_df)


CORRECTION_AUDIT_SQL = f"""
WITH {sql.CORRECTED_CTES},
sent AS (
    SELECT row_id, count(DISTINCT correction_id) AS correction_count, correction_count
        - count(DISTINCT correction_id) FILTER (change_type IN ('amend', 'cancel')) AS ignored_count
    FROM trade_corrections GROUP BY row_id
)
SELECT sent.*, CASE change_type
        WHEN 'amend' THEN if(ingested_at IS NULL, 'inserted', 'updated')
        WHEN 'cancel' THEN if(ingested_at IS NULL, 'unknown_row', 'deleted')
        ELSE 'ignored' END AS outcome,
    (epoch_us(corrected_at) - epoch_us(ingested_at)) / 1e6 AS seconds_to_decision
FROM sent LEFT JOIN decisions USING (row_id) LEFT JOIN trades USING (row_id)
"""


def weekly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to the stored weekly table and return the affected weekly rows."""
    raw_df = read_raw(spark, data_dir)
    path = make_scratch_path(spark, "weekly")
    load_weekly_table(raw_df, path, DROP_BLANKS)
    return restate_weekly_table(
        raw_df, read_table(spark, data_dir, "trade_corrections"), path
    )


WEEKLY_RESTATEMENT_SQL = f"""
WITH {sql.CLEAN_CTES}, {sql.CORRECTED_CTES}, {sql.build_cleaning_ctes("corrected", "new_")},
states AS (
    SELECT row_id, {sql.KEYS}, quantity, false AS is_new FROM clean
    UNION ALL SELECT row_id, {sql.KEYS}, quantity, true FROM new_clean
)
SELECT {sql.KEYS},
    CASE WHEN bool_and(is_new) THEN 'insert' WHEN bool_or(is_new) THEN 'update'
        ELSE 'delete' END AS change_kind,
    count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count,
    sum(if(is_new, 0, quantity)) AS old_volume, sum(if(is_new, quantity, 0)) AS new_volume
FROM states GROUP BY ALL HAVING bool_or(row_id IN (SELECT row_id FROM decisions))
"""

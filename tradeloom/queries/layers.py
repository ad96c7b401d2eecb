"""Queries that build the raw, clean and weekly layers of the data lake."""

import logging
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.validation import FormatRules
from tradeloom.plans.compaction import compact, summarize_file_sizes
from tradeloom.plans.lake import Lake
from tradeloom.plans.lake_gates import QualityGateError, LayerLimits
from tradeloom.plans.layers import (
    append_to_clean_layer,
    build_clean_layer,
    describe_partitions,
    land_files,
    write_calendar_partitions,
)
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.shared import AS_OF, read_raw, split_by_arrival
from tradeloom.schema import WEEK, WEEKLY_COLUMNS
from tradeloom.session import checkpoint, make_scratch_path
from tradeloom.sources.channels import Channels
from tradeloom.sources.exports import write_extract
from tradeloom.sources.inputs import get_table_path

log = logging.getLogger(__name__)

LAKE_CUTOFFS = (date(2024, 12, 1), date(2024, 12, 31), None)
LOAD_CUTOFFS = (date(2024, 12, 1), date(2024, 12, 15), date(2024, 12, 29))
GATE_PERCENTS = (10, 3)


def raw_layer_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land CSV deliveries as Parquet, partitioned by arrival time, preserving invalid values."""
    deliveries_path = get_table_path(data_dir, "trade_files")
    return land_files(
        spark, deliveries_path, make_scratch_path(spark, "landing"), "deliveries"
    ).read()


RAW_LAYER_FROM_FILES_SQL = f"""
WITH {sql.FILE_CTES}, {sql.build_cleaning_ctes("file_trades")}
SELECT file_id, {sql.FIELDS}, CAST(year(delivered_at) AS INTEGER) AS arrival_year,
    CAST(month(delivered_at) AS INTEGER) AS arrival_month,
    CAST(week(delivered_at) AS INTEGER) AS arrival_week
FROM as_read
"""


def clean_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer: typed, normalised and deduplicated trades, partitioned by week."""
    return build_clean_layer(
        read_raw(spark, data_dir), make_scratch_path(spark, "clean")
    ).read()


CLEAN_LAYER_BUILD_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT min(row_id) AS row_id, {sql.FIELDS}, week_start_date, cashflow, count(*) AS copies
FROM clean GROUP BY ALL
"""


def partition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean trades partitioned by year, month and week, and export partition statistics."""
    base_dir = make_scratch_path(spark, "calendar")
    table = write_calendar_partitions(
        read_raw(spark, data_dir), f"{base_dir}/trades", "calendar_trades"
    )
    return write_extract(describe_partitions(table), f"{base_dir}/catalogue")


PARTITION_CATALOG_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT CAST(year(timestamp) AS INTEGER) AS trade_year,
    CAST(month(timestamp) AS INTEGER) AS trade_month,
    CAST(week(timestamp) AS INTEGER) AS trade_week,
    count(*) AS row_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT symbol) AS symbol_count, min(timestamp) AS first_time,
    max(timestamp) AS last_time, max(ingested_at) AS last_ingested_at
FROM clean GROUP BY ALL
"""


def layered_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers, deduplicating trades across the three channels."""
    channels = Channels.read(spark, data_dir)
    lake = Lake(
        spark, make_scratch_path(spark, "lake"), weekly_name="lake_trades_weekly"
    )
    lake.rebuild(channels, run_id=str(AS_OF.date()), rules=FormatRules(as_of=AS_OF))
    return lake.weekly.read().select(*WEEKLY_COLUMNS)


LAYERED_LAKE_JOB_SQL = f"""
WITH {sql.ALL_CHANNEL_CTES}, once AS (SELECT DISTINCT * EXCLUDE (channel) FROM all_clean)
{sql.weekly("once")}
"""


def incremental_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three layers incrementally in three runs, each ingesting only new arrivals."""
    channels = Channels.read(spark, data_dir)
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    for run_no, cutoff in enumerate(LAKE_CUTOFFS, start=1):
        lake.update(channels, run_no, FormatRules(as_of=AS_OF), before=cutoff)
    return lake.weekly.read().select(*WEEKLY_COLUMNS, "last_run")


INCREMENTAL_LAKE_JOB_SQL = f"""
WITH {sql.ARRIVAL_CTES},
once AS (
    SELECT {sql.FIELDS}, week_start_date, pnl, min(CASE WHEN arrived_at < '2024-12-01' THEN 1
        WHEN arrived_at < '2024-12-31' THEN 2 ELSE 3 END) AS run_no
    FROM clean GROUP BY ALL
)
{sql.weekly("once", "max(max(run_no)) OVER (PARTITION BY week_start_date) AS last_run")}
"""


def gated_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake with lenient, then strict thresholds; report each layer's quality gates."""
    channels = Channels.read(spark, data_dir)
    lake = Lake(spark, make_scratch_path(spark, "lake"))
    reports = []
    for percent in GATE_PERCENTS:
        run_id = f"limit-{percent}"
        thresholds = LayerLimits(*[percent] * len(fields(LayerLimits)))
        try:
            lake.rebuild(
                channels, run_id, FormatRules(as_of=AS_OF), thresholds, reuse=True
            )
        except QualityGateError as error:
            log.warning("%s", error)
        reports.append(lake.gate_report(run_id).read())
    lenient_df, strict_df = reports
    return lenient_df.union(strict_df).withColumn(
        "limit_percent", F.col("limit_percent").cast("int")
    )


GATED_LAKE_JOB_SQL = f"""
WITH {sql.ARRIVAL_CTES},
once AS (SELECT DISTINCT * EXCLUDE (arrived_at) FROM clean),
counted (layer_no, layer, rule, row_count, bad_rows) AS (
    SELECT 1, 'raw', 'nulls', count(*), count(*) FILTER ({sql.IS_MISSING_KEY_FIELD}) FROM inspected
    UNION ALL SELECT 1, 'raw', 'types', count(*), count(*) FILTER ({sql.HAS_PARSE_ERROR}) FROM inspected
    UNION ALL SELECT 2, 'clean', 'dropped', count(*), count(*) - (SELECT count(*) FROM once)
        FROM arrivals
    UNION ALL SELECT 2, 'clean', 'ranges', count(*), count(*) FILTER ({sql.IS_OUT_OF_RANGE})
        FROM once
    UNION ALL SELECT 3, 'weekly', 'null_keys', count(*),
        count(*) FILTER (user_id IS NULL OR symbol IS NULL)
        FROM (SELECT DISTINCT {sql.KEYS} FROM once)
),
judged AS (
    SELECT *, 100 * bad_rows > limit_percent * row_count AS fails,
        layer_no > min(if(fails, layer_no, 3)) OVER (PARTITION BY limit_percent) AS is_skipped
    FROM (SELECT *, unnest({list(GATE_PERCENTS)}) AS limit_percent FROM counted)
)
SELECT limit_percent, layer, rule, if(is_skipped, NULL, row_count) AS row_count,
    if(is_skipped, NULL, bad_rows) AS bad_rows,
    CASE WHEN is_skipped THEN 'skipped' WHEN fails THEN 'failed' ELSE 'passed' END AS status
FROM judged
"""


def clean_layer_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append four loads to a clean layer, compact its small files and return per-week stats."""
    remaining_df = read_raw(spark, data_dir)
    path = make_scratch_path(spark, "clean")
    for cutoff in LOAD_CUTOFFS:
        batch_df, remaining_df = split_by_arrival(remaining_df, "ingested_at", cutoff)
        append_to_clean_layer(batch_df, path)
    layer = append_to_clean_layer(remaining_df, path)
    before_df = checkpoint(summarize_file_sizes(layer)).select(
        WEEK,
        F.col("write_count").alias("load_count"),
        F.col("file_count").alias("files_before"),
    )
    compact(layer)
    after_df = summarize_file_sizes(layer).select(
        WEEK, F.col("file_count").alias("files_after"), "stored_bytes"
    )
    measures = [
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("total_volume"),
    ]
    return (
        layer.read()
        .groupBy(WEEK)
        .agg(*measures)
        .join(before_df, WEEK)
        .join(after_df, WEEK)
    )

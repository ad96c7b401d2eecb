"""Ingestion checks for delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.queries import shared_sql as sql
from tradeloom.schema import TRADE_FIELDS
from tradeloom.sources import intake
from tradeloom.sources.inputs import read_table


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each delivered file's header."""
    return intake.missing_columns(read_table(spark, data_dir, "trade_files"))


MISSING_COLUMNS_SQL = f"""
WITH {sql.FILE_CTES}
SELECT file_id, missing
FROM (SELECT file_id, names, unnest({list(TRADE_FIELDS)}) AS missing FROM files)
WHERE NOT coalesce(list_contains(names, missing), false)
"""


def file_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's status, its malformed record count and whether it is a redelivery."""
    return intake.audit_deliveries(read_table(spark, data_dir, "trade_files"))


FILE_INTAKE_AUDIT_SQL = f"""
WITH {sql.FILE_CTES},
counts AS (
    SELECT file_id, count(*) AS total, count(*) FILTER (len(fields) > len(names)) AS malformed
    FROM records GROUP BY file_id
)
SELECT file_id, file_status, coalesce(total, 0) AS record_count,
    coalesce(malformed, 0) AS malformed_count,
    CASE lag(content) OVER (PARTITION BY file_name ORDER BY delivered_at, file_id) = content
        WHEN true THEN 'identical' WHEN false THEN 'changed' ELSE 'first' END AS delivery_kind
FROM files LEFT JOIN counts USING (file_id)
"""


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each source's header layouts over time to detect schema drift."""
    return intake.summarize_header_layouts(read_table(spark, data_dir, "trade_files"))


HEADER_DRIFT_SQL = f"""
WITH {sql.FILE_CTES}
SELECT source_name, coalesce(array_to_string(names, ','), '') AS layout, file_status,
    count(*) AS file_count, min(delivered_at) AS first_delivered_at,
    max(delivered_at) AS last_delivered_at
FROM files GROUP BY ALL
"""

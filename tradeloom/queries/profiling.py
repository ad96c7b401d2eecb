"""Data profiling queries for raw trades, before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import profiling
from tradeloom.operators.cleaning import (
    nullify_missing_tokens,
    parse_fields,
    parse_trades,
)
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.shared import read_raw
from tradeloom.schema import TRADE_FIELDS

DATE_SENTINEL = "not_a_date"
WATCHED_FIELDS = ("timestamp", "symbol", "quantity", "price")

_WATCHED_NULL = " OR ".join(f"{field} IS NULL" for field in WATCHED_FIELDS)
_NULL_NAMES = ", ".join(
    f"CASE WHEN {field} IS NULL THEN '{field}' END" for field in TRADE_FIELDS
)
_CELLS = " UNION ALL ".join(
    f"SELECT '{field}' AS column_name, row_id, CAST({field} AS VARCHAR) AS cell FROM as_read"
    for field in TRADE_FIELDS
)
_CELLS_BY_COLUMN = f"""(SELECT unnest({list(TRADE_FIELDS)}) AS column_name)
    LEFT JOIN ({_CELLS}) USING (column_name) GROUP BY column_name"""


def raw_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile shape, nulls, date sentinels and duplicates, with and without incomplete rows."""
    return profiling.profile_table(
        _read_trade_fields(spark, data_dir), "timestamp", DATE_SENTINEL
    )


RAW_PROFILE_JOB_SQL = f"""
WITH {sql.CLEAN_CTES},
trade_rows AS (
    SELECT row_id, timestamp, ({sql.FIELDS}) AS trade, list_count([{_NULL_NAMES}]) AS nulls
    FROM as_read
)
SELECT stage, count(row_id) AS row_count, 7 AS column_count,
    '{",".join(TRADE_FIELDS)}' AS column_names,
    CAST(coalesce(sum(nulls), 0) AS BIGINT) AS null_cells, null_cells > 0 AS has_nulls,
    {sql.percent("null_cells", "7 * row_count")} AS null_percent,
    count(*) FILTER (timestamp = 'not_a_date') AS sentinel_count,
    row_count - count(DISTINCT trade) AS duplicate_rows
FROM (VALUES ('raw'), ('complete')) stages(stage)
LEFT JOIN trade_rows ON stage = 'raw' OR nulls = 0
GROUP BY stage
"""


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trade field's type and count the values that parse as each candidate type."""
    raw_df = _read_trade_fields(spark, data_dir)
    return profiling.infer_column_types(raw_df, coerced=parse_trades(raw_df))


COLUMN_TYPES_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT column_name, count(cell) AS filled_count, count({sql.parse_integer_sql("cell")}) AS integer_count,
    count({sql.number("cell")}) AS number_count, count({sql.parse_timestamp_sql("cell")}) AS time_count,
    CASE filled_count WHEN 0 THEN NULL WHEN integer_count THEN 'bigint'
        WHEN number_count THEN 'double' WHEN time_count THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    CASE column_name WHEN 'timestamp' THEN 'timestamp' WHEN 'user_id' THEN 'bigint'
        WHEN 'quantity' THEN 'double' WHEN 'price' THEN 'double' ELSE 'string' END AS coerced_type
FROM {_CELLS_BY_COLUMN}
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, with interpolated quartiles, for numeric trade fields."""
    parsed_df = parse_fields(read_raw(spark, data_dir), "user_id", "quantity", "price")
    return profiling.describe(parsed_df, parsed_df.columns)


DESCRIBE_NUMERIC_SQL = f"WITH {sql.CLEAN_CTES} " + " UNION ALL ".join(
    f"""
SELECT '{field}' AS column_name, count(v) AS value_count, avg(v) AS mean_value,
    stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
    quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM (SELECT CAST({field} AS DOUBLE) AS v FROM parsed)"""
    for field in ("user_id", "quantity", "price")
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each trade field."""
    return profiling.count_nulls(_read_trade_fields(spark, data_dir))


NULL_COUNTS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT column_name, count(row_id) - count(cell) AS null_count,
    {sql.percent("null_count", "count(row_id)")} AS null_percent
FROM {_CELLS_BY_COLUMN}
"""


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that contain nulls, with the names of their null fields."""
    return profiling.null_rows(
        _read_trade_fields(spark, data_dir, "row_id"), TRADE_FIELDS, WATCHED_FIELDS
    )


NULL_ROWS_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT row_id, {sql.FIELDS}, concat_ws(',', {_NULL_NAMES}) AS null_columns,
    {_WATCHED_NULL} AS in_chosen
FROM as_read WHERE null_columns <> ''
"""


def null_rate_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each user's trades with a null in ``WATCHED_FIELDS``."""
    return profiling.compute_null_rate_by(
        _read_trade_fields(spark, data_dir), "user_id", WATCHED_FIELDS
    )


NULL_RATE_BY_USER_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT user_id, count(*) AS total_rows, count(*) FILTER ({_WATCHED_NULL}) AS null_rows,
    {sql.percent("null_rows", "total_rows")} AS null_percent
FROM as_read WHERE user_id IS NOT NULL GROUP BY user_id
"""


def duplicate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicate raw trades and their number of extra copies, without removing any."""
    return profiling.find_duplicate_rows(
        _read_trade_fields(spark, data_dir, "row_id"), TRADE_FIELDS, "row_id"
    )


DUPLICATE_TRADES_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT min(row_id) AS first_row_id, {sql.FIELDS}, max(row_id) AS last_row_id,
    count(*) - 1 AS extra_copies
FROM as_read GROUP BY ALL HAVING count(*) > 1
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each normalized tier, side and symbol, to identify values to filter."""
    parsed_df = parse_fields(read_raw(spark, data_dir), "client_type", "side", "symbol")
    return profiling.value_counts(parsed_df, parsed_df.columns)


VALUE_COUNTS_SQL = f"""
WITH {sql.CLEAN_CTES},
cells AS (
    SELECT unnest(['client_type', 'side', 'symbol']) AS column_name,
        unnest([client_type, side, symbol]) AS column_value
    FROM parsed
)
SELECT column_name, column_value, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, column_value) AS value_rank
FROM cells WHERE column_value IS NOT NULL GROUP BY column_name, column_value
"""


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five raw trades by ``row_id``."""
    return profiling.head_tail(_read_trade_fields(spark, data_dir, "row_id"), "row_id")


HEAD_TAIL_SQL = f"""
WITH {sql.CLEAN_CTES}
SELECT row_id, if(row_number() OVER (ORDER BY row_id) <= 5, 'head', 'tail') AS table_end,
    {sql.FIELDS}
FROM as_read QUALIFY table_end = 'head' OR row_number() OVER (ORDER BY row_id DESC) <= 5
"""


def _read_trade_fields(spark: SparkSession, data_dir: str, *leading: str) -> DataFrame:
    return nullify_missing_tokens(
        read_raw(spark, data_dir).select(*leading, *TRADE_FIELDS)
    )

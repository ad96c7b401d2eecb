"""Shared fragments for the DuckDB reference SQL that defines each query's expected result.

Parsing is implemented independently of the Spark expressions so that the two can be compared.
The ``*_CTES`` constants are lists of common table expressions, to be placed after ``WITH``.
"""

from tradeloom.functions.text import MISSING_TOKENS
from tradeloom.schema import TRADE_FIELDS

FIELDS = ", ".join(TRADE_FIELDS)
KEYS = "week_start_date, client_type, user_id, symbol"
IS_MISSING_KEY_FIELD = "timestamp IS NULL OR user_id IS NULL OR symbol IS NULL OR quantity IS NULL OR price IS NULL"
HAS_PARSE_ERROR = """(timestamp IS NOT NULL AND p_timestamp IS NULL)
    OR (quantity IS NOT NULL AND p_quantity IS NULL) OR (price IS NOT NULL AND p_price IS NULL)"""
IS_OUT_OF_RANGE = "p_quantity <= 0 OR p_price <= 0 OR p_timestamp > '2025-01-01'"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?"


def read(expr: str) -> str:
    """Build SQL that replaces missing-value tokens in ``expr`` with null."""
    return f"CASE WHEN CAST({expr} AS VARCHAR) NOT IN {MISSING_TOKENS} THEN {expr} END"


def strip_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace(CAST({expr} AS VARCHAR), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a 64-bit integer, or returns null if invalid."""
    return rf"TRY_CAST(regexp_extract({strip_sql(expr)}, '^[+-]?\d+$') AS BIGINT)"


def number(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite double, or returns null if invalid."""
    numeric_text = (
        rf"regexp_extract({strip_sql(expr)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    value = f"TRY_CAST({numeric_text} AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a timestamp, or returns null if invalid."""
    local_ts = rf"regexp_replace({strip_sql(expr)}, '(Z|[+-]\d\d:\d\d)$', '')"
    return f"""CASE WHEN regexp_full_match({strip_sql(expr)}, '{_TIMESTAMP_PATTERN}')
        AND left({local_ts}, 4) BETWEEN '1678' AND '2261' THEN TRY_CAST({local_ts} AS TIMESTAMP) END"""


def tuesday_week_start_sql(timestamp: str) -> str:
    """Build SQL that returns the Tuesday on or before ``timestamp``."""
    return (
        f"(CAST({timestamp} AS DATE) - CAST((isodow({timestamp}) + 5) % 7 AS INTEGER))"
    )


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half-even to two decimals using integer arithmetic."""
    scaled = f"(10000 * CAST({numerator} AS HUGEINT))"
    divisor = f"nullif({denominator}, 0)"
    round_up = f"2 * ({scaled} % {divisor}) + ({scaled} // {divisor}) % 2 > {divisor}"
    return f"CAST({scaled} // {divisor} + CAST({round_up} AS INTEGER) AS DOUBLE) / 100"


def build_cleaning_ctes(source: str, prefix: str = "") -> str:
    """Build the ``as_read``, ``inspected``, ``parsed`` and ``clean`` CTEs over raw trades.

    ``inspected`` adds the parsed values as ``p_<field>`` columns alongside the unparsed fields.
    """
    return f"""
{prefix}as_read AS (
    SELECT * REPLACE ({", ".join(f"{read(f)} AS {f}" for f in TRADE_FIELDS)}) FROM {source}
),
{prefix}inspected AS (
    SELECT *,
        {parse_timestamp_sql("timestamp")} AS p_timestamp,
        {parse_integer_sql("user_id")} AS p_user_id,
        lower({strip_sql("client_type")}) AS p_client_type,
        upper({strip_sql("symbol")}) AS p_symbol,
        lower({strip_sql("side")}) AS p_side,
        {number("quantity")} AS p_quantity,
        {number("price")} AS p_price,
        p_timestamp IS NOT NULL AND p_quantity IS NOT NULL AND p_price IS NOT NULL
            AND coalesce(p_client_type IN ('gold', 'silver', 'bronze'), false) AS is_clean
    FROM {prefix}as_read
),
{prefix}parsed AS (
    SELECT * REPLACE ({", ".join(f"p_{f} AS {f}" for f in TRADE_FIELDS)}),
        {tuesday_week_start_sql("p_timestamp")} AS week_start_date,
        p_price * p_quantity * CASE WHEN p_side = 'sell' THEN 1 ELSE -1 END AS cashflow,
        CASE WHEN p_user_id IS NOT NULL AND p_symbol IS NOT NULL THEN cashflow END AS pnl
    FROM {prefix}inspected
),
{prefix}clean AS (SELECT * FROM {prefix}parsed WHERE is_clean)"""


def weekly(source: str, extra_columns: str = "") -> str:
    """Build the weekly aggregation query over clean trades, also selecting ``extra_columns``."""
    return f"""
SELECT {KEYS}, sum(quantity) AS total_volume, count(*) AS trade_count, avg(price) AS avg_price,
    round(sum(pnl), 4) AS total_pnl, {extra_columns}
FROM {source} GROUP BY {KEYS}"""


def _split_csv_sql(line: str) -> str:
    return f"""[
        CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


CLEAN_CTES = build_cleaning_ctes("trades")

FILE_CTES = rf"""
file_lines AS (
    SELECT *, [
        l FOR l IN string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r\n|\r|\n')
        IF {strip_sql("l")} <> ''] AS lines
    FROM trade_files
),
files AS (
    SELECT *, CASE
        WHEN len(lines) = 0 THEN 'empty'
        WHEN NOT list_has_all(names, {list(TRADE_FIELDS)}) THEN 'missing_columns'
        WHEN list_unique(names) < len(names) THEN 'repeated_columns'
        ELSE 'usable' END AS file_status
    FROM (SELECT *, [lower({strip_sql("n")}) FOR n IN {_split_csv_sql("lines[1]")}] AS names
          FROM file_lines)
),
records AS (
    SELECT *, {_split_csv_sql("line")} AS fields
    FROM (SELECT file_id, delivered_at, names, file_status, unnest(lines[2:]) AS line FROM files)
),
file_trades AS (
    SELECT file_id, delivered_at,
        {", ".join(f"fields[list_position(names, '{f}')] AS {f}" for f in TRADE_FIELDS)}
    FROM records WHERE file_status = 'usable' AND len(fields) <= len(names)
)"""

MESSAGE_CTES = f"""
payloads AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) AND {strip_sql("payload")} LIKE '{{%'
        THEN payload END AS body
    FROM trade_messages
),
message_trades AS (
    SELECT message_id, source_name, published_at, body IS NULL AS is_malformed,
        {", ".join(f"json_extract_string(body, '$.{f}') AS {f}" for f in TRADE_FIELDS)}
    FROM payloads
)"""

CORRECTED_CTES = f"""
decisions AS (
    SELECT * FROM trade_corrections WHERE change_type IN ('amend', 'cancel')
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY corrected_at DESC, correction_id DESC) = 1
),
corrected AS (
    SELECT row_id, {FIELDS}, correction_id FROM decisions WHERE change_type = 'amend'
    UNION ALL
    SELECT row_id, {FIELDS}, NULL FROM trades ANTI JOIN decisions USING (row_id)
)"""

ALL_CHANNEL_CTES = f"""{CLEAN_CTES}, {FILE_CTES}, {build_cleaning_ctes("file_trades", "f_")},
{MESSAGE_CTES}, {build_cleaning_ctes("message_trades", "m_")},
all_clean AS (
    SELECT 'trades' AS channel, {FIELDS}, week_start_date, pnl FROM clean
    UNION ALL SELECT 'files', {FIELDS}, week_start_date, pnl FROM f_clean
    UNION ALL SELECT 'messages', {FIELDS}, week_start_date, pnl FROM m_clean
)"""

_FIELDS_AS_TEXT = ", ".join(
    f"CAST({field} AS VARCHAR) AS {field}" for field in TRADE_FIELDS
)

ARRIVAL_CTES = f"""{FILE_CTES}, {MESSAGE_CTES},
arrivals AS (
    SELECT ingested_at AS arrived_at, {_FIELDS_AS_TEXT} FROM trades
    UNION ALL SELECT delivered_at, {FIELDS} FROM file_trades
    UNION ALL SELECT published_at, {FIELDS} FROM message_trades
        JOIN (SELECT message_id FROM trade_messages) USING (message_id) WHERE NOT is_malformed
),
{build_cleaning_ctes("arrivals")}"""

"""Column names, schemas and input validation shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Trade fields and the allowed values of the two categorical fields.
TRADE_FIELDS = (
    "timestamp",
    "user_id",
    "client_type",
    "symbol",
    "side",
    "quantity",
    "price",
)
TIERS = ("gold", "silver", "bronze")
SIDES = ("buy", "sell")

# row_id breaks ties between trades with the same timestamp.
TRADE_ORDER = ("timestamp", "row_id")

WEEK = "week_start_date"
WEEKLY_KEYS = (WEEK, "client_type", "user_id", "symbol")
WEEKLY_MEASURES = ("total_volume", "trade_count", "avg_price", "total_pnl")
WEEKLY_COLUMNS = (*WEEKLY_KEYS, *WEEKLY_MEASURES)

RAW_FIELDS_DDL = (
    "timestamp string, user_id bigint, client_type string, symbol string, side string, "
    "quantity string, price string"
)
TEXT_FIELDS_DDL = ", ".join(f"{field} string" for field in TRADE_FIELDS)
PARSED_FIELDS_DDL = (
    "timestamp timestamp_ntz, user_id bigint, client_type string, symbol string, side string, "
    "quantity double, price double"
)
WEEKLY_DDL = (
    f"{WEEK} date, client_type string, user_id bigint, symbol string, "
    "total_volume double, trade_count bigint, avg_price double, total_pnl double"
)
INCREMENTAL_WEEKLY_DDL = f"{WEEKLY_DDL}, exact_pnl double"


class RefusedInputError(ValueError):
    """Raised when a job rejects its input, before any output is written."""


class MissingColumnsError(RefusedInputError):
    """Raised when the input is missing required columns."""

    def __init__(self, missing: list[str]):
        super().__init__(f"Input lacks required columns: {', '.join(missing)}")
        self.missing = missing


def find_missing_columns(
    df: DataFrame, required: Iterable[str] = TRADE_FIELDS
) -> list[str]:
    """Return the required columns that are missing from ``df``."""
    present = set(df.columns)
    return [name for name in required if name not in present]


def require_columns(df: DataFrame, required: Iterable[str] = TRADE_FIELDS) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has every required column."""
    if missing := find_missing_columns(df, required):
        raise MissingColumnsError(missing)

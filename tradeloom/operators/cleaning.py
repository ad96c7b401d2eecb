"""Parse and clean raw trades.

A trade is *clean* if its timestamp, quantity and price parse and its tier is recognised.
No other check drops a row: negative numbers, future timestamps, unknown sides and null users
or symbols are all retained, and are reported by validation instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.conditions import first_matching_label
from tradeloom.functions.dates import DEFAULT_FIRST_DAY, week_start
from tradeloom.functions.measures import cashflow
from tradeloom.functions.parsing import parse_integer, parse_number, parse_timestamp
from tradeloom.functions.reuse import built_once
from tradeloom.functions.text import (
    MISSING_TOKENS,
    is_blank,
    normalize_code,
    normalize_word,
    null_if_missing,
)
from tradeloom.operators.columns import with_columns_evaluated_once
from tradeloom.schema import SIDES, TIERS, TRADE_FIELDS, WEEK, require_columns

PARSED_COLUMNS = {field: f"parsed_{field}" for field in TRADE_FIELDS}
_VALIDATED_FIELDS = ("timestamp", "client_type", "quantity", "price")


@dataclass(frozen=True)
class Dialect:
    """Source-specific parsing options.

    ``timestamp_formats`` are Spark datetime patterns accepted in addition to ISO timestamps. If
    ``integer_ids`` is false, a string ``user_id`` stays a string instead of becoming an integer.
    """

    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    timestamp_formats: tuple[str, ...] = ()
    integer_ids: bool = True


STANDARD = Dialect()


@built_once
def _field_as_string(field: str, dialect: Dialect) -> Column:
    return null_if_missing(F.col(field).cast("string"), dialect.missing_tokens)


@built_once
def _build_parsers(dialect: Dialect) -> dict[str, Column]:
    tokens = dialect.missing_tokens
    text = {field: F.col(field).cast("string") for field in TRADE_FIELDS}
    # Standard tokens never parse as numbers or timestamps, so those fields only check custom ones.
    custom_tokens = [token for token in tokens if token not in MISSING_TOKENS]
    values = {
        field: null_if_missing(text[field], custom_tokens) for field in TRADE_FIELDS
    }
    text_id = _field_as_string("user_id", dialect)
    return {
        "timestamp": parse_timestamp(values["timestamp"], dialect.timestamp_formats),
        "user_id": parse_integer(values["user_id"]) if dialect.integer_ids else text_id,
        "client_type": normalize_word(text["client_type"], TIERS, tokens),
        "symbol": normalize_code(text["symbol"], tokens),
        "side": normalize_word(text["side"], SIDES, tokens),
        "quantity": parse_number(values["quantity"]),
        "price": parse_number(values["price"]),
    }


def _build_parsers_for_schema(raw_df: DataFrame, dialect: Dialect) -> dict[str, Column]:
    require_columns(raw_df)
    parsers = dict(_build_parsers(dialect))
    if dict(raw_df.dtypes)["user_id"] != "string":
        parsers["user_id"] = F.col("user_id")
    return parsers


def nullify_missing_tokens(raw_df: DataFrame, dialect: Dialect = STANDARD) -> DataFrame:
    """Replace missing-value tokens in the trade fields with nulls, leaving other values as is."""
    fields = [
        name
        for name, dtype in raw_df.dtypes
        if name in TRADE_FIELDS and dtype == "string"
    ]
    return raw_df.withColumns(
        {field: _field_as_string(field, dialect) for field in fields}
    )


def with_parsed_fields(raw_df: DataFrame, dialect: Dialect = STANDARD) -> DataFrame:
    """Add a typed, normalised ``parsed_<field>`` column per trade field, keeping the raw one."""
    parsers = _build_parsers_for_schema(raw_df, dialect)
    validated_cols = {
        PARSED_COLUMNS[field]: parsers.pop(field) for field in _VALIDATED_FIELDS
    }
    other_cols = {PARSED_COLUMNS[field]: parser for field, parser in parsers.items()}
    return with_columns_evaluated_once(raw_df, validated_cols).withColumns(other_cols)


@built_once
def is_clean() -> Column:
    """Check whether a row from ``with_parsed_fields`` is a clean trade; never null."""
    return (
        F.col("parsed_timestamp").isNotNull()
        & F.col("parsed_quantity").isNotNull()
        & F.col("parsed_price").isNotNull()
        & has_known_tier()
    )


@built_once
def has_known_tier() -> Column:
    """Check whether a row from ``with_parsed_fields`` has a recognised tier; never null."""
    return F.coalesce(F.col("parsed_client_type").isin(*TIERS), F.lit(False))


def has_blank_timestamp(dialect: Dialect = STANDARD) -> Column:
    """Check whether a raw row's timestamp is missing, as opposed to malformed."""
    return is_blank(_field_as_string("timestamp", dialect))


@built_once
def rejection_reason() -> Column:
    """Return the first rejection reason for a row from ``with_parsed_fields``; null if clean."""
    is_null_timestamp = F.col("parsed_timestamp").isNull()
    return first_matching_label(
        {
            "blank_timestamp": is_null_timestamp & has_blank_timestamp(),
            "bad_timestamp": is_null_timestamp,
            "bad_quantity": F.col("parsed_quantity").isNull(),
            "bad_price": F.col("parsed_price").isNull(),
            "unknown_tier": ~has_known_tier(),
        }
    )


def parse_trades(raw_df: DataFrame, dialect: Dialect = STANDARD) -> DataFrame:
    """Replace the trade fields with their parsed values, keeping all rows and extra columns."""
    return replace_raw_with_parsed(with_parsed_fields(raw_df, dialect))


def parse_fields(
    raw_df: DataFrame, *fields: str, dialect: Dialect = STANDARD
) -> DataFrame:
    """Select and parse only the given trade fields. No other column is read."""
    parsers = _build_parsers_for_schema(raw_df, dialect)
    return raw_df.select(*(parsers[field].alias(field) for field in fields))


def clean_trades(
    raw_df: DataFrame, first_day: str = DEFAULT_FIRST_DAY, dialect: Dialect = STANDARD
) -> DataFrame:
    """Return parsed, clean trades with their week and signed cashflow. Duplicates are retained."""
    clean_df = replace_raw_with_parsed(
        with_parsed_fields(raw_df, dialect).where(is_clean())
    )
    return with_week_and_cashflow(clean_df, first_day)


def with_week_and_cashflow(
    parsed_df: DataFrame, first_day: str = DEFAULT_FIRST_DAY
) -> DataFrame:
    """Add ``week_start_date`` and ``cashflow`` to parsed trades."""
    return parsed_df.withColumns(
        {WEEK: week_start("timestamp", first_day), "cashflow": cashflow()}
    )


def get_rejected_trades(raw_df: DataFrame) -> DataFrame:
    """Return the unmodified rows that cleaning drops, with the first rejection ``reason``."""
    labelled = with_parsed_fields(raw_df).withColumn("reason", rejection_reason())
    return labelled.dropna(subset="reason").drop(*PARSED_COLUMNS.values())


def complete_trades(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows with no missing trade fields. Other columns are not checked."""
    require_columns(raw_df)
    return nullify_missing_tokens(raw_df).dropna(subset=TRADE_FIELDS)


def deduplicate(
    clean_df: DataFrame, keep_least: Sequence[str] = (), dealt_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct clean trade, with its occurrence count in ``copies``.

    Trades are duplicates if all seven parsed fields match. Each column in ``keep_least`` keeps its
    minimum across duplicates; other extra columns are dropped. Input already partitioned by the
    ``dealt_by`` columns is not shuffled again. Duplicates must have equal values in those columns.
    """
    deduplicated = clean_df.groupBy(*dealt_by, *TRADE_FIELDS, WEEK).agg(
        F.count("*").alias("copies"), *(F.min(name).alias(name) for name in keep_least)
    )
    return deduplicated.select(
        *keep_least, *TRADE_FIELDS, WEEK, cashflow().alias("cashflow"), "copies"
    )


def replace_raw_with_parsed(df: DataFrame) -> DataFrame:
    """Replace the raw trade fields with the parsed columns added by ``with_parsed_fields``."""
    replaced = df.withColumns(
        {field: F.col(parsed) for field, parsed in PARSED_COLUMNS.items()}
    )
    return replaced.drop(*PARSED_COLUMNS.values())

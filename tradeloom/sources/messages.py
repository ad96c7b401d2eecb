"""Parse trades from the live feed, where each message payload is one JSON object."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.columns import with_columns_evaluated_once
from tradeloom.schema import TEXT_FIELDS_DDL, TRADE_FIELDS

_ENVELOPE_DDL = (
    f"items array<struct<{TEXT_FIELDS_DDL}, _length string>>, _corrupt string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
# Group 1 is the text since the previous match, consuming string literals whole. Group 2 is the
# next number in a JSON value position.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+[,}\]])"
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the seven trade fields as strings and add ``is_malformed``.

    A payload that is not exactly one JSON object is malformed, and all its fields are null.
    Numbers are quoted before parsing to preserve their original formatting.
    """
    # from_json stops after the first value and would miss trailing text. Wrap the payload in an
    # array followed by a sentinel, and treat it as valid only if the sentinel parses intact.
    length = F.octet_length("payload").cast("string")
    quoted = F.regexp_replace("payload", _NEXT_NUMBER_PATTERN, '$1"$2"')
    envelope = F.concat(
        F.lit('{"items":['), quoted, F.lit(',{"_length":'), length, F.lit("}]}")
    )
    decoded = with_columns_evaluated_once(
        messages,
        {"envelope": F.from_json(envelope, _ENVELOPE_DDL, _STRICT_JSON_OPTIONS)},
    )
    trade = F.get("envelope.items", 0)
    sentinel = F.get("envelope.items", 1)
    is_complete = (
        F.isnull("envelope._corrupt")
        & trade.isNotNull()
        & (sentinel["_length"] == length)
    )
    flagged = decoded.withColumn("is_malformed", ~is_complete.eqNullSafe(True))
    is_valid = ~F.col("is_malformed")
    fields = {field: F.when(is_valid, trade[field]) for field in TRADE_FIELDS}
    return flagged.withColumns(fields).drop("envelope")


def parse_message_trades(messages: DataFrame) -> DataFrame:
    """Parse raw trades from messages, skipping malformed payloads."""
    return (
        decode_messages(messages)
        .where(~F.col("is_malformed"))
        .drop("is_malformed", "payload")
    )

"""Strict parsers from strings to numbers and timestamps. Invalid input returns null.

Spark's casts are too lenient for dirty input: they read ``5d`` as 5, ``Infinity`` as a number
and ``2024`` as a timestamp. Values are therefore validated with a regex before casting. Each parser
has a fast path for the most common format, which needs no trimming and is much cheaper to match.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.functions.text import strip

# The full years representable by a 64-bit nanosecond timestamp, as a range and as a regex.
FIRST_YEAR, LAST_YEAR = 1678, 2261
_YEAR = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"

_PADDING = r"\p{IsWhite_Space}*+"
_INTEGER = r"([+-]?\d++)"
_NUMBER = r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)"
_TIME = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_ZONE_AFTER_TIME = r"(?<!-\d\d)(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP = rf"({_YEAR}-\d\d-\d\d(?:{_TIME})?)(?:{_ZONE_AFTER_TIME})?"

_PLAIN_INTEGER = r"\A\d{1,18}+\z"
_PLAIN_NUMBER = r"\A\d{1,18}+(?:\.\d++)?\z"
_PLAIN_TIMESTAMP = r"\A20\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the first capture group if the pattern fully matches the trimmed text, else null."""
    group = F.regexp_extract(text, rf"\A{_PADDING}{pattern}{_PADDING}\z", 1)
    return F.nullif(group, F.lit(""))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    digits = F.when(text.rlike(_PLAIN_INTEGER), text).otherwise(
        _extract_full_match(text, _INTEGER)
    )
    return digits.try_cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a finite double."""
    number = _extract_full_match(text, _NUMBER).try_cast("double")
    finite_number = F.when(F.abs(number) < float("inf"), number)
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")).otherwise(
        finite_number
    )


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date or datetime as ``timestamp_ntz``, ignoring any time zone suffix.

    ``formats`` are fallback Spark datetime patterns, tried in order on non-ISO input.
    """
    iso_text = F.when(text.rlike(_PLAIN_TIMESTAMP), text).otherwise(
        _extract_full_match(text, _TIMESTAMP)
    )
    fallbacks = [_parse_timestamp_format(text, fmt) for fmt in formats]
    return F.coalesce(iso_text.try_cast("timestamp_ntz"), *fallbacks)


def _parse_timestamp_format(text: Column, fmt: str) -> Column:
    # The CSV parser is the only built-in that applies a datetime pattern without using the
    # session time zone or raising on invalid input.
    options = {"timestampNTZFormat": fmt, "sep": "\x1f"}
    timestamp = F.from_csv(strip(text), "moment timestamp_ntz", options)["moment"]
    return F.when(F.year(timestamp).between(FIRST_YEAR, LAST_YEAR), timestamp)

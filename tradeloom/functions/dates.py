"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# A trading week ends on Monday, so it starts on Tuesday.
DEFAULT_FIRST_DAY = "tuesday"

_EPOCH = "1970-01-01"


def wall_clock(moment: date | str) -> Column:
    """Convert a date, datetime or ISO string to a ``timestamp_ntz`` literal."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def week_start(moment: Column | str, first_day: str = DEFAULT_FIRST_DAY) -> Column:
    """Return the date of the most recent ``first_day`` on or before ``moment``."""
    if first_day not in WEEKDAYS:
        raise ValueError(
            f"Unknown weekday {first_day!r}; use one of {', '.join(WEEKDAYS)}"
        )
    return F.date_sub(F.next_day(F.to_date(moment), first_day), 7)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return _exact_seconds(start, end).cast("double")


def ntz_to_utc_timestamp(moment: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC, since watermarks require the ``timestamp`` type."""
    return F.timestamp_seconds(_exact_seconds(wall_clock(_EPOCH), moment))


def utc_timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC. Inverse of ``ntz_to_utc_timestamp``."""
    return wall_clock(_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def calendar_partition_columns(moment: str, prefix: str) -> dict[str, Column]:
    """Derive calendar year, calendar month and ISO week columns, named with ``prefix``."""
    return {
        f"{prefix}_year": F.year(moment),
        f"{prefix}_month": F.month(moment),
        f"{prefix}_week": F.weekofyear(moment),
    }


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")

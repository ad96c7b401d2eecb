"""Handle trades with blank timestamps by failing the load, dropping rows or filling values."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import wall_clock
from tradeloom.operators.cleaning import STANDARD, Dialect, has_blank_timestamp
from tradeloom.operators.ordering import get_top_n
from tradeloom.schema import RefusedInputError, require_columns
from tradeloom.session import checkpoint

BLANK_MODES = ("error", "drop", "fill")
MAX_REPORTED_ROWS = 5


class BlankTimestampError(RefusedInputError):
    """Raised when a load has blank timestamps. ``offenders`` identifies the first few such rows."""

    def __init__(self, blank_df: DataFrame):
        examples = [
            row.asDict(recursive=True) for row in blank_df.drop("offender_no").collect()
        ]
        super().__init__(f"Input has blank timestamps, first in: {examples}")
        self.offenders = blank_df


def find_first_blank_timestamps(
    raw_df: DataFrame, id_cols: Sequence[str], dialect: Dialect = STANDARD
) -> DataFrame:
    """Return ``id_cols`` for the first five blank-timestamp rows, numbered in ``offender_no``."""
    require_columns(raw_df, ["timestamp", *id_cols])
    blank_df = raw_df.where(has_blank_timestamp(dialect)).select(*id_cols)
    return get_top_n(blank_df, id_cols, MAX_REPORTED_ROWS, "offender_no")


def require_no_blank_timestamps(
    raw_df: DataFrame, id_cols: Sequence[str], dialect: Dialect = STANDARD
) -> None:
    """Raise ``BlankTimestampError`` on any blank timestamp, even in rows cleaning would drop."""
    blank_df = checkpoint(find_first_blank_timestamps(raw_df, id_cols, dialect))
    if not blank_df.isEmpty():
        raise BlankTimestampError(blank_df)


def fill_blank_timestamps(
    raw_df: DataFrame, fill_value: Column | date | str, dialect: Dialect = STANDARD
) -> DataFrame:
    """Fill blank timestamps with a fixed time or a column, and flag those rows as ``is_filled``."""
    require_columns(raw_df, ["timestamp"])
    fill_col = fill_value if isinstance(fill_value, Column) else wall_clock(fill_value)
    flagged = raw_df.withColumn("is_filled", has_blank_timestamp(dialect))
    timestamp = F.when(F.col("is_filled"), fill_col.cast("string"))
    return flagged.withColumn(
        "timestamp", timestamp.otherwise(F.col("timestamp").cast("string"))
    )

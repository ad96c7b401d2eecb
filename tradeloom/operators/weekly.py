"""The weekly aggregate: volume, trade count, mean price and PnL per week, tier, user and symbol.

*Totals* are any rows with the weekly measures, whether at trade grain or already aggregated.
Reports and incremental loads roll them up further. PnL is not rounded until it is published, so
aggregating in several steps gives the same result as aggregating once.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import DEFAULT_FIRST_DAY
from tradeloom.functions.measures import round_amount, sum_or_zero
from tradeloom.functions.reuse import built_once
from tradeloom.operators.blanks import (
    BLANK_MODES,
    fill_blank_timestamps,
    require_no_blank_timestamps,
)
from tradeloom.operators.cleaning import STANDARD, Dialect, clean_trades
from tradeloom.schema import TRADE_FIELDS, WEEKLY_KEYS, require_columns


@dataclass(frozen=True)
class WeeklyOptions:
    """Options for aggregating raw trades by week.

    Attributes:
        include_pnl: Whether to compute ``total_pnl``, the net cashflow of a group.
        blank_timestamps: ``error`` rejects input with a blank timestamp, ``drop`` filters out
            those trades, and ``fill`` imputes their timestamps.
        fill_with, fill_column: The fill value, or a column to read it from, such as ingestion time.
        first_day: The weekday on which a week starts.
        pnl_for_null_keys: Whether groups without a user or symbol get a PnL rather than null.
        dialect: The value formats used by the input.
    """

    include_pnl: bool = True
    blank_timestamps: str = "error"
    fill_with: date | str | None = None
    fill_column: str | None = None
    first_day: str = DEFAULT_FIRST_DAY
    pnl_for_null_keys: bool = False
    dialect: Dialect = STANDARD

    def __post_init__(self) -> None:
        if self.blank_timestamps not in BLANK_MODES:
            raise ValueError(
                f"Unknown mode {self.blank_timestamps!r}; use one of {', '.join(BLANK_MODES)}"
            )
        num_fill_values = sum(
            value is not None for value in (self.fill_with, self.fill_column)
        )
        if num_fill_values != (self.blank_timestamps == "fill"):
            raise ValueError(
                "The fill mode needs one fill value, and no other mode takes any"
            )

    def as_note(self) -> dict:
        """Serialize the options to a dict for storage as table metadata."""
        return asdict(self) | {"fill_with": self.fill_with and str(self.fill_with)}

    @classmethod
    def from_note(cls, metadata: dict) -> Self:
        """Deserialize options from the output of ``as_note``."""
        dialect_kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in metadata["dialect"].items()
        }
        return cls(**metadata | {"dialect": Dialect(**dialect_kwargs)})

    def extra_measures(self) -> list[Column]:
        """Return the aggregate counting imputed timestamps in ``fill`` mode, else an empty list."""
        filled_count = F.sum("filled_count").alias("filled_count")
        return [filled_count] if self.blank_timestamps == "fill" else []


def aggregate_weekly_trades(
    raw_df: DataFrame, options: WeeklyOptions, identity: Sequence[str] | None = None
) -> DataFrame:
    """Build the publishable weekly aggregate. See ``prepare_trade_totals`` for blank timestamps."""
    totals_df = prepare_trade_totals(raw_df, options, identity)
    weekly_df = round_pnl(roll_up(totals_df, WEEKLY_KEYS, *options.extra_measures()))
    return weekly_df if options.include_pnl else weekly_df.drop("total_pnl")


def prepare_trade_totals(
    raw_df: DataFrame, options: WeeklyOptions, identity: Sequence[str] | None = None
) -> DataFrame:
    """Clean raw trades according to ``options`` and convert them to per-trade totals.

    In ``error`` mode, blank timestamps are checked eagerly. Invalid rows are sorted and identified
    by the ``identity`` columns, which default to ``row_id`` if present, otherwise the trade fields.
    """
    require_columns(raw_df)
    if options.blank_timestamps == "error":
        default_identity = ["row_id"] if "row_id" in raw_df.columns else TRADE_FIELDS
        require_no_blank_timestamps(
            raw_df, identity or default_identity, options.dialect
        )
    elif options.blank_timestamps == "fill":
        fill_value = (
            F.col(options.fill_column) if options.fill_column else options.fill_with
        )
        raw_df = fill_blank_timestamps(raw_df, fill_value, options.dialect)
        raw_df = raw_df.withColumn("filled_count", F.col("is_filled").cast("bigint"))
    clean_df = clean_trades(raw_df, options.first_day, options.dialect)
    return as_totals(clean_df, options.pnl_for_null_keys)


def as_totals(clean_df: DataFrame, pnl_for_null_keys: bool = False) -> DataFrame:
    """Add the weekly measure columns to each clean trade.

    PnL is null for trades with a null user or symbol, unless ``pnl_for_null_keys`` is set.
    """
    pnl = F.col("cashflow")
    if not pnl_for_null_keys:
        pnl = F.when(F.col("user_id").isNotNull() & F.col("symbol").isNotNull(), pnl)
    return clean_df.withColumns(
        {
            "total_volume": F.col("quantity"),
            "trade_count": F.lit(1).cast("bigint"),
            "avg_price": F.col("price"),
            "total_pnl": pnl,
        }
    )


@built_once
def added_measures() -> tuple[Column, ...]:
    """Return the aggregates that roll up totals. ``avg_price`` stays a simple mean over trades."""
    trade_count = F.sum("trade_count")
    return (
        F.sum("total_volume").alias("total_volume"),
        trade_count.alias("trade_count"),
        (F.sum(F.col("avg_price") * F.col("trade_count")) / trade_count).alias(
            "avg_price"
        ),
        F.sum("total_pnl").alias("total_pnl"),
    )


def roll_up(
    totals_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate totals by ``keys``, with any ``extra_aggs``. Groups with null keys are kept."""
    return totals_df.groupBy(*keys).agg(*added_measures(), *extra_aggs)


def compute_weekly_totals(clean_df: DataFrame) -> DataFrame:
    """Aggregate clean trades by week, tier, user and symbol."""
    return roll_up(as_totals(clean_df), WEEKLY_KEYS)


def round_pnl(totals_df: DataFrame) -> DataFrame:
    """Round ``total_pnl`` to four decimal places for publishing."""
    return totals_df.withColumn("total_pnl", round_amount("total_pnl"))


def merge_weekly_totals(
    stored_df: DataFrame, incoming_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add incoming totals to stored weekly rows by key, computing ``extra_aggs`` over both.

    Stored rows keep their unrounded PnL in ``exact_pnl``, alongside the published ``total_pnl``.
    """
    unrounded_df = stored_df.withColumn("total_pnl", F.col("exact_pnl")).drop(
        "exact_pnl"
    )
    merged_df = roll_up(unrounded_df.unionByName(incoming_df), WEEKLY_KEYS, *extra_aggs)
    return round_pnl(merged_df.withColumn("exact_pnl", F.col("total_pnl")))


def strict_weekly(parsed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the weekly aggregate from parsed trades of any tier, with any ``extra_aggs``.

    Trades with unparseable numbers are counted but do not contribute to the sums. Trades with an
    unparseable timestamp are grouped under a null week, which must not be published.
    """
    return parsed_df.groupBy(*WEEKLY_KEYS).agg(
        sum_or_zero("quantity").alias("total_volume"),
        round_amount(sum_or_zero("cashflow")).alias("total_pnl"),
        F.count("*").alias("trade_count"),
        *extra_aggs,
    )

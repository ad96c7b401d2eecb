"""Normalize the three trade ingestion channels to a common schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.dates import wall_clock
from tradeloom.schema import TRADE_FIELDS, require_columns
from tradeloom.session import checkpoint
from tradeloom.sources.csv_files import parse_records, explode_delivery_lines
from tradeloom.sources.inputs import read_table
from tradeloom.sources.messages import decode_messages

ORIGIN_DDL = (
    "channel string, origin_id bigint, source_name string, arrived_at timestamp_ntz"
)

_ID_COLUMNS = {"trades": "row_id", "files": "file_id", "messages": "message_id"}
_ARRIVAL_COLUMNS = {
    "trades": "ingested_at",
    "files": "delivered_at",
    "messages": "published_at",
}


@dataclass(frozen=True)
class Channels:
    """Input DataFrames for each channel: trade rows, CSV deliveries and JSON messages."""

    trades: DataFrame
    files: DataFrame
    messages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read each channel's input table from ``data_dir``."""
        table_names = ("trades", "trade_files", "trade_messages")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    def between(
        self, watermarks: Mapping[str, str], before: date | str | None = None
    ) -> Self:
        """Filter each channel to rows that arrived between its watermark and ``before``.

        Both bounds are exclusive and apply only when provided.
        """

        def filter_channel(channel: str) -> DataFrame:
            df = getattr(self, channel)
            arrived_at = F.col(_ARRIVAL_COLUMNS[channel])
            df = (
                df.where(arrived_at > wall_clock(watermarks[channel]))
                if channel in watermarks
                else df
            )
            return df.where(arrived_at < wall_clock(before)) if before else df

        return type(self)(*map(filter_channel, _ARRIVAL_COLUMNS))

    def latest_arrivals(self, *channels: str) -> dict[str, str]:
        """Return the latest arrival time per non-empty channel. Defaults to all channels."""
        latest = {
            channel: getattr(self, channel)
            .agg(F.max(_ARRIVAL_COLUMNS[channel]))
            .first()[0]
            for channel in channels or _ARRIVAL_COLUMNS
        }
        return {
            channel: str(arrived_at)
            for channel, arrived_at in latest.items()
            if arrived_at
        }

    def arrivals(self) -> DataFrame:
        """Union all channels into one schema. Unparseable rows have a ``problem`` and raw ``text``."""
        require_columns(self.trades)
        file_df = parse_records(explode_delivery_lines(self.files)).withColumnRenamed(
            "record", "text"
        )
        problem = F.when(F.col("is_malformed"), "malformed_payload")
        message_df = decode_messages(self.messages).withColumns(
            {"problem": problem, "text": F.col("payload")}
        )
        trade_df = self.trades.withColumns(
            dict.fromkeys(["problem", "text"], F.lit(None))
        )
        decoded = _as_arrivals(file_df, "files").unionByName(
            _as_arrivals(message_df, "messages")
        )
        return _as_arrivals(trade_df, "trades").unionByName(checkpoint(decoded))


def _as_arrivals(df: DataFrame, channel: str) -> DataFrame:
    return df.select(
        F.lit(channel).alias("channel"),
        F.col(_ID_COLUMNS[channel]).alias("origin_id"),
        "source_name",
        F.col(_ARRIVAL_COLUMNS[channel]).alias("arrived_at"),
        *(F.col(name).cast("string") for name in (*TRADE_FIELDS, "problem")),
        F.when(F.isnotnull("problem"), F.col("text").cast("string")).alias("text"),
    )

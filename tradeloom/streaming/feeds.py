"""File sources for the streaming jobs: landing directories with declared schemas."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tradeloom.schema import RAW_FIELDS_DDL
from tradeloom.sources.csv_files import with_file_metadata, unpack_deliveries
from tradeloom.sources.tables import Table

BYTES_PER_FILE = 256 * 1024

_BYTES_PER_VALUE = 8


@dataclass(frozen=True)
class Feed:
    """A Parquet file source in the ``name`` subdirectory of a landing directory."""

    name: str
    ddl: str
    arrival: str
    lands_as_parquet: ClassVar[bool] = True

    def watch(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        return reader.schema(self.ddl).parquet(f"{landing_dir}/{self.name}")

    def land(self, df: DataFrame, landing_dir: str) -> None:
        """Write archived rows to the landing directory, simulating the upstream producer."""
        Table.declare(df.sparkSession, f"{landing_dir}/{self.name}", self.ddl).append(
            df
        )

    def sent_columns(self) -> list[str]:
        """Return the archive columns required by ``land``."""
        return StructType.fromDDL(self.ddl).names

    def row_bytes(self, df: DataFrame) -> Column:
        """Estimate the bytes that each archived row adds to a micro-batch."""
        string_sizes = [
            F.octet_length(name) for name, dtype in df.dtypes if dtype == "string"
        ]
        return sum(
            map(F.zeroifnull, string_sizes), F.lit(_BYTES_PER_VALUE * len(df.columns))
        )


class CsvFeed(Feed):
    """A source of CSV files, discovered recursively and streamed as lines of text."""

    lands_as_parquet = False

    def watch(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        reader = reader.schema(self.ddl).option("recursiveFileLookup", "true")
        return with_file_metadata(reader.text(f"{landing_dir}/{self.name}"))

    def land(self, df: DataFrame, landing_dir: str) -> None:
        unpack_deliveries(df, f"{landing_dir}/{self.name}")

    def sent_columns(self) -> list[str]:
        return ["file_id", self.arrival, "content"]

    def row_bytes(self, df: DataFrame) -> Column:
        """Add a per-file cost for creation and listing, which caps the files per micro-batch."""
        return super().row_bytes(df) + BYTES_PER_FILE


TRADES = Feed(
    "trades",
    f"row_id bigint, {RAW_FIELDS_DDL}, source_name string, ingested_at timestamp_ntz",
    arrival="ingested_at",
)
MESSAGES = Feed(
    "trade_messages",
    "message_id bigint, source_name string, published_at timestamp_ntz, payload string",
    arrival="published_at",
)
CORRECTIONS = Feed(
    "trade_corrections",
    "correction_id bigint, row_id bigint, change_type string, corrected_at timestamp_ntz, "
    + RAW_FIELDS_DDL,
    arrival="corrected_at",
)
FILES = CsvFeed("trade_files", "value string", arrival="delivered_at")

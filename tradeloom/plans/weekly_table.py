"""Storage format of the weekly table, shared by the batch and all maintenance jobs.

The ``WeeklyOptions`` used to build a table are saved with it and reused by every job that updates
it. In addition to the published columns, each row stores:

- ``exact_pnl``: unrounded PnL, so that incremental loads match a full load;
- ``last_arrival``: the ingestion time of its latest trade, if the input provides one;
- ``first_load`` and ``last_load``: the first and last load numbers that contributed, 0 for none;
- ``last_run``: the last load that rewrote its week partition.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.dates import wall_clock
from tradeloom.operators.weekly import (
    WeeklyOptions,
    roll_up,
    round_pnl,
    prepare_trade_totals,
)
from tradeloom.schema import WEEK, WEEKLY_KEYS, RefusedInputError
from tradeloom.sources.versioned import VersionedTable

DROP_BLANKS = WeeklyOptions(blank_timestamps="drop")

_LOAD_AUDIT_COLUMNS = ("first_load", "last_load", "last_run")
_INTERNAL_COLUMNS = ("exact_pnl", "last_arrival", *_LOAD_AUDIT_COLUMNS)


class WeeklyTable:
    """A weekly table configured with the given options, ignoring any already saved at its path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: WeeklyOptions,
        name: str | None = None,
    ):
        self.path = path
        self.options = options
        column_types = {
            WEEK: "date",
            "client_type": "string",
            "user_id": "bigint" if options.dialect.integer_ids else "string",
            "symbol": "string",
            "total_volume": "double",
            "trade_count": "bigint",
            "avg_price": "double",
            **(
                dict.fromkeys(["total_pnl", "exact_pnl"], "double")
                if options.include_pnl
                else {}
            ),
            **(
                {"filled_count": "bigint"} if options.blank_timestamps == "fill" else {}
            ),
            "last_arrival": "timestamp_ntz",
            **dict.fromkeys(_LOAD_AUDIT_COLUMNS, "int"),
        }
        ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in column_types.items()
        )
        self.stored = VersionedTable.declare(spark, path, ddl, WEEK, name=name)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        options: WeeklyOptions | None = None,
        name: str | None = None,
    ) -> "WeeklyTable":
        """Open the table with its saved options. A new table uses ``options`` or ``DROP_BLANKS``.

        Raises:
            RefusedInputError: If the table has another format or was built with different options.
        """
        table = cls(spark, path, options or DROP_BLANKS, name)
        manifest = table.stored.manifest()
        if not manifest.version:
            return table
        if "options" not in manifest.notes:
            raise RefusedInputError(f"The table at {path} is kept by a job of its own")
        saved_options = WeeklyOptions.from_note(manifest.notes["options"])
        if options is not None and options.as_note() != saved_options.as_note():
            raise RefusedInputError(
                f"The table at {path} was built with {saved_options}"
            )
        return cls(spark, path, saved_options, name)

    def read(self, *internal_columns: str) -> DataFrame:
        """Read the published columns plus any requested internal columns."""
        columns_to_drop = [
            name for name in _INTERNAL_COLUMNS if name not in internal_columns
        ]
        return self.stored.read().drop(*columns_to_drop)

    def replace(self, totals_df: DataFrame) -> None:
        """Overwrite the table by aggregating the output of ``prepare_trade_totals``."""
        self.stored.replace(
            self.rows_of(totals_df), {"options": self.options.as_note()}
        )

    def totals_of(self, raw_df: DataFrame) -> DataFrame:
        """Apply ``prepare_trade_totals`` to raw trades using this table's options."""
        return prepare_trade_totals(raw_df, self.options)

    def rows_of(
        self, totals_df: DataFrame, *extra_aggs: Column, load_no: int = 0
    ) -> DataFrame:
        """Aggregate trade totals into rows of this table, including any ``extra_aggs``."""
        arrival_time = (
            F.col("ingested_at") if "ingested_at" in totals_df.columns else F.lit(None)
        )
        cast_columns = {
            "user_id": F.col("user_id").cast(self.stored.schema["user_id"].dataType),
            "last_arrival": arrival_time.try_cast("timestamp_ntz"),
        }
        weekly_df = self._add_up(totals_df.withColumns(cast_columns), *extra_aggs)
        return weekly_df.withColumns(dict.fromkeys(_LOAD_AUDIT_COLUMNS, F.lit(load_no)))

    def add(self, increment_df: DataFrame, load_no: int) -> None:
        """Add checkpointed ``rows_of`` output to the totals by key, rewriting only affected weeks."""
        weeks, latest_arrival = increment_df.agg(
            F.collect_set(WEEK), F.max("last_arrival")
        ).first()

        def merge_increment(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(
                increment_df, allowMissingColumns=True
            )
            audit_aggs = [
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            ]
            merged_df = self._add_up(
                combined_df.withColumn("total_pnl", F.col("exact_pnl")), *audit_aggs
            )
            return merged_df.withColumn("last_run", F.lit(load_no))

        if weeks:
            self.stored.merge(
                load_no, weeks, merge_increment, self.progress(latest_arrival)
            )

    def watermark(self) -> str | None:
        """Return the arrival time through which all trades are loaded, or None if unknown."""
        metadata = self.stored.notes()
        if "watermark" in metadata:
            return metadata["watermark"]
        latest_arrival = self.stored.read().agg(F.max("last_arrival")).first()[0]
        return latest_arrival and str(latest_arrival)

    def is_new(self, arrival_column: str) -> Column:
        """Return whether a row arrived after the watermark for its week, or null if unknown."""
        watermark = self.watermark()
        effective_watermark = wall_clock(watermark) if watermark else F.lit(None)
        if weeks_ahead := self.stored.notes().get("weeks_ahead"):
            watermark_map = F.map_from_arrays(
                F.lit(list(weeks_ahead)), F.lit(list(weeks_ahead.values()))
            )
            week_watermark = F.try_element_at(
                watermark_map, F.col(WEEK).cast("string")
            ).cast("timestamp_ntz")
            effective_watermark = F.coalesce(week_watermark, effective_watermark)
        return F.col(arrival_column) > effective_watermark

    def progress(
        self,
        latest_arrival: datetime | None = None,
        backfilled: Mapping[str, str] | None = None,
    ) -> dict:
        """Build the metadata to save with an update: the options and watermarks.

        A backfill can advance individual weeks past the table watermark. Those weeks keep their
        own watermarks until the table watermark catches up.
        """
        watermark = max(
            filter(None, [self.watermark(), latest_arrival and str(latest_arrival)]),
            default=None,
        )
        week_watermarks = {
            **self.stored.notes().get("weeks_ahead", {}),
            **(backfilled or {}),
        }
        weeks_ahead = {
            week: ts for week, ts in week_watermarks.items() if ts > (watermark or "")
        }
        return {
            "options": self.options.as_note(),
            "watermark": watermark,
            "weeks_ahead": weeks_ahead,
        }

    def _add_up(self, totals_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        last_arrival = F.max("last_arrival").alias("last_arrival")
        weekly_df = roll_up(
            totals_df,
            WEEKLY_KEYS,
            *self.options.extra_measures(),
            last_arrival,
            *extra_aggs,
        )
        return round_pnl(weekly_df.withColumn("exact_pnl", F.col("total_pnl")))

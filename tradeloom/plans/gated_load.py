"""Load daily batches through quality gates, and release held batches that pass once corrected."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.dates import wall_clock, week_start
from tradeloom.functions.measures import sum_or_zero
from tradeloom.operators.cleaning import clean_trades
from tradeloom.operators.corrections import (
    build_daily_versions,
    filter_valid_corrections,
)
from tradeloom.operators.joins import join_lookup, semi_join
from tradeloom.operators.quality import (
    BATCH_KEYS,
    GateLimits,
    find_first_passing_days,
    evaluate_batch_gates,
    with_ingest_date,
)
from tradeloom.schema import PARSED_FIELDS_DDL, RAW_FIELDS_DDL, TRADE_FIELDS, WEEK
from tradeloom.session import checkpoint
from tradeloom.sources.tables import collect_partition_values
from tradeloom.sources.versioned import VersionedTable

_BATCH_DDL = "source_name string, ingest_date date"
_CLEAN_DDL = (
    f"row_id bigint, {PARSED_FIELDS_DDL}, {_BATCH_DDL}, cashflow double, {WEEK} date"
)
_RECEIVED_DDL = (
    f"row_id bigint, {RAW_FIELDS_DDL}, corrected_at timestamp_ntz, correction_id bigint, "
    "is_cancelled boolean, received_at timestamp_ntz"
)
_RELEASE_DDL = (
    f"{_BATCH_DDL}, release_date date, published_rows bigint, published_volume double"
)


class GatedLoad:
    """Manages the tables of a quality-gated load under one directory.

    ``gates`` is the gate report, ``clean`` contains the clean trades of passed or released batches,
    and ``held`` contains all rows of the remaining batches, unchanged. ``received`` logs the
    corrections to held rows, and ``releases`` logs each batch's release date and published totals.
    """

    def __init__(self, spark: SparkSession, folder: str, thresholds: GateLimits):
        self._spark = spark
        self._folder = folder
        self._limits = thresholds
        self.clean = VersionedTable.declare(spark, f"{folder}/clean", _CLEAN_DDL, WEEK)
        self._received = VersionedTable.declare(
            spark, f"{folder}/received", _RECEIVED_DDL
        )
        self._releases = VersionedTable.declare(
            spark, f"{folder}/releases", _RELEASE_DDL
        )

    @property
    def gates(self) -> VersionedTable:
        """Invalid row counts for each batch, and whether it passed before corrections."""
        return VersionedTable.open(self._spark, f"{self._folder}/gates")

    @property
    def held(self) -> VersionedTable:
        """The rows of batches that are still held, partitioned by ingestion week."""
        return VersionedTable.open(self._spark, f"{self._folder}/held")

    def load(self, raw: DataFrame) -> None:
        """Run a full reload: publish batches that pass without corrections and hold the rest."""
        report = VersionedTable.store(
            evaluate_batch_gates(raw, self._limits), f"{self._folder}/gates"
        )
        failed = report.read().where(~F.col("passed")).select(*BATCH_KEYS, "passed")
        flagged = join_lookup(
            with_ingest_date(raw), failed, BATCH_KEYS, "row_id", how="left"
        )
        for log_table in (self._received, self._releases):
            if log_table.manifest().version:
                log_table.replace(log_table.read().limit(0))
        passed_rows = flagged.where(F.isnull("passed")).select(
            "row_id", *TRADE_FIELDS, *BATCH_KEYS
        )
        self.clean.replace(clean_trades(passed_rows))
        failed_rows = flagged.where(~F.col("passed")).drop("passed")
        VersionedTable.store(
            _with_ingest_week(failed_rows), f"{self._folder}/held", "ingest_week"
        )

    def release(self, corrections: DataFrame, through: date | None = None) -> None:
        """Ingest corrections received on or before ``through`` and release batches that now pass.

        If ``through`` is omitted, all corrections are ingested and their last day is treated as
        complete. A batch is released as of its first passing day, ignoring later corrections.
        Each table tracks its own progress, so a run can safely be resumed or repeated.
        """
        held = self.held
        held_rows = held.read()
        self._receive(corrections, held_rows, through)
        versions = checkpoint(build_daily_versions(held_rows, self._received.read()))
        self._decide(versions, through)
        progress = {"releases": self._releases.manifest().version}

        unpublished = self._releases.read_since(self.clean.notes().get("releases", 0))
        if not unpublished.isEmpty():
            self.clean.append(_get_released_trades(versions, unpublished), progress)
        released = self._releases.read_since(held.notes().get("releases", 0))
        if weeks := collect_partition_values(
            _with_ingest_week(released), "ingest_week"
        ):
            flagged = join_lookup(
                held.read_partitions(weeks), released, BATCH_KEYS, "row_id", "left"
            )
            held.replace_partitions(
                flagged.where(F.isnull("release_date")), weeks, progress
            )

    def release_report(self) -> DataFrame:
        """Return every batch that was held, with its release details if it has been released."""
        failed = self.gates.read().where(~F.col("passed"))
        return (
            failed.select(*BATCH_KEYS, F.col("row_count").alias("held_rows"))
            .join(self._releases.read(), list(BATCH_KEYS), "left")
            .fillna(0, ["published_rows", "published_volume"])
        )

    def _receive(
        self, corrections: DataFrame, held_rows: DataFrame, through: date | None
    ) -> None:
        received_at = F.col("received_at")
        if watermark := self._received.notes().get("watermark"):
            corrections = corrections.where(received_at > wall_clock(watermark))
        if through is not None:
            corrections = corrections.where(
                received_at < wall_clock(through + timedelta(days=1))
            )
        if new_watermark := corrections.agg(F.max(received_at)).first()[0]:
            valid_corrections = filter_valid_corrections(corrections, "received_at")
            matched_corrections = semi_join(valid_corrections, held_rows, ["row_id"])
            self._received.append(matched_corrections, {"watermark": new_watermark})

    def _decide(self, versions: DataFrame, through: date | None) -> None:
        passing = find_first_passing_days(versions, self._limits)
        if through is not None:
            passing = passing.where(F.col("release_date") <= through)
        pending = checkpoint(
            passing.join(self._releases.read(), list(BATCH_KEYS), "left_anti")
        )
        if pending.isEmpty():
            return
        trades = _get_released_trades(versions, pending).select(
            *pending.columns, "quantity"
        )
        batches = trades.unionByName(pending, allowMissingColumns=True).groupBy(
            *pending.columns
        )
        row_count = F.count("quantity")
        volume = sum_or_zero("quantity")
        self._releases.append(
            batches.agg(
                row_count.alias("published_rows"), volume.alias("published_volume")
            )
        )


def _get_released_trades(versions: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the clean trades of released batches, corrected as of their release date."""
    as_of = F.col("release_date")
    is_active = (F.col("from_day") <= as_of) & F.coalesce(
        as_of < F.col("until_day"), F.lit(True)
    )
    released = join_lookup(versions, releases, BATCH_KEYS, spread_by="row_id")
    return clean_trades(released.where(is_active & ~F.col("is_cancelled")))


def _with_ingest_week(batches: DataFrame) -> DataFrame:
    return batches.withColumn("ingest_week", week_start("ingest_date"))

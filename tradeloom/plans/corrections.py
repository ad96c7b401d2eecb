"""Apply corrections to the stored raw trades and to the weekly table built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.conditions import first_matching_label
from tradeloom.functions.measures import sum_or_zero
from tradeloom.operators.corrections import (
    VERSION_COLUMNS,
    get_amended_trades,
    get_latest_corrections,
)
from tradeloom.operators.joins import broadcast_if_small, upsert, semi_join
from tradeloom.plans.incremental import prune_to_weeks
from tradeloom.plans.weekly_table import WeeklyTable
from tradeloom.schema import (
    RAW_FIELDS_DDL,
    TRADE_FIELDS,
    WEEK,
    WEEKLY_KEYS,
    WEEKLY_MEASURES,
    RefusedInputError,
)
from tradeloom.session import checkpoint
from tradeloom.sources.tables import collect_partition_values
from tradeloom.sources.versioned import VersionedTable

BASE, DELTA = "base", "delta"

_STORED_DDL = (
    f"row_id bigint, {RAW_FIELDS_DDL}, corrected_at timestamp_ntz, correction_id bigint, "
    "is_cancelled boolean, layer string"
)


class CorrectableTrades:
    """A merge-on-read table of raw trades, with a large base and a small delta of corrections.

    Each row records the last correction applied to it, and cancelled rows are kept as tombstones,
    so an older correction that arrives in a later batch can be detected and ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = VersionedTable.declare(spark, path, _STORED_DDL, "layer")

    def replace(self, raw: DataFrame) -> None:
        """Overwrite the table with uncorrected trades."""
        correction_defaults = {
            "corrected_at": F.lit(None).cast("timestamp_ntz"),
            "correction_id": F.lit(None).cast("bigint"),
            "is_cancelled": F.lit(False),
        }
        self._replace_base(raw.withColumns(correction_defaults))

    def merge(self, corrections: DataFrame) -> None:
        """Apply updates, inserts and cancellations. Superseded corrections are not written."""
        version = F.struct(*VERSION_COLUMNS)
        latest = checkpoint(get_latest_corrections(corrections))
        corrected = self.stored.read().where(F.isnotnull("correction_id"))
        applied = semi_join(corrected, latest, ["row_id"]).groupBy("row_id")
        new_corrections = checkpoint(
            latest.join(applied.agg(F.max(version).alias("applied")), "row_id", "left")
            .where(F.isnull("applied") | (version > F.col("applied")))
            .withColumn("layer", F.lit(DELTA))
        )
        if not new_corrections.isEmpty():
            self.stored.append(new_corrections)

    def compact(self) -> None:
        """Merge the delta into the base. Use this once the delta has too many ids to broadcast."""
        if DELTA in self.stored.partitions():
            self._replace_base(self._current())

    def read(self) -> DataFrame:
        """Return non-cancelled trades, each with the ``correction_id`` of its latest amendment."""
        active_trades = self._current().where(~F.col("is_cancelled"))
        return active_trades.select("row_id", *TRADE_FIELDS, "correction_id")

    def _current(self) -> DataFrame:
        latest = F.max_by(F.struct("*"), F.struct(*VERSION_COLUMNS)).alias("newest")
        delta = self.stored.read_partitions([DELTA]).groupBy("row_id").agg(latest)
        return upsert(
            self.stored.read_partitions([BASE]), delta.select("newest.*"), ["row_id"]
        )

    def _replace_base(self, df: DataFrame) -> None:
        base = df.withColumn("layer", F.lit(BASE))
        self.stored.publish_alone(self.stored.stage(base, rebalance=False))


def restate_weekly_table(
    raw: DataFrame, corrections: DataFrame, path: str, name: str | None = None
) -> DataFrame:
    """Apply all corrections to date to the weekly table built from ``raw`` and return the changes.

    Every key that a corrected row belongs to, before or after correction, is inserted, updated or
    deleted. Its measures are recomputed rather than adjusted, because subtracting a very large
    incorrect amount from a floating-point sum would not recover the lost precision. Weeks with no
    affected key are not rewritten.

    Raises:
        RefusedInputError: If an affected key has trades that are not yet loaded into the table.
    """
    table = WeeklyTable.open(raw.sparkSession, path, name=name)
    changes = checkpoint(
        _recompute_affected_keys(
            table, raw, checkpoint(get_latest_corrections(corrections))
        )
    )
    if not changes.where(table.is_new("last_arrival")).isEmpty():
        raise RefusedInputError(
            f"Refresh {path} first, or its newest trades would count twice"
        )
    if weeks := collect_partition_values(changes, WEEK):
        stored = table.stored.read_partitions(weeks)
        restated = upsert(stored, changes.select(*stored.columns), WEEKLY_KEYS)
        table.stored.replace_partitions(
            restated.where("trade_count > 0"), weeks, table.progress()
        )
    change_kind = first_matching_label(
        {
            "insert": F.col("old_count") == 0,
            "delete": F.col("trade_count") == 0,
            "update": F.lit(True),
        }
    )
    return changes.select(
        *WEEKLY_KEYS,
        change_kind.alias("change_kind"),
        "old_count",
        F.col("trade_count").alias("new_count"),
        "old_volume",
        F.col("total_volume").alias("new_volume"),
    )


def _recompute_affected_keys(
    table: WeeklyTable, raw: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the recomputed weekly row for each affected key, with its old count and volume.

    The keys are derived from the corrected rows alone, so only matching trades are aggregated.
    """
    originals = checkpoint(semi_join(raw, corrections, ["row_id"]))
    amended = get_amended_trades(corrections).join(
        originals.drop(*TRADE_FIELDS), "row_id", "left"
    )
    replacements = table.totals_of(amended).drop("ingested_at", "timestamp")
    key_dfs = [
        df.select(*WEEKLY_KEYS) for df in (table.totals_of(originals), replacements)
    ]
    affected_keys = checkpoint(key_dfs[0].union(key_dfs[1]).distinct())

    weeks = affected_keys.agg(F.collect_set(WEEK)).first()[0]
    trades = semi_join(
        table.totals_of(prune_to_weeks(raw, weeks)), affected_keys, WEEKLY_KEYS
    )
    outdated_ids = corrections.select("row_id", F.lit(True).alias("is_outdated"))
    versions = (
        trades.join(broadcast_if_small(outdated_ids), "row_id", "left")
        .withColumn("old_quantity", F.col("quantity"))
        .unionByName(replacements, allowMissingColumns=True)
    )
    measures = [
        name for name in (*WEEKLY_MEASURES, "filled_count") if name in versions.columns
    ]
    current_measures = {
        name: F.when(F.isnull("is_outdated"), F.col(name)) for name in measures
    }
    return table.rows_of(
        versions.withColumns(current_measures),
        F.count("old_quantity").alias("old_count"),
        sum_or_zero("old_quantity").alias("old_volume"),
    ).fillna(0, ["total_volume", "trade_count"])

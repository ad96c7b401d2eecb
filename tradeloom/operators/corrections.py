"""Amendments and cancellations of raw trades.

Only the latest correction to a row applies: an amendment replaces the whole row, and a
cancellation deletes it. The result is therefore independent of order, batching and duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.conditions import first_matching_label
from tradeloom.functions.dates import seconds_between
from tradeloom.schema import TRADE_FIELDS

CHANGE_TYPES = ("amend", "cancel")
VERSION_COLUMNS = ("corrected_at", "correction_id")


def filter_valid_corrections(corrections: DataFrame, *extra_cols: str) -> DataFrame:
    """Return amendments and cancellations with an ``is_cancelled`` flag, ignoring other types."""
    change_type = F.col("change_type")
    return corrections.where(change_type.isin(*CHANGE_TYPES)).select(
        "row_id",
        *TRADE_FIELDS,
        *VERSION_COLUMNS,
        (change_type == "cancel").alias("is_cancelled"),
        *extra_cols,
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each row."""
    latest = F.max_by(
        F.struct(*TRADE_FIELDS, *VERSION_COLUMNS, "is_cancelled"),
        F.struct(*VERSION_COLUMNS),
    )
    per_row = (
        filter_valid_corrections(corrections)
        .groupBy("row_id")
        .agg(latest.alias("newest"))
    )
    return per_row.select("row_id", "newest.*")


def get_amended_trades(latest_corrections: DataFrame) -> DataFrame:
    """Return the replacement raw trades from the latest corrections, excluding cancellations."""
    return latest_corrections.where(~F.col("is_cancelled")).select(
        "row_id", *TRADE_FIELDS
    )


def build_daily_versions(trades: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build row versions valid from ``from_day`` to ``until_day`` (exclusive; null if current).

    ``trades`` must have ``source_name`` and ``ingest_date``. ``corrections`` is the output of
    ``filter_valid_corrections``, including ``received_at``. A correction that arrives before its
    row takes effect on the row's ingest date.
    """

    def build_version(
        corrected_at: Column, correction_id: Column, is_cancelled: Column
    ) -> Column:
        sort_keys = [
            corrected_at.alias("corrected_at"),
            correction_id.alias("correction_id"),
        ]
        return F.struct(
            *sort_keys, is_cancelled.alias("is_cancelled"), *TRADE_FIELDS
        ).alias("version")

    keys = ["row_id", "source_name", "ingest_date"]
    # Nulls sort first, so the original is older than any correction.
    originals = trades.select(
        *keys, "ingest_date", build_version(F.lit(None), F.lit(None), F.lit(False))
    )
    changes = corrections.join(trades.select(*keys), "row_id").select(
        *keys,
        F.greatest(F.to_date("received_at"), "ingest_date").alias("from_day"),
        build_version(*map(F.col, [*VERSION_COLUMNS, "is_cancelled"])),
    )
    versions = (
        changes.union(originals)
        .groupBy(*keys, "from_day")
        .agg(F.max("version").alias("version"))
    )
    window = Window.partitionBy("row_id").orderBy("from_day")
    as_of_cols = {
        "version": F.max("version").over(window),
        "until_day": F.lead("from_day").over(window),
    }
    return versions.withColumns(as_of_cols).select(
        *keys, "from_day", "until_day", "version.*"
    )


def summarize_correction_outcomes(
    raw_df: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the total and ignored correction counts and the net outcome for each targeted row.

    The ``outcome`` is ``updated``, ``inserted`` or ``deleted``; ``unknown_row`` if a cancelled row
    was never ingested; or ``ignored`` if none of the row's corrections has a valid change type.
    """
    change_type = F.col("change_type")
    valid_version = F.when(change_type.isin(*CHANGE_TYPES), F.struct(*VERSION_COLUMNS))
    per_row = (
        corrections.select("row_id", "change_type", *VERSION_COLUMNS)
        .distinct()
        .groupBy("row_id")
        .agg(
            F.count("*").alias("correction_count"),
            F.count_if(valid_version.isNull()).alias("ignored_count"),
            F.max(valid_version)["corrected_at"].alias("decided_at"),
            F.max_by(change_type, valid_version).alias("change_type"),
        )
    )
    is_ingested = F.isnotnull("ingested_at")
    outcome = first_matching_label(
        {
            "ignored": change_type.isNull(),
            "updated": is_ingested & (change_type == "amend"),
            "deleted": is_ingested,
            "inserted": change_type == "amend",
            "unknown_row": F.lit(True),
        }
    )
    return per_row.join(
        raw_df.select("row_id", "ingested_at"), "row_id", "left"
    ).select(
        "row_id",
        "correction_count",
        "ignored_count",
        outcome.alias("outcome"),
        seconds_between(F.col("ingested_at"), F.col("decided_at")).alias(
            "seconds_to_decision"
        ),
    )

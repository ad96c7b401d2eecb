"""Jobs that load the lake's raw and clean layers and quarantine rejected records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.dates import calendar_partition_columns
from tradeloom.operators.cleaning import (
    nullify_missing_tokens,
    clean_trades,
    deduplicate,
    get_rejected_trades,
)
from tradeloom.operators.joins import join_lookup
from tradeloom.plans.checks import expect_equal
from tradeloom.schema import TEXT_FIELDS_DDL, TRADE_FIELDS, WEEK
from tradeloom.session import checkpoint
from tradeloom.sources.csv_files import (
    BAD_RECORDS_DDL,
    filter_bad_records,
    filter_good_records,
    read_records,
)
from tradeloom.sources.tables import Table
from tradeloom.sources.versioned import VersionedTable

ARRIVAL_FOLDERS = ("arrival_year", "arrival_month", "arrival_week")

_RAW_LAYER_DDL = ", ".join(
    ["file_id bigint", TEXT_FIELDS_DDL, *(f"{name} int" for name in ARRIVAL_FOLDERS)]
)


def land_files(
    spark: SparkSession,
    input_path: str,
    folder: str,
    input_format: str = "csv",
    extra_columns: Sequence[str] = (),
) -> Table:
    """Append records from new CSV files to ``raw`` under ``folder``, partitioned by arrival time.

    Invalid values are kept as strings. Unusable files and malformed records go to ``quarantine``
    with their ``problem``. Each table skips files it has already loaded, so the load is idempotent
    and a run interrupted between the two writes can safely be retried.
    ``extra_columns`` are stored alongside the trade fields as strings, and are null only if empty.
    """
    ddl = ", ".join([_RAW_LAYER_DDL, *(f"`{name}` string" for name in extra_columns)])
    raw = Table.declare(spark, f"{folder}/raw", ddl, *ARRIVAL_FOLDERS)
    quarantine = Table.declare(
        spark, f"{folder}/quarantine", BAD_RECORDS_DDL, "problem"
    )
    loaded_ids = _read_loaded_file_ids(raw)
    records = checkpoint(
        read_records(spark, input_path, input_format, extra_columns, loaded_ids)
    )
    rejects = filter_bad_records(records)
    if (quarantined_ids := _read_loaded_file_ids(quarantine)) is not None:
        new_files = (
            rejects.select("file_id")
            .distinct()
            .join(quarantined_ids, "file_id", "left_anti")
        )
        rejects = join_lookup(
            rejects, checkpoint(new_files), ["file_id"], spread_by="record"
        )
    quarantine.append(rejects)
    partition_cols = calendar_partition_columns("delivered_at", "arrival")
    raw.append(
        nullify_missing_tokens(filter_good_records(records)).withColumns(partition_cols)
    )
    return raw


def build_clean_layer(
    raw: DataFrame, path: str, drop_duplicates: bool = True
) -> VersionedTable:
    """Overwrite the clean layer with typed, normalised trades and cashflows, partitioned by week.

    Identical trades are deduplicated to the smallest ``row_id``, with their count in ``copies``.
    Deduplication can be disabled because identical trades may be legitimate.
    """
    return VersionedTable.store(
        _build_clean_layer_rows(raw, drop_duplicates), path, WEEK
    )


def append_to_clean_layer(raw: DataFrame, path: str) -> VersionedTable:
    """Append a load's clean trades without deduplicating, adding a file to each affected week."""
    trades = _build_clean_layer_rows(raw, drop_duplicates=False)
    layer = VersionedTable(raw.sparkSession, path, trades.schema, [WEEK])
    layer.append(trades)
    return layer


def write_calendar_partitions(raw: DataFrame, path: str, name: str) -> VersionedTable:
    """Overwrite a named table of clean trades, partitioned by trade year, month and ISO week."""
    partition_cols = calendar_partition_columns("timestamp", "trade")
    df = clean_trades(raw).select("row_id", *TRADE_FIELDS, "source_name", "ingested_at")
    return VersionedTable.store(
        df.withColumns(partition_cols), path, *partition_cols, name=name
    )


def describe_partitions(table: VersionedTable) -> DataFrame:
    """Return per-partition statistics for a table written by ``write_calendar_partitions``."""
    by_partition = table.read().groupBy(*table.partition_by)
    return by_partition.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("symbol").alias("symbol_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def quarantine_rejects(raw: DataFrame, path: str) -> Table:
    """Store rows rejected by cleaning, partitioned by reason, and reconcile the row counts."""
    quarantine = Table.store(get_rejected_trades(raw), path, "reason")
    output_count = quarantine.read().count() + clean_trades(raw).count()
    expect_equal(
        "rejected plus clean rows against the input", output_count, raw.count()
    )
    return quarantine


def _build_clean_layer_rows(raw: DataFrame, drop_duplicates: bool) -> DataFrame:
    clean = clean_trades(raw)
    if drop_duplicates:
        return deduplicate(clean, keep_least=["row_id"])
    copies = F.lit(1).cast("bigint").alias("copies")
    return clean.select("row_id", *TRADE_FIELDS, WEEK, "cashflow", copies)


def _read_loaded_file_ids(table: Table) -> DataFrame | None:
    return (
        checkpoint(table.read().select("file_id").distinct())
        if table.partitions()
        else None
    )

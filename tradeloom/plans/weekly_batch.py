"""Weekly batch job: clean raw trades, overwrite the weekly table and write three reports."""

import logging
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.cleaning import (
    complete_trades,
    has_blank_timestamp,
    parse_trades,
    with_week_and_cashflow,
)
from tradeloom.operators.profiling import count_distinct_keys, has_null
from tradeloom.operators.reports import (
    descending_order,
    rank_symbols,
    top_clients,
    volume_by_tier,
)
from tradeloom.operators.validation import FormatRules, build_validation_report
from tradeloom.operators.weekly import (
    WeeklyOptions,
    strict_weekly,
    prepare_trade_totals,
)
from tradeloom.plans.checks import expect_equal
from tradeloom.plans.weekly_table import WeeklyTable
from tradeloom.schema import TRADE_FIELDS, WEEK, WEEKLY_KEYS, RefusedInputError
from tradeloom.session import checkpoint
from tradeloom.sources.csv_files import (
    filter_bad_records,
    filter_good_records,
    read_records,
)
from tradeloom.sources.exports import write_csv_report, write_extract
from tradeloom.sources.tables import Table, collect_partition_values
from tradeloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

DEFAULT_TABLE_NAME = "agg_trades_weekly"


@dataclass(frozen=True)
class BatchOutputs:
    """Batch output paths. The table is registered in the catalog only if ``table_name`` is set."""

    table: str
    top_clients: str
    volume_by_tier: str
    volume_by_symbol: str
    violations: str
    quarantine: str
    table_name: str | None = None

    @classmethod
    def under(cls, base_dir: str, table_name: str | None = None) -> Self:
        """Build all output paths as subdirectories of ``base_dir``."""
        return cls(
            table=f"{base_dir}/weekly",
            top_clients=f"{base_dir}/top_clients",
            volume_by_tier=f"{base_dir}/volume_by_tier",
            volume_by_symbol=f"{base_dir}/volume_by_symbol",
            violations=f"{base_dir}/violations",
            quarantine=f"{base_dir}/quarantine",
            table_name=table_name,
        )


@dataclass(frozen=True)
class BatchResult:
    """The stored weekly table and its row count."""

    weekly: DataFrame
    loaded_rows: int


def run_batch(
    raw_df: DataFrame, outputs: BatchOutputs, options: WeeklyOptions
) -> BatchResult:
    """Run the batch on raw trades that are already split into columns.

    Input with a missing column, or with blank timestamps in ``error`` mode, is rejected before
    anything is written.
    """
    table = load_weekly_table(raw_df, outputs.table, options, outputs.table_name)
    return _write_reports(table.read(), outputs)


def run_file_batch(
    spark: SparkSession,
    input_path: str,
    outputs: BatchOutputs,
    options: WeeklyOptions,
    input_format: str = "csv",
    allow_empty: bool = False,
    as_of: date | str | None = None,
) -> BatchResult:
    """Run the batch on CSV files; see ``read_records`` for the input formats.

    Unusable files and malformed records are quarantined. Trades with format violations are
    reported but still loaded. Input with no readable records would truncate the table, so it is
    rejected unless ``allow_empty`` is set. Nothing is written if the input is rejected. Timestamps
    after ``as_of`` (default: now) are reported as future-dated.
    """
    records_df = read_records(spark, input_path, input_format)
    needs_raw_record = F.isnotnull("problem") | has_blank_timestamp(options.dialect)
    records_df = checkpoint(
        records_df.withColumn("record", F.when(needs_raw_record, F.col("record")))
    )
    raw_df = filter_good_records(records_df)
    if not allow_empty and raw_df.isEmpty():
        problems = (
            ", ".join(collect_partition_values(records_df, "problem")) or "no records"
        )
        raise RefusedInputError(f"Nothing to load in {input_path}: {problems}")
    totals_df = prepare_trade_totals(
        raw_df, options, identity=["file_name", "position", "record"]
    )
    Table.store(filter_bad_records(records_df), outputs.quarantine, "problem")
    rules = FormatRules(as_of=as_of, dialect=options.dialect)
    Table.store(
        build_validation_report(raw_df, rules, "file_id", "file_name"),
        outputs.violations,
        "rule",
    )
    table = WeeklyTable(spark, outputs.table, options, outputs.table_name)
    table.replace(totals_df)
    return _write_reports(table.read(), outputs)


def run_strict_batch(raw_df: DataFrame, outputs: BatchOutputs) -> BatchResult:
    """Run the batch on complete rows only, for all tiers, validating the result before writing."""
    complete_df = complete_trades(raw_df)
    flagged_df = complete_df.withColumn("has_gap", has_null(complete_df, TRADE_FIELDS))
    parsed_df = with_week_and_cashflow(parse_trades(flagged_df))
    weekly_df = checkpoint(
        strict_weekly(parsed_df, F.bool_or("has_gap").alias("has_gap"))
    )
    has_key = ~has_null(weekly_df, WEEKLY_KEYS)
    counts_df = weekly_df.agg(
        F.count_if("has_gap"), F.count_if(has_key), count_distinct_keys(WEEKLY_KEYS)
    )
    incomplete_group_count, row_count, distinct_key_count = counts_df.first()
    expect_equal(
        "groups with a missing value after the drop", incomplete_group_count, 0
    )
    expect_equal("weekly rows against distinct keys", row_count, distinct_key_count)
    validated_df = weekly_df.where(has_key).drop("has_gap")
    table = VersionedTable.store(
        validated_df, outputs.table, WEEK, name=outputs.table_name
    )
    return _write_reports(table.read(), outputs)


def load_weekly_table(
    raw_df: DataFrame, path: str, options: WeeklyOptions, name: str | None = None
) -> WeeklyTable:
    """Overwrite the weekly table from raw trades without writing any reports."""
    table = WeeklyTable(raw_df.sparkSession, path, options, name)
    table.replace(table.totals_of(raw_df))
    return table


def export_top_clients(
    weekly_df: DataFrame, path: str, tier: str = "bronze", by: str = "total_volume"
) -> DataFrame:
    """Write a tier's top three clients to CSV in rank order and return the stored report."""
    report_df = top_clients(weekly_df, tier, by).drop("rank")
    return write_csv_report(report_df, path, descending_order(by, "user_id"))


def export_volume_by_tier(weekly_df: DataFrame, path: str) -> DataFrame:
    """Write the extract for the weekly volume chart, sorted by tier and week."""
    return write_extract(volume_by_tier(weekly_df), path, "client_type", WEEK)


def export_volume_by_symbol(weekly_df: DataFrame, path: str) -> DataFrame:
    """Write the extract for the symbol chart, sorted by descending volume."""
    return write_extract(
        rank_symbols(weekly_df).sortWithinPartitions("volume_rank"), path
    )


def _write_reports(weekly_df: DataFrame, outputs: BatchOutputs) -> BatchResult:
    export_top_clients(weekly_df, outputs.top_clients)
    export_volume_by_tier(weekly_df, outputs.volume_by_tier)
    export_volume_by_symbol(weekly_df, outputs.volume_by_symbol)
    loaded_rows = weekly_df.count()
    log.info("Loaded %d rows into %s", loaded_rows, outputs.table_name or outputs.table)
    return BatchResult(weekly_df, loaded_rows)

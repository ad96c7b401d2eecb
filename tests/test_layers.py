"""Tests for the jobs that load the lake layers, using synthetic malformed files and payloads."""

from unittest import mock

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.helpers import (
    list_data_files,
    make_trade_file,
    make_trade_fields,
    live_files,
    stopping_at,
    trade,
)
from tests.odd_tables import write_tables
from tradeloom.operators.cleaning import clean_trades
from tradeloom.operators.weekly import compute_weekly_totals
from tradeloom.plans import layers
from tradeloom.plans.checks import ReconciliationError
from tradeloom.plans.compaction import compact
from tradeloom.plans.extracts import refresh_extract
from tradeloom.queries import shared_sql as sql
from tradeloom.queries.layers import LOAD_CUTOFFS, clean_layer_compaction
from tradeloom.sources.filesystem import Location
from tradeloom.sources.inputs import get_table_path
from tradeloom.sources.tables import Table
from tradeloom.sources.versioned import VersionedTable

FILES = [
    make_trade_file(
        "good.csv",
        "2024-12-31",
        make_trade_fields(),
        make_trade_fields(price="oops"),
        make_trade_fields(price="12,50"),
    ),
    make_trade_file("narrow.csv", "2024-12-31", header="timestamp,price"),
    make_trade_file("empty.csv", "2024-12-31", header=""),
]


def test_file_ingestion_is_idempotent_after_interruption(spark, tmp_path):
    source_path = get_table_path(
        write_tables(tmp_path, trade_files=FILES), "trade_files"
    )
    with stopping_at(Table, "append", call=2):
        layers.land_files(spark, source_path, str(tmp_path), "deliveries")
    for _ in range(2):
        raw = layers.land_files(spark, source_path, str(tmp_path), "deliveries")

    assert_rows_equal(raw.read().select("price"), [("10",), ("oops",)])
    assert list_data_files(
        tmp_path / "raw/arrival_year=2024/arrival_month=12/arrival_week=1"
    )
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).select("problem")
    assert_rows_equal(
        quarantined, [("malformed_record",), ("missing_columns",), ("empty",)]
    )


def test_clean_layer_is_overwritten_with_or_without_deduplication(table_of, tmp_path):
    raw = table_of([trade(row_id=2), trade(row_id=1, symbol=" aaa", price="10.0")])
    with_duplicates = layers.build_clean_layer(
        raw, str(tmp_path), drop_duplicates=False
    )
    assert_rows_equal(
        with_duplicates.read().select("row_id", "copies"), [(1, 1), (2, 1)]
    )
    deduplicated = layers.build_clean_layer(raw, str(tmp_path))
    assert_rows_equal(deduplicated.read().select("row_id", "copies"), [(1, 2)])
    assert deduplicated.read().dtypes == with_duplicates.read().dtypes


def test_calendar_table_can_be_queried_by_name(spark, table_of, tmp_path):
    layers.write_calendar_partitions(
        table_of([trade("2024-12-31"), trade()]), str(tmp_path), "by_calendar"
    )
    assert (
        spark.table("by_calendar").where("trade_month = 12 AND trade_week = 1").count()
        == 1
    )


def test_reconciliation_fails_when_rows_are_neither_clean_nor_rejected(
    table_of, tmp_path
):
    raw = table_of([trade(), trade("soon")])
    with mock.patch.object(layers, "clean_trades", return_value=raw.limit(0)):
        with pytest.raises(ReconciliationError, match="found 1, expected 2"):
            layers.quarantine_rejects(raw, str(tmp_path))
    assert list_data_files(tmp_path / "reason=bad_timestamp")


def test_refresh_overwrites_previous_extract(table_of, tmp_path):
    for quantity in ("3", "8"):
        weekly = compute_weekly_totals(
            clean_trades(table_of([trade(quantity=quantity)]))
        )
        extract = refresh_extract(weekly, str(tmp_path), "weekly_volume")
    assert_rows_equal(extract.select("bronze_volume", "four_week_mean"), [(8.0, 2.0)])


def test_compaction_merges_only_small_files_and_recovers_from_interruption(
    table_of, tmp_path
):
    batches = [[trade(), trade("2024-10-08")], [trade(), trade()], [trade(price="7")]]
    for rows in batches:
        layer = layers.append_to_clean_layer(table_of(rows), str(tmp_path))
    trades = layer.read().collect()
    unaffected_files = live_files(layer, "2024-10-08")
    with stopping_at(Location, "move_to"):
        compact(layer)
    assert_rows_equal(layer.read(), trades)

    assert (compact(layer), compact(layer)) == (["2024-10-01"], [])
    assert len(live_files(layer, "2024-10-01")) == 1
    assert live_files(layer, "2024-10-08") == unaffected_files
    assert_rows_equal(layer.read(), trades)


def test_compaction_writes_multiple_files_for_large_partition(spark, tmp_path):
    df = spark.range(40_000, numPartitions=20).selectExpr(
        "1 AS day", "xxhash64(id) AS noise"
    )
    table = VersionedTable(spark, str(tmp_path), df.schema, ["day"])
    table.publish(table.stage(df, rebalance=False))
    compact(table, target_bytes=100_000)
    file_sizes = [file.stat().st_size for file in live_files(table)]
    assert (
        len(file_sizes) == 4 and 50_000 < min(file_sizes) <= max(file_sizes) < 100_000
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_compacted_layer_contains_all_loads(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weekly_stats = clean_layer_compaction(spark, data_dir)
    load_index_sql = " + ".join(
        f"CAST(ingested_at >= '{cutoff}' AS INTEGER)" for cutoff in LOAD_CUTOFFS
    )
    expected_sql = f"""WITH {sql.CLEAN_CTES} SELECT week_start_date, count(*) AS trade_count,
        sum(quantity) AS total_volume, CAST(count(DISTINCT {load_index_sql}) AS INTEGER) AS load_count,
        count(DISTINCT {load_index_sql}) AS files_before, CAST(1 AS BIGINT) AS files_after
        FROM clean GROUP BY week_start_date"""
    assert_matches_sql(weekly_stats.drop("stored_bytes"), expected_sql, data_dir)

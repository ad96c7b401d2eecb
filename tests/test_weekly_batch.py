"""Tests for the weekly batch, using a synthetic CSV file with hand-calculated expected results."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.helpers import HEADER, list_data_files, read_report_lines, trade
from tradeloom.operators.blanks import BlankTimestampError
from tradeloom.operators.cleaning import Dialect
from tradeloom.operators.weekly import WeeklyOptions, aggregate_weekly_trades
from tradeloom.plans.checks import ReconciliationError
from tradeloom.plans.weekly_batch import (
    BatchOutputs,
    export_top_clients,
    export_volume_by_symbol,
    run_batch,
    run_file_batch,
    run_strict_batch,
)
from tradeloom.schema import WEEK, MissingColumnsError, RefusedInputError
from tradeloom.sources.versioned import VersionedTable

DROP_BLANKS_OPTIONS = WeeklyOptions(blank_timestamps="drop")

EDGE_CASES_CSV = f"""{HEADER}
2024-01-01 23:59:59,1,bronze,AAA,buy,2,10
2024-01-02 00:00:00,1, Bronze ,aaa , SELL,3,20
2024-01-08 12:00:00,1,bronze,AAA,buy,1,10
2024-01-03 09:00:00,2,bronze,BBB,hold,2.5,4
2024-01-03 09:00:00,3,bronze,,sell,5,2
2024-01-03 09:00:00,4,bronze,BBB,sell,-1,8
2024-01-03 09:00:00,5,gold,AAA,sell,4,5
2024-01-03 09:00:00,5,gold,AAA,sell,4,5
2024-01-03 09:00:00,,silver,BBB,buy,1,0
2024-01-03 09:00:00,6,platinum,AAA,buy,1,1
,7,silver,AAA,buy,1,1
not_a_date,7,silver,AAA,buy,1,1
2024-01-03 09:00:00,7,silver,AAA,buy,abc,NA
2099-01-01 00:00:00,7,silver,AAA,sell,1,3
2024-01-03 09:00:00,8,gold,AAA,buy,1,12,50
"""
EXPECTED_WEEKLY_ROWS = [
    (date(2023, 12, 26), "bronze", 1, "AAA", 2.0, 1, 10.0, -20.0),
    (date(2024, 1, 2), "bronze", 1, "AAA", 4.0, 2, 15.0, 50.0),
    (date(2024, 1, 2), "bronze", 2, "BBB", 2.5, 1, 4.0, -10.0),
    (date(2024, 1, 2), "bronze", 3, None, 5.0, 1, 2.0, None),
    (date(2024, 1, 2), "bronze", 4, "BBB", -1.0, 1, 8.0, -8.0),
    (date(2024, 1, 2), "gold", 5, "AAA", 8.0, 2, 5.0, 40.0),
    (date(2024, 1, 2), "silver", None, "BBB", 1.0, 1, 0.0, None),
    (date(2098, 12, 30), "silver", 7, "AAA", 1.0, 1, 3.0, 3.0),
]


@pytest.fixture
def inbox(tmp_path) -> str:
    folder = tmp_path / "inbox"
    (folder / "nested").mkdir(parents=True)
    (folder / "trades.csv").write_text(EDGE_CASES_CSV)
    (folder / "nested" / "narrow.csv").write_text("timestamp,price\n2024-01-01,1\n")
    return str(folder)


@pytest.fixture
def outputs(tmp_path) -> BatchOutputs:
    return BatchOutputs.under(str(tmp_path / "not" / "yet" / "there"), "batch_weekly")


def read_rows_in_file_order(folder: str, *columns: str) -> list[tuple]:
    parts = [
        pq.read_table(part, columns=list(columns))
        for part in sorted(list_data_files(folder))
    ]
    return [tuple(row.values()) for part in parts for row in part.to_pylist()]


def test_batch_writes_table_and_reports_idempotently(spark, inbox, outputs):
    for _ in range(2):
        result = run_file_batch(spark, inbox, outputs, DROP_BLANKS_OPTIONS)
    assert result.loaded_rows == len(EXPECTED_WEEKLY_ROWS)
    assert_rows_equal(result.weekly, EXPECTED_WEEKLY_ROWS)
    assert_rows_equal(result.weekly, spark.table("batch_weekly"))
    assert read_report_lines(outputs.top_clients) == [
        "user_id,total_volume,total_pnl",
        "1,6.0,30.0",
        "3,5.0,0.0",
        "2,2.5,-10.0",
    ]
    assert read_rows_in_file_order(
        outputs.volume_by_tier, "tier_label", "total_volume"
    ) == [
        ("Bronze", 2),
        ("Bronze", 10.5),
        ("Gold", 8),
        ("Silver", 1),
        ("Silver", 1),
    ]
    symbols = read_rows_in_file_order(
        outputs.volume_by_symbol, "symbol", "volume_label"
    )
    assert symbols == [("AAA", "15"), ("BBB", "2")]

    quarantined_df = (
        spark.read.parquet(outputs.quarantine).dropna().select("problem", "record")
    )
    assert dict(quarantined_df.collect()) == {
        "malformed_record": EDGE_CASES_CSV.splitlines()[-1],
        "missing_columns": "2024-01-01,1",
    }
    assert dict(
        spark.read.parquet(outputs.violations).groupBy("rule").count().collect()
    ) == {
        "invalid_timestamp_format": 2,
        "timestamp_in_future": 1,
        "invalid_quantity": 3,
        "invalid_price": 2,
        "invalid_side": 1,
        "invalid_client_type": 1,
    }


def test_future_timestamp_check_uses_as_of_time(spark, inbox, outputs):
    run_file_batch(
        spark, inbox, outputs, DROP_BLANKS_OPTIONS, as_of=datetime(2024, 1, 3, 9)
    )
    assert (
        spark.read.parquet(outputs.violations)
        .where("rule = 'timestamp_in_future'")
        .count()
        == 2
    )


def test_disabling_pnl_removes_column_from_existing_table_and_report(
    spark, table_of, outputs
):
    raw_df = table_of([trade()])
    run_batch(raw_df, outputs, DROP_BLANKS_OPTIONS)
    run_batch(raw_df, outputs, replace(DROP_BLANKS_OPTIONS, include_pnl=False))
    table = VersionedTable.open(spark, outputs.table)
    assert "total_pnl" not in spark.table("batch_weekly").columns
    assert "total_pnl" not in spark.read.parquet(*table.folders()[:1]).columns
    assert read_report_lines(outputs.top_clients) == ["user_id,total_volume", "1,1.0"]


def test_blank_timestamp_error_reports_five_rows_and_writes_nothing(
    spark, table_of, inbox, outputs, tmp_path
):
    result = run_batch(
        table_of([trade(), trade("not_a_date")]), outputs, WeeklyOptions()
    )
    assert result.loaded_rows == 1
    files_before = list_data_files(tmp_path)

    blanks = [None, "", " ", "NA", "\xa0", None]
    raw_df = table_of(
        [trade(text, row_id=9 - n, client_type="vip") for n, text in enumerate(blanks)]
    )
    with pytest.raises(
        BlankTimestampError, match="'row_id': 4.*'row_id': 8"
    ) as exc_info:
        run_batch(raw_df, outputs, WeeklyOptions())
    assert_rows_equal(
        exc_info.value.offenders, [(4, 1), (5, 2), (6, 3), (7, 4), (8, 5)]
    )
    with pytest.raises(BlankTimestampError, match="trades.csv.*,7,silver"):
        run_file_batch(spark, inbox, outputs, WeeklyOptions())
    assert list_data_files(tmp_path) == files_before


def test_rejects_input_with_no_readable_records(spark, inbox, outputs):
    with pytest.raises(RefusedInputError, match="missing_columns"):
        run_file_batch(spark, f"{inbox}/nested", outputs, DROP_BLANKS_OPTIONS)


def test_volume_by_symbol_is_sorted_by_rank_across_files(spark, outputs):
    weekly_df = spark.range(500).selectExpr(
        "string(id) AS symbol", "id % 37 * 1D AS total_volume"
    )
    export_volume_by_symbol(weekly_df, outputs.volume_by_symbol)
    assert len(list_data_files(outputs.volume_by_symbol)) > 1
    assert read_rows_in_file_order(outputs.volume_by_symbol, "volume_rank") == [
        (n + 1,) for n in range(500)
    ]


def test_fills_blank_timestamps_with_fixed_value(table_of):
    options = WeeklyOptions(
        blank_timestamps="fill", fill_with=datetime(2024, 10, 7, 23, 59)
    )
    weekly_df = aggregate_weekly_trades(
        table_of([trade(), trade(" "), trade("not_a_date")]), options
    )
    assert_rows_equal(
        weekly_df.select(WEEK, "trade_count", "filled_count"),
        [(date(2024, 10, 1), 2, 1)],
    )


@pytest.mark.parametrize(
    "options",
    [
        {"blank_timestamps": "guess"},
        {"blank_timestamps": "fill"},
        {"fill_with": "2024-01-01"},
    ],
)
def test_rejects_inconsistent_options_on_construction(options):
    with pytest.raises(ValueError, match="mode"):
        WeeklyOptions(**options)


def test_rejects_missing_columns(table_of):
    with pytest.raises(MissingColumnsError, match="timestamp, side"):
        aggregate_weekly_trades(
            table_of([trade()]).drop("side", "timestamp"), WeeklyOptions()
        )


def test_typed_and_string_inputs_give_same_result(table_of):
    raw_df = table_of(
        [trade(quantity="12345678901.5"), trade("2024-10-09 10:00:00.25", price="1e-5")]
    )
    types = {
        "timestamp": "timestamp_ntz",
        "quantity": "double",
        "price": "decimal(20,8)",
    }
    typed_df = raw_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )
    assert_rows_equal(
        aggregate_weekly_trades(typed_df, DROP_BLANKS_OPTIONS),
        aggregate_weekly_trades(raw_df, DROP_BLANKS_OPTIONS),
    )


def test_dialect_configures_null_tokens_timestamp_formats_and_id_type(
    spark, tmp_path, outputs
):
    source = tmp_path / "other.csv"
    source.write_text(
        f"{HEADER}\n02.10.2024,ann,bronze,NA,sell,2,3\n02.10.2024,bo,gold,X,buy,-9,3"
    )
    dialect = Dialect(("", "-9"), timestamp_formats=("dd.MM.yyyy",), integer_ids=False)
    result = run_file_batch(spark, str(source), outputs, WeeklyOptions(dialect=dialect))
    assert_rows_equal(
        result.weekly, [(date(2024, 10, 1), "bronze", "ann", "NA", 2.0, 1, 3.0, 6.0)]
    )


def test_top_clients_breaks_ties_by_lowest_user_id(table_of, outputs):
    volumes = [(9, "5"), (8, "4"), (7, "0.1"), (7, "0.2"), (6, "0.3")]
    run_batch(
        table_of([trade(user_id=u, quantity=q) for u, q in volumes]),
        outputs,
        DROP_BLANKS_OPTIONS,
    )
    assert [
        line.split(",")[0] for line in read_report_lines(outputs.top_clients)[1:]
    ] == ["9", "8", "6"]


def test_top_clients_by_pnl_sorts_by_signed_value(table_of, outputs):
    raw_df = table_of(
        [trade(user_id=user, quantity=str(5 - user)) for user in (1, 2, 3, 4)]
    )
    export_top_clients(
        aggregate_weekly_trades(raw_df, DROP_BLANKS_OPTIONS),
        outputs.top_clients,
        by="total_pnl",
    )
    assert read_report_lines(outputs.top_clients)[1:] == [
        "4,1.0,-10.0",
        "3,2.0,-20.0",
        "2,3.0,-30.0",
    ]


@pytest.mark.parametrize(
    ("step", "faulty"),
    [
        ("complete_trades", lambda raw_df: raw_df),
        ("strict_weekly", lambda parsed_df, *_: parsed_df),
    ],
)
def test_strict_batch_writes_nothing_when_reconciliation_fails(
    table_of, outputs, monkeypatch, step, faulty
):
    monkeypatch.setattr(f"tradeloom.plans.weekly_batch.{step}", faulty)
    with pytest.raises(ReconciliationError):
        run_strict_batch(table_of([trade(), trade(), trade(side=None)]), outputs)
    assert not list_data_files(outputs.table)


def test_strict_batch_keeps_all_tiers_and_drops_incomplete_rows(table_of, outputs):
    rows = [
        trade(),
        trade(side=None),
        trade("soon"),
        trade(client_type="VIP", quantity="ten"),
    ]
    result = run_strict_batch(table_of(rows), outputs)
    expected = [("bronze", 1, "AAA", 1.0, -10.0, 1), ("vip", 1, "AAA", 0.0, 0.0, 1)]
    assert_rows_equal(result.weekly.drop(WEEK), expected)
    assert read_report_lines(outputs.top_clients)[1:] == ["1,1.0,-10.0"]

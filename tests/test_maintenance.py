"""Tests for table maintenance: idempotency, failure recovery and preserving unaffected partitions."""

from dataclasses import replace
from datetime import date

import pytest

from tests.comparison import assert_rows_equal
from tests.helpers import (
    make_correction,
    list_data_files,
    make_trade_file,
    make_trade_fields,
    live_files,
    stopping_at,
    trade,
)
from tradeloom.operators.cleaning import clean_trades
from tradeloom.operators.quality import reconcile
from tradeloom.operators.weekly import WeeklyOptions, aggregate_weekly_trades
from tradeloom.plans.corrections import CorrectableTrades, restate_weekly_table
from tradeloom.plans.incremental import (
    IncrementalWeeklyTable,
    ServingTable,
    backfill_weeks,
)
from tradeloom.plans.layers import build_clean_layer
from tradeloom.plans.redelivery import RedeliveryLoader
from tradeloom.plans.weekly_batch import load_weekly_table
from tradeloom.schema import WEEK, RefusedInputError
from tradeloom.sources.filesystem import Location
from tradeloom.sources.inputs import read_table
from tradeloom.sources.tables import Table
from tradeloom.sources.versioned import VersionedTable

DROP_BLANKS_OPTIONS = WeeklyOptions(blank_timestamps="drop")
ONE = date(2024, 10, 1)
TWO = date(2024, 10, 8)
THREE = date(2024, 10, 15)


def test_refresh_processes_only_new_rows_and_rewrites_only_affected_weeks(
    spark, table_of, tmp_path
):
    table = IncrementalWeeklyTable(spark, str(tmp_path))
    rows = [
        trade(str(ONE), arrived="2024-10-02"),
        trade(str(TWO), arrived="2024-10-09"),
    ]
    table.refresh(table_of(rows))
    second_week_files = live_files(VersionedTable.open(spark, str(tmp_path)), TWO)

    rows += [
        trade(str(ONE), arrived="2024-10-20"),
        trade(str(THREE), arrived="2024-10-01"),
    ]
    table = IncrementalWeeklyTable(spark, str(tmp_path))
    table.refresh(table_of(rows))
    assert table.watermark() == "2024-10-20 00:00:00"
    assert_rows_equal(
        table.read().select(WEEK, "trade_count", "last_run"), [(ONE, 2, 2), (TWO, 1, 1)]
    )
    assert (
        live_files(VersionedTable.open(spark, str(tmp_path)), TWO) == second_week_files
    )

    paths_before = set(tmp_path.rglob("*"))
    table.refresh(table_of(rows))
    assert set(tmp_path.rglob("*")) == paths_before


def test_refresh_interrupted_before_watermark_commit_does_not_double_count(
    spark, table_of, tmp_path
):
    table = IncrementalWeeklyTable(spark, str(tmp_path))
    rows = [trade(arrived=f"2024-10-0{day}", price="0.00004") for day in (1, 2, 3)]
    table.refresh(table_of(rows[:1]))
    with stopping_at(Location, "move_to"):
        table.refresh(table_of(rows[:2]))
    table.refresh(table_of(rows))
    assert table.read().select("trade_count", "total_pnl").collect() == [(3, -0.0001)]


def test_repeated_or_failed_upsert_leaves_table_unchanged(spark, table_of, tmp_path):
    table = ServingTable(spark, str(tmp_path), "serving")
    first_batch = [trade(user_id=None), trade()]
    second_batch = [trade(user_id=None, price="20"), trade(str(TWO))]
    table.upsert(table_of(first_batch), 1)
    with stopping_at(Location, "write_json"):
        table.upsert(table_of(second_batch), 2)
    assert_rows_equal(
        aggregate_weekly_trades(table_of(first_batch), DROP_BLANKS_OPTIONS),
        spark.table("serving"),
    )

    for rows, load_no in [(second_batch, 2), (second_batch, 2), (first_batch, 1)]:
        table.upsert(table_of(rows), load_no)
    assert_rows_equal(
        aggregate_weekly_trades(
            table_of(first_batch + second_batch), DROP_BLANKS_OPTIONS
        ),
        spark.table("serving"),
    )
    expected_actions = [
        (ONE, None, "updated"),
        (ONE, 1, "unchanged"),
        (TWO, 1, "inserted"),
    ]
    assert_rows_equal(
        table.read(2).select(WEEK, "user_id", "merge_action"), expected_actions
    )


def test_backfill_clears_stale_week_and_preserves_weeks_outside_range(
    table_of, tmp_path
):
    stale_trades = table_of([trade(str(week)) for week in (ONE, TWO, THREE)])
    table = load_weekly_table(stale_trades, str(tmp_path), DROP_BLANKS_OPTIONS)
    unaffected_files = live_files(table.stored, THREE)
    current_trades = table_of(
        [trade(str(ONE), quantity="5"), trade(str(THREE), quantity="5")]
    )
    sync_status = reconcile(table.read(), clean_trades(current_trades)).select(
        WEEK, "in_sync"
    )
    assert_rows_equal(sync_status, [(ONE, True), (TWO, False), (THREE, True)])

    for _ in range(2):
        backfill_weeks(current_trades, str(tmp_path), ONE, TWO, DROP_BLANKS_OPTIONS)
        assert_rows_equal(
            table.read().select(WEEK, "total_volume"), [(ONE, 5.0), (THREE, 1.0)]
        )
    assert live_files(table.stored, THREE) == unaffected_files


def test_backfill_from_clean_layer_prunes_out_of_range_partitions(table_of, tmp_path):
    layer = build_clean_layer(
        table_of([trade(str(ONE)), trade(str(THREE))]), f"{tmp_path}/clean"
    )
    for out_of_range_file in live_files(layer, THREE):
        out_of_range_file.write_text("made unreadable for this test")
    table = backfill_weeks(
        layer.read(), f"{tmp_path}/weekly", ONE, ONE, DROP_BLANKS_OPTIONS
    )
    assert_rows_equal(table.read(), [(ONE, "bronze", 1, "AAA", 1.0, 1, 10.0, -10.0)])


def test_jobs_reject_mismatched_options_and_table_types(spark, table_of, tmp_path):
    raw = table_of([trade()])
    weekly_path = str(tmp_path / "weekly")
    clean_path = str(tmp_path / "clean")
    load_weekly_table(
        raw, weekly_path, replace(DROP_BLANKS_OPTIONS, first_day="monday")
    )
    build_clean_layer(raw, clean_path)
    with pytest.raises(RefusedInputError, match="monday"):
        backfill_weeks(raw, weekly_path, ONE, TWO, DROP_BLANKS_OPTIONS)
    with pytest.raises(RefusedInputError, match="job of its own"):
        IncrementalWeeklyTable(spark, clean_path)


@pytest.mark.parametrize(
    "options",
    [
        replace(DROP_BLANKS_OPTIONS, first_day="monday", pnl_for_null_keys=True),
        WeeklyOptions(
            include_pnl=False, blank_timestamps="fill", fill_column="ingested_at"
        ),
    ],
)
def test_sequential_jobs_on_same_table_match_full_rebuild(
    spark, table_of, tmp_path, options
):
    def make_batch(arrival_date: str) -> list[dict]:
        timestamps = ["2024-09-30", "2024-10-07", "2024-10-08", "2024-10-15", None]
        return [
            trade(timestamp, arrival_date, user_id=user_id)
            for timestamp in timestamps
            for user_id in (1, None)
        ]

    def assert_matches_rebuild(rows: list[dict]) -> None:
        assert_rows_equal(
            table.read(), aggregate_weekly_trades(table_of(rows), options)
        )

    rows, path = make_batch("2024-10-20"), str(tmp_path)
    table = load_weekly_table(table_of(rows), path, options)
    rows += make_batch("2024-10-21")
    IncrementalWeeklyTable(spark, path).refresh(table_of(rows))
    assert_matches_rebuild(rows)

    rows += make_batch("2024-10-22")
    backfill_weeks(table_of(rows), path, date(2024, 10, 7), TWO)
    amended_fields = make_trade_fields("2024-10-14", symbol=None, quantity="7")
    amendment = make_correction(
        rows[0]["row_id"], "amend", "2024-11-01", **amended_fields
    )
    cancellation = make_correction(rows[8]["row_id"], "cancel", "2024-11-01")
    corrections = table_of([amendment, cancellation], "trade_corrections")
    with pytest.raises(RefusedInputError, match="Refresh"):
        restate_weekly_table(table_of(rows), corrections, path)
    IncrementalWeeklyTable(spark, path).refresh(table_of(rows))
    assert_matches_rebuild(rows)

    restate_weekly_table(table_of(rows), corrections, path)
    batch = make_batch("2024-10-23")
    ServingTable(spark, path, "in_turn").upsert(table_of(batch), load_no=3)
    assert_matches_rebuild([rows[0] | amended_fields, *rows[1:8], *rows[9:], *batch])


def test_only_newer_valid_delivery_replaces_file(spark, table_of, tmp_path):
    loader = RedeliveryLoader(spark, str(tmp_path))
    initial_files = [
        make_trade_file("a.csv", "2024-11-02", make_trade_fields(str(ONE))),
        make_trade_file("b.csv", "2024-11-02", make_trade_fields(str(TWO))),
    ]
    loader.load(table_of(initial_files, "trade_files"))
    unaffected_files = live_files(loader.weekly, TWO)

    header_only_file = make_trade_file("a.csv", "2024-11-03")
    older_file = make_trade_file("b.csv", "2024-11-01", make_trade_fields(str(THREE)))
    malformed_file = make_trade_file(
        "b.csv", "2024-11-04", make_trade_fields(str(THREE)), header="oops"
    )
    loader.load(
        table_of(
            [*initial_files, header_only_file, older_file, malformed_file],
            "trade_files",
        )
    )
    assert_rows_equal(loader.weekly.read().select(WEEK, "trade_count"), [(TWO, 1)])
    assert live_files(loader.weekly, TWO) == unaffected_files
    expected_deliveries = [
        ("a.csv", header_only_file["file_id"]),
        ("b.csv", initial_files[1]["file_id"]),
    ]
    assert_rows_equal(
        loader.current_deliveries().select("file_name", "file_id"), expected_deliveries
    )


@pytest.mark.parametrize("stop", [(Table, "append"), (VersionedTable, "merge")])
def test_newer_delivery_supersedes_interrupted_reload(spark, table_of, tmp_path, stop):
    loader = RedeliveryLoader(spark, str(tmp_path))
    versions = [
        make_trade_file("a.csv", str(week), make_trade_fields(str(week)))
        for week in (ONE, TWO, THREE)
    ]
    loader.load(table_of(versions[:1], "trade_files"))
    with stopping_at(*stop):
        loader.load(table_of(versions[1:2], "trade_files"))
    loader.load(table_of(versions[2:], "trade_files"))
    assert_rows_equal(loader.weekly.read().select(WEEK, "trade_count"), [(THREE, 1)])


def test_stale_correction_in_later_batch_is_ignored(spark, table_of, tmp_path):
    table = CorrectableTrades(spark, str(tmp_path))
    table.replace(table_of([trade(row_id=row_id) for row_id in (1, 2, 3)]))
    amendment = make_correction(2, "amend", "2024-11-02", price="NA")
    newer_corrections = [make_correction(1, "cancel", "2024-11-02"), amendment]
    older_corrections = [
        make_correction(1, "amend", "2024-11-01"),
        make_correction(2, "cancel", "2024-11-01"),
    ]
    base_files = live_files(table.stored)
    table.merge(table_of(newer_corrections, "trade_corrections"))
    assert live_files(table.stored, "base") == base_files
    assert table.stored.read_partitions(["delta"]).count() == 2
    files_after_merge = list_data_files(tmp_path)
    for batch in (older_corrections, newer_corrections):
        table.merge(table_of(batch, "trade_corrections"))
    assert list_data_files(tmp_path) == files_after_merge
    assert_rows_equal(table.read().select("row_id", "price"), [(2, "NA"), (3, "10")])

    table.merge(
        table_of(
            [make_correction(1, "amend", "2024-11-03", price=None)], "trade_corrections"
        )
    )
    assert_rows_equal(
        table.read().select("row_id", "price"), [(1, None), (2, "NA"), (3, "10")]
    )
    table.compact()
    table.merge(table_of(older_corrections, "trade_corrections"))
    assert table.stored.partitions() == ["base"]
    assert_rows_equal(
        table.read().select("row_id", "price"), [(1, None), (2, "NA"), (3, "10")]
    )


def test_restated_table_matches_full_rebuild(spark, odd_dir, tmp_path):
    raw, corrections = (
        read_table(spark, odd_dir, name) for name in ("trades", "trade_corrections")
    )
    weekly = load_weekly_table(raw, str(tmp_path / "weekly"), DROP_BLANKS_OPTIONS)
    restate_weekly_table(raw, corrections, weekly.path)
    corrected = CorrectableTrades(spark, str(tmp_path / "trades"))
    corrected.replace(raw)
    corrected.merge(corrections)
    assert_rows_equal(
        weekly.read(), aggregate_weekly_trades(corrected.read(), DROP_BLANKS_OPTIONS)
    )


def test_restatement_clears_cancelled_week_and_preserves_unaffected_week(
    table_of, tmp_path
):
    oversized_trade = trade(str(TWO), row_id=-2, quantity="1e30")
    raw = table_of(
        [
            trade(str(ONE), row_id=-1),
            oversized_trade,
            trade(str(TWO)),
            trade(str(THREE)),
        ]
    )
    weekly = load_weekly_table(raw, str(tmp_path), DROP_BLANKS_OPTIONS)
    unaffected_files = live_files(weekly.stored, THREE)
    cancellations = [
        make_correction(row_id, "cancel", "2024-11-01") for row_id in (-1, -2)
    ]
    restate_weekly_table(raw, table_of(cancellations, "trade_corrections"), weekly.path)
    assert_rows_equal(
        weekly.read().select(WEEK, "total_volume"), [(TWO, 1.0), (THREE, 1.0)]
    )
    assert live_files(weekly.stored, THREE) == unaffected_files


def test_restatement_accepts_clean_layer_as_input(table_of, tmp_path):
    raw = table_of([trade(str(ONE), row_id=-1), trade(str(ONE)), trade(str(THREE))])
    layer = build_clean_layer(raw, f"{tmp_path}/clean", drop_duplicates=False)
    weekly = load_weekly_table(raw, f"{tmp_path}/weekly", DROP_BLANKS_OPTIONS)
    amendment = table_of(
        [make_correction(-1, "amend", "2024-11-01", quantity="4")], "trade_corrections"
    )
    changes = restate_weekly_table(layer.read(), amendment, weekly.path)
    assert_rows_equal(changes, [(ONE, "bronze", 1, "AAA", "update", 2, 2, 2.0, 5.0)])

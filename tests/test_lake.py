"""Tests for lake rebuilds, updates and quality gates, using synthetic malformed files and payloads."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.helpers import (
    make_trade_file,
    make_trade_fields,
    live_files,
    make_feed_message,
    count_input_rows,
    count_shuffled_rows,
    stopping_at,
    trade,
)
from tradeloom.operators.joins import BROADCAST_THRESHOLD_KEY
from tradeloom.operators.validation import FormatRules
from tradeloom.plans.lake import Lake
from tradeloom.plans.lake_gates import QualityGateError, LayerLimits
from tradeloom.schema import WEEK, RefusedInputError
from tradeloom.sources.channels import Channels
from tradeloom.sources.versioned import VersionedTable

RULES = FormatRules(as_of="2025-01-01")
ONE, TWO = date(2024, 10, 1), date(2024, 10, 8)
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
MESSAGES = [
    make_feed_message("2024-10-01"),
    make_feed_message("2024-10-02") | {"payload": "{cut"},
]


@pytest.fixture
def channels_of(table_of):
    def make_channels(trades, files=(), messages=()) -> Channels:
        tables = {"trades": trades, "trade_files": files, "trade_messages": messages}
        return Channels(*(table_of(list(rows), name) for name, rows in tables.items()))

    return make_channels


def test_rebuild_resumes_at_incomplete_layer(spark, channels_of, tmp_path):
    channels = channels_of([trade(), trade(quantity="2")], FILES, MESSAGES)
    lake = Lake(spark, str(tmp_path), "lake_weekly")
    with stopping_at(VersionedTable, "publish_alone", call=3):
        lake.rebuild(channels, "first", RULES)
    raw_files = live_files(lake.raw)

    reports = lake.rebuild(channels, "first", RULES)
    assert live_files(lake.raw) == raw_files
    assert [report["row_count"] for report in reports.values()] == [5, 2, 1]
    assert (reports["raw"]["set_aside"], reports["raw"]["invalid_price"]) == (4, 1)
    assert (
        lake.quarantine.read().where("problem = 'malformed_payload'").first().text
        == "{cut"
    )
    assert_rows_equal(
        spark.table("lake_weekly").select("total_volume", "trade_count"), [(3.0, 2)]
    )

    assert lake.rebuild(channels, "second", RULES) == reports
    assert live_files(lake.raw).isdisjoint(raw_files)


def test_update_processes_only_new_data_despite_interruptions(
    spark, channels_of, tmp_path
):
    duplicate_trade = trade(str(TWO), "2024-12-31")
    late_trade = trade(arrived="2024-12-31", quantity="2")
    channels = channels_of(
        [trade(), trade(str(TWO)), duplicate_trade, late_trade], FILES, MESSAGES
    )
    lake = Lake(spark, str(tmp_path))
    lake.update(channels, 1, RULES, before="2024-12-31")
    unaffected_files = (
        live_files(lake.raw) | live_files(lake.clean) | live_files(lake.weekly, TWO)
    )

    for failure_point in [
        (VersionedTable, "publish", 2),
        (VersionedTable, "_register", 2),
    ]:
        with stopping_at(*failure_point):
            lake.update(channels, 2, RULES)
    reports = lake.update(channels, 2, RULES)
    assert [report["row_count"] for report in reports.values()] == [4, 1, 1]
    tables = (lake.quarantine, lake.raw, lake.clean, lake.weekly)
    assert [table.read().count() for table in tables] == [4, 7, 3, 2]
    weekly = lake.weekly.read().select(WEEK, "total_volume", "total_pnl", "last_run")
    assert_rows_equal(weekly, [(ONE, 3.0, -30.0, 2), (TWO, 1.0, -10.0, 1)])
    assert unaffected_files < set().union(*map(live_files, tables))

    manifests = [table.manifest() for table in tables]
    lake.update(channels, 3, RULES)
    assert [table.manifest() for table in tables] == manifests


def test_gate_failure_leaves_failing_and_downstream_layers_unchanged(
    spark, channels_of, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    thresholds = LayerLimits(nulls=0, ranges=25)
    trades_at_threshold = [trade(price=price) for price in ("0", "1", "2", "3")]
    lake.rebuild(channels_of(trades_at_threshold), "first", RULES, thresholds)
    with pytest.raises(QualityGateError, match="ranges"):
        lake.rebuild(channels_of(trades_at_threshold[:3]), "second", RULES, thresholds)

    assert [table.read().count() for table in (lake.raw, lake.clean)] == [3, 4]
    assert lake.weekly.read().first().trade_count == 4
    assert_rows_equal(
        lake.gate_report("second")
        .read()
        .select("rule", "row_count", "bad_rows", "status"),
        [
            ("nulls", 3, 0, "passed"),
            ("types", 3, 0, "passed"),
            ("dropped", 3, 0, "passed"),
            ("ranges", 3, 1, "failed"),
            ("null_keys", None, None, "skipped"),
        ],
    )
    with pytest.raises(RefusedInputError, match="Finish the rebuild"):
        lake.update(channels_of(trades_at_threshold), 1, RULES)


def test_second_set_of_thresholds_does_not_rescan_trades(spark, run_query):
    trades = [trade(price=str(price)) for price in range(1, 1001)]
    baseline_input_rows = count_input_rows(
        spark, lambda: run_query("layered_lake_job", trades)
    )
    assert count_input_rows(
        spark, lambda: run_query("gated_lake_job", trades)
    ) < baseline_input_rows + len(trades)


def test_reused_layers_are_revalidated_and_can_be_updated(spark, channels_of, tmp_path):
    duplicate_trade = trade(user_id=None)
    channels = channels_of(
        [duplicate_trade, duplicate_trade, trade(None), trade(price="0")],
        FILES,
        MESSAGES,
    )
    lake = Lake(spark, str(tmp_path))
    tables = (lake.quarantine, lake.raw, lake.clean, lake.weekly)
    with pytest.raises(QualityGateError, match="ranges"):
        lake.rebuild(channels, "strict", RULES, LayerLimits(ranges=0), reuse=True)
    assert not lake.clean.partitions()

    reports = lake.rebuild(channels, "loose", RULES, reuse=True)
    assert lake.rebuild(channels, "again", RULES, reuse=True) == reports
    assert [table.read().count() for table in tables] == [4, 7, 3, 2]
    assert not any(table.obsolete_folders() for table in tables)

    manifests = [table.manifest() for table in tables]
    with pytest.raises(QualityGateError, match="nulls"):
        lake.rebuild(channels, "no-nulls", RULES, LayerLimits(nulls=0), reuse=True)
    gate_results = lake.gate_report("no-nulls").read().select("bad_rows", "status")
    assert_rows_equal(
        gate_results, [(3, "failed"), (1, "passed"), *[(None, "skipped")] * 3]
    )
    lake.update(channels, 1, RULES)
    assert [table.manifest() for table in tables] == manifests


def test_layers_are_not_reused_when_input_changes(spark, channels_of, tmp_path):
    old_channels = channels_of([trade()])
    new_channels = channels_of([trade(quantity="5")])
    lake = Lake(spark, str(tmp_path))
    with stopping_at(VersionedTable, "publish_alone", call=2):
        lake.rebuild(old_channels, "first", RULES, reuse=True)
    # The resumed run uses the raw layer already built from the old input.
    lake.rebuild(new_channels, "first", RULES, reuse=True)
    for run_id, channels, expected_volume in [
        ("second", new_channels, 5),
        ("third", old_channels, 1),
    ]:
        lake.rebuild(channels, run_id, RULES, reuse=True)
        assert lake.weekly.read().first().total_volume == expected_volume


def test_rebuild_does_not_rescan_layers_for_row_counts(spark, channels_of, tmp_path):
    trades = [trade(price=str(price)) for price in range(1000)]
    channels = channels_of(trades)
    lake = Lake(spark, str(tmp_path))
    assert count_input_rows(
        spark, lambda: lake.rebuild(channels, "first", RULES)
    ) < 6.5 * len(trades)


def test_reports_count_edge_case_rows_and_rows_blocked_by_gate(
    spark, channels_of, tmp_path
):
    duplicate_trade = trade(user_id=None, side="NA")
    edge_cases = [
        duplicate_trade,
        duplicate_trade,
        trade(None),
        trade(price="oops"),
        trade(price="0", symbol=""),
    ]
    channels = channels_of([*edge_cases, trade(arrived="2024-12-31")])
    lake = Lake(spark, str(tmp_path))
    empty_reports = lake.rebuild(channels_of([]), "empty", RULES)
    assert {
        metric for report in empty_reports.values() for metric in report.values()
    } == {0}

    with pytest.raises(QualityGateError, match="ranges"):
        lake.update(channels, 1, RULES, LayerLimits(ranges=0), before="2024-12-31")
    expected_raw = {
        "row_count": 5,
        "clean_rows": 3,
        "nulls": 4,
        "types": 1,
        "null_side": 2,
    }
    assert expected_raw.items() <= lake.raw.notes()["report"].items()

    reports = lake.update(channels, 2, RULES)
    expected_clean = {
        "row_count": 3,
        "copies": 4,
        "raw_rows": 6,
        "dropped": 3,
        "ranges": 1,
    }
    assert reports["clean"] == expected_clean | {
        "null_user_id": 1,
        "null_symbol": 1,
        "null_side": 1,
    }
    assert reports["weekly"] == {"row_count": 3, "null_keys": 2, "trade_count": 3}


def test_update_reads_each_trade_and_message_once(spark, channels_of, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    count_read = F.udf(
        lambda: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    channels = channels_of([trade(), trade(None), trade(price="2")], FILES, MESSAGES)
    trades = channels.trades.where(count_read())
    messages = channels.messages.where(count_read())
    Lake(spark, str(tmp_path)).update(
        Channels(trades, channels.files, messages), 1, RULES
    )
    assert read_count.value == 3 + len(MESSAGES)


def test_watermarks_advance_past_arrivals_without_valid_trades(
    spark, channels_of, tmp_path
):
    blank_trade = trade(None, "2024-12-02 09:00:00.5", user_id=None)
    empty_message = make_feed_message("2024-12-04") | {"payload": None}
    channels = channels_of(
        [blank_trade, blank_trade],
        [make_trade_file("bare.csv", "2024-12-03")],
        [empty_message] * 2,
    )
    lake = Lake(spark, str(tmp_path))
    lake.update(channels, 1, RULES, before="2024-12-03")
    assert lake.raw.notes()["watermarks"] == {"trades": "2024-12-02 09:00:00.500000"}
    lake.update(channels, 2, RULES)
    assert lake.raw.notes()["watermarks"] == channels.latest_arrivals()
    assert [table.read().count() for table in (lake.raw, lake.quarantine)] == [2, 2]


def test_rebuild_shuffles_each_trade_once(spark, channels_of, tmp_path):
    trades = [
        trade(str(week), price=str(price))
        for week in (ONE, TWO)
        for price in range(1000)
    ]
    channels = channels_of(trades)
    lake = Lake(spark, str(tmp_path))
    assert count_shuffled_rows(
        spark, lambda: lake.rebuild(channels, "first", RULES)
    ) < 1.2 * len(trades)
    assert_rows_equal(
        lake.weekly.read().select(WEEK, "trade_count"), [(ONE, 1000), (TWO, 1000)]
    )


def test_update_with_late_trades_does_not_shuffle_existing_partitions(
    spark, configure, channels_of, tmp_path
):
    old_trades = [trade(f"{ONE} 09:00:00.{millis:03}") for millis in range(1000)]
    new_trades = [
        trade(str(TWO), "2024-12-31", price=str(price)) for price in range(1000)
    ]
    late_trades = [
        trade(old_trades[0]["timestamp"], "2024-12-31", price=price)
        for price in ("10.0", "11")
    ]
    channels = channels_of(old_trades + new_trades + late_trades)
    lake = Lake(spark, str(tmp_path))
    lake.update(channels, 1, RULES, before="2024-12-31")
    configure(BROADCAST_THRESHOLD_KEY, 2000)
    assert count_shuffled_rows(
        spark, lambda: lake.update(channels, 2, RULES)
    ) < 1.2 * len(new_trades)
    assert_rows_equal(
        lake.weekly.read().select(WEEK, "trade_count"), [(ONE, 1001), (TWO, 1000)]
    )

"""Audit and monitoring queries on synthetic boundary cases, with hand-computed expected results."""

from datetime import date, datetime

from tests.comparison import assert_rows_equal
from tests.helpers import (
    HEADER,
    make_correction,
    make_trade_file,
    make_trade_fields,
    make_feed_message,
    trade,
)
from tradeloom.schema import TRADE_FIELDS


def october_date(day: int) -> date:
    return date(2024, 10, day)


def with_expected_period(
    first: date | None = None, last: date | None = None, **fields: object
) -> dict:
    return fields | {"expected_from": first, "expected_to": last}


def test_missing_columns_ignores_case_order_and_duplicates(run_query):
    headers = ["", f'\ufeff" PRICE",{HEADER}', HEADER.replace("side", "sides")]
    files = [
        make_trade_file("a", "2024-10-01", header=h) | {"file_id": n}
        for n, h in enumerate(headers)
    ]
    expected = [*((0, field) for field in TRADE_FIELDS), (2, "side")]
    assert_rows_equal(run_query("missing_columns", trade_files=files), expected)


def test_intake_audit_compares_each_delivery_with_previous(run_query):
    original = make_trade_file(
        "a", "2024-10-01", make_trade_fields(), make_trade_fields(price="1,5")
    )
    duplicate_column = make_trade_file(
        "a", "2024-10-02", make_trade_fields(), header=f"{HEADER},side"
    )
    resent = original | {"delivered_at": datetime(2024, 10, 3)}
    others = [
        make_trade_file("A", "2024-10-05", header=" "),
        make_trade_file("b", "2024-10-01", header="x,x"),
    ]
    files = [
        file | {"file_id": n}
        for n, file in enumerate(
            [resent, original, original, duplicate_column, *others]
        )
    ]
    assert_rows_equal(
        run_query("file_intake_audit", trade_files=files),
        [
            (1, "usable", 2, 1, "first"),
            (2, "usable", 2, 1, "identical"),
            (3, "repeated_columns", 1, 0, "changed"),
            (0, "usable", 2, 1, "changed"),
            (4, "empty", 0, 0, "first"),
            (5, "missing_columns", 0, 0, "first"),
        ],
    )


def test_header_drift_detects_reordering_and_ignores_case(run_query):
    headers = {1: "a,b", 2: "b,a", 3: " A,B"}
    files = [
        make_trade_file("f", str(october_date(day)), header=header)
        for day, header in headers.items()
    ]
    oct_1, oct_2, oct_3 = (datetime(2024, 10, day) for day in headers)
    result_df = run_query("header_drift", trade_files=files).drop(
        "source_name", "file_status"
    )
    assert_rows_equal(result_df, [("a,b", 2, oct_1, oct_3), ("b,a", 1, oct_2, oct_2)])


def test_validation_summary_includes_rules_without_violations(run_query):
    rows = [
        trade("2099-01-01", row_id=1, quantity="0.5"),
        trade(row_id=4, price="0.0001"),
    ]
    rows += [trade(row_id=3, price="0"), trade(row_id=2, price=None, side=None)]
    passing_rules = [
        f"invalid_{name}" for name in ("timestamp_format", "quantity", "client_type")
    ]
    expected = [("invalid_price", 4, 2, 0.5, 2), ("invalid_side", 4, 1, 0.25, 2)]
    result_df = run_query("validation_summary", rows).drop("source_name")
    assert_rows_equal(
        result_df, [*expected, *((rule, 4, 0, 0.0, None) for rule in passing_rules)]
    )


def test_drop_funnel_drops_each_row_once_and_keeps_lowest_id_across_days(run_query):
    rows = [
        trade(row_id=-1, arrived="2024-10-02"),
        trade(arrived="2024-10-01", price="10.0"),
    ]
    rows += [
        trade(time, "2024-10-01", client_type="vip")
        for time in (" ", "soon", "2024-10-01")
    ]
    rows += [trade(None, "2024-10-03")]
    steps_by_day = {
        1: [(4, 1, 0.25), (3, 1, 1 / 3), (2, 1, 0.5), (1, 1, 1.0)],
        2: [(1, 0, 0.0)] * 4,
        3: [(1, 1, 1.0), *[(0, 0, None)] * 3],
    }
    expected = [
        (october_date(day), n, *step)
        for day in steps_by_day
        for n, step in enumerate(steps_by_day[day], 1)
    ]
    assert_rows_equal(run_query("drop_funnel", rows).drop("step_name"), expected)


def test_whitespace_counts_as_parse_error_not_missing_value(run_query):
    rows = [trade(" ", symbol=" "), trade("NA", user_id=None), trade(None, price="1,5")]
    assert_rows_equal(
        run_query("daily_column_quality", rows).drop("ingest_date", "row_count"),
        [
            ("timestamp", 2, 1, 66.67, 33.33),
            ("user_id", 1, 0, 33.33, 0.0),
            ("symbol", 0, 0, 0.0, 0.0),
            ("quantity", 0, 0, 0.0, 0.0),
            ("price", 0, 1, 0.0, 33.33),
        ],
    )


def test_unparsed_values_are_grouped_by_pattern(run_query):
    rows = [
        trade(row_id=n, price=p)
        for n, p in enumerate(["7,05", "12,5", "3 Öre", "NA", "4"])
    ]
    result_df = run_query("unparsed_value_shapes", rows).drop("source_name")
    assert_rows_equal(
        result_df, [("price", "9,9", 2, 0, "7,05"), ("price", "9 a", 1, 2, "3 Öre")]
    )


def test_channel_overlap_deduplicates_csv_and_numeric_json_trades(run_query):
    message = make_feed_message("2024-10-01", symbol="1.50", quantity=1.0)
    message["payload"] = message["payload"].replace('"1.50"', "1.50")
    files = [
        make_trade_file(
            "a",
            "2024-10-01",
            make_trade_fields(symbol="1.50"),
            make_trade_fields(symbol="1.50"),
        )
    ]
    rows = [trade(symbol="1.5"), trade(quantity="4")]
    result_df = run_query(
        "channel_overlap", rows, trade_files=files, trade_messages=[message]
    )
    expected = [(False, True, True, 1, 1.0), (True, False, False, 2, 5.0)]
    assert_rows_equal(result_df.drop("week_start_date"), expected)


def test_trade_is_late_only_beyond_source_max_delay(run_query):
    arrivals = ["09:59", "11:00", "11:00:00.5", "12:00"]
    rows = [trade("2024-10-01 10:00", f"2024-10-01 {time}") for time in arrivals]
    rows += [trade("2024-10-01 10:00", "2024-10-01 12:00", source_name="slow")]
    sources = [
        with_expected_period(source_name=name, max_delay_minutes=120)
        for name in ("slow", "Hub")
    ]
    result_df = run_query("late_arrival_report", rows, expected_sources=sources).drop(
        "arrival_week"
    )
    assert_rows_equal(
        result_df,
        [("hub", 4, 1, 2, 0.5, 5400.25, 7200.0), ("slow", 1, 0, 0, 0.0, None, None)],
    )


def test_source_is_stale_after_one_day_ignoring_future_timestamps(run_query):
    source_times = [
        ("edge", "2024-12-31"),
        ("old", "2024-12-30 23:59:59"),
        ("old", "2042-01-01"),
    ]
    rows = [
        trade(time, source_name=name)
        for name, time in [*source_times, ("extra", "2025-01-01")]
    ]
    end_dates = {
        "edge": None,
        "old": date(2024, 12, 31),
        "never": None,
        "gone": date(2024, 12, 30),
    }
    sources = [
        with_expected_period(last=end, source_name=name)
        for name, end in end_dates.items()
    ]
    assert_rows_equal(
        run_query("source_freshness", rows, expected_sources=sources).drop(
            "latest_trade"
        ),
        [
            ("edge", 86400.0, True, False),
            ("old", 86401.0, True, True),
            ("never", None, True, True),
            ("gone", None, False, False),
            ("extra", 0.0, False, False),
        ],
    )


def test_week_completeness_increases_with_wait_days(run_query):
    arrivals = ["2024-10-07 23:59", "2024-10-08", "2024-10-14 23:59", "2024-10-22"]
    result_df = run_query(
        "week_completeness", [trade(arrived=time) for time in arrivals]
    )
    expected = [(0, 0.25), (1, 0.5), (3, 0.5), (7, 0.75), (14, 0.75)]
    assert_rows_equal(result_df.select("wait_days", "arrived_share"), expected)


def test_throughput_counts_bytes_and_picks_earliest_peak_hour(run_query):
    rows = [trade(arrived=f"2024-10-01 {hour}:30") for hour in ("14", "14", "09", "09")]
    rows += [trade(arrived="2024-10-01 01:00", symbol="Ö", price=None)]
    assert_rows_equal(
        run_query("ingest_throughput", rows),
        [("hub", october_date(1), 5, 4 * 26 + 23, 9, 2)],
    )


def test_weekly_jump_requires_over_50_percent_change_in_consecutive_weeks(run_query):
    volumes = {1: "0.2", 8: "0.3", 15: "0.1499", 29: "50"}
    rows = [
        trade(str(october_date(day)), quantity=volume, symbol=None)
        for day, volume in volumes.items()
    ]
    expected = [
        ("client_type", "bronze", "total_volume", october_date(15), 0.3, 0.1499)
    ]
    assert_rows_equal(run_query("weekly_jumps", rows), expected)


def test_missing_source_days_counts_any_row_and_uses_inclusive_periods(run_query):
    rows = [
        trade(None, "2024-10-03"),
        trade(arrived="2024-06-01"),
        trade(source_name="extra"),
    ]
    sources = [
        with_expected_period(october_date(2), october_date(4), source_name="hub")
    ]
    sources += [with_expected_period(date(2024, 12, 31), source_name="new")]
    expected = [
        ("hub", october_date(2), date(2024, 6, 1)),
        ("hub", october_date(4), october_date(3)),
    ]
    result_df = run_query("missing_source_days", rows, expected_sources=sources)
    assert_rows_equal(result_df, [*expected, ("new", date(2024, 12, 31), None)])


def test_symbol_is_expected_only_in_full_weeks_of_its_period(run_query):
    symbols = [with_expected_period(october_date(2), october_date(21), symbol="AAA")]
    symbols += [with_expected_period(october_date(1), october_date(13), symbol="aaa")]
    rows = [trade("2024-01-02"), trade("2024-10-08", price="x"), trade("2024-10-21")]
    result_df = run_query("missing_symbol_weeks", rows, expected_symbols=symbols)
    assert_rows_equal(
        result_df,
        [("AAA", october_date(8), date(2024, 1, 2)), ("aaa", october_date(1), None)],
    )


def test_trade_splits_client_inactivity_period(run_query):
    users = [
        with_expected_period(october_date(1), october_date(28), user_id=1),
        with_expected_period(user_id=2),
    ]
    users += [with_expected_period(october_date(2), october_date(8), user_id=3)]
    assert_rows_equal(
        run_query("client_silence_spells", [trade("2024-10-14")], expected_users=users),
        [
            (1, october_date(1), october_date(1), 1, False),
            (1, october_date(15), october_date(22), 2, True),
            (2, date(2024, 7, 2), date(2024, 12, 24), 26, True),
        ],
    )


def test_keys_are_unexpected_if_unlisted_or_outside_their_period(run_query):
    rows = [
        trade(time, symbol=None)
        for time in ("2024-10-01", "2024-10-02 23:59", "2024-10-03")
    ]
    users = [with_expected_period(october_date(2), october_date(2), user_id=1)]
    time_range = (datetime(2024, 10, 1), datetime(2024, 10, 3))
    expected = [
        ("user_id", "1", "outside_period", 2),
        ("source_name", "hub", "unlisted", 3),
    ]
    result_df = run_query("unexpected_keys", rows, expected_users=users)
    assert_rows_equal(result_df, [(*row, *time_range) for row in expected])


def test_tier_mismatches_uses_only_latest_past_trade(run_query):
    rows = [
        trade(client_type="gold"),
        trade("2024-10-02"),
        trade(user_id=2),
        trade(user_id=3),
    ]
    rows += [trade("2042-01-01", user_id=2, client_type="gold")]
    tiers = {1: " Bronze", 2: "gold", 3: "platinum"}
    users = [
        with_expected_period(user_id=user, client_type=tier)
        for user, tier in tiers.items()
    ]
    result_df = run_query("tier_mismatches", rows, expected_users=users)
    assert_rows_equal(result_df, [(2, "gold", "bronze", datetime(2024, 10, 1))])


def test_correction_audit_reports_net_outcome_per_row(run_query):
    actions = [
        (1, "cancel"),
        (1, "amend"),
        (1, "review"),
        (2, "cancel"),
        (3, "amend"),
        (4, "cancel"),
    ]
    corrections = [
        make_correction(row_id, action, "2024-12-01 00:01")
        for row_id, action in [*actions, (5, None)]
    ]
    rows = [trade(row_id=1), trade(row_id=2)]
    assert_rows_equal(
        run_query("correction_audit", rows, trade_corrections=corrections * 2),
        [
            (1, 3, 1, "updated", 60.0),
            (2, 1, 0, "deleted", 60.0),
            (3, 1, 0, "inserted", None),
            (4, 1, 0, "unknown_row", None),
            (5, 1, 1, "ignored", None),
        ],
    )

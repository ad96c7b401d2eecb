"""Profiling and report queries on small synthetic datasets, with hand-computed expected results."""

from datetime import date, datetime

from tests.comparison import assert_rows_equal
from tests.helpers import trade

ONE, TWO, THREE, FIVE = (date(2024, 10, day) for day in (1, 8, 15, 29))


def test_raw_profile_counts_before_and_after_dropping_nulls(run_query):
    rows = [
        trade(price="NA"),
        trade(price=None),
        trade("not_a_date"),
        trade(),
        trade(side="Buy"),
    ]
    result_df = run_query("raw_profile_job", rows).drop("column_names")
    expected = [
        ("raw", 5, 7, 2, True, 5.71, 1, 1),
        ("complete", 3, 7, 0, False, 0.0, 1, 0),
    ]
    assert_rows_equal(result_df, expected)


def test_null_rows_lists_null_columns_and_ignores_malformed_values(run_query):
    rows = [
        trade(None, row_id=1, price="NaN"),
        trade(row_id=2, side=""),
        trade(" ", price="x"),
    ]
    result_df = run_query("null_rows", rows).select(
        "row_id", "price", "null_columns", "in_chosen"
    )
    assert_rows_equal(
        result_df, [(1, None, "timestamp,price", True), (2, "10", "side", False)]
    )


def test_user_null_rate_counts_each_row_once_and_rounds_half_to_even(run_query):
    rows = [trade(None, price=None), *(trade(side=None, symbol=" ") for _ in range(31))]
    rows += [trade(user_id=2), trade(None, user_id=None)]
    assert_rows_equal(
        run_query("null_rate_by_user", rows), [(1, 32, 1, 3.12), (2, 1, 0, 0.0)]
    )


def test_duplicates_match_on_raw_values_with_null_markers_equal(run_query):
    rows = [trade(row_id=n, side=side) for n, side in [(5, None), (2, "NA"), (9, "")]]
    rows += [trade(side=None, price="10.0"), trade(side=None, symbol="aaa")]
    expected = [(2, "2024-10-01", 1, "bronze", "AAA", None, "1", "10", 9, 2)]
    assert_rows_equal(run_query("duplicate_trades", rows), expected)


def test_value_counts_keep_blank_text_and_break_ties_by_value(run_query):
    rows = [
        trade(side=side, symbol=None) for side in (" SELL", "sell", "buy", " ", "NULL")
    ]
    expected = [("side", "sell", 2, 1), ("side", "", 1, 2), ("side", "buy", 1, 3)]
    assert_rows_equal(
        run_query("value_counts", rows), [*expected, ("client_type", "bronze", 5, 1)]
    )


def test_standard_deviation_does_not_overflow(run_query):
    result_df = run_query(
        "describe_numeric", [trade(price="1"), trade(price="1e200", quantity="3")]
    )
    expected = [("user_id", 0.0), ("quantity", 2**0.5), ("price", 1e200 / 2**0.5)]
    assert_rows_equal(result_df.select("column_name", "std_value"), expected)


def test_client_totals_span_tiers_and_tie_at_four_decimals(run_query):
    rows = [
        trade(user_id=3, quantity="2.00004", symbol=None),
        trade(user_id=None, quantity="9"),
    ]
    rows += [
        trade(user_id=2, side="sell", price="7"),
        trade(user_id=2, client_type="gold"),
    ]
    assert_rows_equal(
        run_query("client_totals", rows),
        [(2, 2.0, 2, -3.0, 1), (3, 2.00004, 1, 0.0, 2)],
    )


def test_top_three_clients_are_ranked_per_tier_and_week(run_query):
    rows = [trade(user_id=user) for user in (4, 3, 2)]
    rows += [
        trade("2024-10-07 23:59", user_id=5, symbol=None, quantity="2"),
        trade(str(TWO)),
    ]
    expected = [(ONE, 1, 5, 2.0, 0.0), (ONE, 2, 2, 1.0, -10.0), (ONE, 3, 3, 1.0, -10.0)]
    result_df = run_query("top_clients_by_tier_week", rows).drop("client_type")
    assert_rows_equal(result_df, [*expected, (TWO, 1, 1, 1.0, -10.0)])


def test_symbol_shares_are_null_only_when_weekly_volume_nets_to_zero(run_query):
    rows = [trade(symbol=symbol) for symbol in "ABCDEFGHIJK"]
    rows += [
        trade(str(TWO), symbol="K", quantity="1e-11"),
        trade(str(TWO), symbol=None),
    ]
    offsetting_volumes = {"A": "0.1", "B": "0.2", "K": "-0.3"}
    rows += [
        trade(str(FIVE), symbol=symbol, quantity=volume)
        for symbol, volume in offsetting_volumes.items()
    ]
    expected = [
        (ONE, symbol, rank, 1 / 11, None) for rank, symbol in enumerate("ABCDEFGHIJ", 1)
    ]
    expected += [
        (FIVE, symbol, rank, None, None) for rank, symbol in enumerate("BAK", 1)
    ]
    result_df = run_query("top_symbols_dashboard", rows).drop("total_volume")
    assert_rows_equal(result_df, [*expected, (TWO, "K", 1, 1.0, 11)])


def test_subtotals_distinguish_null_symbol_from_all_symbols(run_query):
    rows = [trade(), trade(), trade(str(TWO), symbol=None, user_id=2, price="40")]
    result_df = run_query("dashboard_subtotals", rows)
    assert result_df.count() == 14
    assert_rows_equal(
        result_df.where("NOT by_week AND NOT by_tier").select(
            "by_symbol", *result_df.columns[5:]
        ),
        [
            (False, None, 3.0, 3, 20.0, 2, -20.0),
            (True, None, 1.0, 1, 40.0, 1, 0.0),
            (True, "AAA", 2.0, 2, 10.0, 1, -20.0),
        ],
    )


def test_weekly_prices_break_ties_by_row_id_and_weight_only_positive_quantities(
    run_query,
):
    rows = [trade(row_id=3, price="2", quantity="3"), trade(row_id=2, price="6")]
    rows += [trade("2024-10-02", row_id=1, price="-2", quantity="-5")]
    rows += [trade(row_id=4, symbol="B", quantity="0")]
    expected = [
        (ONE, "AAA", 6.0, -2.0, -2.0, 6.0, 2.0, 3.0),
        (ONE, "B", *[10.0] * 5, None),
    ]
    assert_rows_equal(run_query("weekly_symbol_prices", rows), expected)


def test_outliers_require_five_prices_and_lie_strictly_beyond_twice_or_half_median(
    run_query,
):
    rows = [
        trade(price=price) for price in ("0", "4.99", "5", "9", "11", "20", "20.01")
    ]
    rows += [trade(symbol="FEW", price=price) for price in ("-1", "1", "1", "1", "99")]
    rows += [trade(symbol="FIVE", price=price) for price in ("1", "1", "1", "1", "99")]
    result_df = run_query("price_outliers", rows).select("price", "median_price")
    assert_rows_equal(result_df, [(4.99, 10.0), (20.01, 10.0), (99.0, 1.0)])


def test_positions_are_marked_at_latest_positive_price_as_of_year_end(run_query):
    rows = [
        trade(row_id=1, quantity="5"),
        trade(row_id=2, side="sell", quantity="2", price="11"),
    ]
    rows += [
        trade("2025-01-01", row_id=n, user_id=None, price=p)
        for n, p in [(3, "12"), (4, "0")]
    ]
    rows += [
        trade("2025-01-01 00:00:01", row_id=5),
        trade(row_id=6, symbol="B", price="-1"),
    ]
    expected = [(1, "AAA", 3.0, -28.0, 12.0, 8.0), (1, "B", 1.0, 1.0, None, None)]
    assert_rows_equal(run_query("marked_positions", rows), expected)


def test_running_pnl_spans_symbols_and_positions_are_per_symbol(run_query):
    rows = [trade("2024-10-02", row_id=1, side="sell", quantity="3"), trade(row_id=3)]
    rows += [
        trade(row_id=2, symbol="B", side="hold", quantity="2"),
        trade(row_id=4, symbol=None),
    ]
    expected = [
        (2, 1, "B", -20.0, 2.0),
        (3, 1, "AAA", -30.0, 1.0),
        (1, 1, "AAA", 0.0, -2.0),
    ]
    assert_rows_equal(run_query("client_running_balances", rows), expected)


def test_returning_to_previous_tier_starts_new_period(run_query):
    tiers = [(ONE, "gold"), (ONE, " GOLD"), (ONE, "silver"), (TWO, "gold")]
    rows = [
        trade(str(day), row_id=n, client_type=tier)
        for n, (day, tier) in enumerate(tiers)
    ]
    oct_1 = datetime(2024, 10, 1)
    oct_8 = datetime(2024, 10, 8)
    expected = [
        (1, "gold", oct_1, oct_1, 2),
        (2, "silver", oct_1, oct_8, 1),
        (3, "gold", oct_8, None, 1),
    ]
    assert_rows_equal(run_query("tier_history", rows).drop("user_id"), expected)


def test_smoothing_caps_spikes_at_three_times_baseline(run_query):
    volumes = [(ONE, "4"), (ONE, "-9"), (TWO, "100"), (THREE, "2"), (FIVE, "10")]
    rows = [trade(str(week), quantity=volume) for week, volume in volumes]
    expected = [
        (4.0, None, None),
        (100.0, 4.0, 25.0),
        (2.0, 6.0, 1 / 3),
        (10.0, 5.0, 2.0),
    ]
    result_df = run_query("smoothed_volume_baseline", rows)
    assert_rows_equal(
        result_df.select("total_volume", "baseline", "volume_ratio"), expected
    )

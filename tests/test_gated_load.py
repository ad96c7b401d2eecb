"""Tests for quarantining and releasing batches that fail the quality gates."""

from datetime import date, datetime

import pytest

from tests.comparison import assert_rows_equal
from tests.helpers import make_correction, stopping_at, trade
from tradeloom.operators.quality import GateLimits
from tradeloom.plans.gated_load import GatedLoad
from tradeloom.sources.versioned import VersionedTable


@pytest.mark.parametrize(
    ("null_percent", "published", "held"), [(10, 10, 0), (9.9, 1, 10)]
)
def test_quality_gates_quarantine_entire_batches(
    spark, table_of, tmp_path, null_percent, published, held
):
    rows = [trade(price="NA"), *(trade() for _ in range(9)), trade(source_name="desk")]
    gated_load = GatedLoad(
        spark, str(tmp_path), GateLimits("2025-01-01", null_percent=null_percent)
    )
    gated_load.load(table_of(rows))
    assert gated_load.clean.read().count() == published
    assert_rows_equal(table_of(rows[:held]), gated_load.held.read())


def test_corrected_batch_is_published_once_as_of_release_date(
    spark, table_of, tmp_path
):
    def make_feed_correction(
        received_day: int,
        row_id: int,
        change_type: str,
        corrected_at: str,
        **overrides: object
    ) -> dict:
        return make_correction(row_id, change_type, corrected_at, **overrides) | {
            "received_at": datetime(2024, 12, received_day)
        }

    source_names = ["mended", "mended", "emptied", "hopeless"]
    invalid_trades = [
        trade(row_id=n, source_name=name, price=None)
        for n, name in enumerate(source_names, 1)
    ]
    feed = [
        make_feed_correction(2, 1, "amend", "2024-12-02", quantity="3"),
        make_feed_correction(3, 1, "amend", "2024-12-01", price="older and faulty"),
        make_feed_correction(3, 2, "amend", "2024-12-03", quantity="4"),
        make_feed_correction(4, 2, "amend", "2024-12-04", quantity="too late"),
        make_feed_correction(9, 3, "cancel", "2024-12-09"),
        make_feed_correction(9, 4, "Amend", "2024-12-09"),
    ]
    corrections_df = table_of(feed, "correction_feed")
    gated_load = GatedLoad(spark, str(tmp_path), GateLimits("2025-01-01"))
    gated_load.load(table_of([*invalid_trades, trade(row_id=5)]))
    gated_load.release(corrections_df, through=date(2024, 12, 2))
    assert gated_load.held.read().count() == 4

    for failing_call in (3, 2):
        with stopping_at(VersionedTable, "publish", failing_call):
            gated_load.release(corrections_df)
    gated_load.release(corrections_df)
    assert_rows_equal(
        gated_load.clean.read().select("row_id", "quantity"),
        [(1, 3.0), (2, 4.0), (5, 1.0)],
    )
    assert_rows_equal(gated_load.held.read().select("row_id"), [(4,)])
    assert_rows_equal(
        gated_load.release_report().drop("ingest_date"),
        [
            ("mended", 2, date(2024, 12, 3), 2, 7.0),
            ("emptied", 1, date(2024, 12, 9), 0, 0.0),
            ("hopeless", 1, None, 0, 0.0),
        ],
    )

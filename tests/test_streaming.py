"""The streaming jobs under stops, restarts and disorder, and what they show along the way."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.helpers import (
    HEADER,
    Stopped,
    make_correction,
    list_data_files,
    make_trade_file,
    make_trade_fields,
    make_feed_message,
    count_shuffled_rows,
    trade,
)
from tradeloom.operators.cleaning import clean_trades
from tradeloom.operators.joins import BROADCAST_THRESHOLD_KEY
from tradeloom.queries import streams
from tradeloom.queries.catalog import get_all_queries, get_query_sql
from tradeloom.streaming.alerts import LateTrades, QualityAlerts, SourceSilence
from tradeloom.streaming.corrections import CorrectedTotals
from tradeloom.streaming.feeds import FILES
from tradeloom.streaming.ingest import (
    CleanDeduplicator,
    FeedIngest,
    FileLoader,
    build_time_range_filter,
)
from tradeloom.streaming.job import StreamJob
from tradeloom.streaming.keyed_log import KeyedLog
from tradeloom.streaming.replay import replay
from tradeloom.streaming.totals import ClosedWeeks, LiveTopClients

STREAMING_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if name.startswith("stream_")
}
ORDER_SENSITIVE_QUERIES = {"stream_closed_weeks", "stream_late_trades"}


def fail_before_second_batch_commit(job: StreamJob) -> None:
    """Make the job die after writing its second micro-batch but before Spark commits it."""
    write_batch = job.write_batch
    catch_up = job.catch_up
    written = []

    def write_then_die(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id)
        written.append(batch_id)
        if written == [0, 1]:
            raise Stopped

    def restart_once(landing: str) -> None:
        try:
            catch_up(landing)
        except StreamingQueryException as failure:
            assert Stopped.__name__ in str(failure)
            catch_up(landing)
            assert written[:3] == [0, 1, 1]

    job.write_batch, job.catch_up = write_then_die, restart_once


def replay_in_disorder(job: StreamJob, *archives: DataFrame, periods: int) -> DataFrame:
    """Deal the rows out over the periods, which also tears copies apart."""
    landing = f"{job.folder}/landing"
    for period in range(periods):
        for feed, rows in zip(job.feeds, archives, strict=True):
            dealt = rows.withColumn("hand", F.monotonically_increasing_id() % periods)
            feed.land(dealt.where(F.col("hand") == period), landing)
        job.catch_up(landing)
    return job.read()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stops_and_batching_do_not_change_the_result(spark, odd_dir, monkeypatch, name):
    def rough_replay(job: StreamJob, *archives: DataFrame) -> DataFrame:
        fail_before_second_batch_commit(job)
        return (replay if name in ORDER_SENSITIVE_QUERIES else replay_in_disorder)(
            job, *archives, periods=3
        )

    monkeypatch.setattr(streams, "replay", rough_replay)
    assert_matches_sql(
        STREAMING_QUERIES[name](spark, odd_dir),
        get_query_sql(STREAMING_QUERIES[name]),
        odd_dir,
    )


@pytest.fixture
def send(table_of, tmp_path):
    """Land one list of rows on each of a job's feeds, let it catch up and return its output."""

    def land_and_run(job: StreamJob, *batches: list[dict]) -> DataFrame:
        for feed, rows in zip(job.feeds, batches, strict=True):
            feed.land(table_of(rows, feed.name), str(tmp_path / "landing"))
        job.catch_up(str(tmp_path / "landing"))
        return job.read()

    return land_and_run


def test_a_closed_week_is_published_once_and_later_trades_are_diverted(
    spark, send, tmp_path
):
    job = ClosedWeeks(spark, str(tmp_path))
    future = make_feed_message("2024-10-02", "2099-01-01")
    in_time = make_feed_message("2024-10-08 23:59", "2024-10-07")
    assert send(job, [make_feed_message("2024-10-01"), future, in_time]).isEmpty()

    # A made-up broken message: it carries no trade, but still moves the clock.
    published = send(job, [make_feed_message("2024-10-09") | {"payload": "ping"}])
    assert_rows_equal(published, [(date(2024, 10, 1), "bronze", "AAA", 2.0, 2)])
    files = list_data_files(tmp_path / "closed")

    too_late = make_feed_message("2024-10-09", "2024-10-02")
    delayed = make_feed_message("2024-10-03")
    send(job, [too_late, delayed, in_time])
    assert list_data_files(tmp_path / "closed") == files
    missed = [(too_late["message_id"],), (delayed["message_id"],)]
    assert_rows_equal(job.missed.read().select("message_id"), missed)


def test_a_silence_is_reported_while_it_lasts_and_then_closed(spark, send, tmp_path):
    job = SourceSilence(spark, str(tmp_path))
    start = datetime(2024, 10, 1)
    assert send(
        job,
        [
            make_feed_message("2024-10-01", source="desk"),
            make_feed_message("2024-10-01 06:00"),
        ],
    ).isEmpty()
    assert_rows_equal(
        send(job, [make_feed_message("2024-10-01 06:01")]), [("desk", start, None)]
    )
    closed = send(job, [make_feed_message("2024-10-01 07:00", source="desk")])
    assert_rows_equal(closed, [("desk", start, start.replace(hour=7))])


def test_a_sources_newest_time_outlives_the_job_and_batches_without_it(
    spark, send, tmp_path
):
    send(LateTrades(spark, str(tmp_path)), [make_feed_message("2024-10-05")])
    send(
        LateTrades(spark, str(tmp_path)),
        [make_feed_message("2024-10-06", "2024-10-01", source="desk")],
    )
    late = send(
        LateTrades(spark, str(tmp_path)),
        [make_feed_message("2024-10-07", "2024-10-03")],
    )
    assert_rows_equal(
        late.select("source_name", "behind_seconds"), [("hub", 2 * 86400.0)]
    )


def test_a_leader_whose_volume_falls_drops_out(spark, send, tmp_path):
    job = LiveTopClients(spark, str(tmp_path), count=1)
    opening = [
        make_feed_message("2024-10-01", quantity="9"),
        make_feed_message("2024-10-01", user_id=2, quantity="5"),
    ]
    assert send(job, opening).first().user_id == 1
    assert (
        send(job, [make_feed_message("2024-10-02", quantity="-6")]).first().user_id == 2
    )
    assert send(job, [make_feed_message("2024-10-03", quantity="3")]).first()[2:4] == (
        1,
        6.0,
    )
    written = spark.read.parquet(str(tmp_path / "clients")).where("run > 1")
    assert_rows_equal(written.select("run", "user_id"), [(2, 1), (3, 1)])


def test_corrections_take_trades_back_exactly_and_may_come_first(spark, send, tmp_path):
    job = CorrectedTotals(spark, str(tmp_path))
    week = date(2024, 10, 1)
    trades = [trade(row_id=1, quantity="1e20"), trade(row_id=2, quantity="1.25")]
    early = make_correction(4, "cancel", "2024-10-01")
    send(job, [*trades, trade(row_id=3, client_type="gold")], [early])
    repairs = [
        make_correction(1, "amend", "2024-10-02"),
        make_correction(3, "cancel", "2024-10-02"),
    ]
    assert_rows_equal(
        send(job, [trade(row_id=4)], repairs), [(week, "bronze", 2.25, 2)]
    )


def test_corrections_need_no_state_in_the_executors(spark, send, tmp_path):
    send(CorrectedTotals(spark, str(tmp_path)), [trade()], [])
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_bad_rows_raise_an_alert_however_late_they_come(spark, send, tmp_path):
    job = QualityAlerts(spark, str(tmp_path))
    send(
        job, [trade(arrived=day) for day in ("1969-12-31", "2024-10-01", "2024-10-20")]
    )
    windows = send(job, [trade(arrived="2024-10-02", price=None) for _ in range(30)])
    assert windows.agg(F.sum("row_count")).first()[0] == 4 * 33
    starts = [datetime(2024, 10, 1, hour) for hour in (6, 12, 18)] + [
        datetime(2024, 10, 2)
    ]
    assert (
        sorted(row.window_start for row in windows.where("is_alert").collect())
        == starts
    )


def test_a_replay_is_cut_by_size_in_order_of_arrival(spark, table_of, tmp_path):
    job = SourceSilence(spark, str(tmp_path))
    batches = []
    job.write_batch = lambda batch, _: batches.append(
        sorted(row[1] for row in batch.collect())
    )
    times = [
        datetime(1969, 1, 1),
        *(datetime(2024, 10, 1, 0, minute) for minute in range(39)),
    ]
    replay(
        job,
        table_of([make_feed_message(str(time)) for time in times], "trade_messages"),
        batch_bytes=800,
    )
    assert sum(batches, []) == times
    assert len(batches) > 8 and max(map(len, batches)) <= 5


def test_copies_are_sought_only_in_the_times_of_the_batch(
    spark, table_of, tmp_path, capsys
):
    days = [f"2024-10-0{day} 09:00" for day in range(1, 8)]
    clean_trades(table_of(list(map(trade, days)))).write.parquet(
        str(tmp_path / "clean")
    )
    batch = clean_trades(table_of([trade(days[0]), trade(days[6])]))
    sought = spark.read.parquet(str(tmp_path / "clean")).where(
        build_time_range_filter(batch)
    )
    sought.explain("formatted")
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(timestamp" in capsys.readouterr().out
    )
    assert sought.count() == 2


def test_a_keyed_log_folds_its_runs_together(spark, tmp_path, monkeypatch):
    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.sum("amount").alias("amount"))

    monkeypatch.setattr("tradeloom.streaming.keyed_log._FAN_IN", 2)
    log = KeyedLog(spark, str(tmp_path), "key bigint, amount bigint", "key", add_up)
    for batch_id in (0, 1, 2, 3, 3, 4):
        log.append(
            spark.range(batch_id + 1).selectExpr("id AS key", "1L AS amount"), batch_id
        )
    assert_rows_equal(log.before(5), [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)])
    assert {file.split("/")[-2] for file in log.before(5).inputFiles()} == {
        "run=4",
        "run=5",
    }
    for wanted in (spark.range(3, 5), spark.range(3, 5000)):
        assert_rows_equal(log.look_up(wanted.toDF("key"), 5), [(3, 2), (4, 1)])


def test_malformed_messages_are_landed_and_quarantined_with_their_payload(
    spark, send, tmp_path
):
    job = FeedIngest(spark, str(tmp_path))
    # The payload is made up, and cut off on purpose.
    broken = make_feed_message("2024-10-01") | {"payload": '{"price": 1, "sid'}
    assert send(job, [make_feed_message("2024-10-01"), broken, broken]).count() == 2
    assert_rows_equal(job.quarantine.read().select("payload"), [(broken["payload"],)])


def test_a_running_loader_picks_up_files_as_they_appear(spark, tmp_path):
    inbox = tmp_path / "landing" / "trade_files"
    inbox.mkdir(parents=True)
    job = FileLoader(spark, str(tmp_path))
    query = job.start(str(inbox.parent), every="100 milliseconds", batch_bytes=1)
    try:
        for name, header in [("bad.csv", "no,such,columns"), ("good.csv", HEADER)]:
            draft = tmp_path / name
            draft.write_text(f"{header}\n2024-10-01,1,gold,AAA,buy,1,1\n")
            draft.rename(inbox / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == 1
    assert_rows_equal(
        job.quarantine.read().select("problem").distinct(), [("missing_columns",)]
    )


def test_a_replay_lists_only_each_periods_files_and_can_then_go_live(
    spark, table_of, tmp_path
):
    job, listed = FileLoader(spark, str(tmp_path)), []
    catch_up = job.catch_up
    job.catch_up = lambda landing: listed.append(
        len(list_data_files(landing))
    ) or catch_up(landing)
    files = [
        make_trade_file("a.csv", f"2024-10-0{day}", make_trade_fields())
        for day in range(1, 6)
    ]
    replay(job, table_of(files[:4], "trade_files"))
    assert listed == [2, 2]

    FILES.land(table_of(files[4:], "trade_files"), str(tmp_path / "landing"))
    catch_up(str(tmp_path / "landing"))
    assert_rows_equal(
        job.read().select("file_id"), [(file["file_id"],) for file in files]
    )


def test_a_backlog_of_files_takes_no_task_per_file(spark, configure, send, tmp_path):
    threshold = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    configure(threshold, 32)
    job, runs = FileLoader(spark, str(tmp_path)), []
    start = job.start
    job.start = lambda landing: runs.append(start(landing)) or runs[-1]
    assert (
        send(
            job,
            [
                make_trade_file("a.csv", "2024-10-01", make_trade_fields())
                for _ in range(500)
            ],
        ).count()
        == 500
    )

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(runs[0].runId))
    stages = [tracker.getStageInfo(stage) for each in jobs for stage in each.stageIds]
    assert max(stage.numTasks for stage in stages if stage) < 500
    assert spark.conf.get(threshold) == "32"


def test_a_large_batch_is_shuffled_once_and_without_the_layer(
    spark, configure, table_of, tmp_path
):
    job = CleanDeduplicator(spark, str(tmp_path))
    old = [
        trade(f"2024-10-01 09:00:00.{step:03}", user_id=None) for step in range(1000)
    ]
    new = [trade("2024-10-08", price=str(price)) for price in range(1000)]
    job.write_batch(job.prepare(table_of([*old, new[0]])), 0)
    configure(BROADCAST_THRESHOLD_KEY, 2000)
    batch = job.prepare(
        table_of([*new, new[1], old[0], old[-1], old[-1] | {"side": None}])
    )
    assert count_shuffled_rows(spark, lambda: job.write_batch(batch, 1)) < 1.2 * len(
        new
    )
    assert job.read().count() == job.read().distinct().count() == 2001


def test_a_replay_does_not_read_the_archive_for_every_period(spark, table_of, tmp_path):
    job = CleanDeduplicator(spark, str(tmp_path))
    sizes = []
    job.write_batch = lambda batch, _: sizes.append(batch.count())
    reads = spark.sparkContext.accumulator(0)
    count_read = F.udf(lambda: reads.add(1) or True, "boolean").asNondeterministic()
    archive = table_of([trade(arrived=f"2024-10-0{day}") for day in range(1, 9)])
    replay(job, archive.where(count_read()), periods=4)
    assert sizes == [2, 2, 2, 2]
    assert reads.value == 2 * 8

"""Streaming jobs that incrementally update aggregates of the message feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.dates import wall_clock
from tradeloom.operators.cleaning import clean_trades
from tradeloom.operators.joins import upsert
from tradeloom.operators.ordering import get_top_n_per_group
from tradeloom.operators.reports import (
    TOP_CLIENT_COUNT,
    descending_order,
    get_top_clients_per_group,
)
from tradeloom.operators.weekly import (
    merge_weekly_totals,
    as_totals,
    roll_up,
    compute_weekly_totals,
)
from tradeloom.schema import (
    INCREMENTAL_WEEKLY_DDL,
    PARSED_FIELDS_DDL,
    WEEK,
    WEEKLY_COLUMNS,
)
from tradeloom.session import cached, checkpoint
from tradeloom.sources.messages import parse_message_trades
from tradeloom.sources.tables import Table, collect_partition_values
from tradeloom.sources.versioned import VersionedTable
from tradeloom.streaming.keyed_log import KeyedLog
from tradeloom.streaming.memory import (
    MESSAGE_KEY_DDL,
    BatchLog,
    DeduplicatedMessageJob,
    Snapshot,
)

_CLIENT_KEYS = ["client_type", "user_id"]
_CLIENT_DDL = (
    "client_type string, user_id bigint, "
    "total_volume double, trade_count bigint, avg_price double, total_pnl double"
)
_TOP_CLIENTS_DDL = "client_type string, volume_rank int, user_id bigint, total_volume double, total_pnl double"
_WEEK_VOLUME_DDL = f"{WEEK} date, client_type string, symbol string, total_volume double, trade_count bigint"


class LiveWeeklyTable(DeduplicatedMessageJob):
    """Upserts each micro-batch into ``weekly``. Late trades update their week regardless of age."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._weekly = VersionedTable.declare(
            spark, f"{folder}/weekly", INCREMENTAL_WEEKLY_DDL, WEEK
        )

    def write_messages(self, messages_df: DataFrame, batch_id: int) -> None:
        with cached(
            compute_weekly_totals(clean_trades(parse_message_trades(messages_df)))
        ) as deltas_df:
            if weeks := collect_partition_values(deltas_df, WEEK):
                self._weekly.merge(
                    batch_id,
                    weeks,
                    lambda existing_df: merge_weekly_totals(existing_df, deltas_df),
                )

    def read(self) -> DataFrame:
        return self._weekly.read().select(*WEEKLY_COLUMNS)


class LiveTopClients(DeduplicatedMessageJob):
    """Overwrites ``report`` with the top clients by volume in each tier after each micro-batch.

    Each micro-batch logs per-client deltas, looks up totals for the affected clients only, and
    ranks them against the current top clients. Volume can decrease, so all clients are re-ranked
    when a top client's volume drops, and only then.
    """

    def __init__(self, spark: SparkSession, folder: str, count: int = TOP_CLIENT_COUNT):
        super().__init__(spark, folder)
        self._count = count
        self._clients = KeyedLog(
            spark, f"{folder}/clients", _CLIENT_DDL, "user_id", _aggregate_by_client
        )
        self._leaders = Snapshot(spark, f"{folder}/leaders", _CLIENT_DDL)
        self._report = Table.declare(spark, f"{folder}/report", _TOP_CLIENTS_DDL)

    def write_messages(self, messages_df: DataFrame, batch_id: int) -> None:
        trades_df = as_totals(clean_trades(parse_message_trades(messages_df))).dropna(
            subset="user_id"
        )
        deltas_df = checkpoint(_aggregate_by_client(trades_df))
        top_clients_df = self._leaders.before(batch_id)
        self._clients.append(deltas_df, batch_id)
        if (
            deltas_df.where("total_volume < 0")
            .join(top_clients_df, _CLIENT_KEYS, "left_semi")
            .isEmpty()
        ):
            updated_totals_df = checkpoint(
                self._clients.look_up(deltas_df, batch_id + 1)
            )
            candidates_df = upsert(top_clients_df, updated_totals_df, _CLIENT_KEYS)
        else:
            candidates_df = self._clients.before(batch_id + 1)
        sort_order = descending_order("total_volume", "user_id")
        ranked_df = get_top_n_per_group(
            candidates_df, ["client_type"], sort_order, self._count, "rank"
        )
        top_clients_df = self._leaders.save(ranked_df, batch_id)
        self._report.replace(
            get_top_clients_per_group(top_clients_df, ["client_type"], self._count)
        )

    def read(self) -> DataFrame:
        return self._report.read()


class ClosedWeeks(DeduplicatedMessageJob):
    """Appends a week's volume per tier and symbol to ``closed`` once, when the week closes.

    A week closes at midnight ``grace_days`` after it ends. The watermark is the latest
    ``published_at`` seen so far, so an incorrect trade date cannot close a week. Trades published
    after their week's closing time, or arriving after the week was emitted, go to ``missed``.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 1):
        super().__init__(spark, folder)
        self._closing_time = F.date_add(WEEK, 7 + grace_days).cast("timestamp_ntz")
        self._open = Snapshot(spark, f"{folder}/open", _WEEK_VOLUME_DDL)
        self._closed = BatchLog(spark, f"{folder}/closed", _WEEK_VOLUME_DDL, WEEK)
        missed_ddl = (
            f"{MESSAGE_KEY_DDL}, source_name string, {PARSED_FIELDS_DDL}, {WEEK} date"
        )
        self.missed = BatchLog(spark, f"{folder}/missed", missed_ddl, WEEK)

    def write_messages(self, messages_df: DataFrame, batch_id: int) -> None:
        saved_watermark = self._open.note_before(batch_id).get("clock")
        prev_watermark = (
            datetime.fromisoformat(saved_watermark) if saved_watermark else datetime.min
        )
        watermark = max(
            prev_watermark,
            messages_df.agg(F.max("published_at")).first()[0] or prev_watermark,
        )
        is_late = (F.col("published_at") >= self._closing_time) | self._is_closed(
            prev_watermark
        )

        with cached(clean_trades(parse_message_trades(messages_df))) as trades_df:
            self.missed.append(trades_df.where(is_late), batch_id)
            open_weeks_df = self._open.before(batch_id).where(
                ~self._is_closed(prev_watermark)
            )
            deltas_df = as_totals(trades_df.where(~is_late)).select(
                *open_weeks_df.columns
            )
            sum_exprs = [
                F.sum(name).alias(name) for name in ("total_volume", "trade_count")
            ]
            merged_df = (
                open_weeks_df.unionByName(deltas_df)
                .groupBy(WEEK, "client_type", "symbol")
                .agg(*sum_exprs)
            )
            weekly_totals_df = self._open.save(
                merged_df, batch_id, note={"clock": watermark}
            )
        self._closed.append(
            weekly_totals_df.where(self._is_closed(watermark)), batch_id
        )

    def read(self) -> DataFrame:
        return self._closed.read()

    def _is_closed(self, watermark: datetime) -> Column:
        return self._closing_time <= wall_clock(watermark)


def _aggregate_by_client(totals: DataFrame) -> DataFrame:
    return roll_up(totals, _CLIENT_KEYS)

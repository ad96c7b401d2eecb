"""Table-backed state that streaming jobs persist across micro-batches.

Duplicates and late trades can arrive with unbounded delay, so no watermark could safely expire the
state needed to detect them. State is therefore stored in partitioned tables rather than on
executors, and each micro-batch reads only the partitions that its rows belong to.
"""

from abc import abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.dates import wall_clock, week_start
from tradeloom.session import cached
from tradeloom.sources.filesystem import Location
from tradeloom.sources.tables import Table
from tradeloom.streaming.feeds import MESSAGES
from tradeloom.streaming.job import StreamJob

MESSAGE_KEY_DDL = "message_id bigint, published_at timestamp_ntz, published_week date"


class BatchLog:
    """An append-only table subpartitioned by ``batch_id``.

    A retried micro-batch overwrites its own subpartitions, so appends are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        partition_col: str,
        *sort_by: str,
    ):
        table_ddl = f"{ddl}, batch_id bigint"
        self._table = Table.declare(
            spark, path, table_ddl, partition_col, "batch_id", sort_by=sort_by
        )

    def append(self, df: DataFrame, batch_id: int, rebalance: bool = True) -> None:
        """Append a micro-batch. ``rebalance`` is unnecessary if ``df`` is already repartitioned."""
        self._table.replace_partitions(
            df.withColumn("batch_id", F.lit(batch_id)), rebalance
        )

    def read(self) -> DataFrame:
        """Read the rows from all micro-batches."""
        return self._table.read().drop("batch_id")

    def before(self, batch_id: int, partitions: Collection) -> DataFrame:
        """Read rows from earlier micro-batches in the given partitions, including ``batch_id``."""
        return self._table.read_partitions(partitions).where(
            F.col("batch_id") < batch_id
        )


class Snapshot:
    """State that is fully rewritten by each micro-batch, such as running totals.

    Snapshots alternate between two directories, so the previous one is still intact if a
    micro-batch is retried. Every micro-batch must save a snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self._slots = [
            Table.declare(spark, f"{path}/{name}", ddl) for name in ("even", "odd")
        ]

    def before(self, batch_id: int) -> DataFrame:
        """Read the previous micro-batch's snapshot, which is empty for the first batch."""
        return self._slot(batch_id - 1).read()

    def note_before(self, batch_id: int) -> dict:
        """Read the previous micro-batch's metadata, which is empty for the first batch."""
        return self._note(batch_id - 1).read_json() if batch_id else {}

    def save(self, df: DataFrame, batch_id: int, note: dict | None = None) -> DataFrame:
        """Write this micro-batch's snapshot and return it read back from storage."""
        self._slot(batch_id).replace(df)
        if note is not None:
            self._note(batch_id).write_json(note)
        return self._slot(batch_id).read()

    def _slot(self, batch_id: int) -> Table:
        return self._slots[batch_id % 2]

    def _note(self, batch_id: int) -> Location:
        table = self._slot(batch_id)
        return Location(table.spark, f"{table.path}/_note.json")


class DeduplicatedMessageJob(StreamJob):
    """Base class for jobs that deduplicate the at-least-once message feed by ``message_id``."""

    feeds = (MESSAGES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = BatchLog(
            spark, f"{folder}/seen", MESSAGE_KEY_DDL, "published_week"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_messages(batch, self._seen, batch_id)) as messages:
            self.write_messages(messages, batch_id)
            # Append last: writing to the log invalidates every cached DataFrame derived from it.
            self._seen.append(messages, batch_id)

    @abstractmethod
    def write_messages(self, messages: DataFrame, batch_id: int) -> None:
        """Update the output tables with the deduplicated messages from one micro-batch."""


def deduplicate_messages(batch: DataFrame, log: BatchLog, batch_id: int) -> DataFrame:
    """Deduplicate by ``message_id``, within the batch and against earlier batches in ``log``.

    Duplicates share a ``published_at``, so only the matching time range of the log is scanned.
    When the feed arrives in order, Parquet statistics skip nearly all of the log.
    """
    messages = batch.withColumn("published_week", week_start("published_at"))
    weeks, min_published_at = messages.agg(
        F.collect_set("published_week"), F.min("published_at")
    ).first()
    if not weeks:
        return messages
    seen_df = log.before(batch_id, weeks).where(
        F.col("published_at") >= wall_clock(min_published_at)
    )
    return messages.dropDuplicates(["message_id"]).join(
        seen_df, "message_id", "left_anti"
    )

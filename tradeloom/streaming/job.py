"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradeloom.streaming.feeds import Feed


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and outputs under one directory.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID, so every
    ``write_batch`` implementation must be idempotent.
    """

    feeds: tuple[Feed, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, pass a single feed through."""
        (stream,) = streams
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch from ``prepare``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the job's main output."""

    def start(
        self, landing_dir: str, every: str | None = None, batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Start or resume the job on its feeds under ``landing_dir``.

        ``every`` is a trigger interval such as ``"5 minutes"``. If it is omitted, the job processes
        all available data and stops. ``batch_bytes`` splits a backlog into micro-batches, oldest
        files first.
        """
        read_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        streams = [
            feed.watch(self.spark.readStream.options(**read_options), landing_dir)
            for feed in self.feeds
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
            .start()
        )

    def period_landing(self, landing_dir: str, period: int) -> str:
        """Return a replay period's landing directory. A job on ``landing_dir`` sees all periods."""
        return landing_dir

    def catch_up(self, landing_dir: str) -> None:
        """Process all data that has landed since the last run, then stop."""
        self.start(landing_dir).awaitTermination()

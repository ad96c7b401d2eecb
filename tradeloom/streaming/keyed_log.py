"""Keyed state store where a micro-batch writes only its changes and reads only the keys it needs."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.joins import semi_join
from tradeloom.sources.tables import Table

_FAN_IN = 16
_MAX_PUSHDOWN_KEYS = 1000


class KeyedLog:
    """Log-structured state with an integer key, merged by an associative, commutative ``combine``.

    Each micro-batch writes a *run* of files sorted by key. Compaction is tiered: every 16th run
    merges in the previous 15, every 256th also the previous 15 compacted runs, and so on. Write
    amplification and the number of runs opened per lookup are therefore both logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._table = Table.declare(
            spark, path, f"{ddl}, run bigint", "run", sort_by=[key]
        )
        self._key = key
        self._combine = combine

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's run. Must be called for every batch; a retry overwrites its run."""
        run = batch_id + 1
        if runs_to_compact := [
            prev for prev in _runs(batch_id) if prev > run - _count_batches_in_run(run)
        ]:
            df = self._combine(df.unionByName(self._read(runs_to_compact)))
        self._table.replace_partitions(df.withColumn("run", F.lit(run)))

    def before(self, batch_id: int) -> DataFrame:
        """Return the combined state of all micro-batches before ``batch_id``."""
        return self._combine(self._read(list(_runs(batch_id))))

    def look_up(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Like ``before``, but only for the keys in ``keys_df``, which must be cached or checkpointed.

        Small key sets are pushed down to the scan, where Parquet page indexes skip most other data.
        """
        stored_df = self._read(list(_runs(batch_id)))
        keys = (
            keys_df.select(self._key).distinct().take(_MAX_PUSHDOWN_KEYS + 1)
            if batch_id
            else []
        )
        if len(keys) > _MAX_PUSHDOWN_KEYS:
            return self._combine(semi_join(stored_df, keys_df, [self._key]))
        return self._combine(
            stored_df.where(F.col(self._key).isin([row[0] for row in keys]))
        )

    def _read(self, runs: list[int]) -> DataFrame:
        return self._table.read_partitions(runs).drop("run")


def _count_batches_in_run(run: int) -> int:
    """Return the number of micro-batches that a run covers."""
    return 1 if run % _FAN_IN else _FAN_IN * _count_batches_in_run(run // _FAN_IN)


def _runs(num_batches: int) -> Iterator[int]:
    """Yield the runs that together cover the first ``num_batches`` micro-batches."""
    while num_batches:
        yield num_batches
        num_batches -= _count_batches_in_run(num_batches)

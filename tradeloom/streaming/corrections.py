"""Weekly totals per client tier, updated incrementally from the trade and correction streams."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.dates import week_start
from tradeloom.operators.cleaning import is_clean, with_parsed_fields
from tradeloom.operators.corrections import VERSION_COLUMNS, filter_valid_corrections
from tradeloom.schema import WEEK
from tradeloom.session import cached, checkpoint
from tradeloom.sources.tables import Table
from tradeloom.streaming.feeds import CORRECTIONS, TRADES
from tradeloom.streaming.job import StreamJob
from tradeloom.streaming.keyed_log import KeyedLog
from tradeloom.streaming.memory import Snapshot

_TOTALS_DDL = (
    f"{WEEK} date, client_type string, total_volume double, trade_count bigint"
)
_BALANCES_DDL = f"{WEEK} date, client_type string, units decimal(38,0), remainder double, trade_count bigint"
_ENTRY_DDL = f"struct<{WEEK} date, client_type string, quantity double>"
_HISTORY_DDL = (
    f"row_id bigint, has_arrived boolean, original {_ENTRY_DDL}, "
    f"correction struct<corrected_at timestamp_ntz, correction_id bigint, entry {_ENTRY_DDL}>"
)


class CorrectedTotals(StreamJob):
    """Maintains ``totals``, the volume and trade count per week and tier, net of corrections.

    A row's latest correction, if any, overrides its original values. Each micro-batch retracts
    the previous contributions of the affected rows and adds their current ones.

    No state is held on executors. Row history is stored in a table clustered by ``row_id`` and is
    looked up only for rows that are being corrected or that arrive after their correction.
    """

    feeds = (TRADES, CORRECTIONS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = KeyedLog(
            spark, f"{folder}/history", _HISTORY_DDL, "row_id", _merge_events_by_row
        )
        pending_path = f"{folder}/awaited"
        self._awaited = KeyedLog(
            spark, pending_path, "row_id bigint", "row_id", DataFrame.distinct
        )
        self._balances = Snapshot(spark, f"{folder}/balances", _BALANCES_DDL)
        self._totals = Table.declare(spark, f"{folder}/totals", _TOTALS_DDL)

    def prepare(self, trades: DataFrame, corrections: DataFrame) -> DataFrame:
        original = F.when(is_clean(), _build_ledger_entry()).alias("original")
        originals = with_parsed_fields(trades).select(
            "row_id", F.lit(True).alias("has_arrived"), original
        )
        replacement = F.when(
            is_clean() & ~F.col("is_cancelled"), _build_ledger_entry()
        ).alias("entry")
        changes = with_parsed_fields(filter_valid_corrections(corrections)).select(
            "row_id", F.struct(*VERSION_COLUMNS, replacement).alias("correction")
        )
        return originals.unionByName(changes, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(_merge_events_by_row(batch)) as updates:
            corrected_ids = updates.where(F.isnotnull("correction")).select("row_id")
            pending_ids = self._awaited.look_up(updates.where("has_arrived"), batch_id)
            lookup_ids = checkpoint(corrected_ids.union(pending_ids))
            old_state = checkpoint(self._history.look_up(lookup_ids, batch_id))
            new_state = _merge_events_by_row(updates.unionByName(old_state))

            ledger_dfs = [
                self._balances.before(batch_id),
                _compute_signed_deltas(old_state, -1),
                _compute_signed_deltas(new_state, +1),
            ]
            sum_exprs = [
                F.sum(name).alias(name)
                for name in ("units", "remainder", "trade_count")
            ]
            totals = (
                reduce(DataFrame.unionByName, ledger_dfs)
                .groupBy(WEEK, "client_type")
                .agg(*sum_exprs)
            )
            balances = self._balances.save(
                totals.where(F.col("trade_count") > 0), batch_id
            )
            self._awaited.append(
                new_state.where(F.isnull("has_arrived")).select("row_id"), batch_id
            )
            self._history.append(updates, batch_id)
        volume = F.col("units").cast("double") + F.col("remainder")
        self._totals.replace(balances.withColumn("total_volume", volume))

    def read(self) -> DataFrame:
        return self._totals.read()


def _merge_events_by_row(events: DataFrame) -> DataFrame:
    """Return the original entry, if it has arrived, and the latest correction per ``row_id``."""
    max_exprs = [
        F.max(name).alias(name) for name in ("has_arrived", "original", "correction")
    ]
    return events.groupBy("row_id").agg(*max_exprs)


def _build_ledger_entry() -> Column:
    """Build a struct of a row's contribution to the totals from ``with_parsed_fields`` columns."""
    return F.struct(
        week_start("parsed_timestamp").alias(WEEK),
        F.col("parsed_client_type").alias("client_type"),
        F.col("parsed_quantity").alias("quantity"),
    )


def _compute_signed_deltas(df: DataFrame, sign: int) -> DataFrame:
    """Return each row's contribution to the totals; ``sign`` is +1 to add or -1 to retract.

    Whole units are stored as exact decimals. With doubles, a huge mistyped quantity would destroy
    the precision of the other trades in the sum, and correcting it would not restore that.
    """
    quantity = F.col("quantity") * sign
    units = F.coalesce(F.rint(quantity).try_cast("decimal(28,0)"), F.lit(0))
    entry = F.when(F.isnull("correction"), F.col("original")).otherwise(
        F.col("correction.entry")
    )
    entries = df.select(entry.alias("entry")).dropna().select("entry.*")
    return entries.select(
        WEEK,
        "client_type",
        units.alias("units"),
        (quantity - units.cast("double")).alias("remainder"),
        F.lit(sign).cast("bigint").alias("trade_count"),
    )

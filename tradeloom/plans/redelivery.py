"""A weekly table loaded from CSV files, where a redelivered file replaces its earlier version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.cleaning import clean_trades
from tradeloom.operators.weekly import as_totals, roll_up, round_pnl
from tradeloom.schema import WEEK, WEEKLY_DDL, WEEKLY_KEYS
from tradeloom.session import checkpoint
from tradeloom.sources.csv_files import USABLE, parse_delivered_trades, with_header
from tradeloom.sources.intake import DELIVERY_ORDER
from tradeloom.sources.tables import Table, collect_partition_values
from tradeloom.sources.versioned import VersionedTable

_ACCEPTED_DDL = (
    "file_name string, delivered_at timestamp_ntz, file_id bigint, run_no int"
)
_CONTRIBUTIONS_DDL = f"file_id bigint, {WEEKLY_DDL}, run_no int"
_VERSION_KEYS = ["file_id", "run_no"]


class RedeliveryLoader:
    """Maintains three tables under one directory.

    ``accepted`` logs every delivery that was ever the latest usable version of its file name.
    ``shares`` stores each accepted delivery's contribution to the weekly totals. ``weekly`` sums
    the contributions of the current deliveries. The first two tables are append-only, so the next
    run completes an interrupted one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._accepted = Table.declare(spark, f"{folder}/accepted", _ACCEPTED_DDL)
        self._shares = Table.declare(
            spark, f"{folder}/shares", _CONTRIBUTIONS_DDL, WEEK, "run_no"
        )
        self.weekly = VersionedTable.declare(
            spark, f"{folder}/weekly", WEEKLY_DDL, WEEK
        )

    def current_deliveries(self) -> DataFrame:
        """Return the current delivery for each file name, with the run that accepted it."""
        return _get_latest_deliveries(self._accepted.read())

    def load(self, deliveries: DataFrame) -> None:
        """Ingest deliveries in any order and rewrite the affected weeks.

        A delivery is ignored if it is unusable or not newer than the current one for its file name.
        """
        self._rebuild_weeks(self._accept(deliveries))

    def _accept(self, deliveries: DataFrame) -> int:
        """Record the deliveries that become current and return the last run that accepted any."""
        accepted = self._accepted.read()
        last_run = accepted.agg(F.max("run_no")).first()[0] or 0
        usable = with_header(deliveries).where(F.col("file_status") == USABLE)
        candidates = usable.select("file_name", *DELIVERY_ORDER)
        # Candidates have a null run_no, so an already accepted delivery takes precedence on a tie.
        latest = _get_latest_deliveries(
            accepted.unionByName(candidates, allowMissingColumns=True)
        )
        new_files = checkpoint(latest.where(F.isnull("run_no")))
        if new_files.isEmpty():
            return last_run

        run_no = F.lit(last_run + 1)
        trades = clean_trades(
            parse_delivered_trades(deliveries.join(new_files, "file_id", "left_semi"))
        )
        contributions = roll_up(as_totals(trades), ["file_id", *WEEKLY_KEYS])
        self._shares.replace_partitions(contributions.withColumn("run_no", run_no))
        self._accepted.append(new_files.withColumn("run_no", run_no))
        return last_run + 1

    def _rebuild_weeks(self, through_run: int) -> None:
        """Rewrite every week that has trades in any version of a newly accepted file."""
        last_published_run = self.weekly.last_step()
        if last_published_run == through_run:
            return
        accepted = self._accepted.read()
        changed_files = accepted.where(F.col("run_no") > last_published_run).select(
            "file_name"
        )
        versions = accepted.join(changed_files, "file_name", "left_semi")
        file_weeks = self._shares.read().select(*_VERSION_KEYS, WEEK).distinct()
        weeks = collect_partition_values(
            file_weeks.join(versions, _VERSION_KEYS, "left_semi"), WEEK
        )

        contributions = self._shares.read_partitions(weeks)
        current = contributions.join(
            self.current_deliveries(), _VERSION_KEYS, "left_semi"
        )
        rebuilt = round_pnl(roll_up(current, WEEKLY_KEYS))
        self.weekly.merge(through_run, weeks, lambda _: rebuilt)


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*DELIVERY_ORDER, "run_no")).alias("newest")
    return deliveries.groupBy("file_name").agg(latest).select("file_name", "newest.*")

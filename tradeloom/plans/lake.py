"""End-to-end data lake pipeline that loads three channels into raw, clean and weekly layers.

The lake directory contains ``raw``, ``clean``, ``weekly`` and ``quarantine``. Each run also writes
a ``quality`` report per layer and a ``gates`` report. A layer's new rows are staged, audited, and
published only if they pass (write-audit-publish). Each layer commits its upstream read position
atomically with its rows, so an interrupted run neither loses nor duplicates data.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.dates import calendar_partition_columns, wall_clock
from tradeloom.functions.measures import sum_or_zero
from tradeloom.operators.cleaning import (
    nullify_missing_tokens,
    clean_trades,
    is_clean,
    parse_fields,
    with_parsed_fields,
)
from tradeloom.operators.joins import join_lookup
from tradeloom.operators.profiling import has_null
from tradeloom.operators.quality import (
    has_parse_error,
    is_out_of_range,
    is_missing_key_field,
)
from tradeloom.operators.spreading import (
    FINGERPRINT_FIELDS,
    find_duplicate_candidates,
    collect_trading_days,
    deduplicate_against_stored,
)
from tradeloom.operators.validation import FormatRules
from tradeloom.operators.weekly import merge_weekly_totals, compute_weekly_totals
from tradeloom.plans.checks import expect_equal
from tradeloom.plans.lake_gates import (
    RULE_RESULT_DDL,
    LayerLimits,
    LayerMetrics,
    RuleResult,
)
from tradeloom.plans.layers import ARRIVAL_FOLDERS
from tradeloom.schema import (
    INCREMENTAL_WEEKLY_DDL,
    PARSED_FIELDS_DDL,
    TEXT_FIELDS_DDL,
    TRADE_FIELDS,
    WEEK,
    WEEKLY_KEYS,
    RefusedInputError,
)
from tradeloom.session import cached, checkpoint
from tradeloom.sources.channels import ORIGIN_DDL, Channels
from tradeloom.sources.filesystem import Location
from tradeloom.sources.tables import (
    Table,
    collect_partition_values,
    use_even_splits,
    use_concurrent_writers,
)
from tradeloom.sources.versioned import VersionedTable, TableWrite

_ARRIVAL_PARTITIONS_DDL = ", ".join(f"{name} int" for name in ARRIVAL_FOLDERS)
_RAW_DDL = f"{ORIGIN_DDL}, {TEXT_FIELDS_DDL}, run_no int, {_ARRIVAL_PARTITIONS_DDL}"
_QUARANTINE_DDL = f"{ORIGIN_DDL}, text string, problem string"
_CLEAN_DDL = (
    f"{PARSED_FIELDS_DDL}, cashflow double, copies bigint, run_no int, {WEEK} date"
)
_WEEKLY_DDL = f"{INCREMENTAL_WEEKLY_DDL}, last_run int"


@dataclass(frozen=True)
class _RunContext:
    name: str
    number: int
    from_scratch: bool
    channels: Channels
    rules: FormatRules


@dataclass(frozen=True)
class _StagedChange:
    """A layer's staged write, with its metrics, commit metadata and partitions to replace."""

    write: TableWrite
    report: LayerMetrics
    notes: dict
    replacing: tuple[str, ...] = ()


class Lake:
    """The tables of a data lake, and the jobs that rebuild and update them.

    A clean trade records the ``run_no`` that first ingested it and its ``copies`` within that run.
    A weekly row records the ``last_run`` that added a trade to its week. A rebuild is run 0.
    """

    def __init__(
        self, spark: SparkSession, folder: str, weekly_name: str | None = None
    ):
        def declare(
            layer: str, ddl: str, *partition_by: str, **options: object
        ) -> VersionedTable:
            return VersionedTable.declare(
                spark, f"{folder}/{layer}", ddl, *partition_by, **options
            )

        self.raw = declare("raw", _RAW_DDL, *ARRIVAL_FOLDERS)
        self.quarantine = declare("quarantine", _QUARANTINE_DDL, "problem")
        self.clean = declare("clean", _CLEAN_DDL, WEEK)
        self.weekly = declare("weekly", _WEEKLY_DDL, WEEK, name=weekly_name)
        self._spark, self._folder = spark, folder
        self._last_input: tuple[Channels, FormatRules] | None = None
        self._last_staged: dict[str, _StagedChange] = {}

    def rebuild(
        self,
        channels: Channels,
        run_id: str,
        rules: FormatRules,
        thresholds: LayerLimits = LayerLimits(),
        reuse: bool = False,
    ) -> dict[str, LayerMetrics]:
        """Rebuild all three layers in order and return their quality reports.

        Calling it again with the same ``run_id`` resumes at the first unfinished layer.

        Thresholds control whether a layer is published but do not affect its contents. So if
        ``reuse`` is set and this instance's last run was a rebuild with the same ``channels`` and
        ``rules``, the layers it staged are validated and published without being recomputed. This
        requires that no other job has modified the lake in between.

        Raises:
            QualityGateError: At the first layer that exceeds a threshold.
        """
        reusable = (
            self._last_staged if reuse and self._last_input == (channels, rules) else {}
        )
        return self._run(
            _RunContext(run_id, 0, True, channels, rules), thresholds, reusable
        )

    def update(
        self,
        channels: Channels,
        run_no: int,
        rules: FormatRules,
        thresholds: LayerLimits = LayerLimits(),
        before: date | str | None = None,
    ) -> dict[str, LayerMetrics]:
        """Ingest rows after each channel's watermark, rewriting only weeks with new trades.

        Reports and gates cover the new rows or, for the weekly layer, the rewritten weeks. If the
        channels are still being written, set ``before`` to a time up to which they are complete.
        In all other respects this behaves like ``rebuild``.
        """
        if (
            len(
                {
                    table.notes().get("rebuild")
                    for table in (self.raw, self.clean, self.weekly)
                }
            )
            > 1
        ):
            raise RefusedInputError(
                f"Finish the rebuild of {self._folder} before updating it"
            )
        run = _RunContext(
            f"update-{run_no}", run_no, False, channels.between({}, before), rules
        )
        return self._run(run, thresholds, reusable={})

    def gate_report(self, run_id: str) -> Table:
        """Return the rule results of a run. For an update, ``run_id`` is ``update-<number>``."""
        return Table.declare(
            self._spark, f"{self._folder}/gates/run_id={run_id}", RULE_RESULT_DDL
        )

    def _run(
        self,
        run: _RunContext,
        thresholds: LayerLimits,
        reusable: Mapping[str, _StagedChange],
    ) -> dict[str, LayerMetrics]:
        layers: dict[
            str, tuple[VersionedTable, Callable[[_RunContext, dict], _StagedChange]]
        ] = {
            "raw": (self.raw, self._stage_raw),
            "clean": (self.clean, self._stage_clean),
            "weekly": (self.weekly, self._stage_weekly),
        }
        self._last_input = (run.channels, run.rules) if run.from_scratch else None
        self._last_staged, reports = {}, {}
        try:
            for layer, (table, stage_fn) in layers.items():
                report_file = Location(
                    self._spark, f"{self._folder}/quality/{run.name}/{layer}.json"
                )
                metadata = table.notes()
                if report_file.exists():
                    reports[layer] = report_file.read_json()
                    continue
                if metadata.get("run") == run.name:
                    reports[layer] = metadata["report"]
                else:
                    if layer in reusable:
                        change = self._with_current_versions(reusable[layer])
                    else:
                        # Downstream layers must be recomputed from this layer's new rows.
                        reusable = {}
                        with use_even_splits(self._spark):
                            change = stage_fn(run, {} if run.from_scratch else metadata)
                    self._last_staged[layer], reports[layer] = change, change.report
                    thresholds.enforce(layer, change.report)
                    _publish(table, change, run)
                report_file.write_json(reports[layer])
        finally:
            self._store_verdicts(run, thresholds.verdicts(reports))
        return reports

    def _with_current_versions(self, change: _StagedChange) -> _StagedChange:
        """Update a reused layer's upstream version, since its input rows have been republished."""
        metadata = dict(change.notes)
        for key, table in (("raw_version", self.raw), ("clean_version", self.clean)):
            if key in metadata:
                metadata[key] = table.manifest().version
        return replace(change, notes=metadata)

    def _store_verdicts(self, run: _RunContext, results: list[RuleResult]) -> None:
        report = self.gate_report(run.name)
        rows = [F.struct(*map(F.lit, result)).cast(report.schema) for result in results]
        report.replace(
            self._spark.range(1, numPartitions=1).select(F.inline(F.array(rows)))
        )

    def _stage_raw(self, run: _RunContext, metadata: dict) -> _StagedChange:
        watermarks = metadata.get("watermarks", {})
        channels = run.channels.between(watermarks)
        arrivals = channels.arrivals()
        latest = Observation()
        observed = arrivals.observe(
            latest, _latest_arrival("trades"), _latest_arrival("messages")
        )

        audit_cols = {
            "run_no": F.lit(run.number),
            **calendar_partition_columns("arrived_at", "arrival"),
        }
        good_records = nullify_missing_tokens(
            observed.where(F.isnull("problem"))
        ).withColumns(audit_cols)
        conditions = {
            "clean_rows": is_clean(),
            "nulls": is_missing_key_field(),
            "types": has_parse_error(),
            **{f"null_{field}": F.isnull(field) for field in TRADE_FIELDS},
            **run.rules.violations(),
        }
        # Raw rows are wide, so skip the shuffle and let each task write to multiple partitions.
        with use_concurrent_writers(self._spark):
            write, report = _stage_and_measure(
                self.raw, with_parsed_fields(good_records), conditions
            )

        updated = {
            name: str(datetime.fromisoformat(ts))
            for name, ts in latest.get.items()
            if ts
        }
        # A header-only file produces no rows but still advances its channel's watermark.
        progress = {
            "watermarks": watermarks | updated | channels.latest_arrivals("files")
        }
        with cached(arrivals.where(F.isnotnull("problem"))) as bad_records:
            quarantined_count = bad_records.count()
            self._set_aside(bad_records, run, progress["watermarks"])
        return _StagedChange(write, report | {"set_aside": quarantined_count}, progress)

    def _set_aside(
        self, bad_records: DataFrame, run: _RunContext, watermarks: dict[str, str]
    ) -> None:
        """Quarantine bad records.

        The quarantine table tracks its own watermarks because it is written even if a gate fails.
        """
        if run.from_scratch:
            self.quarantine.replace(bad_records, {"watermarks": watermarks})
            return
        previous = self.quarantine.notes().get("watermarks", {})
        for channel, ts in previous.items():
            is_processed = (F.col("channel") == channel) & (
                F.col("arrived_at") <= wall_clock(ts)
            )
            bad_records = bad_records.where(~is_processed)
        if not bad_records.isEmpty():
            updated = {
                name: max(ts, previous.get(name, "")) for name, ts in watermarks.items()
            }
            self.quarantine.append(bad_records, {"watermarks": previous | updated})

    def _stage_clean(self, run: _RunContext, metadata: dict) -> _StagedChange:
        new_rows = self.raw.read_since(metadata.get("raw_version", 0))
        parsed = parse_fields(new_rows, *FINGERPRINT_FIELDS)
        days, stored = collect_trading_days(parsed), None
        if metadata:
            stored = self.clean.read_partitions({day.week for day in days})
            stored = find_duplicate_candidates(stored, parsed, days)
        trades = deduplicate_against_stored(
            clean_trades(new_rows), stored, days, keep_least=["run_no"]
        )
        conditions = {
            "ranges": is_out_of_range(run.rules.present()),
            **{
                f"null_{field}": F.isnull(field)
                for field in ("user_id", "symbol", "side")
            },
        }
        write, report = _stage_and_measure(self.clean, trades, conditions, "copies")
        if run.from_scratch:
            clean_count = self.raw.notes()["report"]["clean_rows"]
            expect_equal("copies against clean raw rows", report["copies"], clean_count)
        raw_count = _count_rows_since(self.raw, metadata.get("raw_version", 0))
        report |= {"raw_rows": raw_count, "dropped": raw_count - report["row_count"]}
        return _StagedChange(
            write, report, {"raw_version": self.raw.manifest().version}
        )

    def _stage_weekly(self, run: _RunContext, metadata: dict) -> _StagedChange:
        trades = self.clean.read_since(metadata.get("clean_version", 0))
        last_runs = checkpoint(
            trades.groupBy(WEEK).agg(F.max("run_no").alias("last_run"))
        )
        weeks = tuple(collect_partition_values(last_runs, WEEK))
        stored = self.weekly.read_partitions(weeks if metadata else ()).drop("last_run")
        merged = merge_weekly_totals(stored, compute_weekly_totals(trades))
        write = self.weekly.stage(
            join_lookup(merged, last_runs, [WEEK], spread_by="user_id")
        )

        staged = self.weekly.read_staged(write)
        report = _collect_metrics(
            staged, {"null_keys": has_null(staged, WEEKLY_KEYS)}, "trade_count"
        )
        added_count = (
            report["trade_count"]
            - _collect_metrics(stored, {}, "trade_count")["trade_count"]
        )
        clean_count = _count_rows_since(self.clean, metadata.get("clean_version", 0))
        expect_equal("trades against clean rows", added_count, clean_count)
        return _StagedChange(
            write, report, {"clean_version": self.clean.manifest().version}, weeks
        )


def _publish(table: VersionedTable, change: _StagedChange, run: _RunContext) -> None:
    metadata = change.notes | {"run": run.name, "report": change.report}
    if run.from_scratch:
        table.publish_alone(change.write, metadata | {"rebuild": run.name})
    elif any(table.notes().get(key) != value for key, value in change.notes.items()):
        table.publish(change.write, change.replacing, metadata)


def _latest_arrival(channel: str) -> Column:
    """Return an aggregate for the channel's latest arrival time, cast to a string."""
    arrived_at = F.when(F.col("channel") == channel, F.col("arrived_at"))
    return F.max(arrived_at).cast("string").alias(channel)


def _count_rows_since(table: VersionedTable, since_version: int) -> int:
    """Return the ``read_since`` row count from stored reports. Requires append-only updates."""
    row_count = 0
    for version in range(table.manifest().version, since_version, -1):
        metadata = table.manifest(version).notes
        row_count += metadata["report"]["row_count"]
        if metadata["run"] == metadata.get("rebuild"):
            break
    return row_count


def _stage_and_measure(
    table: VersionedTable,
    df: DataFrame,
    conditions: Mapping[str, Column],
    *sum_cols: str,
) -> tuple[TableWrite, LayerMetrics]:
    """Stage the rows and compute the same metrics as ``_collect_metrics`` in a single pass.

    No shuffle may follow the observation: Spark only avoids double counting retried tasks in the
    final stage.
    """
    observation = Observation()
    write = table.stage(
        df.observe(observation, *_build_metric_aggregates(conditions, *sum_cols)),
        rebalance=False,
    )
    return write, observation.get


def _collect_metrics(
    df: DataFrame, conditions: Mapping[str, Column], *sum_cols: str
) -> LayerMetrics:
    """Return the row count, the count matching each condition and the sums of ``sum_cols``."""
    return df.agg(*_build_metric_aggregates(conditions, *sum_cols)).first().asDict()


def _build_metric_aggregates(
    conditions: Mapping[str, Column], *sum_cols: str
) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        *(
            F.count(F.when(condition, 1)).alias(name)
            for name, condition in conditions.items()
        ),
        *(sum_or_zero(name).alias(name) for name in sum_cols),
    ]

"""Run the jobs from a shell or a scheduler."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.dates import DEFAULT_FIRST_DAY, WEEKDAYS
from tradeloom.operators.blanks import BLANK_MODES
from tradeloom.operators.cleaning import Dialect
from tradeloom.operators.columns import normalize_headers
from tradeloom.operators.quality import GateLimits
from tradeloom.operators.validation import FormatRules
from tradeloom.operators.weekly import WeeklyOptions
from tradeloom.plans import compaction
from tradeloom.plans.corrections import restate_weekly_table
from tradeloom.plans.extracts import refresh_extracts
from tradeloom.plans.gated_load import GatedLoad
from tradeloom.plans.incremental import (
    IncrementalWeeklyTable,
    ServingTable,
    backfill_weeks,
)
from tradeloom.plans.lake import Lake
from tradeloom.plans.lake_gates import LayerLimits
from tradeloom.plans.layers import land_files
from tradeloom.plans.redelivery import RedeliveryLoader
from tradeloom.plans.weekly_batch import (
    DEFAULT_TABLE_NAME,
    BatchOutputs,
    run_file_batch,
)
from tradeloom.queries.catalog import get_all_queries
from tradeloom.schema import RefusedInputError
from tradeloom.session import build_session
from tradeloom.sources.channels import Channels
from tradeloom.sources.csv_files import INPUT_FORMATS
from tradeloom.sources.exports import replace_database_table, write_extract
from tradeloom.sources.inputs import read_table
from tradeloom.sources.versioned import VersionedTable
from tradeloom.streaming import replay as history
from tradeloom.streaming.alerts import LateTrades, QualityAlerts, SourceSilence
from tradeloom.streaming.corrections import CorrectedTotals
from tradeloom.streaming.ingest import CleanDeduplicator, FeedIngest, FileLoader
from tradeloom.streaming.totals import ClosedWeeks, LiveTopClients, LiveWeeklyTable

log = logging.getLogger("tradeloom")

STREAM_JOBS = {
    "feed-ingest": FeedIngest,
    "file-loader": FileLoader,
    "clean-dedup": CleanDeduplicator,
    "weekly-trades": LiveWeeklyTable,
    "closed-weeks": ClosedWeeks,
    "top-clients": LiveTopClients,
    "corrections": CorrectedTotals,
    "late-trades": LateTrades,
    "quality-alerts": QualityAlerts,
    "source-silence": SourceSilence,
}
_REPORTS = ("top_clients", "volume_by_tier", "volume_by_symbol")
_QUALITY_THRESHOLD_OPTIONS = ("null_percent", "type_percent", "range_percent")
_LAYER_RULES = [rule.name for rule in fields(LayerLimits)]


def batch(spark: SparkSession, args: Namespace) -> None:
    """Read CSV files, replace the weekly table and write the three reports."""
    elsewhere = {name: path for name in _REPORTS if (path := getattr(args, name))}
    outputs = replace(BatchOutputs.under(args.output, args.table_name), **elsewhere)
    result = run_file_batch(
        spark,
        args.input,
        outputs,
        _build_weekly_options(args),
        args.input_format,
        as_of=args.as_of,
    )
    if args.jdbc_url:
        replace_database_table(result.weekly, args.jdbc_url, args.table_name)


def land(spark: SparkSession, args: Namespace) -> None:
    """Append new CSV files to the raw layer."""
    land_files(spark, args.input, args.output, args.input_format, args.keep_column)


def lake(spark: SparkSession, args: Namespace) -> None:
    """Rebuild or update the raw, clean and weekly layers from all channels, or resume a run."""
    layers = Lake(spark, args.output, args.table_name)
    channels = Channels.read(spark, args.data_dir)
    rules = FormatRules(as_of=args.as_of)
    limits = LayerLimits(*(getattr(args, f"{rule}_percent") for rule in _LAYER_RULES))
    if args.run_id:
        reports = layers.rebuild(channels, args.run_id, rules, limits)
    else:
        reports = layers.update(channels, args.update_no, rules, limits, args.before)
    log.info("Quality of the layers: %s", reports)


def gate(spark: SparkSession, args: Namespace) -> None:
    """Publish the daily batches that pass the quality gates and hold back the others."""
    gated = _build_gated_load(spark, args)
    gated.load(_read_trades(spark, args))
    log.info("Held back %d batches", gated.release_report().count())


def release(spark: SparkSession, args: Namespace) -> None:
    """Publish the held batches that their corrections have brought within the limits."""
    gated = _build_gated_load(spark, args)
    gated.release(spark.read.parquet(args.corrections), args.through)
    report = write_extract(gated.release_report(), f"{args.output}/release_report")
    log.info(
        "%d batches are still held", report.where(F.isnull("release_date")).count()
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files in the partitions of a table, such as the clean layer."""
    table = VersionedTable.open(spark, args.table, args.table_name)
    log.info("Rewrote %d partitions", len(compaction.compact(table, args.target_bytes)))


def folders(spark: SparkSession, args: Namespace) -> None:
    """Print the Parquet folders that make up a table, or those that it no longer needs."""
    table = VersionedTable.open(spark, args.table)
    for folder in table.obsolete_folders() if args.obsolete else table.folders():
        print(folder)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add the trades that arrived since the last refresh to a weekly table."""
    IncrementalWeeklyTable(spark, args.output, args.table_name).refresh(
        _read_trades(spark, args), args.before
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a numbered load of new trades into a named weekly table."""
    ServingTable(spark, args.output, args.table_name).upsert(
        _read_trades(spark, args), args.load_no
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute a range of weeks in a weekly table, under the options it was built with."""
    raw = _read_trades(spark, args)
    weeks = (args.first_week, args.last_week)
    backfill_weeks(raw, args.output, *weeks, name=args.table_name)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Carry corrections into the weekly table that was built from the given trades."""
    corrections = spark.read.parquet(args.corrections)
    changes = restate_weekly_table(
        _read_trades(spark, args), corrections, args.output, args.table_name
    )
    log.info("Restated %d weekly rows", changes.count())


def reload(spark: SparkSession, args: Namespace) -> None:
    """Load CSV deliveries, letting a redelivered file replace its earlier version."""
    RedeliveryLoader(spark, args.output).load(spark.read.parquet(args.deliveries))


def extracts(spark: SparkSession, args: Namespace) -> None:
    """Refresh all dashboard extracts from a weekly table."""
    refresh_extracts(VersionedTable.open(spark, args.weekly).read(), args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAM_JOBS[args.job](spark, args.output)
    job.start(args.landing, args.every, args.batch_bytes).awaitTermination()


def replay(spark: SparkSession, args: Namespace) -> None:
    """Fill a new streaming job's tables from archived input tables, before it goes live."""
    job = STREAM_JOBS[args.job](spark, args.output)
    archives = [read_table(spark, args.data_dir, feed.name) for feed in job.feeds]
    history.replay(job, *archives, periods=args.periods, batch_bytes=args.batch_bytes)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and store its result or show the first rows."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_extract(result, args.output)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    """The parser for all commands. A command's help is the docstring of its function."""
    parser = ArgumentParser(prog="tradeloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, **required: str) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name, purpose in required.items():
            options.add_argument(_to_cli_flag(name), required=True, help=purpose)
        return options

    files = "a CSV file or a folder of them"
    trades = "raw trades as Parquet"
    tables = "the folder of the input tables"
    weekly = "the folder of the weekly table"
    folder = "the folder for all that the job writes"
    name = "the table's name in the catalog"
    present = "the time after which a trade lies in the future"
    stored = "the folder of a table"

    options = command(batch, input=files, output=folder)
    options.add_argument("--input-format", choices=INPUT_FORMATS, default="csv")
    options.add_argument("--table-name", default=DEFAULT_TABLE_NAME, help=name)
    options.add_argument("--jdbc-url", help="also replace the table in this database")
    options.add_argument("--as-of", type=datetime.fromisoformat, help=present)
    for report in _REPORTS:
        options.add_argument(_to_cli_flag(report), help="another place for this report")
    _add_weekly_options(options)

    options = command(land, input=files, output=folder)
    options.add_argument("--input-format", choices=INPUT_FORMATS, default="csv")
    options.add_argument(
        "--keep-column", action="append", default=[], help="an extra column"
    )

    options = command(lake, data_dir=tables, output=folder)
    kind = options.add_mutually_exclusive_group(required=True)
    kind.add_argument(
        "--run-id", help="rebuild everything; repeat an id to resume its run"
    )
    kind.add_argument(
        "--update-no", type=int, help="take in only new arrivals, as this run"
    )
    options.add_argument(
        "--before", type=datetime.fromisoformat, help="ignore later arrivals"
    )
    options.add_argument("--as-of", type=datetime.fromisoformat, help=present)
    options.add_argument("--table-name", default=DEFAULT_TABLE_NAME, help=name)
    for rule in _LAYER_RULES:
        options.add_argument(_to_cli_flag(f"{rule}_percent"), type=float, default=100)

    for options in (
        command(gate, trades=trades, output=folder),
        releasing := command(
            release, corrections="corrections as Parquet", output=folder
        ),
    ):
        options.add_argument(
            "--as-of", type=datetime.fromisoformat, required=True, help=present
        )
        for limit in _QUALITY_THRESHOLD_OPTIONS:
            options.add_argument(
                _to_cli_flag(limit), type=float, default=getattr(GateLimits, limit)
            )
    releasing.add_argument(
        "--through", type=date.fromisoformat, help="the last complete day"
    )

    options = command(compact, table=stored)
    options.add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )
    options.add_argument("--table-name", help=name)

    command(folders, table=stored).add_argument("--obsolete", action="store_true")

    options = command(refresh, trades=trades, output=weekly)
    options.add_argument(
        "--before", type=datetime.fromisoformat, help="ignore later arrivals"
    )
    options.add_argument("--table-name", help=name)

    options = command(upsert, trades=trades, output=weekly, table_name=name)
    options.add_argument(
        "--load-no", type=int, required=True, help="each is applied only once"
    )

    options = command(backfill, trades=trades, output=weekly)
    options.add_argument("--first-week", type=date.fromisoformat, required=True)
    options.add_argument("--last-week", type=date.fromisoformat, required=True)
    options.add_argument("--table-name", help=name)

    options = command(
        restate, trades=trades, corrections="corrections as Parquet", output=weekly
    )
    options.add_argument("--table-name", help=name)

    command(reload, deliveries="a Parquet table of CSV deliveries", output=folder)
    command(extracts, weekly=weekly, output=folder)

    options = command(
        stream, landing="the folder that has a subfolder per feed", output=folder
    )
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "--every", help="an interval; without it the job stops once caught up"
    )
    options.add_argument("--batch-bytes", type=int, help="the input per micro-batch")

    options = command(replay, data_dir=tables, output=folder)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "--periods", type=int, default=2, help="the fewest micro-batches"
    )
    options.add_argument("--batch-bytes", type=int, default=history.BATCH_BYTES)

    options = command(query, data_dir=tables)
    options.add_argument("--output", help="store the result here as Parquet")
    names = options.add_subparsers(dest="name", required=True, metavar="NAME")
    for query_name, function in get_all_queries().items():
        names.add_parser(query_name, help=function.__doc__)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if its input is refused."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"tradeloom {args.run.__name__}"), args)
    except RefusedInputError as refusal:
        log.error("%s", refusal)
        return 1
    return 0


def _add_weekly_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--no-pnl", action="store_true", help="leave PnL out everywhere"
    )
    options.add_argument("--blank-timestamps", choices=BLANK_MODES, default="error")
    fill = options.add_mutually_exclusive_group()
    fill.add_argument(
        "--fill-time", type=datetime.fromisoformat, help="fill blanks with this time"
    )
    fill.add_argument(
        "--fill-column", help="fill blanks from this column, such as delivered_at"
    )
    options.add_argument("--first-day", choices=WEEKDAYS, default=DEFAULT_FIRST_DAY)
    options.add_argument("--pnl-for-null-keys", action="store_true")
    options.add_argument(
        "--timestamp-format",
        action="append",
        default=[],
        help="a pattern to accept beside ISO",
    )
    options.add_argument(
        "--text-ids", action="store_true", help="user ids are not integers"
    )


def _build_weekly_options(args: Namespace) -> WeeklyOptions:
    return WeeklyOptions(
        include_pnl=not args.no_pnl,
        blank_timestamps=args.blank_timestamps,
        fill_with=args.fill_time,
        fill_column=args.fill_column,
        first_day=args.first_day,
        pnl_for_null_keys=args.pnl_for_null_keys,
        dialect=Dialect(
            timestamp_formats=tuple(args.timestamp_format),
            integer_ids=not args.text_ids,
        ),
    )


def _build_gated_load(spark: SparkSession, args: Namespace) -> GatedLoad:
    limits = GateLimits(
        args.as_of, **{name: getattr(args, name) for name in _QUALITY_THRESHOLD_OPTIONS}
    )
    return GatedLoad(spark, args.output, limits)


def _read_trades(spark: SparkSession, args: Namespace) -> DataFrame:
    return normalize_headers(spark.read.parquet(args.trades))


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")

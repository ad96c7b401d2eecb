"""Parse trades from CSV files with varying headers.

Spark's CSV reader applies one column order to all files and silently drops extra fields, so this
module reads files as text lines, attaches each file's header and maps fields by column name.
Lines come either from files in a directory or from a deliveries table with one file per row.

A byte order mark and blank lines are ignored. Fields may be quoted, with inner quotes doubled.
Quoted fields can span lines only in the ``multiline-csv`` format, where an unclosed quote consumes
the rest of the file. A file is usable if its header has every trade field and no duplicate names.
A record is malformed if it has more fields than its header; missing trailing fields are null.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.conditions import first_matching_label
from tradeloom.functions.dates import utc_timestamp_to_ntz
from tradeloom.functions.reuse import built_once
from tradeloom.functions.text import strip
from tradeloom.operators.columns import with_columns_evaluated_once
from tradeloom.operators.joins import join_lookup, anti_join
from tradeloom.operators.ordering import RunningAggregate, with_running_aggregates
from tradeloom.schema import TRADE_FIELDS
from tradeloom.session import checkpoint
from tradeloom.sources.filesystem import Location

INPUT_FORMATS = ("csv", "multiline-csv", "deliveries")
USABLE = "usable"
MALFORMED = "malformed_record"
BAD_RECORDS_DDL = "file_id bigint, file_name string, problem string, record string"

_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
_FIRST_NONBLANK_LINE_PATTERN = (
    r"\A\x{FEFF}?+(?:\p{IsWhite_Space}*(?:[\r\n]|\z))?([^\r\n]*+)"
)
_FIELD_AND_COMMA_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_UP_TO_UNQUOTED_CR_PATTERN = r'(?:"[^"]*+"?|[^"\r]++)++'
_IDS_PER_PARTITION = 1 << 33


def read_records(
    spark: SparkSession,
    path: str,
    input_format: str = "csv",
    extra_columns: Sequence[str] = (),
    skip: DataFrame | None = None,
) -> DataFrame:
    """Parse the records at ``path`` into trade fields, flagging invalid ones with a ``problem``.

    The ``csv`` and ``multiline-csv`` formats read a file, or a directory recursively. The
    ``deliveries`` format reads a Parquet table with a ``file_id``, ``file_name`` and ``content`` per
    file. Files whose ``file_id`` is in ``skip`` are excluded before parsing.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"Unknown format {input_format!r}; use one of {', '.join(INPUT_FORMATS)}"
        )
    if input_format == "deliveries":
        files = spark.read.parquet(path)
        files = files if skip is None else anti_join(files, skip, ["file_id"])
        return parse_records(explode_delivery_lines(files), extra_columns)

    multiline = input_format == "multiline-csv"
    separator = "\n" if multiline else None
    lines = with_file_metadata(
        spark.read.text(path, lineSep=separator, recursiveFileLookup=True)
    )
    if skip is not None:
        listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        files = listing.select(*_file_metadata_columns()).withColumn(
            "file_id", _file_id()
        )
        files_to_load = checkpoint(
            anti_join(files, skip, ["file_id"]).select("file_name")
        )
        lines = join_lookup(lines, files_to_load, ["file_name"], spread_by="block")
    return parse_records(attach_file_headers(lines, multiline), extra_columns)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    quoted = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN)
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def with_header(deliveries: DataFrame) -> DataFrame:
    """Add header metadata to each delivery, including ``names``, ``missing`` and ``file_status``."""
    header = F.nullif(
        F.regexp_extract("content", _FIRST_NONBLANK_LINE_PATTERN, 1), F.lit("")
    )
    return _parse_header(deliveries, header)


def split_delivery_records() -> Column:
    """Split a delivery's ``content`` into non-blank lines, excluding the header."""
    body = F.regexp_replace("content", _FIRST_NONBLANK_LINE_PATTERN, "")
    lines = F.split(F.replace(body, F.lit("\r"), F.lit("\n")), "\n")
    return F.filter(lines, lambda line: line.rlike(_NON_WHITESPACE_PATTERN))


def explode_delivery_lines(deliveries: DataFrame, chunk_lines: int = 2000) -> DataFrame:
    """Explode each delivery's ``content`` into one row per record, keeping the other columns.

    A file without records yields one row with a null ``record``. Lines are shuffled in chunks
    so that a large file is parsed in parallel rather than by the single task that read it.
    """
    files = with_columns_evaluated_once(
        with_header(deliveries), {"lines": split_delivery_records()}
    )
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("lines"), F.lit(1)), F.lit(chunk_lines)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, chunk_lines)
    )
    return (
        files.select("*", F.posexplode(chunks).alias("chunk_no", "chunk"))
        .drop("content", "lines")
        .repartition("file_id", "chunk_no")
        .select("*", F.posexplode_outer("chunk").alias("position", "record"))
        .withColumn("position", F.col("chunk_no") * chunk_lines + F.col("position"))
        .drop("chunk_no", "chunk")
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add file path, modification time and block offset to a batch or streaming text source."""
    block = F.col("_metadata.file_block_start").alias("block")
    return text_df.select(
        *_file_metadata_columns(), block, F.col("value").alias("record")
    )


def attach_file_headers(text_df: DataFrame, multiline: bool = False) -> DataFrame:
    """Join each line from ``with_file_metadata`` to its file's parsed header.

    Large files stay split across partitions. The header line is kept with a null ``record``, so
    every file has at least one row. ``delivered_at`` is the file's modification time in UTC.
    ``file_id`` comes from a ``file_id=<number>`` directory, falling back to a hash of the path and
    modification time.
    """
    position = F.struct("block", F.monotonically_increasing_id().alias("row"))
    lines = checkpoint(text_df.withColumn("position", position))
    if multiline:
        lines = checkpoint(_merge_multiline_records(lines))
    headers = checkpoint(_extract_file_headers(lines))
    joined = join_lookup(
        lines.drop("modified_at"), headers, ["file_name"], spread_by="block"
    )
    is_header = F.col("position") == F.col("header_position")
    return (
        joined.where(is_header | F.col("record").rlike(_NON_WHITESPACE_PATTERN))
        .withColumn("record", F.when(~is_header, F.col("record")))
        .drop("block", "header", "header_position")
    )


def parse_records(lines: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Parse each line into the seven trade fields as strings, setting ``problem`` if invalid.

    An extra column is null if its value is empty or the file does not have that column.
    """
    tokenized = with_columns_evaluated_once(
        lines, {"fields": split_fields(F.col("record"))}
    )
    indices = {
        name: (F.array_position("names", name) - 1).cast("int")
        for name in extra_columns
    }
    extra_fields = {
        name: F.nullif(_unquote(F.get("fields", index)), F.lit(""))
        for name, index in indices.items()
    }
    parsed = tokenized.withColumns({**_extract_record_fields(), **extra_fields})
    records = parsed.dropna(how="all", subset=["record", "problem"])
    return records.drop("fields", "names", *_header_metadata_columns())


def filter_good_records(records: DataFrame) -> DataFrame:
    """Return the well-formed records from usable files."""
    return records.where(F.isnull("problem")).drop("problem")


def filter_bad_records(records: DataFrame) -> DataFrame:
    """Return malformed records and lines from unusable files, each with its ``problem``."""
    return records.where(F.isnotnull("problem")).select(
        "file_id", "file_name", "problem", "record"
    )


def parse_delivered_trades(deliveries: DataFrame) -> DataFrame:
    """Parse raw trades from a deliveries table, skipping unusable files and malformed records."""
    return filter_good_records(parse_records(explode_delivery_lines(deliveries)))


def unpack_deliveries(deliveries: DataFrame, output_dir: str) -> None:
    """Write archived deliveries as files, partitioned as ``delivered_on=<day>/file_id=<number>``."""
    files = deliveries.select(
        F.to_date("delivered_at").alias("delivered_on"), "file_id", "content"
    )
    # File creation overhead dominates for small files, so repartition to use every core.
    repartitioned = files.repartition(
        deliveries.sparkSession.sparkContext.defaultParallelism, "file_id"
    )
    partition_cols = ["delivered_on", "file_id"]
    if mounted_path := Location(deliveries.sparkSession, output_dir).mounted_path():
        _write_to_mount(repartitioned, partition_cols, Path(mounted_path))
    else:
        repartitioned.write.mode("append").partitionBy(*partition_cols).text(output_dir)


def _write_to_mount(
    files: DataFrame, partition_cols: Sequence[str], output_dir: Path
) -> None:
    """Write each ``content`` as Spark's text writer would, to a mount shared by all executors.

    Bypasses Hadoop, which spawns up to three processes per file on a mount just to set permissions.
    """
    file_name = f"part-{uuid.uuid4()}.txt"

    def write_partition(rows: Iterator[Row]) -> None:
        for partition_dir, group in groupby(rows, lambda row: output_dir / row.folder):
            partition_dir.mkdir(parents=True, exist_ok=True)
            temp_file = partition_dir / f".{uuid.uuid4().hex}.draft"
            with temp_file.open("wb") as file:
                for row in group:
                    file.writelines([row.content or b"", b"\n"])
            # Renaming to a fixed name makes the write atomic and idempotent across task retries.
            temp_file.replace(partition_dir / file_name)

    default_partition = F.lit("__HIVE_DEFAULT_PARTITION__")
    path_segments = [
        F.concat(
            F.lit(f"{column}="),
            F.coalesce(F.col(column).cast("string"), default_partition),
        )
        for column in partition_cols
    ]
    output_df = files.select(
        F.concat_ws("/", *path_segments).alias("folder"),
        F.col("content").cast("binary"),
    )
    output_dir.mkdir(parents=True, exist_ok=True)
    output_df.sortWithinPartitions("folder").foreachPartition(write_partition)


def _file_metadata_columns() -> list[Column]:
    modified_at = F.col("_metadata.file_modification_time").alias("modified_at")
    return [F.col("_metadata.file_path").alias("file_name"), modified_at]


def _file_id() -> Column:
    id_from_path = F.regexp_extract("file_name", r"/file_id=(-?\d+)/", 1).try_cast(
        "bigint"
    )
    return F.coalesce(id_from_path, F.xxhash64("file_name", "modified_at"))


def _extract_file_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header: its first non-blank line, or its first line if all are blank."""
    is_nonblank = F.coalesce(
        F.col("record").rlike(_NON_WHITESPACE_PATTERN), F.lit(False)
    )
    header = F.when(is_nonblank, F.col("record")).alias("header")
    first_line = F.min(
        F.struct(~is_nonblank, F.col("position").alias("header_position"), header)
    )
    # modified_at is constant per file. collect_set lets Spark aggregate without sorting every line.
    modified_at = F.array_max(F.collect_set("modified_at")).alias("modified_at")
    files = lines.groupBy("file_name").agg(first_line.alias("first"), modified_at)
    files = files.select(
        "file_name",
        _file_id().alias("file_id"),
        utc_timestamp_to_ntz(F.col("modified_at")).alias("delivered_at"),
        "first.header",
        "first.header_position",
    )
    return _parse_header(files, F.col("header"))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble LF-split lines into records that end only at unquoted line breaks.

    A line with an odd number of quotes toggles the quote state (the ``turns`` column): it opens or
    closes a quoted field. A line continues the previous one if an odd number of toggles precede it
    in its file. Toggles are counted per block, so no task has to scan a file from the start and
    only fragments of multiline records are shuffled.
    """
    file_keys = ["file_name"]
    block_keys = ["file_name", "block"]
    odd_quote_lines, even_quote_lines = _split_by_quote_parity(lines)
    # Include every block, since even one without a toggle may be inside a quoted field.
    blocks = odd_quote_lines.unionByName(even_quote_lines).groupBy(*block_keys)
    blocks = blocks.agg(
        F.count_if("turns").alias("own"), F.min("earlier").alias("foreign")
    )
    blocks = with_running_aggregates(
        checkpoint(blocks), file_keys, ["block"], so_far=RunningAggregate(F.col("own"))
    )
    toggle_offset = F.col("so_far") - F.col("own") - F.col("foreign")
    offsets = checkpoint(blocks.select(*block_keys, toggle_offset.alias("shift")))
    joined = join_lookup(
        odd_quote_lines.unionByName(even_quote_lines),
        offsets,
        block_keys,
        spread_by="position",
    )
    prior_toggles = F.col("earlier") + F.col("shift")
    is_fragment = F.col("turns") | (prior_toggles % 2 == 1)

    fragments = joined.where(is_fragment).groupBy(
        *file_keys, "modified_at", F.floor(prior_toggles / 2).alias("line")
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "record"))).record, "\n"
    )
    merged = fragments.agg(
        F.min("block").alias("block"),
        text.alias("record"),
        F.min("position").alias("position"),
    )
    records = joined.where(~is_fragment).unionByName(merged, allowMissingColumns=True)

    parts = F.regexp_extract_all("record", F.lit(_UP_TO_UNQUOTED_CR_PATTERN), 0)
    exploded = records.select(
        *file_keys, "modified_at", "block", "position", F.posexplode_outer(parts)
    )
    position = F.col("position").withField("part", F.zeroifnull("pos"))
    return exploded.withColumns({"position": position, "record": F.col("col")}).drop(
        "pos", "col"
    )


def _split_by_quote_parity(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into those with odd and those with even quote counts.

    Both get an ``earlier`` column counting the preceding odd-quote lines in the partition.
    Renumbering each subset avoids a window shuffle: an even-quote line's index drops by one for
    each odd-quote line before it. ``lines`` must be checkpointed with the partitioning and order
    it had when ``position`` was assigned.
    """
    subset_index = F.monotonically_increasing_id() % _IDS_PER_PARTITION
    original_index = F.col("position.row") % _IDS_PER_PARTITION
    flagged = lines.withColumn("turns", _count_quotes(F.col("record")) % 2 == 1)
    return (
        flagged.where("turns").withColumn("earlier", subset_index),
        flagged.where(~F.col("turns")).withColumn(
            "earlier", original_index - subset_index
        ),
    )


def _count_quotes(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))


def _parse_header(files: DataFrame, header: Column) -> DataFrame:
    names = F.transform(
        split_fields(header), lambda name: F.lower(strip(_unquote(name)))
    )
    with_names = with_columns_evaluated_once(
        files, {"names": F.coalesce(names, F.array())}
    )
    return with_names.withColumns(_header_metadata_columns())


@built_once
def _header_metadata_columns() -> dict[str, Column]:
    """Derive column count, field indices, missing fields and file status from header ``names``."""
    column_count = F.size("names")
    missing = F.array_except(F.lit(list(TRADE_FIELDS)), "names")
    indices = [
        (F.array_position("names", field) - 1).cast("int") for field in TRADE_FIELDS
    ]
    status = first_matching_label(
        {
            "empty": column_count == 0,
            "missing_columns": F.size(missing) > 0,
            "repeated_columns": F.size(F.array_distinct("names")) < column_count,
            USABLE: F.lit(True),
        }
    )
    return {
        "width": column_count,
        "places": F.array(*indices),
        "missing": missing,
        "file_status": status,
    }


@built_once
def _extract_record_fields() -> dict[str, Column]:
    status = F.col("file_status")
    has_extra_fields = F.size("fields") > F.col("width")
    trade_columns = {
        field: _unquote(F.get("fields", F.col("places")[index]))
        for index, field in enumerate(TRADE_FIELDS)
    }
    return {
        "problem": F.when(status != USABLE, status).when(has_extra_fields, MALFORMED),
        **trade_columns,
    }


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)

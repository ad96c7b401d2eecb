"""Compact the small files that repeated loads and late-arriving trades leave in partitions."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.sources.versioned import VersionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


def summarize_file_sizes(table: VersionedTable) -> DataFrame:
    """Return each partition's write count, file count and size, using only the file listing."""
    partition_field = table.schema[table.partition_by[0]]
    files_df = table.spark.read.load(
        table.folders(), "binaryFile", recursiveFileLookup=True
    )
    write_dir, partition_value = (
        F.regexp_extract("path", f"(.*)/{partition_field.name}=([^/]*)/", n)
        for n in (1, 2)
    )
    return files_df.groupBy(
        partition_value.cast(partition_field.dataType).alias(partition_field.name)
    ).agg(
        F.count_distinct(write_dir).cast("int").alias("write_count"),
        F.count("*").alias("file_count"),
        F.sum("length").alias("stored_bytes"),
    )


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Rewrite fragmented partitions and return their partition values.

    A partition is fragmented if it has more files than it would need at half of ``target_bytes``
    each. New files replace the old ones atomically, so every row is readable exactly once even if
    the job is interrupted. The old files are then in the table's ``obsolete_folders``. Merged
    files compress better, which can leave a partition still fragmented, so compaction repeats
    until another pass would change nothing.
    """
    if len(table.partition_by) != 1:
        raise ValueError("Only a table with one partition column can be compacted")
    file_count = F.col("file_count")
    stored_bytes = F.col("stored_bytes")
    is_fragmented = file_count > 1 + F.floor(2 * stored_bytes / target_bytes)
    rewritten = set()
    while fragmented := summarize_file_sizes(table).where(is_fragmented).collect():
        target_file_counts = {
            str(row[0]): math.ceil(row.stored_bytes / target_bytes)
            for row in fragmented
        }
        _rewrite_partitions(table, target_file_counts)
        rewritten.update(target_file_counts)
    return sorted(rewritten)


def _rewrite_partitions(table: VersionedTable, file_counts: dict[str, int]) -> None:
    """Rewrite the given partitions, repartitioning their rows into one task per output file."""
    task_offsets = [0, *accumulate(file_counts.values())]
    partition_value = F.col(table.partition_by[0]).cast("string")
    partition_index = (
        F.array_position(F.lit(list(file_counts)), partition_value) - 1
    ).cast("int")
    row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    task_id = F.lit(task_offsets)[partition_index] + F.pmod(
        row_hash, F.lit(list(file_counts.values()))[partition_index]
    )
    df = table.read_partitions(file_counts).withColumn("_task", task_id.cast("int"))
    repartitioned_df = df.repartitionById(task_offsets[-1], "_task")
    table.publish(table.stage(repartitioned_df, rebalance=False), replacing=file_counts)

"""Tests for table storage and the shared checkpoint directory."""

import os
import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.helpers import (
    Stopped,
    list_data_files,
    live_files,
    read_report_lines,
    stopping_at,
)
from tradeloom.schema import RefusedInputError
from tradeloom.session import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    make_scratch_path,
    get_shared_folder,
)
from tradeloom.sources.exports import write_csv_report
from tradeloom.sources.filesystem import Location
from tradeloom.sources.tables import Table
from tradeloom.sources.versioned import VersionedTable, TableWrite

DDL = "day int, amount bigint"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], DDL)
    return VersionedTable.store(
        df, str(tmp_path / "it's a table"), "day", name="amounts"
    )


def add_one(stored):
    return stored.withColumn("amount", F.col("amount") + 1)


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = Table.declare(spark, str(tmp_path / "absent"), DDL, "day")
    assert (missing_table.read().count(), missing_table.read().columns) == (
        0,
        ["day", "amount"],
    )


def test_replace_partitions_clears_covered_partitions_and_preserves_others(
    spark, table
):
    untouched_files = live_files(table, 3)
    table.replace_partitions(
        spark.createDataFrame([(1, 11), (4, 40)], DDL), covering=["1", "2"]
    )
    reopened = VersionedTable.open(spark, table.path)
    for stored in (table.read(), spark.table("amounts"), reopened.read()):
        assert_rows_equal(stored.select("day", "amount"), [(1, 11), (3, 30), (4, 40)])
    assert live_files(table, 3) == untouched_files


@pytest.mark.parametrize("kind", [Table, VersionedTable])
def test_replace_ignores_session_partition_overwrite_mode(
    spark, configure, tmp_path, kind
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = kind.store(
        spark.createDataFrame([(1, 10), (2, 20)], DDL), str(tmp_path), "day"
    )
    table.replace(spark.createDataFrame([(1, 11)], DDL))
    assert_rows_equal(table.read(), [(1, 11)])


def test_writes_do_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for table_cls in (Table, VersionedTable):
        with pytest.raises(FileExistsError):
            table_cls.store(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_csv_report(spark.range(1), str(notes), ["id"])
    assert notes.read_text() == "keep me"


def test_csv_report_round_trips_large_amounts_without_scientific_notation(
    spark, tmp_path
):
    amounts = [(-24622227.2301,), (9.5,), (1e7 + 1 / 3,), (1e12,)]
    df = spark.createDataFrame(amounts[::-1], "amount double")
    assert write_csv_report(df, str(tmp_path), ["amount"]).collect() == amounts
    expected_lines = [
        "amount",
        "-24622227.2301",
        "9.5",
        "10000000.333333334",
        "1000000000000.0",
    ]
    assert read_report_lines(tmp_path) == expected_lines


def test_task_retries_do_not_write_duplicates(spark, table):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    df = spark.range(100, numPartitions=2).selectExpr(
        "int(id % 2) AS day", "id AS amount"
    )
    flaky_df = df.mapInArrow(fail_on_first_attempt, DDL)
    table.merge(1, [0, 1], lambda stored: stored.unionByName(flaky_df))
    assert_rows_equal(table.read(), [*df.collect(), (1, 10), (2, 20), (3, 30)])


def test_table_with_relative_path_is_registered_at_write_location(spark, tmp_path):
    VersionedTable.store(spark.range(3), os.path.relpath(tmp_path), name="nearby")
    assert spark.table("nearby").count() == 3


def test_store_does_not_drop_managed_table(spark, tmp_path):
    spark.range(2).write.mode("overwrite").saveAsTable("precious")
    with pytest.raises(ValueError, match="precious"):
        VersionedTable.store(spark.range(1), str(tmp_path), name="precious")
    assert spark.table("precious").count() == 2


@pytest.mark.parametrize(
    "stop",
    [
        (Location, "write_json", 1),
        (Location, "move_to", 1),
        (VersionedTable, "_register", 1),
    ],
    ids=["after staging", "before publishing", "after publishing"],
)
def test_merge_is_idempotent_after_failure_at_any_stage(table, stop):
    with stopping_at(*stop):
        table.merge(1, [1, 2], add_one)
    table.merge(2, [2], add_one)
    for _ in range(2):
        table.merge(1, [1, 2], add_one)
    assert_rows_equal(table.read(), [(1, 11), (2, 22), (3, 30)])


def test_failure_between_partition_writes_leaves_table_unchanged(spark, table):
    def stage_one_partition_and_fail(stored):
        table.stage(add_one(stored).where("day = 1"))
        spark.catalog.recoverPartitions(backing_table)
        raise Stopped

    definition = spark.sql("SHOW CREATE TABLE amounts").first()[0]
    backing_table = re.search(r"amounts_files_\w+", definition)[0]
    with pytest.raises(Stopped):
        table.merge(1, [1, 2], stage_one_partition_and_fail)
    for stored in (table.read(), spark.table("amounts")):
        assert_rows_equal(stored, [(1, 10), (2, 20), (3, 30)])
    assert len(table.obsolete_folders()) == 1


def test_failed_overwrite_preserves_previous_version(spark, table):
    failing_df = spark.range(2).select(
        F.raise_error("made-up failure").cast("int").alias("other")
    )
    with pytest.raises(PySparkException):
        VersionedTable.store(failing_df, table.path, name="amounts")
    for stored in (table.read(), spark.table("amounts")):
        assert_rows_equal(stored, [(1, 10), (2, 20), (3, 30)])


def test_existing_reader_keeps_its_snapshot_after_replace(table):
    snapshot_df = table.read()
    folders = table.folders()
    table.replace(add_one(snapshot_df))
    assert_rows_equal(snapshot_df, [(1, 10), (2, 20), (3, 30)])
    assert table.obsolete_folders() == folders


def test_manifest_compacts_consecutive_merge_steps_into_ranges(spark, table):
    unnamed_table = VersionedTable.open(spark, table.path)
    empty_write = TableWrite("none", [])
    for step in [*range(20, 1, -1), 30]:
        unnamed_table.publish(empty_write, step=step)
    assert (table.manifest().version, table.manifest().steps) == (
        21,
        [[2, 20], [30, 30]],
    )


def test_append_rejects_column_type_mismatch(table):
    with pytest.raises(RefusedInputError, match="amount"):
        table.append(table.read().withColumn("amount", F.lit("ten")))


def test_task_failure_during_merge_leaves_table_readable(spark, table):
    failing_expr = F.raise_error(F.concat(F.lit("no "), "amount")).cast("bigint")
    with pytest.raises(PySparkException):
        table.merge(1, [1], lambda stored: stored.withColumn("amount", failing_expr))
    assert spark.table("amounts").agg(F.sum("amount")).first()[0] == 60
    assert not table.has_merged(1)


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    configured_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    df = checkpoint(spark.range(3))
    active_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert active_dir.parent == configured_dir
    assert list_data_files(active_dir) and not list_data_files(tmp_path)
    assert df.count() == 3
    assert Path(make_scratch_path(spark, "job")).parent == configured_dir


def test_cluster_session_does_not_fall_back_to_local_dir():
    cluster_session = mock.Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(cluster_session)

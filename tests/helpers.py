"""Helpers for building synthetic rows, inspecting job output and injecting failures."""

import itertools
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from tradeloom.schema import TRADE_FIELDS
from tradeloom.sources.versioned import VersionedTable

HEADER = ",".join(TRADE_FIELDS)

_ids = itertools.count(1)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def make_trade_fields(timestamp: str | None = "2024-10-01", **changes: object) -> dict:
    """Build the seven fields of a valid trade, with ``changes`` overriding the defaults."""
    defaults = [timestamp, 1, "bronze", "AAA", "buy", "1", "10"]
    return dict(zip(TRADE_FIELDS, defaults, strict=True)) | changes


def trade(
    timestamp: str | None = "2024-10-01", arrived: str = "2024-12-01", **changes
) -> dict:
    """Build a row for the trades table."""
    metadata = {"row_id": next(_ids), "source_name": "hub"}
    return (
        metadata
        | {"ingested_at": datetime.fromisoformat(arrived)}
        | make_trade_fields(timestamp, **changes)
    )


def make_feed_message(
    published: str, timestamp: str | None = None, source: str = "hub", **changes
) -> dict:
    """Build a feed message whose trade timestamp defaults to the publish time."""
    return {
        "message_id": next(_ids),
        "source_name": source,
        "published_at": datetime.fromisoformat(published),
        "payload": json.dumps(make_trade_fields(timestamp or published, **changes)),
    }


def make_correction(
    row_id: int, kind: str, corrected_at: str, **changes: object
) -> dict:
    """Build a row for the corrections table."""
    metadata = {"correction_id": next(_ids), "row_id": row_id, "change_type": kind}
    return (
        metadata
        | {"corrected_at": datetime.fromisoformat(corrected_at)}
        | make_trade_fields(**changes)
    )


def make_trade_file(
    name: str, delivered_at: str, *trades: dict, header: str = HEADER
) -> dict:
    """Build the record for a delivered CSV file containing the given trades."""
    lines = [",".join(str(value or "") for value in row.values()) for row in trades]
    return {
        "file_id": next(_ids),
        "file_name": name,
        "source_name": "hub",
        "delivered_at": datetime.fromisoformat(delivered_at),
        "content": "\n".join([header, *lines]),
    }


def list_data_files(directory: Path | str) -> set[Path]:
    """List the data files under a directory. Spark generates new file names on every write."""
    return set(Path(directory).rglob("part-*"))


def live_files(table: VersionedTable, *partitions: object) -> set[Path]:
    """Return the table's active data files, optionally limited to the given partitions."""
    files = {
        file
        for directory in table.folders(partitions or None)
        for file in list_data_files(directory)
    }
    assert files
    return files


def read_report_lines(directory: Path | str) -> list[str]:
    """Read the lines of a CSV report, which must be a single file."""
    (report_file,) = list_data_files(directory)
    return report_file.read_text().splitlines()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its Spark jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input records its Spark jobs read."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    assert stage_ids
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


@contextmanager
def stopping_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Raise ``Stopped`` instead of a method's nth call and expect the block to fail."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(Stopped):
        yield

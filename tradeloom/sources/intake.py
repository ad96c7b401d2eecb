"""Audit CSV deliveries from a table that stores one file's ``content`` per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.conditions import first_matching_label
from tradeloom.operators.ordering import previous_row, with_running_aggregates
from tradeloom.session import checkpoint
from tradeloom.sources.csv_files import (
    split_delivery_records,
    split_fields,
    with_header,
)

DELIVERY_ORDER = ("delivered_at", "file_id")


def missing_columns(deliveries: DataFrame) -> DataFrame:
    """Return one row for each trade field missing from each delivery's header."""
    return with_header(deliveries).select(
        "file_id", F.explode("missing").alias("missing")
    )


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's status, record counts and ``delivery_kind``.

    ``delivery_kind`` compares the content with the previous delivery of the same file name.
    """
    malformed = F.filter(
        "records", lambda record: F.size(split_fields(record)) > F.col("width")
    )
    with_records = with_header(deliveries).withColumn(
        "records", split_delivery_records()
    )
    # Compare by digest so that file contents are read once and never shuffled.
    file_stats = checkpoint(
        with_records.select(
            "file_name",
            *DELIVERY_ORDER,
            "file_status",
            F.size("records").cast("bigint").alias("record_count"),
            F.size(malformed).cast("bigint").alias("malformed_count"),
            F.sha2("content", 256).alias("digest"),
        )
    )
    kind = first_matching_label(
        {
            "first": F.isnull("previous"),
            "identical": F.col("previous.digest") == F.col("digest"),
            "changed": F.lit(True),
        }
    )
    with_previous = with_running_aggregates(
        file_stats, ["file_name"], DELIVERY_ORDER, previous=previous_row("digest")
    )
    return with_previous.select(
        "file_id",
        "file_status",
        "record_count",
        "malformed_count",
        kind.alias("delivery_kind"),
    )


def summarize_header_layouts(deliveries: DataFrame) -> DataFrame:
    """Return the file count and first and last delivery time per source and normalized header."""
    layout = F.array_join("names", ",").alias("layout")
    groups = with_header(deliveries).groupBy("source_name", layout, "file_status")
    return groups.agg(
        F.count("*").alias("file_count"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )

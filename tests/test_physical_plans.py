"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tradeloom.operators.weekly import aggregate_weekly_trades
from tradeloom.plans.weekly_batch import (
    BatchOutputs,
    load_weekly_table,
    run_strict_batch,
)
from tradeloom.plans.weekly_table import DROP_BLANKS
from tradeloom.queries import estimates, monitoring, profiling, quality, reports
from tradeloom.queries.shared import read_clean, read_raw
from tradeloom.sources.csv_files import read_records
from tradeloom.sources.inputs import get_table_path


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_weekly_aggregate_scans_parses_and_shuffles_once(spark, small_dir, plan_of):
    plan = plan_of(aggregate_weekly_trades(read_raw(spark, small_dir), DROP_BLANKS))
    assert plan.count(") Scan parquet") == plan.count(") Exchange") == 1
    assert plan.count("as timestamp_ntz") == 1
    assert "partial_sum" in plan
    assert not any(keyword in plan for keyword in ("Join", "Python", "remark"))


@pytest.mark.parametrize(
    "query",
    [
        profiling.raw_profile_job,
        profiling.column_types,
        quality.validation_report,
        quality.drop_funnel,
        monitoring.weekly_jumps,
    ],
)
def test_multi_metric_reports_scan_trades_once(spark, small_dir, plan_of, query):
    assert plan_of(query(spark, small_dir)).count(") Scan parquet") == 1


def test_ingestion_time_filter_is_pushed_down_through_cleaning(
    spark, small_dir, plan_of
):
    recent_df = read_clean(spark, small_dir).where(
        "ingested_at > TIMESTAMP_NTZ '2024-12-01'"
    )
    assert "GreaterThan(ingested_at" in plan_of(recent_df)


def test_top_clients_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        reports.top_clients_by_tier_week(spark, small_dir)
    )


def test_week_filter_prunes_weekly_table_partitions(
    spark, small_dir, plan_of, tmp_path
):
    weekly_df = load_weekly_table(
        read_raw(spark, small_dir), str(tmp_path), DROP_BLANKS
    ).read()
    plan = plan_of(weekly_df.where("week_start_date = '2024-10-01'"))
    assert "PartitionFilters: [isnotnull(week_start_date" in plan


def test_deliveries_are_scanned_once(spark, small_dir, plan_of):
    records_df = read_records(
        spark, get_table_path(small_dir, "trade_files"), "deliveries"
    )
    assert plan_of(records_df).count(") Scan parquet") == 1


def test_strict_batch_reads_each_trade_once(spark, small_dir, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    count_read = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    raw_df = read_raw(spark, small_dir)
    run_strict_batch(raw_df.where(count_read()), BatchOutputs.under(str(tmp_path)))
    assert rows_read.value == raw_df.count()


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (profiling.describe_numeric, "user_id:bigint,quantity:string,price:string"),
        (profiling.value_counts, "client_type:string,symbol:string,side:string"),
        (estimates.approx_describe, "symbol:string,quantity:string,price:string"),
    ],
)
def test_profiling_queries_prune_unused_columns(
    spark, small_dir, plan_of, monkeypatch, query, needed
):
    monkeypatch.setattr("tradeloom.operators.ordering.checkpoint", lambda df: df)
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(query(spark, small_dir))
    )
    assert set(read_schemas) == {needed}

"""Tests that skew-aware operators match their Spark equivalents and distribute hot keys."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal
from tradeloom.operators.joins import BROADCAST_THRESHOLD_KEY, join_lookup, upsert
from tradeloom.operators.ordering import (
    RunningAggregate,
    previous_row,
    with_row_number,
    with_running_aggregates,
)
from tradeloom.operators.quantiles import compute_exact_quantiles
from tradeloom.queries.catalog import get_all_queries, get_query_sql

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame where two thirds of the rows have key 0; some keys and values are null."""
    configure("spark.sql.shuffle.partitions", 24)
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "if(id % 3 > 0, 0, nullif(id % 40, 7)) AS key",
        "id % 5 AS part",
        "nullif(pmod(hash(id), 50), 3) - 20 AS value",
    )


def max_partition_fraction(df: DataFrame) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_running_aggregates_match_window_functions(skewed):
    value = F.col("value")
    result = with_running_aggregates(
        skewed,
        ["key"],
        [F.desc("id")],
        total=RunningAggregate(value),
        peak=RunningAggregate(value, "before", F.max),
        whole=RunningAggregate(value, "all"),
        part_total=RunningAggregate(value, per=("part",)),
        part_low=RunningAggregate(value, "all", F.min, per=("part",)),
        last=previous_row("value"),
    )
    key_window = Window.partitionBy("key")
    part_window = Window.partitionBy("key", "part")
    ordered_window = key_window.orderBy(F.desc("id"))
    expected = skewed.withColumns(
        {
            "total": F.sum(value).over(ordered_window),
            "peak": F.max(value).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "whole": F.sum(value).over(key_window),
            "part_total": F.sum(value).over(part_window.orderBy(F.desc("id"))),
            "part_low": F.min(value).over(part_window),
            "last": F.lag(value).over(ordered_window),
        }
    )
    assert_rows_equal(result.withColumn("last", F.col("last.value")), expected)
    assert max_partition_fraction(result) < 0.25


def test_global_row_numbers_have_no_gaps(skewed):
    ranked = with_row_number(skewed.select("id"), [], [F.desc("id")], "rank")
    assert_rows_equal(
        ranked, [(row_id, NUM_ROWS - row_id) for row_id in range(NUM_ROWS)]
    )
    assert max_partition_fraction(ranked) < 0.25


def test_exact_quantiles_match_builtin_percentile(skewed):
    quantiles = {
        "least": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "top": 0.99,
        "greatest": 1.0,
    }
    expected = skewed.groupBy("key").agg(
        F.count("value").alias("value_count"),
        *(
            F.percentile("value", quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
    assert_rows_equal(
        compute_exact_quantiles(skewed, ["key"], "value", **quantiles), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_lookup_join_matches_plain_join_with_or_without_broadcast(
    spark, configure, skewed, how, broadcast_bytes
):
    configure(BROADCAST_THRESHOLD_KEY, broadcast_bytes)
    lookup = spark.range(30).selectExpr("id AS key", "id * 10 AS label")
    joined = join_lookup(
        skewed.repartition(12, "id"), lookup, ["key"], spread_by="id", how=how
    )
    assert_rows_equal(joined, skewed.join(lookup, "key", how))
    assert max_partition_fraction(joined) < 0.25


def test_lookup_join_distributes_null_keys_across_partitions(spark, configure, skewed):
    configure(BROADCAST_THRESHOLD_KEY, -1)
    facts = skewed.withColumn("key", F.nullifzero("key"))
    lookup = spark.range(30).selectExpr("id AS key", "id * 10 AS label")
    joined = join_lookup(facts, lookup, ["key"], spread_by="id", how="left")
    assert_rows_equal(joined, facts.join(lookup, "key", "left"))
    assert max_partition_fraction(joined) < 0.25


@pytest.mark.parametrize(
    "name",
    [
        "late_arrival_report",
        "price_outliers",
        "price_range_violations",
        "marked_positions",
        "quality_gated_load",
        "held_batch_release",
        "corrections_merge",
        "weekly_restatement",
    ],
)
def test_queries_match_sql_when_lookups_exceed_broadcast_threshold(
    spark, configure, odd_dir, name
):
    configure(BROADCAST_THRESHOLD_KEY, 0)
    query = get_all_queries()[name]
    assert_matches_sql(query(spark, odd_dir), get_query_sql(query), odd_dir)


def test_upsert_matches_null_keys(spark):
    existing = spark.createDataFrame(
        [(None, "old"), (0, "old")], "key int, value string"
    )
    changes = spark.createDataFrame(
        [(None, "new"), (1, "new")], "key int, value string"
    )
    assert_rows_equal(
        upsert(existing, changes, ["key"]), [(None, "new"), (0, "old"), (1, "new")]
    )

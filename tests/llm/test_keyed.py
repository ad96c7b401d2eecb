"""Test the helpers for handling hot keys."""

from pyspark.sql import functions as F

from tradeloom.llm.keyed import replicate_rows


def test_creates_each_replica_once_above_and_below_in_place_limit(spark):
    counts = [None, 0, 1, 9, 10, 11, 16, 17, 99]
    df = spark.createDataFrame(list(enumerate(counts)), "key long, wanted long")
    result_df = replicate_rows(df, "wanted", "number", in_place=10).select(
        "key", "number"
    )
    expected = [
        (key, replica_index)
        for key, count in enumerate(counts)
        for replica_index in range(count or 0)
    ]
    assert sorted(result_df.collect()) == expected


def test_replicas_of_one_row_are_spread_evenly_across_partitions(spark):
    df = spark.range(1).withColumn("wanted", F.lit(1_000_000))
    replicas = replicate_rows(df, "wanted", "number", in_place=200)
    partition_counts = replicas.groupBy(F.spark_partition_id()).count().collect()
    assert [row["count"] for row in partition_counts] == [250_000] * 4

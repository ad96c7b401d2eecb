"""Join helpers that handle data skew and null keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.conditions import any_of
from tradeloom.functions.measures import sum_or_zero
from tradeloom.session import checkpoint, get_shuffle_partitions, get_conf_bytes

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's size as JSON is within the session's broadcast threshold.

    Spark plans joins from estimates and only knows actual sizes after shuffling both sides.
    This triggers a scan, so the input should be stored, cached or checkpointed.
    """
    threshold_bytes = get_conf_bytes(df.sparkSession, BROADCAST_THRESHOLD_KEY)
    size_bytes = sum_or_zero(F.octet_length(F.to_json(F.struct("*"))))
    return threshold_bytes > 0 and df.agg(size_bytes).first()[0] <= threshold_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame passes ``fits_broadcast``."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a lookup table with one row per key, avoiding skew from hot keys.

    The lookup is broadcast if it passes ``fits_broadcast``. Otherwise a shuffle join is used, and
    hot keys are salted with a hash of ``spread_by``, a column that varies within a key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is inner or left, not {how!r}")
    if fits_broadcast(lookup_df):
        return facts_df.join(F.broadcast(lookup_df), list(keys), how)

    hot_keys_df = F.broadcast(_find_hot_keys(facts_df, keys))
    num_buckets = F.coalesce("_ways", F.lit(1))
    salt_hash = F.xxhash64(spread_by)
    # Null keys never match, so those rows can go to any partition.
    salt = F.when(any_of(map(F.isnull, keys)), salt_hash).otherwise(
        F.pmod(salt_hash, num_buckets)
    )
    salted_df = (
        facts_df.join(hot_keys_df, list(keys), "left")
        .withColumn("_salt", salt)
        .drop("_ways")
    )
    replicated_df = lookup_df.join(hot_keys_df, list(keys), "left")
    replicated_df = replicated_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).drop("_ways")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(facts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than an average shuffle partition, and their salt bucket counts.

    There are always fewer hot keys than shuffle partitions, regardless of data size.
    """
    num_partitions = get_shuffle_partitions(facts_df.sparkSession)
    key_counts_df = checkpoint(facts_df.groupBy(*keys).agg(F.count("*").alias("_rows")))
    total_rows = key_counts_df.agg(F.sum("_rows")).first()[0] or 1
    num_buckets = F.ceil(F.col("_rows") / total_rows * num_partitions)
    return key_counts_df.select(*keys, num_buckets.alias("_ways")).where(
        F.col("_ways") > 1
    )


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no matching key in ``right_df`` (null-safe)."""
    return _filter_by_keys(left_df, right_df, keys, "left_anti")


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with a matching key in ``right_df`` (null-safe)."""
    return _filter_by_keys(left_df, right_df, keys, "left_semi")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``updates_df`` into ``target_df`` by key, replacing matches and inserting new rows."""
    return anti_join(target_df, updates_df, keys).unionByName(updates_df)


def _filter_by_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a semi or anti join, broadcasting the right-side keys if possible to avoid a shuffle."""
    right_keys_df = broadcast_if_small(right_df.select(*keys)).toDF(
        *(f"_other_{key}" for key in keys)
    )
    return left_df.join(
        right_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys],
        how,
    )

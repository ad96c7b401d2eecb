"""Helpers for reducing join cost and handling skewed join keys."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.session import get_shuffle_partitions

_BITMAP_WORDS = 1 << 20


def aggregate_for_skew_join(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, for joining back to data that may be skewed on that key.

    Adaptive query execution splits a skewed partition only if both join sides read directly from a
    shuffle. Emitting the key as an aggregate hides this side's existing partitioning from the
    planner, which forces that shuffle.
    """
    agg_exprs = [
        column.alias(name) for name, column in {key: F.min(key), **aggregates}.items()
    ]
    return df.groupBy(F.col(key).alias("_key")).agg(*agg_exprs).drop("_key")


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, in_place: int
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Rows with a null count are dropped. Rows with more than ``in_place`` copies are first split into
    chunks and repartitioned, so no task or array has to hold more copies at once than the square
    root of the count.
    """
    count = F.col(count_col)
    chunk_start = F.col(index_col)
    chunk_size = F.ceil(F.sqrt(count))
    low_count_df = df.where(count.between(1, in_place))
    chunks_df = df.where(count > in_place).withColumn(
        index_col, _explode_range(F.lit(0), count, chunk_size)
    )
    chunks_df = chunks_df.repartition(get_shuffle_partitions(df.sparkSession))
    return low_count_df.withColumn(index_col, _explode_range(F.lit(0), count)).union(
        chunks_df.withColumn(
            index_col,
            _explode_range(chunk_start, F.least(chunk_start + chunk_size, count)),
        )
    )


def filter_by_key_bitmap(
    df: DataFrame, key: str, keys_df: DataFrame, keep: Literal["maybe", "never"]
) -> DataFrame:
    """Filter ``df`` by approximate key membership in ``keys_df``, without shuffling ``df``.

    ``maybe`` keeps rows whose key may be present, and ``never`` keeps all other rows. The filter is
    a hashed bitmap with a fixed size of 2**26 bits. Its false positive rate grows with the number
    of keys, so ``maybe`` must be followed by an exact join.
    """
    word, bit = _bitmap_position(F.col(keys_df.columns[0]))
    bitmap = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    word, bit = _bitmap_position(df[key])
    is_set = (word == bitmap["_word"]) & (bit.bitwiseAND(bitmap["_bits"]) != 0)
    is_set &= df[key].isNotNull()
    return df.join(
        F.broadcast(bitmap), is_set, "left_semi" if keep == "maybe" else "left_anti"
    )


def _explode_range(start: Column, stop: Column, step: Column | None = None) -> Column:
    return F.explode(F.sequence(start, stop - 1, step))


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    hashed = F.xxhash64(key.cast("long"))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
    )
    return F.shiftright(hashed, 6).bitwiseAND(_BITMAP_WORDS - 1), bit

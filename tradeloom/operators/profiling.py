"""Data profiling for any table: shape, nulls, duplicates, types and distributions.

Results are DataFrames, and each function covers all columns in one pass over the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.conditions import (
    any_of,
    first_matching_label,
    condition_labels,
)
from tradeloom.functions.measures import percent, sum_or_zero
from tradeloom.functions.parsing import parse_integer, parse_number, parse_timestamp
from tradeloom.operators.columns import melt
from tradeloom.operators.ordering import with_row_number
from tradeloom.operators.quantiles import compute_exact_summary


def profile_table(df: DataFrame, sentinel_column: str, sentinel: str) -> DataFrame:
    """Profile shape, nulls, sentinels and duplicates for all (``raw``) and null-free (``complete``) rows."""
    columns = df.columns
    distinct_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    distinct_df = distinct_df.select(
        F.col("_copies").alias("copies"),
        sum(flag.cast("int") for flag in _null_flags(df, columns).values()).alias(
            "nulls"
        ),
        (F.col(sentinel_column) == sentinel).alias("is_sentinel"),
    )

    def build_stage_stats(name: str, condition: Column) -> Column:
        occurrences = F.when(condition, F.col("copies"))
        row_count = sum_or_zero(occurrences)
        null_cells = sum_or_zero(occurrences * F.col("nulls"))
        return F.struct(
            F.lit(name).alias("stage"),
            row_count.alias("row_count"),
            F.lit(len(columns)).alias("column_count"),
            F.lit(",".join(columns)).alias("column_names"),
            null_cells.alias("null_cells"),
            (null_cells > 0).alias("has_nulls"),
            percent(null_cells, row_count * len(columns)).alias("null_percent"),
            sum_or_zero(F.when(F.col("is_sentinel"), occurrences)).alias(
                "sentinel_count"
            ),
            sum_or_zero(occurrences - 1).alias("duplicate_rows"),
        )

    stages = F.array(
        build_stage_stats("raw", F.lit(True)),
        build_stage_stats("complete", F.col("nulls") == 0),
    )
    return distinct_df.agg(stages.alias("stages")).select(F.inline("stages"))


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the count and percentage of nulls in each column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_null).alias("null_count"),
            percent(F.count_if(is_null), F.count("*")).alias("null_percent"),
        )
        for name, is_null in _null_flags(df, df.columns).items()
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def null_rows(
    df: DataFrame, columns: Sequence[str], selected_columns: Sequence[str] = ()
) -> DataFrame:
    """Return rows with a null in any of ``columns``, listing the affected ones in ``null_columns``.

    ``in_chosen`` indicates whether any of ``selected_columns`` is null.
    """
    flags = _null_flags(df, columns)
    return df.where(any_of(flags.values())).withColumns(
        {
            "null_columns": F.array_join(condition_labels(flags), ","),
            "in_chosen": has_null(df, selected_columns),
        }
    )


def compute_null_rate_by(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the count and percentage of rows with a null in ``columns``, per non-null ``key``."""
    total_rows = F.count("*")
    null_rows = F.count_if(has_null(df, columns))
    return (
        df.dropna(subset=key)
        .groupBy(key)
        .agg(
            total_rows.alias("total_rows"),
            null_rows.alias("null_rows"),
            percent(null_rows, total_rows).alias("null_percent"),
        )
    )


def find_duplicate_rows(
    df: DataFrame, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Return one row per group of duplicates on ``columns``, with its min and max ``id_col``."""
    first_id_col = f"first_{id_col}"
    last_id_col = f"last_{id_col}"
    counts_df = df.groupBy(*columns).agg(
        F.min(id_col).alias(first_id_col),
        F.max(id_col).alias(last_id_col),
        (F.count("*") - 1).alias("extra_copies"),
    )
    return counts_df.where(F.col("extra_copies") > 0).select(
        first_id_col, *columns, last_id_col, "extra_copies"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value in ``columns`` and rank it by frequency within its column."""
    unpivoted_df = melt(
        df, {name: F.col(name).cast("string") for name in columns}, "column_value"
    )
    counts_df = unpivoted_df.groupBy("column_name", "column_value").agg(
        F.count("*").alias("row_count")
    )
    return with_row_number(
        counts_df, ["column_name"], [F.desc("row_count"), "column_value"], "value_rank"
    )


def head_tail(df: DataFrame, id_col: str, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` rows by the unique ``id_col``, labelled in ``table_end``.

    Only ``id_col`` is scanned in full; the other columns are fetched for the matching rows.
    """
    ids_df = df.select(id_col)
    head_ids = [row[0] for row in ids_df.orderBy(id_col).take(count)]
    tail_ids = [row[0] for row in ids_df.orderBy(F.desc(id_col)).take(count)]
    table_end = (
        F.when(F.col(id_col).isin(head_ids), "head")
        .otherwise("tail")
        .alias("table_end")
    )
    other_cols = [name for name in df.columns if name != id_col]
    return df.where(F.col(id_col).isin(head_ids + tail_ids)).select(
        id_col, table_end, *other_cols
    )


def infer_column_types(df: DataFrame, coerced: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column's values, alongside its type in ``coerced``.

    Only the schema of ``coerced`` is used.
    """
    text, value_type = F.col("text"), F.col("kind")
    narrowest_type = first_matching_label(
        {
            "integer": parse_integer(text).isNotNull(),
            "time": parse_timestamp(text).isNotNull(),
            "number": parse_number(text).isNotNull(),
        }
    )
    count_exprs = {
        "filled_count": F.count(text),
        "integer_count": F.count_if(value_type == "integer"),
        "number_count": F.count_if(value_type.isin("integer", "number")),
        "time_count": F.count_if(value_type == "time"),
    }
    counts_df = (
        melt(df, {name: F.col(name).cast("string") for name in df.columns}, "text")
        .withColumn("kind", F.when(text.rlike(r"\d"), narrowest_type))
        .groupBy("column_name")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )

    non_null_count = F.col("filled_count")
    inferred_type = first_matching_label(
        {
            "bigint": F.col("integer_count") == non_null_count,
            "double": F.col("number_count") == non_null_count,
            "timestamp": F.col("time_count") == non_null_count,
            "string": F.lit(True),
        }
    )
    coerced_types = F.map_from_arrays(
        F.lit(coerced.columns),
        F.lit([dtype.removesuffix("_ntz") for _, dtype in coerced.dtypes]),
    )
    return (
        _pad_missing_columns(counts_df, df.columns)
        .fillna(0, list(count_exprs))
        .withColumn("inferred_type", F.when(non_null_count > 0, inferred_type))
        .withColumn("coerced_type", coerced_types[F.col("column_name")])
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    unpivoted_df = melt(
        df, {name: F.col(name).cast("double") for name in columns}, "value"
    )
    summary_df = compute_exact_summary(unpivoted_df, ["column_name"], "value")
    return _pad_missing_columns(summary_df, columns).fillna({"value_count": 0})


def count_distinct_keys(keys: Sequence[str]) -> Column:
    """Return an aggregate counting distinct combinations of ``keys``, excluding any with a null."""
    return F.count_distinct(*keys)


def has_null(df: DataFrame, columns: Sequence[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(_null_flags(df, columns).values())


def _null_flags(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build a null check for each column. NaN counts as null in floating-point columns."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return {
        name: F.isnull(name) | F.isnan(name) if name in float_cols else F.isnull(name)
        for name in columns
    }


def _pad_missing_columns(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column that had no value to summarise."""
    names = F.explode(F.lit(list(columns))).alias("column_name")
    all_columns_df = stats_df.sparkSession.range(1, numPartitions=1).select(names)
    return all_columns_df.join(stats_df, "column_name", "left")

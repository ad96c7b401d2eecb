"""Generic helpers for reshaping DataFrame columns."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names, raising ``ValueError`` if the results collide."""
    names = [name.strip().lower() for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"Column names collide once normalised: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream filters.

    Predicate pushdown copies projected expressions into the filter, which would parse every value
    twice. Spark cannot push a filter below the generator that produces the values.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def melt(
    df: DataFrame,
    values: Mapping[str, Column],
    value_name: str,
    keep: Sequence[str] = (),
    label_name: str = "column_name",
) -> DataFrame:
    """Unpivot to one row per input row and non-null value, labelled with the value's name."""
    pairs = [
        F.struct(F.lit(label).alias(label_name), value.alias(value_name))
        for label, value in values.items()
    ]
    return df.select(*keep, F.inline(F.array(*pairs))).where(
        F.col(value_name).isNotNull()
    )

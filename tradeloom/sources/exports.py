"""Export results as CSV reports, sorted Parquet extracts and database tables.

Each writer creates missing directories and overwrites the output of previous runs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.sources.filesystem import Location
from tradeloom.sources.tables import Table

_CSV_OPTIONS = {"header": "true", "escape": '"'}


def write_csv_report(
    df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Write a small report, such as a top-N ranking, as a single sorted CSV file with a header.

    ``path`` is the output directory. Returns the report read back from the written file.
    """
    Location(df.sparkSession, path).require_replaceable()
    sorted_df = df.repartition(1).sortWithinPartitions(*order_by)
    amounts = {
        name: _format_plain_decimal(F.col(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    sorted_df.withColumns(amounts).write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        path
    )
    return df.sparkSession.read.schema(df.schema).options(**_CSV_OPTIONS).csv(path)


def write_extract(df: DataFrame, path: str, *order_by: Column | str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    If ``order_by`` is given, rows are globally sorted when the files are read in name order.
    """
    return Table.store(df.orderBy(*order_by) if order_by else df, path).read()


def replace_database_table(
    df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None
) -> None:
    """Overwrite a database table over JDBC. The database must be reachable from all executors.

    ``options`` are passed to Spark's JDBC writer, e.g. ``user``, or ``numPartitions`` to limit
    the number of connections.
    """
    df.write.jdbc(url, table, mode="overwrite", properties=dict(options or {}))


def _format_plain_decimal(amount: Column) -> Column:
    """Format an amount as a string, avoiding Spark's scientific notation from 1e7 to 1e18."""
    is_large = F.abs(amount).between(1e7, 1e18)
    formatted = F.call_function("format_number", amount, F.lit("0.0#########"))
    return F.when(is_large, formatted).otherwise(amount.cast("string"))

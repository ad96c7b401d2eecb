"""Read input tables, each stored as a Parquet file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.columns import normalize_headers


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and normalize its column names.

    The schema is inferred rather than enforced so that missing columns can be detected.
    """
    return normalize_headers(spark.read.parquet(get_table_path(data_dir, table_name)))

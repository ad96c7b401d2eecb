"""Plain partitioned Parquet tables for logs, reports and extracts, readable by any engine.

Overwrites are not atomic, so use these only for reproducible output. Use ``versioned`` for tables
with downstream dependencies. Partition values must be non-null dates, integers or simple strings.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.session import get_conf_bytes, using_settings
from tradeloom.sources.filesystem import Location

_OPEN_FILES_PER_TASK = 16
_EVEN_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.files.openCostInBytes": 64 << 10,
}


def use_even_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small, even input splits for tables with skewed file sizes.

    By default Spark packs the largest files into one task, whose rows may not fit in memory.
    """
    sizes = {
        key: min(max_bytes, get_conf_bytes(spark, key))
        for key, max_bytes in _EVEN_SPLIT_SETTINGS.items()
    }
    return using_settings(spark, sizes)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task write several partitions at once to avoid a sort and spill."""
    return using_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES_PER_TASK}
    )


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Return a partition column's sorted distinct values, formatted as in directory names."""
    return sorted(str(row[0]) for row in df.select(column).distinct().collect())


@dataclass(frozen=True)
class TableLayout(ABC):
    """Base class for Parquet tables with an explicit schema, readable even with no data files.

    ``sort_by`` sorts rows within each file, enabling data skipping for filters on those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    @classmethod
    def declare(
        cls,
        spark: SparkSession,
        path: str,
        ddl: str,
        *partition_by: str,
        **options: object,
    ) -> Self:
        """Define a table from a DDL schema string without writing anything."""
        return cls(spark, path, StructType.fromDDL(ddl), partition_by, **options)

    @classmethod
    def store(
        cls, df: DataFrame, path: str, *partition_by: str, **options: object
    ) -> Self:
        """Create a table from ``df`` and its schema, overwriting any existing table at ``path``."""
        table = cls(df.sparkSession, path, df.schema, partition_by, **options)
        table.replace(df)
        return table

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""

    @property
    def _location(self) -> Location:
        return Location(self.spark, self.path)

    def _partitions_in(self, directory: Location) -> list[str]:
        prefix = f"{self.partition_by[0]}="
        names = directory.names()
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def _load(self, paths: list[str], base_path: str) -> DataFrame:
        if not paths:
            empty_df = self.spark.range(1).limit(0)
            return empty_df.select(F.lit(None).cast(self.schema).alias("row")).select(
                "row.*"
            )
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if self.partition_by and rebalance:
            # Unlike repartition, this writes few files for small partitions while splitting
            # large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df.write.partitionBy(*self.partition_by).option(
            "partitionOverwriteMode", "static"
        )


class Table(TableLayout):
    """An unversioned Parquet table. Concurrent writers are not supported."""

    def read(self) -> DataFrame:
        """Read the entire table."""
        return self._load([self.path] if self._location.exists() else [], self.path)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the given values of the first partition column, listing only their files."""
        selected_values = sorted(set(map(str, values)) & set(self.partitions()))
        paths = [
            f"{self.path}/{self.partition_by[0]}={value}" for value in selected_values
        ]
        return self._load(paths, self.path)

    def partitions(self) -> list[str]:
        """Return the values of the first partition column that have a directory."""
        return self._partitions_in(self._location)

    def replace(self, df: DataFrame) -> None:
        self._location.require_replaceable()
        self._writer(df).mode("overwrite").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = self._writer(df, rebalance).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

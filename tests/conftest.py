"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import generate_edge_case_tables, write_tables
from tradeloom.queries.catalog import get_all_queries
from tradeloom.session import build_session
from tradeloom.sources.inputs import read_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a daylight saving time zone. Results must not depend on the time zone.

    Shuffle partition coalescing is disabled, so even small inputs span multiple partitions.
    """
    session = build_session(
        "tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def table_of(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """Build an input table (``trades`` by default) from a list of dicts."""

    def build_table(rows: list[dict], name: str = "trades") -> DataFrame:
        return read_table(
            spark, write_tables(tmp_path_factory.mktemp("in"), **{name: rows}), name
        )

    return build_table


@pytest.fixture
def run_query(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable:
    """Run a catalog query on the given trades and other input tables."""

    def run(
        name: str, trades: Sequence[dict] = (), **other_tables: list[dict]
    ) -> DataFrame:
        data_dir = write_tables(
            tmp_path_factory.mktemp("in"), trades=list(trades), **other_tables
        )
        return get_all_queries()[name](spark, data_dir)

    return run


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))

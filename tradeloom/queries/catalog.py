"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeloom.queries import (
    batch,
    dashboards,
    estimates,
    intake,
    layers,
    maintenance,
    models,
    monitoring,
    positions,
    profiling,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    batch,
    reports,
    dashboards,
    profiling,
    intake,
    quality,
    monitoring,
    layers,
    maintenance,
    positions,
    streams,
    estimates,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

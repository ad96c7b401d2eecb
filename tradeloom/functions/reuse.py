"""Memoization for large column expressions, since building each operator requires a JVM call."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql.utils import get_active_spark_context

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize ``build`` per SparkContext. Its arguments must be hashable."""

    @lru_cache(maxsize=64)
    def cached_build(_context: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper

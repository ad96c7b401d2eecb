"""Helpers for combining boolean conditions into a single column."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def condition_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with one element per condition: its label if true, otherwise null."""
    return F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )

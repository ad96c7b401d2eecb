"""Column expressions for calculating, rounding and formatting trade measures."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.functions.reuse import built_once

DECIMALS = 4

_OVERFLOW_SCALE_FACTOR = 2.0**-600


def is_sale() -> Column:
    """Return whether a parsed trade is a sell. Any other side, including null, counts as a buy."""
    return F.col("side").eqNullSafe("sell")


@built_once
def cashflow() -> Column:
    """Return a parsed trade's cash flow: price times quantity, negated for buys."""
    return F.col("price") * F.col("quantity") * F.when(is_sale(), 1).otherwise(-1)


def position_change() -> Column:
    """Return a parsed trade's change to the client's position: quantity, negated for sells."""
    return F.col("quantity") * F.when(is_sale(), -1).otherwise(1)


def round_amount(amount: Column | str) -> Column:
    """Round to four decimal places to hide floating-point error caused by summation order."""
    return F.round(amount, DECIMALS)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def overflow_safe_stddev(variance_fn: Callable[[float], Column]) -> Column:
    """Compute a standard deviation from a function mapping a scale factor to the scaled variance.

    Squaring overflows for values beyond about 1e154, so those are scaled by an exact power of two.
    """
    stddev = F.sqrt(variance_fn(1.0))
    return F.when(stddev < math.inf, stddev).otherwise(
        F.sqrt(variance_fn(_OVERFLOW_SCALE_FACTOR)) / _OVERFLOW_SCALE_FACTOR
    )


def percent(part: Column, total: Column) -> Column:
    """Return the percentage of ``total``, rounded half-even to two decimals; null if it is 0."""
    # Round in basis points, where halves are exactly representable, so ties are preserved.
    return F.rint(F.try_divide(part * 10_000.0, total)) / 100


def volume_label(volume: Column | str) -> Column:
    """Format a volume as an integer with thousands separators, such as ``12,346``."""
    return F.format_number(round_amount(volume), 0)

"""Running totals and ranks that stay parallel on skewed data.

A standard window processes each group in a single task. Here, rows are first split into similarly
sized range partitions by group and sort order, so a large group spans many ranges. Windows then
run within each range, seeded with partial aggregates from the group's other ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradeloom.functions.conditions import any_of
from tradeloom.session import checkpoint, get_shuffle_partitions

RANGE_ID = "_slice"
_POSITION = "_position"
_GLOBAL_GROUP = "_whole_table"
_FRAME_ENDS = {
    "before": -1,
    "through": Window.currentRow,
    "all": Window.unboundedFollowing,
}

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of a window aggregate computed for each row over its group.

    Attributes:
        value: Expression to aggregate; nulls are ignored.
        reach: Window frame: through the current row, only the rows before it, or the whole group.
        combine: ``F.sum``, ``F.min`` or ``F.max``: a function that can merge its partial results.
        per: Additional partition columns, for this aggregate only.
    """

    value: Column
    reach: Literal["through", "before", "all"] = "through"
    combine: Callable[[str], Column] = F.sum
    per: tuple[str, ...] = ()


def previous_row(*columns: str) -> RunningAggregate:
    """Build a lag aggregate: a struct of the previous row's columns, null for a group's first row."""
    return RunningAggregate(F.struct(_POSITION, *columns), "before", F.max)


def partition_by_range(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, tagging each with its range ID and position.

    Range bounds are sampled, so the result is checkpointed to give every consumer the same IDs.
    Checkpoint a floating-point sum before ordering by it: recomputation after executor loss can
    change it slightly, so the row could end up in two ranges or in none.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        RANGE_ID: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per named aggregate, partitioned by ``keys`` and sorted by ``order_by``.

    ``order_by`` must leave no ties within a group. All columns pass through two shuffles,
    so select only the required ones first. The output is range-partitioned in sort order,
    so sorting within partitions gives a global sort.
    """
    if not keys:
        df, keys = df.withColumn(_GLOBAL_GROUP, F.lit(True)), [_GLOBAL_GROUP]
    partitioned_df = partition_by_range(df, [*keys, *order_by])
    partitioned_df = partitioned_df.withColumns(
        {name: spec.value for name, spec in aggregates.items()}
    )

    specs_by_group = {
        (*keys, *extra_keys): {
            name: spec for name, spec in aggregates.items() if spec.per == extra_keys
        }
        for extra_keys in sorted({spec.per for spec in aggregates.values()})
    }
    result_df = partitioned_df
    for group_keys, specs in specs_by_group.items():
        result_df = result_df.unionByName(
            _build_carry_in_rows(partitioned_df, group_keys, specs),
            allowMissingColumns=True,
        )
    # Use one range per task: hash partitioning could put several large ranges in the same task.
    result_df = result_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), RANGE_ID
    )
    for group_keys, specs in specs_by_group.items():
        range_window = Window.partitionBy(*group_keys, RANGE_ID).orderBy(
            F.asc_nulls_first(_POSITION)
        )
        result_df = result_df.withColumns(_build_window_aggregates(specs, range_window))
    return result_df.dropna(subset=_POSITION).drop(RANGE_ID, _POSITION, _GLOBAL_GROUP)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table if ``keys`` is empty."""
    return with_running_aggregates(
        df, keys, order_by, **{output_col: RunningAggregate(F.lit(1))}
    )


def get_top_n(df: DataFrame, order_by: SortOrder, n: int, output_col: str) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based rank in ``output_col``."""
    # Each task keeps only its local top rows, so the window processes at most ``n`` rows.
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``output_col``."""
    # Spark turns the filter into a group limit that every task applies before the shuffle.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, rank).where(F.col(output_col) <= n)


def _build_carry_in_rows(
    partitioned_df: DataFrame,
    group_keys: Sequence[str],
    specs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Build rows that seed each range with partial aggregates from the group's other ranges.

    A group contained in one range gets none. These rows have a null position, so they sort first.
    """
    partials_df = partitioned_df.groupBy(*group_keys, RANGE_ID).agg(
        *(spec.combine(name).alias(name) for name, spec in specs.items())
    )
    preceding_window = Window.partitionBy(*group_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggs, suffix_aggs = [], []
    for name, spec in specs.items():
        agg_expr = spec.combine(name)
        prefix_aggs.append(
            agg_expr.over(preceding_window.orderBy(RANGE_ID)).alias(name)
        )
        suffix_agg = agg_expr.over(preceding_window.orderBy(F.desc(RANGE_ID)))
        suffix_aggs.append(
            (suffix_agg if spec.reach == "all" else F.lit(None)).alias(name)
        )
    return (
        partials_df.withColumn(
            "_sides", F.array(F.struct(*prefix_aggs), F.struct(*suffix_aggs))
        )
        .select(*group_keys, RANGE_ID, F.inline("_sides"))
        .where(any_of(F.isnotnull(name) for name in specs))
    )


def _build_window_aggregates(
    specs: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    """Build each aggregate's window expression, with the frame end set by its ``reach``."""
    return {
        name: spec.combine(name).over(
            window.rowsBetween(Window.unboundedPreceding, _FRAME_ENDS[spec.reach])
        )
        for name, spec in specs.items()
    }

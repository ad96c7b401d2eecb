"""Data quality metrics over time: null and error rates, dropped rows, and batch quality gates."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.conditions import any_of
from tradeloom.functions.dates import wall_clock
from tradeloom.functions.measures import percent, sum_or_zero
from tradeloom.operators.cleaning import (
    PARSED_COLUMNS,
    nullify_missing_tokens,
    clean_trades,
    is_clean,
    rejection_reason,
    with_parsed_fields,
)
from tradeloom.operators.columns import melt
from tradeloom.operators.profiling import count_distinct_keys, has_null
from tradeloom.schema import TRADE_FIELDS, WEEK, WEEKLY_KEYS

KEY_FIELDS = ("timestamp", "user_id", "symbol", "quantity", "price")
TYPED_FIELDS = ("timestamp", "quantity", "price")
BATCH_KEYS = ("source_name", "ingest_date")

# Row-level cleaning steps, mapped to their rejection reasons.
_DROP_REASONS_BY_STEP = {
    "blank_timestamp": ["blank_timestamp"],
    "unparsed": ["bad_timestamp", "bad_quantity", "bad_price"],
    "unknown_tier": ["unknown_tier"],
}


@dataclass(frozen=True)
class GateLimits:
    """Maximum percentages of invalid rows that a batch can contain and still pass.

    A timestamp after ``as_of`` is out of range, as is a quantity or price of 0 or less.
    """

    as_of: date | str
    null_percent: float = 10
    type_percent: float = 10
    range_percent: float = 10

    def faults(self) -> dict[str, Column]:
        """Return each gate's failure condition for rows from ``prepare_for_quality_checks``."""
        return {
            "null_rows": is_missing_key_field(),
            "type_rows": has_parse_error(),
            "range_rows": is_out_of_range(self.as_of, prefix="parsed_"),
        }

    def are_kept(self) -> Column:
        """Return whether a batch passes, given its ``row_count`` and ``faults`` counts."""
        thresholds = (self.null_percent, self.type_percent, self.range_percent)
        return ~any_of(
            map(exceeds, ("null_rows", "type_rows", "range_rows"), thresholds)
        )


def with_ingest_date(raw_df: DataFrame) -> DataFrame:
    """Add an ``ingest_date`` column derived from ``ingested_at``."""
    return raw_df.withColumn("ingest_date", F.to_date("ingested_at"))


def prepare_for_quality_checks(raw_df: DataFrame) -> DataFrame:
    """Add parsed columns alongside the raw ones and replace missing-value tokens with null."""
    return nullify_missing_tokens(with_parsed_fields(raw_df))


def is_missing_key_field() -> Column:
    """Return whether any key field of a prepared row is null."""
    return any_of(F.isnull(field) for field in KEY_FIELDS)


def has_parse_error() -> Column:
    """Return whether a prepared row has an unparseable timestamp, quantity or price."""
    return any_of(map(_fails_to_parse, TYPED_FIELDS))


def is_out_of_range(as_of: date | str, prefix: str = "") -> Column:
    """Return whether a parsed quantity or price is <= 0, or the timestamp is after ``as_of``."""
    timestamp, quantity, price = (F.col(prefix + field) for field in TYPED_FIELDS)
    return (quantity <= 0) | (price <= 0) | (timestamp > wall_clock(as_of))


def daily_column_quality(raw_df: DataFrame) -> DataFrame:
    """Compute null and parse error counts and rates per ingest date and key field."""

    def build_field_metrics(field: str) -> Column:
        row_count = F.count("*")
        null_count = F.count_if(F.isnull(field))
        error_count = F.count_if(
            _fails_to_parse(field) if field in TYPED_FIELDS else F.lit(False)
        )
        return F.struct(
            F.lit(field).alias("column_name"),
            row_count.alias("row_count"),
            null_count.alias("null_count"),
            error_count.alias("error_count"),
            percent(null_count, row_count).alias("null_percent"),
            percent(error_count, row_count).alias("error_percent"),
        )

    by_date = with_ingest_date(prepare_for_quality_checks(raw_df)).groupBy(
        "ingest_date"
    )
    field_metrics = F.array(*(build_field_metrics(field) for field in KEY_FIELDS))
    return by_date.agg(field_metrics.alias("fields")).select(
        "ingest_date", F.inline("fields")
    )


def count_unparsed_patterns(raw_df: DataFrame) -> DataFrame:
    """Count unparseable values by source, field and format pattern (``shape``).

    A pattern replaces each run of digits with ``9`` and each run of letters with ``a``, so
    ``12,50`` and ``7,05`` are grouped together. This shows which formats a source needs to fix.
    """
    failures = {
        field: F.when(_fails_to_parse(field), F.col(field)) for field in TYPED_FIELDS
    }
    unparsed_df = melt(
        prepare_for_quality_checks(raw_df),
        failures,
        "text",
        keep=["source_name", "row_id"],
    )
    pattern = F.regexp_replace(F.regexp_replace("text", r"\p{L}+", "a"), "[0-9]+", "9")
    return unparsed_df.groupBy(
        "source_name", "column_name", pattern.alias("shape")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        F.min_by("text", "row_id").alias("example"),
    )


def drop_funnel(raw_df: DataFrame) -> DataFrame:
    """Count input and dropped rows per ingest date and cleaning step.

    The last step deduplicates clean trades across all dates, keeping the smallest ``row_id``.
    """
    parsed_df = with_ingest_date(with_parsed_fields(raw_df)).withColumn(
        "reason", rejection_reason()
    )
    reason_keys = ["ingest_date", "reason"]
    trade_keys = list(PARSED_COLUMNS.values())
    # Two grouping sets get both the daily counts and each trade's first occurrence in one scan.
    counts_df = parsed_df.groupingSets(
        [reason_keys, ["reason", *trade_keys]], *reason_keys, *trade_keys
    ).agg(
        (F.grouping("ingest_date") == 0).alias("is_daily"),
        F.count("*").alias("row_count"),
        F.to_date(F.min_by("ingested_at", "row_id")).alias("day"),
    )
    reason = F.col("reason")
    daily_rows = F.when(F.col("is_daily"), F.col("row_count"))
    distinct_count = F.count_if(~F.col("is_daily") & reason.isNull())
    drop_counts = {
        step: sum_or_zero(F.when(reason.isin(reasons), daily_rows))
        for step, reasons in _DROP_REASONS_BY_STEP.items()
    }
    drop_counts["duplicate"] = (
        sum_or_zero(F.when(reason.isNull(), daily_rows)) - distinct_count
    )

    steps, rows_in = [], F.sum(daily_rows)
    for step_no, (step, rows_dropped) in enumerate(drop_counts.items(), start=1):
        steps.append(
            F.struct(
                F.lit(step_no).alias("step_no"),
                F.lit(step).alias("step_name"),
                rows_in.alias("rows_in"),
                rows_dropped.alias("rows_dropped"),
                F.try_divide(rows_dropped, rows_in).alias("dropped_share"),
            )
        )
        rows_in = rows_in - rows_dropped
    daily_df = counts_df.groupBy(F.col("day").alias("ingest_date")).agg(
        F.array(*steps).alias("steps")
    )
    return daily_df.select("ingest_date", F.inline("steps"))


def evaluate_batch_gates(raw_df: DataFrame, thresholds: GateLimits) -> DataFrame:
    """Check each source's daily batch against the null, parse error and range thresholds."""
    batches_df = (
        with_ingest_date(prepare_for_quality_checks(raw_df))
        .groupBy(*BATCH_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in thresholds.faults().items()
            ),
            F.count_if(is_clean()).alias("clean_rows"),
        )
    )
    passed = thresholds.are_kept()
    published_rows = F.when(passed, F.col("clean_rows")).otherwise(0)
    return batches_df.withColumns(
        {"passed": passed, "published_rows": published_rows}
    ).drop("clean_rows")


def find_first_passing_days(
    versions_df: DataFrame, thresholds: GateLimits
) -> DataFrame:
    """Find the first day (``release_date``) that each batch from ``build_daily_versions`` passes.

    Each row version increments its batch's counts on ``from_day`` and decrements them on
    ``until_day``, so a running sum gives the counts without re-evaluating the batch for each day.
    """
    conditions = {"row_count": F.lit(True), **thresholds.faults()}
    deltas = [
        F.struct(F.col(day_col).alias("day"), F.lit(sign).alias("sign"))
        for day_col, sign in (("from_day", 1), ("until_day", -1))
    ]
    daily_deltas_df = (
        prepare_for_quality_checks(versions_df)
        .select("*", F.inline(F.array(*deltas)))
        .dropna(subset="day")
        .groupBy(*BATCH_KEYS, "day")
        .agg(
            *(
                sum_or_zero(
                    F.when(condition & ~F.col("is_cancelled"), F.col("sign"))
                ).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    window = Window.partitionBy(*BATCH_KEYS).orderBy("day")
    counts_df = daily_deltas_df.withColumns(
        {name: F.sum(name).over(window) for name in conditions}
    )
    passing_by_batch = counts_df.where(thresholds.are_kept()).groupBy(*BATCH_KEYS)
    return passing_by_batch.agg(F.min("day").alias("release_date"))


def exceeds(count: str, limit_percent: float) -> Column:
    """Return whether the ``count`` column is strictly above a percentage of ``row_count``."""
    return F.col(count) * 100 > F.col("row_count") * F.lit(limit_percent).cast(
        "decimal(9,6)"
    )


def reconcile(weekly_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Compare a weekly table's group and trade counts with the clean trades for each week."""
    expected_df = clean_df.groupBy(WEEK).agg(
        F.count("*").alias("clean_rows"),
        count_distinct_keys(WEEKLY_KEYS).alias("clean_groups"),
    )
    stored_df = weekly_df.groupBy(WEEK).agg(
        F.count("*").alias("stored_rows"),
        F.count_if(has_null(weekly_df, WEEKLY_KEYS)).alias("stored_null_keys"),
        F.sum("trade_count").alias("stored_trades"),
    )
    trade_counts_match = F.col("stored_trades") == F.col("clean_rows")
    group_counts_match = F.col("stored_rows") - F.col("stored_null_keys") == F.col(
        "clean_groups"
    )
    joined_df = expected_df.join(stored_df, WEEK, "full").fillna(0)
    return joined_df.withColumn("in_sync", trade_counts_match & group_counts_match)


def channel_overlap(channels: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate distinct clean trades by week and the combination of channels they appear in."""
    tagged_dfs = [
        clean_trades(raw_df).select(*TRADE_FIELDS, WEEK, F.lit(name).alias("channel"))
        for name, raw_df in channels.items()
    ]
    flags = {f"in_{name}": F.bool_or(F.col("channel") == name) for name in channels}
    distinct_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*TRADE_FIELDS, WEEK)
        .agg(*(in_channel.alias(flag) for flag, in_channel in flags.items()))
    )
    return distinct_df.groupBy(WEEK, *flags).agg(
        F.count("*").alias("trade_count"), F.sum("quantity").alias("total_volume")
    )


def _fails_to_parse(field: str) -> Column:
    return F.isnotnull(field) & F.isnull(PARSED_COLUMNS[field])

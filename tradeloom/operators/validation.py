"""Format rules for raw trades. They are advisory: a load reports violations but keeps the rows."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.conditions import any_of, condition_labels
from tradeloom.functions.dates import wall_clock
from tradeloom.operators.cleaning import (
    STANDARD,
    Dialect,
    replace_raw_with_parsed,
    nullify_missing_tokens,
    has_known_tier,
    with_parsed_fields,
    with_week_and_cashflow,
)
from tradeloom.schema import SIDES, TRADE_FIELDS, find_missing_columns


@dataclass(frozen=True)
class FormatRules:
    """Validation rules for raw trades. The user and symbol are not validated.

    Attributes:
        as_of: The cutoff for future timestamps. Defaults to the current UTC time.
        forbid_future: Whether a future timestamp is a violation.
        whole_quantities: Whether a fractional quantity is a violation.
        dialect: The value formats used by the input.
    """

    as_of: date | str | None = None
    forbid_future: bool = True
    whole_quantities: bool = True
    dialect: Dialect = STANDARD

    def present(self) -> date | str:
        """Return the cutoff for future timestamps: ``as_of``, or the current UTC time if unset."""
        return self.as_of or datetime.now(UTC).replace(tzinfo=None)

    def violations(self) -> dict[str, Column]:
        """Return a non-null violation flag per active rule, for ``with_parsed_fields`` rows."""
        timestamp = F.col("parsed_timestamp")
        quantity = F.col("parsed_quantity")
        as_of = wall_clock(self.present())
        is_whole = quantity % 1 == 0 if self.whole_quantities else F.lit(True)
        checks = {
            "invalid_timestamp_format": timestamp.isNotNull(),
            "timestamp_in_future": timestamp.isNull() | (timestamp <= as_of),
            "invalid_quantity": (quantity > 0) & is_whole,
            "invalid_price": F.col("parsed_price") > 0,
            "invalid_side": F.col("parsed_side").isin(*SIDES),
            "invalid_client_type": has_known_tier(),
        }
        if not self.forbid_future:
            del checks["timestamp_in_future"]
        return {rule: ~is_valid.eqNullSafe(True) for rule, is_valid in checks.items()}


def build_validation_report(
    raw_df: DataFrame, rules: FormatRules, *id_cols: str
) -> DataFrame:
    """Return one row per trade and violated ``rule``, with ``id_cols`` and the raw trade fields.

    If any trade columns are missing, no rows can be validated. The report then has one row per
    missing column, named in ``missing``, under the rule ``missing_columns``.
    """
    if missing_cols := find_missing_columns(raw_df):
        return raw_df.sparkSession.range(1).select(
            F.lit("missing_columns").alias("rule"),
            F.explode(F.lit(missing_cols)).alias("missing"),
        )
    labeled_df = with_parsed_fields(raw_df, rules.dialect).withColumn(
        "rule", F.explode(condition_labels(rules.violations()))
    )
    violations_df = labeled_df.dropna(subset="rule").select(
        "rule", *id_cols, *TRADE_FIELDS
    )
    return nullify_missing_tokens(violations_df, rules.dialect)


def validation_summary(
    raw_df: DataFrame, rules: FormatRules, group_col: str = "source_name"
) -> DataFrame:
    """Return the violation count, rate and first failing row ID per ``group_col`` and rule."""
    rule_metrics = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count("*").alias("row_count"),
            F.count_if(is_violated).alias("violation_count"),
            (F.count_if(is_violated) / F.count("*")).alias("violation_share"),
            F.min(F.when(is_violated, F.col("row_id"))).alias("first_row_id"),
        )
        for rule, is_violated in rules.violations().items()
    ]
    summary_df = (
        with_parsed_fields(raw_df, rules.dialect)
        .groupBy(group_col)
        .agg(F.array(*rule_metrics).alias("rules"))
    )
    return summary_df.select(group_col, F.inline("rules"))


def filter_valid_trades(raw_df: DataFrame, rules: FormatRules) -> DataFrame:
    """Return clean trades that pass every rule, for analyses that need strictly valid input."""
    valid_df = with_parsed_fields(raw_df, rules.dialect).where(
        ~any_of(rules.violations().values())
    )
    return with_week_and_cashflow(replace_raw_with_parsed(valid_df))

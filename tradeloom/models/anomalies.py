"""Score valid trades for anomalies in size, price or time of day.

Each score is a distance from the baseline in standard deviations, so the three are comparable.
Baselines use medians and quartiles, which are robust to the anomalies themselves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.conditions import first_matching_label
from tradeloom.operators.joins import join_lookup
from tradeloom.operators.prices import SYMBOL_WEEK_KEYS
from tradeloom.operators.sketches import PERCENTILE_ACCURACY
from tradeloom.schema import WEEK
from tradeloom.session import checkpoint

# Minimum number of trades for a profile. Smaller groups fall back to the next broader group.
MIN_HISTORY = 8

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Minimum spreads on the log scale, to avoid false positives on low-variance histories.
_MIN_SIZE_SPREAD = 0.4
_MIN_PRICE_SPREAD = 0.03


def score_trades(valid_df: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compute anomaly scores for clean trades with a positive quantity and price.

    Size and hour are compared with the client's own trades, and price with the symbol's trades
    that week. Groups with too few trades fall back to the symbol profile, then the global profile.
    ``anomaly_score`` is the Euclidean norm of the three scores; above ``threshold``, ``reason``
    names the largest one. If there are too few trades overall, scores and flags are null.
    """
    trade_cols = ["row_id", "user_id", "symbol", "timestamp", "quantity", "price"]
    trades = checkpoint(valid_df.select(*trade_cols, WEEK))
    enriched = trades
    for keys, profile in _build_profiles(trades):
        enriched = join_lookup(
            enriched, checkpoint(profile), keys, spread_by="row_id", how="left"
        )
    global_profile = checkpoint(
        trades.agg(_profile_aggregate("size", "price", "hours"))
    ).scalar()
    enriched = enriched.withColumn(
        "fallback", F.coalesce("of_symbol", global_profile)
    ).withColumns(
        {
            "usual_size": F.coalesce("of_client.size", "fallback.size"),
            "usual_price": F.coalesce("of_week.price", "fallback.price"),
            "hours": F.coalesce("of_client.hours", "fallback.hours"),
        }
    )

    # Map the hour's frequency to the z-score with the same density-to-peak ratio on a normal curve.
    rarity = (F.array_max("hours") + 1) / (F.get("hours", F.hour("timestamp")) + 1)
    scores = {
        "size": _robust_z_score(F.log("quantity"), F.col("usual_size")),
        "price": _robust_z_score(F.log("price"), F.col("usual_price")),
        "time": F.sqrt(F.log(rarity) * 2),
    }
    scored = enriched.select(
        *trade_cols, *(s.alias(f"{name}_score") for name, s in scores.items())
    )
    score_cols = {name: F.col(f"{name}_score") for name in scores}
    anomaly_score = F.sqrt(sum(s**2 for s in score_cols.values()))
    max_score = F.greatest(*score_cols.values())
    reason = first_matching_label(
        {name: s == max_score for name, s in score_cols.items()}
    )
    return scored.withColumns(
        {
            "anomaly_score": anomaly_score,
            "is_anomaly": anomaly_score > threshold,
            "reason": F.when(anomaly_score > threshold, reason),
        }
    )


def _build_profiles(trades: DataFrame) -> list[tuple[Sequence[str], DataFrame]]:
    """Build baseline profiles per client, symbol-week and symbol, each with its join keys."""
    groups = [
        (["user_id"], _profile_aggregate("size", "hours").alias("of_client")),
        (SYMBOL_WEEK_KEYS, _profile_aggregate("price").alias("of_week")),
        (["symbol"], _profile_aggregate("size", "price", "hours").alias("of_symbol")),
    ]
    return [
        (keys, trades.groupBy(*keys).agg(profile).dropna()) for keys, profile in groups
    ]


def _profile_aggregate(*measure_names: str) -> Column:
    """Aggregate a group's size, price or hourly profile; null below ``MIN_HISTORY`` trades."""
    hour = F.hour("timestamp")
    measures = {
        "size": _robust_stats(F.log("quantity"), _MIN_SIZE_SPREAD),
        "price": _robust_stats(F.log("price"), _MIN_PRICE_SPREAD),
        "hours": F.array(*(F.count_if(hour == h) for h in range(24))),
    }
    profile = F.struct(*(measures[name].alias(name) for name in measure_names))
    return F.when(F.count("*") >= MIN_HISTORY, profile)


def _robust_stats(value: Column, min_spread: float) -> Column:
    quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    spread = F.greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(min_spread))
    return F.struct(quartiles[1].alias("centre"), spread.alias("spread"))


def _robust_z_score(value: Column, stats: Column) -> Column:
    return F.abs(value - stats["centre"]) / stats["spread"]

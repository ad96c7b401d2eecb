"""Weekly volume baselines per client, using a spike-resistant exponential moving average."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.schema import WEEK


def compute_volume_baselines(
    clean_df: DataFrame, smoothing: float = 0.25, cap: float = 3.0
) -> DataFrame:
    """Compute the volume, baseline from prior weeks and their ratio per client and active week.

    The baseline starts at the first week's volume. Each later week updates it with weight
    ``smoothing``, with that week's volume capped at ``cap`` times the baseline.

    The cap makes the recurrence non-linear, so it is computed as a fold over an array of the
    client's weeks. The array size is bounded by the number of weeks, regardless of trade count.
    """
    weekly_volumes = (
        clean_df.where(F.isnotnull("user_id") & (F.col("quantity") > 0))
        .groupBy("user_id", WEEK)
        .agg(F.sum("quantity").alias("total_volume"))
    )
    sorted_weeks = F.sort_array(F.collect_list(F.struct(WEEK, "total_volume")))
    clients = weekly_volumes.groupBy("user_id").agg(sorted_weeks.alias("weeks"))

    def append_baseline(baselines: Column, week: Column) -> Column:
        previous = F.element_at(baselines, -1)
        volume = week["total_volume"]
        updated = (
            previous * (1 - smoothing) + F.least(volume, previous * cap) * smoothing
        )
        return F.array_append(baselines, F.coalesce(updated, volume))

    initial = F.array(F.lit(None).cast("double"))
    return (
        clients.withColumn("baselines", F.aggregate("weeks", initial, append_baseline))
        .select("user_id", "baselines", F.posexplode("weeks").alias("index", "week"))
        .select(
            "user_id", "week.*", F.get("baselines", F.col("index")).alias("baseline")
        )
        .withColumn("volume_ratio", F.try_divide("total_volume", "baseline"))
    )

"""Client segmentation by trading behaviour, complementing the client tiers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.measures import is_sale
from tradeloom.session import checkpoint

FEATURE_COLUMNS = ("log_trades", "log_size", "sell_share")

# A feature with a smaller standard deviation is constant apart from floating-point noise.
_MIN_STDDEV = 1e-12


def segment_clients(
    clean_df: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster clients by trade count, average trade size and share of sell trades.

    Only trades with a positive quantity are included. Features are standardised for k-means.
    """
    clients = checkpoint(
        clean_df.where(F.isnotnull("user_id") & (F.col("quantity") > 0))
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("log_trades"),
            F.log(F.avg("quantity")).alias("log_size"),
            F.avg(is_sale().cast("double")).alias("sell_share"),
        )
        .sortWithinPartitions("user_id")
    )
    moments = clients.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev if stddev and stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments, strict=True)
    ]
    features = F.array(*standardised)
    # K-means fails if k exceeds the number of distinct feature vectors.
    num_clusters = clients.select(features).distinct().limit(num_segments).count()
    if num_clusters < 2:
        return clients.withColumn("segment_id", F.lit(0))

    features_df = clients.withColumn("features", array_to_vector(features))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="segment_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")

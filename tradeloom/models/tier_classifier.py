"""Predict a client's tier from their trading behaviour."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.conditions import first_matching_label
from tradeloom.functions.measures import is_sale
from tradeloom.operators.tiers import get_recorded_tiers
from tradeloom.schema import TIERS
from tradeloom.session import checkpoint

# Labelled users whose ID is a multiple of this are held out to measure accuracy.
HOLDOUT_MODULUS = 5


def build_behaviour_features(parsed_df: DataFrame) -> DataFrame:
    """Build a ``behaviour`` feature array per user. Tier and user ID are not used as features."""
    quantity = F.col("quantity")
    log_size = F.log1p(F.abs(quantity))
    hour = F.hour("timestamp")
    indicators = [
        is_sale(),
        quantity % 1 != 0,
        quantity % 10 == 0,
        F.weekday("timestamp") >= 5,
    ]
    features = F.array(
        F.log(F.count("*")),
        F.avg(log_size),
        F.stddev_pop(log_size),
        F.avg(F.log1p(F.abs("price"))),
        F.avg(hour),
        F.stddev_pop(hour),
        *(F.avg(indicator.cast("double")) for indicator in indicators),
    )
    complete_df = parsed_df.dropna(subset=["user_id", "timestamp", "quantity", "price"])
    return complete_df.groupBy("user_id").agg(features.alias("behaviour"))


def predict_tiers(parsed_df: DataFrame, users: DataFrame) -> DataFrame:
    """Return the predicted tier, its probability and the recorded tier for each trading user.

    A multinomial logistic regression is fitted on users in the ``train`` split only.
    """
    split = first_matching_label(
        {
            "unlabelled": F.isnull("known_tier"),
            "test": F.col("user_id") % HOLDOUT_MODULUS == 0,
            "train": F.lit(True),
        }
    )
    labelled = build_behaviour_features(parsed_df).join(
        get_recorded_tiers(users), "user_id", "left"
    )
    tiers, scored = _predict_tier_probabilities(
        checkpoint(labelled.withColumn("data_split", split))
    )
    confidence = F.array_max("chances")
    predicted_tier = F.element_at(
        F.lit(tiers), F.array_position("chances", confidence).cast("int")
    )
    return scored.select(
        "user_id",
        "known_tier",
        "data_split",
        predicted_tier.alias("predicted_tier"),
        confidence.alias("confidence"),
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of test users and the prediction accuracy on them."""
    is_correct = (F.col("predicted_tier") == F.col("known_tier")).cast("double")
    return predictions.where(F.col("data_split") == "test").agg(
        F.count("*").alias("test_users"), F.avg(is_correct).alias("accuracy")
    )


def _predict_tier_probabilities(clients: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the tier labels and the clients with per-tier probabilities in ``chances``."""
    clients = clients.withColumn("features", array_to_vector("behaviour"))
    train_df = clients.where(F.col("data_split") == "train")
    tiers = sorted(
        row.known_tier for row in train_df.select("known_tier").distinct().collect()
    )
    if len(tiers) < 2:
        # Too few classes to train: predict the only known tier, or a uniform distribution if none.
        tiers = tiers or sorted(TIERS)
        return tiers, clients.withColumn(
            "chances", F.lit([1 / len(tiers)] * len(tiers))
        )
    label = F.array_position(F.lit(tiers), F.col("known_tier")) - 1
    classifier = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=50, tol=1e-3
    )
    model = classifier.fit(train_df.withColumn("label", label))
    return tiers, model.transform(clients).withColumn(
        "chances", vector_to_array("probability")
    )

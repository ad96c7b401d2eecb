"""Helpers for sampling and splitting labelled training data for the classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, fold: int, folds: int) -> Column:
    """Return whether ``crc32(key as string) % folds`` equals ``fold``. False for null keys."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``draw``, ``text`` and ``label`` for documents of at most ``max_rows`` labelled keys.

    The keys with the smallest hashes (``draw``) are selected, so the sample does not depend on
    partitioning. Labels other than 0 and 1 are ignored, and a key with both is labelled 1.
    """
    sampled_labels_df = (
        labels.select(
            F.col(key).alias("key"), F.col(label).try_cast("int").alias("label")
        )
        .where(F.col("key").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("key"))
        .orderBy("draw", "key")
        .limit(max_rows)
    )
    texts_df = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts_df.join(F.broadcast(sampled_labels_df), "key").select(
        "draw", "text", "label"
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with an overflow-safe sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))

"""Document quality classifier using an additive model over language-agnostic text statistics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import ragged
from tradeloom.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from tradeloom.llm.execution import Columns, annotate_documents
from tradeloom.llm.repetition import count_repeated_words, compute_longest_repeats
from tradeloom.llm.texts import CharClass, TextBatch
from tradeloom.llm.training import sample_labelled_documents

FEATURES = (
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "recurring_word_share",
    "doubled_word_share",
    "repeated_phrase_share",
    "words_per_line",
    "repeated_line_share",
    *(f"{char_class.name.lower()}_share" for char_class in CharClass),
)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    boosting: BoostingParams = BoostingParams(),
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Train a quality model on at most ``max_rows`` labelled documents, sampled by key hash.

    Features are extracted on the executors, so the driver collects ``FEATURES`` rather than text.
    Null labels are ignored and duplicate keys count once. With no training examples, the model
    scores every text as 0.5.
    """

    def extract_features(texts: TextBatch) -> Columns:
        offsets = np.arange(len(texts) + 1) * len(FEATURES)
        return {"features": ragged.to_list_array(features(texts).ravel(), offsets)}

    sample = sample_labelled_documents(documents, labels, label, max_rows, key, text)
    examples = (
        annotate_documents(sample, "text", extract_features, "features array<double>")
        .groupBy("draw", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    feature_values = examples["features"].combine_chunks().flatten().to_numpy()
    targets = examples["label"].to_numpy()
    return fit_additive_model(
        feature_values.reshape(-1, len(FEATURES)), targets, boosting
    )


def score_quality(
    documents: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability (0 to 1) that the text is high quality.

    Null or empty texts are scored with all features set to 0. Duplicate rows get the same score.
    """

    def score_batch(texts: TextBatch) -> Columns:
        return {"score": model.probabilities(features(texts))}

    return annotate_documents(documents, text, score_batch, "score double")


def features(texts: TextBatch) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Character class shares use UTF-8 byte counts."""
    words = texts.words()
    repeat_lengths = compute_longest_repeats(words)
    num_lines, num_repeated_lines = texts.count_lines()
    is_consecutive_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    word_count = np.maximum(words.counts, 1)
    line_count = np.maximum(num_lines, 1)
    byte_count = np.maximum(np.diff(texts.bounds), 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return ragged.sum_rows(values, words.bounds) / word_count

    feature_values = {
        "words": words.counts,
        "mean_word_length": mean_per_word(words.lengths),
        "short_word_share": mean_per_word(words.lengths <= 3),
        "long_word_share": mean_per_word(words.lengths >= 20),
        "recurring_word_share": mean_per_word(repeat_lengths > 0),
        "doubled_word_share": mean_per_word(is_consecutive_repeat),
        "repeated_phrase_share": count_repeated_words(repeat_lengths, words, 3)
        / word_count,
        "words_per_line": words.counts / line_count,
        "repeated_line_share": num_repeated_lines / line_count,
        **{
            f"{char_class.name.lower()}_share": texts.count_bytes(char_class)
            / byte_count
            for char_class in CharClass
        },
    }
    return np.column_stack([feature_values[name] for name in FEATURES])

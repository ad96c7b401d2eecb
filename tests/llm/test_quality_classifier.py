"""Tests for the additive model and the quality classifier built on it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_text_batch, make_documents_df, generate_text
from tradeloom.llm.additive_model import BoostingParams, fit_additive_model
from tradeloom.llm.quality_classifier import (
    FEATURES,
    features,
    fit_quality,
    score_quality,
)
from tradeloom.llm.queries import quality_scores
from tradeloom.llm.training import sample_labelled_documents, logistic
from tradeloom.sources.inputs import read_table


def test_additive_model_fits_nonlinear_function():
    rng = np.random.default_rng(1)
    values = rng.uniform(-3, 3, (30_000, 2))
    true_probs = logistic(2 * np.sin(2 * values[:, 0]))
    model = fit_additive_model(
        values, (rng.random(len(true_probs)) < true_probs).astype(int)
    )
    assert np.abs(model.probabilities(values) - true_probs).mean() < 0.04


def test_xor_requires_pairwise_interaction():
    values = np.random.default_rng(2).normal(size=(6000, 4))
    labels = ((values[:, 1] > 0) ^ (values[:, 3] > 0)).astype(int)
    accuracy = {}
    for num_pairs in (0, 1):
        model = fit_additive_model(
            values[:4000], labels[:4000], BoostingParams(pairs=num_pairs)
        )
        accuracy[num_pairs] = np.mean(
            (model.probabilities(values[4000:]) > 0.5) == labels[4000:]
        )
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95
    assert model.terms[-1].features == (1, 3)


def test_extracts_features_from_short_and_empty_texts():
    text_features, empty_features = features(
        make_text_batch(["Go Go 7#!\nGo Go 7#!", ""])
    )
    expected = {
        "words": 6,
        "mean_word_length": 14 / 6,
        "doubled_word_share": 2 / 6,
        "repeated_phrase_share": 1,
        "words_per_line": 3,
        "repeated_line_share": 0.5,
        "capital_share": 4 / 19,
        "symbol_share": 2 / 19,
    }
    assert {
        name: text_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_features.any()


def test_sampling_is_bounded_deterministic_and_skips_invalid_labels(spark):
    documents_df = make_documents_df(
        spark, [generate_text(seed, 3) for seed in range(40)]
    )
    rows = [(doc_id, 0) for doc_id in range(30)] + [
        (0, 1),
        (30, None),
        (31, 2),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    full_sample = sorted(
        sample_labelled_documents(
            documents_df, labels_df, "quality", max_rows=100
        ).collect()
    )
    assert (len(full_sample), sum(row.label for row in full_sample)) == (30, 1)
    limited_df = sample_labelled_documents(
        documents_df, labels_df.repartition(3), "quality", max_rows=10
    )
    assert sorted(limited_df.collect()) == full_sample[:10]


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(0, 1), (1, 1), (1, 1)], 2.5 / 3)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, rows, score):
    documents_df = make_documents_df(spark, [None, "text"])
    model = fit_quality(
        documents_df, spark.createDataFrame(rows, "doc_id long, quality int")
    )
    assert score_quality(documents_df, model).first().score == pytest.approx(score)


def test_classifies_held_out_documents(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    predictions_df = (
        quality_scores(spark, large_dir).where("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(
        predictions_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.05

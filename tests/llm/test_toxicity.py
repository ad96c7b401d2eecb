"""Test the toxicity model and check segment search against brute force. Toxic terms are made up."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, collect_sorted_by_doc_id, generate_text
from tradeloom.llm import ragged
from tradeloom.llm.queries import toxicity_scores
from tradeloom.llm.segments import ExtremeValueLaw, find_maximal_segments
from tradeloom.llm.toxicity import fit_toxicity, score_toxicity
from tradeloom.sources.inputs import read_table

TOXIC_TERMS = ["zorblax", "quux", "grümp"]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    endpoints = combinations(range(start, end + 1), 2)
    spans = [(low, high, sum(scores[low:high])) for low, high in endpoints]
    best = max(spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0))
    if best[2] <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, best[0]),
        best,
        *reference_maximal_segments(scores, best[1], end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.integers(-6, 5), max_size=25), max_size=4))
def test_maximal_segments_match_brute_force(rows):
    scores = sum(rows, [])
    offsets = ragged.lengths_to_offsets([len(row) for row in rows])
    actual = find_maximal_segments(np.array(scores, int), offsets)
    expected = [
        reference_maximal_segments(scores, *offsets[row : row + 2])
        for row in range(len(rows))
    ]
    assert list(zip(actual.starts, actual.ends, actual.scores, strict=True)) == sum(
        expected, []
    )
    assert np.diff(actual.bounds).tolist() == list(map(len, expected))


def test_p_values_are_calibrated_under_null_hypothesis():
    rng = np.random.default_rng(1)
    scores_by_text = [rng.exponential(2.0, rng.poisson(5)) for _ in range(4000)]
    distribution = ExtremeValueLaw.fit(
        np.concatenate(scores_by_text), elements=4000 * 500
    )
    max_scores = np.array([scores.max(initial=0) for scores in scores_by_text])
    assert np.mean(
        np.exp(-distribution.surprise(max_scores, 500)) < 0.05
    ) == pytest.approx(0.05, abs=0.015)
    assert np.isfinite(distribution.surprise(np.array([1e9]), 500)).all()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    toxic_texts = [
        f"{generate_text(seed)} {' '.join(rng.sample(TOXIC_TERMS, 2))}"
        for seed in range(60)
    ]
    duplicate_texts = ["a bystander called zorblax and quux"] * 200
    clean_texts = [generate_text(seed) for seed in range(100, 500)]
    texts = toxic_texts + duplicate_texts + clean_texts
    labels = [(doc_id, int(doc_id < 260)) for doc_id in range(len(texts))] + [(0, None)]
    return fit_toxicity(
        make_documents_df(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_detects_toxic_passages_at_any_position(spark, model):
    first, last = "Grümp, you ZORBLAX", "quux quux"
    text = (
        f"{generate_text(900, 50, 'fr')} {first}! {generate_text(901, 20_000)} {last}"
    )
    texts = [text, generate_text(902, 20_000), "a bystander called", None]
    toxic_row, *clean_rows = collect_sorted_by_doc_id(
        score_toxicity(make_documents_df(spark, texts), model)
    )
    assert [text[passage.start : passage.end] for passage in toxic_row.passages] == [
        first,
        last,
    ]
    assert toxic_row.score > 0.9
    assert all(row.score < 0.05 and not row.passages for row in clean_rows)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    documents_df = make_documents_df(spark, [None, "zorblax"])
    baseline_model = fit_toxicity(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert all(
        row.score < 0.2
        for row in score_toxicity(documents_df, baseline_model).collect()
    )


def test_classifies_held_out_documents(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    predictions_df = (
        toxicity_scores(spark, large_dir).where("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(
        predictions_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02

"""Test PPM code lengths against a reference implementation, and the resulting predictions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_text_batch,
    make_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
)
from tradeloom.llm.language_id import fit_languages, identify_languages
from tradeloom.llm.queries import document_languages
from tradeloom.sources.inputs import read_table

SCHEMA = "text string, lang string"


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def get_context_byte_pairs(string: str) -> list[tuple[bytes, int]]:
        padded = b"\xff" * order + string.encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total_count = len(counts) + sum(
                counts[symbol] for symbol in counts.keys() - excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total_count)
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    training_texts = [generate_text(1), generate_text(2, language="fr"), "ab", "ab", ""]
    model = fit_languages(
        spark.createDataFrame([(text, "xx") for text in training_texts], SCHEMA), order
    )
    texts = [
        generate_text(1),
        "",
        generate_text(3).upper(),
        "a",
        generate_text(4, language="ru"),
    ]
    expected = [reference_code_length(training_texts, text, order) for text in texts]
    assert model.code_lengths(make_text_batch(texts))[0] == pytest.approx(expected)


def test_keeps_only_confident_matches_to_known_languages(spark):
    rows = [
        (generate_text(seed, 300, lang), lang)
        for seed in range(9)
        for lang in ("en", "fr")
    ]
    incomplete_rows = [(generate_text(1, 300, "ru"), None), (None, "en"), (None, "zz")]
    model = fit_languages(spark.createDataFrame(rows + incomplete_rows, SCHEMA))
    assert list(model.trees) == ["en", "fr"]
    mostly_french = generate_text(20, 500) + " " + generate_text(21, 5000, "fr")
    texts = [
        generate_text(22, 9),
        mostly_french,
        None,
        "12 + 3!",
        generate_text(23, 50, "ru"),
    ]
    predictions = collect_sorted_by_doc_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert [row.lang_pred for row in predictions[:4]] == ["en", "fr", "und", "und"]
    assert [row.kept for row in predictions] == [True, True, False, False, False]
    assert [row.score for row in predictions[:4]] == pytest.approx([1, 1, 0, 0])


def test_pruned_model_preserves_rare_language_and_probability_mass(spark):
    rows = [(generate_text(1, 2000), "en")] * 50 + [(generate_text(2, 40, "fr"), "fr")]
    training_df = spark.createDataFrame(rows, SCHEMA)
    full_model = fit_languages(training_df)
    pruned_model = fit_languages(training_df, max_grams=600)
    texts = [generate_text(3), generate_text(4, language="fr")]
    predictions = collect_sorted_by_doc_id(
        identify_languages(make_documents_df(spark, texts), pruned_model)
    )
    assert [(row.lang_pred, row.kept) for row in predictions] == [
        ("en", True),
        ("fr", True),
    ]
    assert (
        pruned_model.code_lengths(make_text_batch(texts))[0, 0]
        > full_model.code_lengths(make_text_batch(texts))[0, 0]
    )
    for context in (b" th", b"ing", b"eau", b"???"):
        candidate_ngrams = int.from_bytes(context) << 8 | np.arange(256)
        for tree in pruned_model.trees.values():
            assert np.exp2(-tree.code_lengths(candidate_ngrams)).sum() == pytest.approx(
                1
            )
    with pytest.raises(ValueError, match="too few for 2 languages"):
        fit_languages(training_df, max_grams=511)


def test_tied_prediction_breaks_alphabetically_and_is_rejected(spark):
    ambiguous_df = spark.createDataFrame([("same", "yy"), ("same", "xx")], SCHEMA)
    prediction = identify_languages(ambiguous_df, fit_languages(ambiguous_df)).first()
    assert (prediction.lang_pred, prediction.score, prediction.kept) == (
        "xx",
        0.5,
        False,
    )


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(spark.createDataFrame([], SCHEMA))
    assert (
        identify_languages(make_documents_df(spark, ["text"]), model).first().lang_pred
        == "und"
    )


def test_held_out_accuracy_exceeds_99_percent(spark, large_dir):
    labels = read_table(spark, large_dir, "documents").select("doc_id", "lang")
    predictions = (
        document_languages(spark, large_dir).where("held_out").join(labels, "doc_id")
    )
    assert (
        predictions.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.99
    )

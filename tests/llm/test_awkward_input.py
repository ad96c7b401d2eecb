"""Test how row-wise operators handle nulls, duplicates, column name collisions and empty input."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, collect_sorted_by_doc_id, generate_text
from tradeloom.llm.execution import annotate_documents, filter_documents, slice_by_size
from tradeloom.llm.fingerprints import add_fingerprints
from tradeloom.llm.language_id import fit_languages, identify_languages
from tradeloom.llm.piece_codec import round_trip_pieces
from tradeloom.llm.quality_classifier import fit_quality, score_quality
from tradeloom.llm.queries import WORD_TOKENIZER, tokenizer_path
from tradeloom.llm.repetition import check_repetition
from tradeloom.llm.token_counts import count_tokens
from tradeloom.llm.tokenizing import tokenize
from tradeloom.llm.toxicity import fit_toxicity, score_toxicity
from tradeloom.sources.inputs import read_table

RESULT_COLUMNS = {
    "tokenize": "token_ids",
    "quality": "score",
    "pieces": "n_tokens",
    "toxicity": "score",
    "language": "lang_pred",
    "repetition": "kept",
    "fingerprint": "fingerprint",
    "count": "n_tokens",
}


@pytest.fixture(scope="module")
def operators(spark, small_dir, sample_documents, piece_model) -> dict:
    labels = read_table(spark, small_dir, "labels")
    quality_model, toxicity_model = (
        fit(sample_documents, labels) for fit in (fit_quality, fit_toxicity)
    )
    language_model = fit_languages(sample_documents)
    return {
        "tokenize": lambda df: tokenize(df, tokenizer_path(WORD_TOKENIZER), end_id=1),
        "quality": lambda df: score_quality(df, quality_model),
        "pieces": lambda df: round_trip_pieces(df, piece_model),
        "toxicity": lambda df: score_toxicity(df, toxicity_model),
        "language": lambda df: identify_languages(df, language_model),
        "repetition": check_repetition,
        "fingerprint": add_fingerprints,
        "count": lambda df: count_tokens(df, piece_model),
    }


@pytest.mark.parametrize(("name", "result"), RESULT_COLUMNS.items())
def test_operators_handle_edge_case_rows(spark, operators, name, result):
    # The invalid UTF-8 bytes are synthetic test data.
    texts = [
        None,
        b"",
        b"same",
        b"same",
        b"bad \xff",
        "bad �".encode(),
        b"far too " * 300_000,
    ]
    df = spark.createDataFrame(
        list(enumerate(texts)), "`row.no` int, text binary"
    ).coalesce(1)
    extra_columns = {
        "doc_id": F.lit(None).cast("long"),
        result.upper(): F.lit("stale"),
        "row": F.lit(7),
    }
    df = df.withColumns({"text": F.col("text").cast("string"), **extra_columns})

    output_df = operators[name](df)
    assert [column.lower() for column in output_df.columns].count(result) == 1
    actual = output_df.orderBy("`row.no`").drop("row.no", "text").collect()
    assert [row["row"] for row in actual] == [7] * len(texts)
    assert actual[0:6:2] == actual[1:6:2]
    assert all(row[result] not in (None, "stale") for row in actual)

    empty_df = operators[name](df.where("`row.no` < 0"))
    assert (empty_df.collect(), empty_df.dtypes) == ([], output_df.dtypes)


def test_filter_runs_operator_once_and_preserves_colliding_columns(spark, capsys):
    df = make_documents_df(spark, [generate_text(1), "short"]).withColumn(
        "kept", F.lit("mine")
    )
    filtered_df = filter_documents(df, check_repetition)
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert filtered_df.collect() == [(0, generate_text(1), "mine")]


def test_task_retry_produces_same_result(spark):
    def fail_on_first_attempt(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return {"words": texts.words().counts}

    word_counts_df = annotate_documents(
        make_documents_df(spark, ["a b", "c"]),
        "text",
        fail_on_first_attempt,
        "words long",
    )
    assert [row.words for row in collect_sorted_by_doc_id(word_counts_df)] == [2, 1]


def test_slice_by_size_bounds_slices_and_preserves_rows():
    strings = pa.array(["x" * size for size in (3, 3, 50, 0, 4, 4, 4, 1)])
    chunks = [
        chunk.to_pylist()
        for chunk in slice_by_size(strings, pc.binary_length(strings), limit=10)
    ]
    assert sum(chunks, []) == strings.to_pylist()
    assert all(len("".join(chunk[1:])) < 10 for chunk in chunks)

"""End-to-end tests for the corpus pipeline."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_filters_expected_documents(spark):
    clean = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["en", "fr"] * 8)
    ]
    clean += [(20, generate_text(20, 9000), None)]
    wrong_language = [
        (30, None, "en"),
        (31, "1 2 3 " * 50, "en"),
        (32, generate_text(32, 90, "ru"), None),
    ]
    low_quality = [
        (40, generate_text(40, 20), "en"),
        (41, " ".join([generate_text(41, 30)] * 5), "en"),
    ]
    duplicates = [(50, clean[0][1], "en"), (51, clean[1][1] + " ment", "fr"), clean[3]]
    rows = [
        (*row, None, None) for row in clean + wrong_language + low_quality + duplicates
    ]
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "kept", F.lit("mine")
    )

    expected_by_stage = [clean + low_quality + duplicates, clean + duplicates, clean]
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(filter_stages, expected_by_stage, strict=True):
        actual = stage(spark, documents_df, "").collect()
        assert sorted(actual) == sorted((*row, None, None, "mine") for row in expected)
        documents_df = spark.createDataFrame(actual, documents_df.schema)
    first_pieces = packing_stage(spark, documents_df, "").where("piece = 0").collect()
    assert sorted(row.doc_id for row in first_pieces) == [row[0] for row in clean]


def test_packs_most_sample_documents_without_duplicates(
    spark, small_dir, sample_documents
):
    packed_df = corpus_pipeline.run(spark, small_dir).where("piece = 0")
    texts = [row.text for row in packed_df.join(sample_documents, "doc_id").collect()]
    assert len(texts) == len(set(texts)) > 0.7 * sample_documents.count()


def test_empty_input_returns_empty_packing_plan(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    plan_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (plan_df.count(), plan_df.columns[-2:]) == (0, ["sequence_id", "offset"])

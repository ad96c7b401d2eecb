"""Four-stage pipeline that turns raw documents into a packing manifest for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet to shared storage, so it survives executor loss, and read back for
the next stage. The first three stages preserve their input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.llm.execution import filter_documents
from tradeloom.llm.language_id import fit_languages, identify_languages
from tradeloom.llm.near_duplicates import drop_near_duplicates
from tradeloom.llm.queries import held_out, build_packing_manifest
from tradeloom.llm.repetition import check_repetition
from tradeloom.session import make_scratch_path
from tradeloom.sources.inputs import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a known language.

    The model is trained on rows with a ``lang`` label. Unlabeled and duplicate rows are classified
    by their text like any other row. If no row is labeled, the result is empty.
    """
    model = fit_languages(docs.where(~held_out()))
    return filter_documents(docs, lambda df: identify_languages(df, model))


def keep_varied_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short or too repetitive. Rows are evaluated independently."""
    return filter_documents(docs, check_repetition)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each near-duplicate cluster, and all rows with a null ID."""
    return drop_near_duplicates(docs)


def plan_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document piece to a sequence. A null or empty text becomes one EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_varied_texts),
    ("near_dedup", keep_one_of_each),
    ("packing", plan_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Empty input produces an empty manifest."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

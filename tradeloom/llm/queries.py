"""Corpus operators with production settings, exposed as ``(spark, data_dir)`` query functions.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang) and ``labels.parquet`` (doc_id,
quality, toxic). Tokenizer files are read from the directory set in ``TOKENIZER_DIR``. Classifiers
are trained on 75% of the documents, and the rest are flagged as ``held_out`` for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.language_id import fit_languages, identify_languages
from tradeloom.llm.near_duplicates import find_near_duplicates
from tradeloom.llm.packing import SequenceCapacity, pack_pieces
from tradeloom.llm.piece_codec import round_trip_pieces
from tradeloom.llm.quality_classifier import fit_quality, score_quality
from tradeloom.llm.repetition import check_repetition
from tradeloom.llm.token_counts import count_tokens
from tradeloom.llm.tokenizing import split_into_pieces, tokenize
from tradeloom.llm.toxicity import fit_toxicity, score_toxicity
from tradeloom.llm.training import in_fold
from tradeloom.sources.inputs import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. It only needs to be accessible from the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def held_out() -> Column:
    """Return a boolean column flagging the 25% of documents excluded from classifier training."""
    return in_fold("doc_id", fold=2, folds=4).alias("held_out")


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, replacing its token IDs with a checksum."""
    tokenized = tokenize(documents, tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID)
    pieces = split_into_pieces(tokenized, CONTEXT_TOKENS)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksummed, SequenceCapacity(tokens=CONTEXT_TOKENS))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 4,096 tokens as possible."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(
        documents, read_table(spark, data_dir, "labels").where(~held_out())
    )
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", held_out(), "score", _predicted_label(QUALITY_THRESHOLD)
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token IDs and decoded text."""
    round_tripped = round_trip_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )
    return round_tripped.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 75% Jaccard similarity on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("n_rows")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels, score every document and count toxic passages."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out())
    )
    passage_count = F.size("passages").alias("n_passages")
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
        passage_count,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_languages(documents.where(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "bits_per_byte", "kept"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for every document and flag whether it should be kept."""
    return check_repetition(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "longest_repeat",
        "covered_fraction",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")

"""Fixtures for the tokenizers and the sample corpus."""

import pytest
import sentencepiece
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tradeloom.llm.piece_vocabulary import PieceVocabulary
from tradeloom.llm.queries import PIECE_MODEL, tokenizer_path
from tradeloom.sources.inputs import read_table


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def piece_library(piece_model) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="session")
def vocabulary(piece_model) -> PieceVocabulary:
    return PieceVocabulary.load(piece_model)


@pytest.fixture(scope="session")
def sample_documents(spark, small_dir) -> DataFrame:
    return read_table(spark, small_dir, "documents")


@pytest.fixture(scope="session")
def mixed_texts(sample_documents) -> list[str | None]:
    """Return the edge-case texts, one very long text and the sample corpus."""
    return [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(row.text for row in sample_documents.collect()),
    ]


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")

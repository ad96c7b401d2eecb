"""Test the columns that the built-in corpus queries derive from their operators."""

import struct
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, collect_sorted_by_doc_id
from tradeloom.llm import queries
from tradeloom.sources.inputs import read_table

TEXTS = [None, "▁é 🙂", "a " * 4095 + "a", "a " * 4096 + "a"]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    make_documents_df(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_digests_match_sentencepiece_ids_and_decoded_text(
    spark, data_dir, piece_library
):
    for row, text in zip(
        collect_sorted_by_doc_id(queries.piece_round_trips(spark, data_dir)),
        TEXTS,
        strict=True,
    ):
        ids = piece_library.encode(text or "", add_bos=True, add_eos=True)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            piece_library.decode(ids).encode(),
        )
        assert row[1:] == (
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        )


def test_text_at_exact_context_length_is_not_over_limit(spark, data_dir):
    empty, _, at_limit, over_limit = collect_sorted_by_doc_id(
        queries.document_token_counts(spark, data_dir)
    )
    assert [empty, at_limit, over_limit] == [
        (0, 0, 0, False),
        (2, 8191, 4096, False),
        (3, 8193, 4097, True),
    ]


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.document_languages],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_dir, sample_documents, tmp_path, query
):
    def override_held_out_labels(column: str, value: object) -> dict:
        return {column: F.when(queries.held_out(), value).otherwise(F.col(column))}

    labels = read_table(spark, small_dir, "labels")
    tables = {
        "documents": sample_documents.withColumns(
            override_held_out_labels("lang", "xx")
        ),
        "labels": labels.withColumns(
            override_held_out_labels("quality", 0)
            | override_held_out_labels("toxic", 1)
        ),
    }
    for name, df in tables.items():
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    actual = collect_sorted_by_doc_id(query(spark, str(tmp_path)))
    assert actual == collect_sorted_by_doc_id(query(spark, small_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )

"""Test tokenization, document splitting and sequence packing."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_batch, make_documents_df
from tradeloom.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    compute_resource_demands,
    pack_pieces,
)
from tradeloom.llm.queries import WORD_TOKENIZER, build_packing_manifest, tokenizer_path
from tradeloom.llm.tokenizing import BatchTokenizer, split_into_pieces

RULES = ["residual_norm", "dot_product"]


def get_sequence_lengths(placements: list) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    return list(sequence_lengths.values())


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request) -> tuple[BatchTokenizer, Tokenizer]:
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return BatchTokenizer(reference_tokenizer.to_str()), reference_tokenizer


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.text("aSJ't.,! \n\xa0̌1") | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_token_ids_match_reference_tokenizer(tokenizers, texts):
    batch_tokenizer, reference_tokenizer = tokenizers
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, offsets = batch_tokenizer.encode(make_text_batch(texts))
    assert (ids.tolist(), np.diff(offsets).tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_manifest_covers_every_token_once_in_nearly_full_sequences(spark, mixed_texts):
    texts = [*mixed_texts, "a " * 4095, "a " * 4096]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )

    placements = build_packing_manifest(make_documents_df(spark, texts)).collect()
    assert sorted(row[:5] for row in placements) == expected
    sequence_lengths = get_sequence_lengths(placements)
    assert max(sequence_lengths) <= 4096
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1


@pytest.mark.parametrize("rule", RULES)
@given(st.lists(st.integers(0, 7), min_size=1), st.integers(1, 5), st.integers(49, 120))
def test_sequences_respect_capacity_and_cannot_be_merged(
    rule, lengths, max_pieces, max_attention
):
    capacity, lengths = SequenceCapacity(12, max_pieces, max_attention), np.array(
        lengths
    )
    sequence_ids, _ = pack_best_fit(lengths, capacity, rule)
    loads = [
        compute_resource_demands(lengths)[sequence_ids == sequence_id].sum(axis=0)
        for sequence_id in set(sequence_ids)
    ]
    assert all((load <= capacity.vector()).all() for load in loads)
    for i, load in enumerate(loads):
        assert all((load + other > capacity.vector()).any() for other in loads[:i])


@pytest.mark.parametrize("rule", RULES)
def test_most_constrained_dimension_determines_placement(rule):
    # The last piece fits in both [9] and [4, 4]; the former is fuller only by token count.
    lengths = np.array([9, 4, 4, 1])
    assert pack_best_fit(lengths, SequenceCapacity(10, 100), rule)[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    lengths_with_zeros = np.append(lengths, [0] * 20)
    assert pack_best_fit(lengths_with_zeros, SequenceCapacity(10, 3), rule)[0][
        :4
    ].tolist() == [0, 1, 1, 1]


def test_packs_all_duplicate_and_null_rows_across_shards(spark):
    rows = [(1, 0, 3, "stale")] * 300 + [
        (None, None, None, None),
        (None, 0, 10, "stale"),
    ]
    pieces = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, offset string"
    )
    placements = pack_pieces(
        pieces, SequenceCapacity(tokens=12), shard_size=50
    ).collect()
    assert len(placements) == len(rows)
    sequence_lengths = get_sequence_lengths(placements)
    assert max(sequence_lengths) == 12 and len(sequence_lengths) <= 76 + 7
    assert pack_pieces(pieces.limit(0)).collect() == []


def test_rejects_piece_exceeding_capacity(spark):
    pieces = spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long")
    with pytest.raises(ValueError, match="do not all fit"):
        pack_pieces(pieces, SequenceCapacity(tokens=10, attention=80))


def test_assemble_sequences_concatenates_piece_token_ids(spark):
    documents = [(1, [1, 2, 3, 4, 5]), (2, [6, 7, 8]), (3, [])]
    rows = [(doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in documents]
    pieces = split_into_pieces(
        spark.createDataFrame(rows, "doc_id long, token_ids binary"), 4
    )
    sequences = assemble_sequences(
        pack_pieces(pieces, SequenceCapacity(tokens=4))
    ).collect()
    actual = [
        (np.frombuffer(row.token_ids, "<u4").tolist(), row.piece_lengths)
        for row in sequences
    ]
    assert sorted(actual) == [([1, 2, 3, 4], [4]), ([6, 7, 8, 5], [3, 1])]

"""Test encoding, decoding and token counting against the SentencePiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents_df,
    collect_sorted_by_doc_id,
)
from tradeloom.llm.piece_codec import (
    BacktrackingEncoder,
    Decoder,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from tradeloom.llm.token_counts import TokenCounter, compose_prefixes, count_tokens


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def encoder(vocabulary) -> BacktrackingEncoder:
    return BacktrackingEncoder(vocabulary)


@pytest.fixture(scope="module")
def counter(vocabulary) -> TokenCounter:
    return TokenCounter(vocabulary, chunk_size=32)


@pytest.fixture(scope="module")
def glued_pieces(vocabulary) -> list[str]:
    """Concatenate all vocabulary pieces in random groups, so the longest match is often wrong."""
    pieces = random.Random(1).sample(list(vocabulary.ids), len(vocabulary.ids))
    groups = [pieces[start : start + 4] for start in range(0, len(pieces), 4)]
    return [
        group[0] + "".join(piece.lstrip(" ") for piece in group[1:]) for group in groups
    ]


def test_round_trip_matches_sentencepiece(
    spark, mixed_texts, piece_model, piece_library
):
    rows = collect_sorted_by_doc_id(
        round_trip_pieces(make_documents_df(spark, mixed_texts), piece_model)
    )
    for row, text in zip(rows, mixed_texts, strict=True):
        ids = piece_library.encode(text or "", add_bos=True, add_eos=True)
        assert (unpack_token_ids(row.token_ids), row.n_tokens) == (ids, len(ids))
        assert row.decoded == piece_library.decode(ids)


def test_encode_and_decode_as_separate_steps(spark, piece_model):
    encoded_df = encode_pieces(
        make_documents_df(spark, [None, " ö  🙂"]), piece_model, add_ends=False
    )
    first, second = collect_sorted_by_doc_id(decode_pieces(encoded_df, piece_model))
    assert (first.token_ids, first.decoded, second.decoded) == (b"", "", " ö  🙂")
    null_ids_df = spark.createDataFrame([(None,)], "token_ids binary")
    assert decode_pieces(null_ids_df, piece_model).first().decoded == ""


def test_backtracking_recovers_from_wrong_greedy_matches(
    encoder, glued_pieces, piece_library
):
    texts = glued_pieces + [
        " " * size + suffix for size in range(70) for suffix in ("", "the", "\n")
    ]
    ids, offsets = encoder.encode(make_text_batch(texts), add_ends=False)
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == piece_library.encode(texts)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text(" ▁ae.-=\nthinrs")), st.booleans())
def test_arbitrary_text_ids_and_counts_match_sentencepiece(
    encoder, counter, piece_library, texts, add_ends
):
    expected = [
        piece_library.encode(text, add_bos=add_ends, add_eos=add_ends) for text in texts
    ]
    assert encoder.encode(make_text_batch(texts), add_ends)[0].tolist() == sum(
        expected, []
    )
    assert counter.count(make_text_batch(texts)).tolist() == [
        len(ids) - 2 * add_ends for ids in expected
    ]


def test_decoding_random_ids_matches_sentencepiece(vocabulary, piece_library):
    rng = random.Random(2)
    id_pool = [0, 1, 2, 259, 261, 28705, 35] * 30 + list(range(3, 600))
    rows = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(5000)]
    packed_ids = pa.array([np.array(ids, "<u4").tobytes() for ids in rows])
    assert Decoder(vocabulary).decode(packed_ids).to_pylist() == list(
        map(piece_library.decode, rows)
    )


def test_token_counts_match_sentencepiece(
    spark, mixed_texts, piece_model, piece_library
):
    rows = collect_sorted_by_doc_id(
        count_tokens(make_documents_df(spark, mixed_texts), piece_model)
    )
    texts = [text or "" for text in mixed_texts]
    assert [row.n_tokens for row in rows] == list(map(len, piece_library.encode(texts)))
    assert [row.n_bytes for row in rows] == [len(text.encode()) for text in texts]


@pytest.mark.parametrize("chunk_size", [32, 37, 256])
def test_token_counts_are_independent_of_chunk_size_and_cache_eviction(
    vocabulary, glued_pieces, piece_library, chunk_size
):
    evicting_counter = TokenCounter(vocabulary, chunk_size, max_transitions=0)
    periodic_texts = [
        prefix + unit * 900
        for prefix in ("", "xyz")
        for unit in (" ", "a", "=", "ab", "abc")
    ]
    for texts in (
        [text or "" for text in EDGE_CASE_TEXTS],
        periodic_texts,
        glued_pieces[chunk_size::20],
    ):
        expected = list(map(len, piece_library.encode(texts)))
        assert evicting_counter.count(make_text_batch(texts)).tolist() == expected


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(3)
    targets = rng.integers(0, 3, (37, 3))
    tokens = rng.integers(-2, 9, (37, 3))
    prefix_targets, prefix_counts = compose_prefixes(targets, tokens)
    slots, totals = np.arange(3), np.zeros(3, int)
    for chunk in range(37):
        slots, totals = targets[chunk, slots], totals + tokens[chunk, slots]
        assert (prefix_targets[chunk] == slots).all() and (
            prefix_counts[chunk] == totals
        ).all()

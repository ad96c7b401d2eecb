"""Test that the word cache returns the tokenizer's IDs regardless of cache state."""

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_text_batch
from tradeloom.llm import word_cache
from tradeloom.llm.word_cache import WordCache


def spell(words: list[str]) -> list[bytes]:
    """Tokenize words using Unicode code points as token IDs."""
    return [word.encode("utf-32-le") for word in words]


def round_trip_through_cache(cache: WordCache, text: str, encode=spell) -> str:
    words = make_text_batch([text]).words()
    ids, _ = cache.token_ids(words.vocabulary, words.codes, words.bounds, encode)
    return "".join(map(chr, ids))


def hash_by_length(words) -> np.ndarray:
    return np.array([len(word) % 3 for word in words], np.uint64)


@pytest.mark.parametrize("hash_all", [word_cache.hash_all, hash_by_length])
@settings(deadline=None)
@given(
    st.lists(st.text("abé ") | st.just("long" * 50)), st.sampled_from([0, 200, 1 << 20])
)
def test_token_ids_are_unaffected_by_hash_collisions_and_eviction(
    hash_all, texts, max_bytes
):
    cache = WordCache(max_bytes)
    with patch.object(word_cache, "hash_all", hash_all):
        assert [round_trip_through_cache(cache, text) for text in texts] == [
            text.replace(" ", "") for text in texts
        ]


def test_memory_stays_bounded_and_early_word_stays_cached():
    cache = WordCache(max_bytes=20_000)
    encoded_words = []

    def encode_and_record(words: list[str]) -> list[bytes]:
        encoded_words.extend(words)
        return spell(words)

    for batch in range(200):
        unique_words = " ".join(f"{batch}-{i}" for i in range(20))
        round_trip_through_cache(cache, f"the {unique_words}", encode_and_record)
        assert cache.nbytes < 22_000
    assert encoded_words.count("the") == 1

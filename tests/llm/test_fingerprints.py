"""Test Lempel-Ziv fingerprints against the exact Jaccard similarity of phrase sets."""

import pytest

from tests.llm.corpus import generate_text
from tradeloom.llm.fingerprints import (
    Parse,
    add_fingerprints,
    compute_fingerprints,
    fingerprint_similarity,
)


def phrases(text: str) -> set[str]:
    return Parse.blank(1).extended(text).phrases


def test_each_phrase_extends_an_earlier_one_by_a_character():
    assert phrases("aababcab") == {"a", "ab", "abc"}
    assert phrases("öööööö") == {"ö", "öö", "ööö"}
    assert phrases("") == set()


def test_reusing_common_prefix_does_not_change_fingerprints():
    text = generate_text(1, 400, "fr")
    texts = sorted(
        text[:size] + suffix
        for size in range(0, 2400, 97)
        for suffix in ("", "a", text)
    )
    assert list(compute_fingerprints(texts, 64)) == [
        next(compute_fingerprints([variant], 64)) for variant in texts
    ]


def test_fingerprint_similarity_approximates_phrase_jaccard_similarity(spark):
    text = generate_text(1, 600)
    candidates = [
        text,
        text[:3000] + generate_text(2, 150),
        generate_text(3, 600),
        generate_text(4, 600, "ru"),
        "",
    ]
    pairs = spark.createDataFrame(
        [(text, candidate) for candidate in candidates], "one string, other string"
    )
    fingerprints_df = add_fingerprints(
        pairs, coordinates=512, first="one", second="other"
    )
    actual = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity("first", "second")
        ).collect()
    ]
    base_phrases = phrases(text)
    expected = [
        len(base_phrases & phrases(candidate)) / len(base_phrases | phrases(candidate))
        for candidate in candidates
    ]
    assert actual == pytest.approx(expected, abs=0.07)
    assert (actual[0], actual[-1]) == (1.0, 0.0)
    assert actual == sorted(actual, reverse=True)


def test_suffix_of_long_text_changes_fingerprint(spark):
    text = generate_text(5, 40_000)
    df = spark.createDataFrame(
        [(text,), (text + generate_text(6, 4000, "ru"),)], "text string"
    )
    assert add_fingerprints(df).select("fingerprint").distinct().count() == 2


def test_similarity_is_null_for_null_fingerprint(spark):
    df = spark.createDataFrame([("0a0b0c0d", None)], "first string, second string")
    assert df.select(fingerprint_similarity("first", "second")).first()[0] is None

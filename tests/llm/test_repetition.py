"""Test the repetition rules against a brute-force reference implementation."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_text_batch,
    make_documents_df,
    collect_sorted_by_doc_id,
)
from tradeloom.llm.repetition import (
    RepetitionRules,
    check_repetition,
    compute_repetition_metrics,
)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    repeated_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {start + offset for start in repeated_starts for offset in range(n)}


def assert_repetition_metrics(actual: dict, text: str, passage_words: int) -> None:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    covered_words = [
        words[index]
        for index in sorted(find_repeated_ngram_positions(words, passage_words))
    ]
    expected = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_repeated_ngram_positions(words, 3)),
        "covered_fraction": len("".join(covered_words)) / max(len("".join(words)), 1),
    }
    assert {name: actual[name] for name in expected} == expected
    spans = [text[span["start"] : span["end"]] for span in actual["repeated_spans"]]
    assert split_words(" ".join(spans)) == covered_words
    longest_repeat = actual["longest_repeat"]
    assert not find_repeated_ngram_positions(words, longest_repeat + 1)
    assert longest_repeat == 0 or find_repeated_ngram_positions(words, longest_repeat)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(["a ", "a ", "é ", "#\n", "\n"]), max_size=40))
)
def test_repetitive_text_metrics_match_brute_force(word_lists):
    texts = ["".join(words) for words in word_lists]
    rows = pa.record_batch(
        compute_repetition_metrics(make_text_batch(texts), 2)
    ).to_pylist()
    for metrics, text in zip(rows, texts, strict=True):
        assert_repetition_metrics(metrics, text, 2)


def test_corpus_metrics_match_brute_force(spark, mixed_texts):
    rows = collect_sorted_by_doc_id(
        check_repetition(make_documents_df(spark, mixed_texts))
    )
    for row, text in zip(rows, mixed_texts, strict=True):
        assert_repetition_metrics(row.asDict(), text or "", 5)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )


def test_thresholds_are_inclusive(spark):
    def make_text(num_words: int, repeat_length: int) -> str:
        return " ".join(
            f"w{i:03}"
            for i in [*range(num_words - repeat_length), *range(repeat_length)]
        )

    cases = [
        (50, 0),
        (49, 0),
        (100, 20),
        (100, 21),
        (100, 25),
        (100, 26),
        (900, 30),
        (900, 31),
    ]
    documents_df = make_documents_df(spark, [make_text(*case) for case in cases])
    rows = collect_sorted_by_doc_id(
        check_repetition(documents_df, RepetitionRules(max_longest_repeat=30))
    )
    assert [row.doc_id for row in rows if row.base_failed] == [1, 5]
    assert [row.doc_id for row in rows if row.kept] == [0, 2, 6]

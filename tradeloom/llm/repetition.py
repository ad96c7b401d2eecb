"""Repetition-based quality filters, computed from a word-level suffix array.

Adjacent suffixes that share at least ``n`` words form a longest common prefix (LCP) interval,
which holds every occurrence of one repeated passage. The deepest interval containing a suffix
gives the longest repeat starting at that position. Repeats not contained in an earlier repeat are
maximal, and the union of their spans is the repeated part of the text.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import ragged
from tradeloom.llm.execution import Columns, annotate_documents
from tradeloom.llm.texts import CharClass, TextBatch, WordBatch

_BASE_WINDOW = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " longest_repeat long, covered_fraction double,"
    " repeated_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. All thresholds are inclusive.

    Attributes:
        min_words, max_repeat_percent: Base rules, applied to ``n_words`` and ``n_repeat_words``.
        min_repeat_words: Minimum length, in words, for a repeat to count as a repeated passage.
        max_covered_fraction: Maximum fraction of word characters covered by repeated passages.
        max_longest_repeat: Maximum length of a single repeat, in words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.4
    max_longest_repeat: int = 200


def check_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and the ``base_failed`` and ``kept`` flags to each document.

    Words are split on ASCII whitespace and compared case-sensitively. Repeats may overlap, and
    every occurrence counts, including the first. The metrics are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs at least twice;
    - ``longest_repeat``: length in words of the longest sequence that occurs at least twice;
    - ``repeated_spans``, ``covered_fraction``: code point spans and coverage of repeated passages.

    Null or empty texts get zero metrics and fail the base rules. Rows are evaluated independently,
    including duplicates. Existing columns with the same names are overwritten.
    """
    metrics_df = annotate_documents(
        documents,
        text,
        lambda texts: compute_repetition_metrics(texts, rules.min_repeat_words),
        _METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    coverage_ok = F.col("covered_fraction") <= rules.max_covered_fraction
    longest_repeat_ok = F.col("longest_repeat") <= rules.max_longest_repeat
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & coverage_ok & longest_repeat_ok,
        }
    )


def compute_repetition_metrics(texts: TextBatch, min_repeat_words: int) -> Columns:
    """Compute the repetition metrics for a batch of texts."""
    words = texts.words()
    repeat_lengths = compute_longest_repeats(words)
    starts, ends = find_repeated_spans(repeat_lengths, words, min_repeat_words)
    text_indices = words.owners[starts]
    span_offsets = np.searchsorted(starts, words.bounds)
    cumulative_chars = ragged.lengths_to_offsets(words.lengths)
    word_chars = np.diff(cumulative_chars[words.bounds])
    covered_chars = ragged.sum_rows(
        cumulative_chars[ends] - cumulative_chars[starts], span_offsets
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": texts.count_bytes(CharClass.SYMBOL),
        "n_dup_lines": texts.count_lines()[1],
        "n_repeat_words": count_repeated_words(repeat_lengths, words, _BASE_WINDOW),
        "longest_repeat": ragged.reduce_rows(np.maximum, repeat_lengths, words.bounds),
        "covered_fraction": covered_chars / np.maximum(word_chars, 1),
        "repeated_spans": ragged.to_struct_list_array(
            span_offsets,
            start=texts.char_offsets(text_indices, words.starts[starts]),
            end=texts.char_offsets(text_indices, words.ends[ends - 1]),
        ),
    }


def compute_longest_repeats(words: WordBatch) -> np.ndarray:
    """Return the length of the longest within-text repeat starting at each word."""
    # Give each text a disjoint alphabet and a unique terminator so the batch shares a suffix array.
    terminators = np.arange(len(words.counts)) << 32
    symbols = np.insert(
        words.owners << 32 | words.codes + 1, words.bounds[1:], terminators
    )
    suffix_array, ranks = build_suffix_array(symbols)
    lcp = np.pad(build_lcp_array(suffix_array, ranks), 1)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])[: len(symbols)]
    return repeat_lengths[np.arange(len(words.codes)) + words.owners]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the suffix ranks for prefix lengths 1, 2, 4, ...

    The last symbol must be unique. Each prefix-doubling round sorts only the suffixes still tied.
    """
    order = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    tied = np.arange(len(symbols))
    keys = symbols
    ranks = []
    while len(tied):
        sort_indices = np.argsort(keys)
        keys, order[tied] = keys[sort_indices], order[tied][sort_indices]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank = rank.copy()
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[order[tied]].astype(np.int64) << 32
            | rank[order[tied] + (1 << len(ranks))]
        )
        ranks.append(rank)
    return order, ranks


def build_lcp_array(suffix_array: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Return the longest common prefix length of each adjacent pair in ``suffix_array``."""
    lcp = np.zeros(len(suffix_array[1:]), np.int64)
    if ranks:
        pairs = np.flatnonzero(
            ranks[0][suffix_array[:-1]] == ranks[0][suffix_array[1:]]
        )
        left = suffix_array[pairs]
        right = suffix_array[pairs + 1]
        length = lcp[pairs]
        for level, rank in reversed(list(enumerate(ranks))):
            length += (rank[left + length] == rank[right + length]) * (1 << level)
        lcp[pairs] = length
    return lcp


def find_repeated_spans(
    repeat_lengths: np.ndarray, words: WordBatch, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the maximal repeats of at least ``min_length`` words into disjoint word ranges."""
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    # Maximal repeats are never nested, so sorted starts imply sorted ends.
    ends = starts + repeat_lengths[starts]
    is_span_start = (starts > np.roll(ends, 1)) | (
        np.diff(words.owners[starts], prepend=-1) > 0
    )
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def count_repeated_words(
    repeat_lengths: np.ndarray, words: WordBatch, min_length: int
) -> np.ndarray:
    """Count the words in each text covered by a repeat of at least ``min_length`` words."""
    starts, ends = find_repeated_spans(repeat_lengths, words, min_length)
    return ragged.sum_rows(ends - starts, np.searchsorted(starts, words.bounds))

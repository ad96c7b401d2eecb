"""Language identification using prediction by partial matching (PPM).

Each language has a static tree of byte contexts, built once during training. A byte is encoded in
the longest context in which it was observed, after an escape from each longer one (method C, with
exclusion). The predicted language is the one with the shortest code length. Text is lowercased
first.

A context and its next byte form an n-gram, packed into one integer with that byte least significant.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm import ragged
from tradeloom.llm.execution import (
    Columns,
    annotate_documents,
    ship_library,
    iter_text_batches,
    sanitize_text,
)
from tradeloom.llm.texts import TextBatch
from tradeloom.session import checkpoint

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it can pad the context before the start of a text.
_START_PADDING_BYTE = 0xFF
_BYTE_VALUES = 256
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class _BitCostTable:
    """Lookup table from sorted keys to code lengths in bits."""

    keys: np.ndarray
    bits: np.ndarray

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.bits[indices], default)


class ContextTree:
    """Static PPM statistics for one language, with one level per context length.

    ``nodes`` holds each ``gram`` with its ``depth``, its ``count`` and its context's total ``mass``.
    Any mass not assigned to a context's n-grams goes to its escape symbol.
    """

    def __init__(self, nodes: pa.Table):
        self._levels: list[tuple[_BitCostTable, _BitCostTable]] = []
        for depth in sorted(nodes["depth"].unique().to_pylist()):
            level = nodes.filter(pc.equal(nodes["depth"], depth)).sort_by("gram")
            ngrams, counts, mass = (
                level[name].to_numpy() for name in ("gram", "count", "mass")
            )
            contexts, starts, context_ids = np.unique(
                ngrams >> 8, return_index=True, return_inverse=True
            )
            escape_probs = (mass[starts] - np.bincount(context_ids, counts)) / mass[
                starts
            ]
            # An escape excludes the bytes seen here, so renormalise the shorter context over the rest.
            backoff_weights = escape_probs / (
                1 - np.bincount(context_ids, np.exp2(-self.code_lengths(ngrams)))
            )
            self._levels.append(
                (
                    _BitCostTable(ngrams, -np.log2(counts / mass)),
                    _BitCostTable(contexts, -np.log2(backoff_weights)),
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.full(len(ngrams), 8.0)
        for depth, (symbol_costs, escape_costs) in enumerate(self._levels):
            suffixes = _truncate_ngrams(ngrams, depth)
            bits = symbol_costs.get(
                suffixes, bits + escape_costs.get(suffixes >> 8, 0.0)
            )
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: TextBatch) -> np.ndarray:
        """Return code lengths in bits as an array of shape (languages, texts)."""
        ngrams = pa.array(extract_byte_ngrams(texts, self.order)).dictionary_encode()
        distinct = ngrams.dictionary.to_numpy()
        codes = ngrams.indices.to_numpy().astype(np.intp)
        bits_by_language = (
            tree.code_lengths(distinct)[codes] for tree in self.trees.values()
        )
        return np.array(
            [ragged.sum_rows(bits, texts.bounds) for bits in bits_by_language]
        )

    def predict(self, texts: TextBatch) -> Columns:
        """Return each text's most likely language, posterior probability and bits per byte."""
        lang_index = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if self.trees:
            lowercased = TextBatch(pc.utf8_lower(texts.strings))
            bits = self.code_lengths(lowercased)
            has_letters = pc.match_substring_regex(texts.strings, r"\pL").to_numpy(
                False
            )
            lang_index = has_letters * (bits.argmin(axis=0) + 1)
            score = has_letters / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            bits_per_byte = bits.min(axis=0) / np.maximum(np.diff(lowercased.bounds), 1)
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.trees]).take(lang_index),
            "score": score,
            "bits_per_byte": pa.array(bits_per_byte, mask=lang_index == 0),
        }


def fit_languages(
    documents: DataFrame,
    order: int = 3,
    max_grams: int = 2_000_000,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on documents with a non-null language.

    Counts are pre-aggregated within each task, so frequent languages or contexts do not skew the
    shuffle. Duplicate rows are counted every time they occur.

    The model is broadcast, so its size is capped at ``max_grams``, split equally across languages
    regardless of how much text each has. A tree that exceeds its budget has its rare branches
    pruned. Pruned counts go to their context's escape symbol and still count in shorter contexts.

    Raises:
        ValueError: If ``max_grams`` is too small to hold every byte value for every language.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"Contexts can have 0 to 6 bytes, not {order}")
    labelled = documents.where(F.col(language_col).isNotNull()).select(
        F.col(language_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    nodes = _prune_rare_ngrams(
        checkpoint(_count_nodes(labelled, order)), max_grams
    ).toArrow()
    languages = sorted(nodes["lang"].unique().to_pylist())
    trees = {
        lang: ContextTree(nodes.filter(pc.equal(nodes["lang"], lang)))
        for lang in languages
    }
    return LanguageModel(order, trees)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    max_bits_per_byte: float = 8.0,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score``, ``bits_per_byte`` and a ``kept`` flag.

    A text is rejected if it is ambiguous (below ``min_score``) or matches no known language (above
    ``max_bits_per_byte``, which by default means that no tree compresses it). Null texts, texts
    without letters and all texts scored by an empty model are labelled ``und`` with score 0 and
    rejected. Ties are broken by language name. Duplicate rows get the same score, and the new
    columns replace any with the same name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    scored = annotate_documents(
        documents,
        text_col,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
    )
    meets_thresholds = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return scored.withColumn("kept", F.coalesce(meets_thresholds, F.lit(False)))


def extract_byte_ngrams(texts: TextBatch, order: int) -> np.ndarray:
    """Pack each byte in the batch with the ``order`` preceding bytes from the same text."""
    padded = np.concatenate([np.zeros(8, np.uint8), texts.utf8])
    windows = np.ndarray(len(texts.utf8), ">i8", padded, offset=1, strides=1)
    ngrams = _truncate_ngrams(windows, order)
    for position in range(order):
        starts = texts.bounds[:-1][np.diff(texts.bounds) > position]
        for lag in range(position + 1, order + 1):
            ngrams[starts + position] |= _START_PADDING_BYTE << 8 * lag
    return ngrams


def _count_nodes(labelled: DataFrame, order: int) -> DataFrame:
    """Compute the count and context mass of every node in each language's unpruned tree."""
    ship_library(labelled.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                strings = pc.utf8_lower(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                partial_counts = [
                    pc.value_counts(extract_byte_ngrams(texts, order))
                    for texts in iter_text_batches(strings)
                ]
                table = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
                ngrams, counts = table.group_by("values", False).aggregate(
                    [("counts", "sum")]
                )
                columns = {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
                yield from pa.table(columns).to_batches()

    suffixes = F.array(
        *(F.col("gram").bitwiseAND(_ngram_mask(depth)) for depth in range(order + 1))
    )
    context_window = Window.partitionBy("lang", "depth", F.shiftright("gram", 8))
    return (
        labelled.mapInArrow(count_ngrams, "lang string, gram long, count long")
        .select("lang", "count", F.posexplode(suffixes).alias("depth", "gram"))
        .groupBy("lang", "depth", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("mass", F.sum(F.col("count") + 1).over(context_window))
    )


def _prune_rare_ngrams(nodes: DataFrame, max_grams: int) -> DataFrame:
    """Prune each tree at the lowest power-of-two count threshold that fits its budget.

    The root level is always kept. An n-gram is never more frequent than its suffixes, so the result
    is still a tree.
    """
    num_languages = nodes.select("lang").distinct().count()
    budget = max_grams // max(num_languages, 1)
    if budget < _BYTE_VALUES:
        raise ValueError(f"{max_grams} grams are too few for {num_languages} languages")
    tier = F.when(F.col("depth") == 0, 64).otherwise(F.length(F.bin("count")))
    tiered = nodes.withColumn("tier", tier)
    tier_window = Window.partitionBy("lang").orderBy(F.desc("tier"))
    thresholds = (
        tiered.groupBy("lang", "tier")
        .agg(F.sum(F.count("*")).over(tier_window).alias("size"))
        .where(F.col("size") <= budget)
        .groupBy("lang")
        .agg(F.min("tier").alias("floor"))
    )
    return (
        tiered.join(F.broadcast(thresholds), "lang")
        .where("tier >= floor")
        .select(*nodes.columns)
    )


def _truncate_ngrams(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & _ngram_mask(depth)


def _ngram_mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1

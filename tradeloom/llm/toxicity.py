"""Toxicity scoring by maximal-scoring segment search.

Each term is scored by its toxicity log-odds, and a linear scan finds all maximal-scoring passages.
Passage scores are tested against the extreme-value distribution for clean text of the same length,
so a long document neither dilutes a short toxic passage nor gets flagged for an isolated word. The
negative log p-values of a text's passages are summed and calibrated to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import ragged
from tradeloom.llm.execution import (
    Columns,
    annotate_documents,
    iter_text_batches,
    sanitize_text,
)
from tradeloom.llm.minhash import compute_shingle_sets
from tradeloom.llm.segments import ExtremeValueLaw
from tradeloom.llm.texts import TextBatch
from tradeloom.llm.toxic_lexicon import (
    UNITS_PER_NAT,
    Lexicon,
    ToxicityPrior,
    count_forms,
)
from tradeloom.llm.training import sample_labelled_documents, logistic
from tradeloom.session import checkpoint

_NUM_FOLDS = 4
_CALIBRATION_RIDGE = 0.05
_RESULT_SCHEMA = (
    "score double,"
    " passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores, and logistic calibration coefficients."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def findings(self, texts: TextBatch, significance: float) -> Columns:
        """Return each text's toxicity probability and its statistically significant passages."""
        terms = texts.terms()
        segments = self.lexicon.segments(terms)
        log_odds = segments.scores / UNITS_PER_NAT
        evidence = _compute_evidence(self.law, log_odds, segments.bounds, terms.counts)
        lengths = terms.counts[ragged.owners(segments.bounds)]
        p_values = np.exp(-self.law.surprise(log_odds, lengths))
        is_significant = p_values <= significance
        passages = segments.where(is_significant)
        text_indices = ragged.owners(passages.bounds)
        return {
            "score": logistic(self.intercept + self.slope * evidence),
            "passages": ragged.to_struct_list_array(
                passages.bounds,
                start=texts.char_offsets(text_indices, terms.starts[passages.starts]),
                end=texts.char_offsets(text_indices, terms.ends[passages.ends - 1]),
                log_odds=log_odds[is_significant],
                p_value=p_values[is_significant],
            ),
        }


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_forms: int = 200_000,
    prior: ToxicityPrior = ToxicityPrior(),
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_rows`` labelled documents, sampled by key hash.

    Exact duplicates and most near-duplicates are removed, since a heavily duplicated toxic text
    would inflate the scores of all its words. The lexicon is selected from the ``max_forms`` terms
    and stems most associated with toxic text. The null distribution and calibration are fitted on
    out-of-fold scores to avoid leakage. Null labels are ignored. Without toxic examples, every text
    scores near 0.
    """
    examples_df = _deduplicate_examples(
        sample_labelled_documents(documents, labels, label, max_rows, key, text)
    )
    forms, counts, totals = _count_by_fold(examples_df, max_forms)

    def fit_lexicon(held_out_fold: int | None) -> Lexicon:
        train_mask = np.arange(_NUM_FOLDS) != held_out_fold
        return Lexicon.estimate(
            forms,
            counts[:, train_mask].sum(axis=1),
            totals[train_mask].sum(axis=0),
            prior,
        )

    def score_held_out_fold(fold: int) -> DataFrame:
        score_batch = partial(_segment_scores, fit_lexicon(fold))
        fold_df = examples_df.where(F.col("fold") == fold)
        return annotate_documents(
            fold_df, "text", score_batch, "terms long, scores array<double>"
        ).drop("text")

    scored = (
        reduce(DataFrame.union, map(score_held_out_fold, range(_NUM_FOLDS)))
        .toArrow()
        .sort_by("draw")
    )
    targets = scored["label"].to_numpy()
    lengths = scored["terms"].to_numpy()
    score_lists = scored["scores"].combine_chunks()
    scores = score_lists.flatten().to_numpy()
    offsets = ragged.lengths_to_offsets(score_lists.value_lengths().to_numpy())
    is_clean = targets == 0
    null_dist = ExtremeValueLaw.fit(
        scores[is_clean[ragged.owners(offsets)]], lengths[is_clean].sum()
    )
    coefficients = _calibrate(
        _compute_evidence(null_dist, scores, offsets, lengths), targets
    )
    return ToxicityModel(fit_lexicon(None), null_dist, *coefficients)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    significance: float = 0.05,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its toxic ``passages``.

    Each passage has ``start`` and ``end`` code point offsets, ``log_odds`` and a ``p_value`` of at
    most ``significance``. Null or empty texts get no passages and the lowest score. Duplicate rows
    get the same score. Existing columns with the same names are overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return annotate_documents(
        documents,
        text,
        lambda texts: broadcast_model.value.findings(texts, significance),
        _RESULT_SCHEMA,
    )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle hash, which near-duplicates usually share."""

    def compute_min_hashes(texts: TextBatch) -> Columns:
        min_hashes = [shingles[:1].sum() for shingles in compute_shingle_sets(texts, 5)]
        return {"family": np.array(min_hashes, np.uint64).view(np.int64)}

    first_example = F.min(F.struct("draw", sanitize_text("text").alias("text")))
    return checkpoint(
        annotate_documents(sample_df, "text", compute_min_hashes, "family long")
        .groupBy("family", "label")
        .agg(first_example.alias("first"))
        .select(
            "label", "first.*", F.pmod("first.draw", F.lit(_NUM_FOLDS)).alias("fold")
        )
    )


def _count_by_fold(
    examples_df: DataFrame, max_forms: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the candidate forms, counts by (form, fold, class), and totals by (fold, class)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch["cell"].unique():
                for texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["cell"], cell))
                ):
                    by_form = count_forms(texts).group_by("form", use_threads=False)
                    form_counts = by_form.aggregate([("count", "sum")])
                    forms = form_counts["form"].cast(pa.string())
                    cells = pa.repeat(cell, len(form_counts))
                    columns = {
                        "form": forms,
                        "cell": cells,
                        "count": form_counts["count_sum"],
                    }
                    yield from pa.table(columns).to_batches()

    cell_sums = [
        F.sum(F.when(F.col("cell") == cell, F.col("count")).otherwise(0))
        for cell in range(2 * _NUM_FOLDS)
    ]
    n_clean = sum(cell_sums[0::2])
    n_toxic = sum(cell_sums[1::2])
    counts_table = (
        examples_df.select((F.col("fold") * 2 + F.col("label")).alias("cell"), "text")
        .mapInArrow(count_partition, "form string, cell long, count long")
        .groupBy("form")
        .agg(
            F.array(*cell_sums).alias("counts"),
            n_toxic.alias("toxic"),
            n_clean.alias("clean"),
        )
        .where((F.col("toxic") > 1) | (F.col("form") == ""))
        .orderBy(F.col("form") != "", -F.col("toxic") / (F.col("clean") + 1), "form")
        .limit(max_forms + 1)
        .toArrow()
    )
    counts = (
        counts_table["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS, 2)
    )
    forms = counts_table["form"].combine_chunks().cast(pa.large_string())
    return forms[1:], counts[1:], counts[:1].sum(axis=0)


def _segment_scores(lexicon: Lexicon, texts: TextBatch) -> Columns:
    terms = texts.terms()
    segments = lexicon.segments(terms)
    scores = ragged.to_list_array(segments.scores / UNITS_PER_NAT, segments.bounds)
    return {"terms": terms.counts, "scores": scores}


def _compute_evidence(
    null_dist: ExtremeValueLaw,
    scores: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Sum the negative log p-values of each text's segments."""
    return ragged.sum_rows(
        null_dist.surprise(scores, lengths[ragged.owners(offsets)]), offsets
    )


def _calibrate(evidence: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method, adding one clean example with zero evidence."""
    features = np.column_stack([np.ones(len(evidence) + 1), np.append(evidence, 0)])
    targets = np.append(targets, 0)
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = logistic(features @ coefficients)
        hessian = features.T * predicted * (
            1 - predicted
        ) @ features + _CALIBRATION_RIDGE * np.eye(2)
        gradient = (
            features.T @ (targets - predicted) - _CALIBRATION_RIDGE * coefficients
        )
        coefficients += np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)

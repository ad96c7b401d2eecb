"""Per-term log-odds of toxic versus clean text, smoothed with a Dirichlet prior.

A term is a lowercased run of letters and digits. Its *stems* (proper prefixes of a few fixed
lengths) are also counted, so rare inflections share evidence with related terms. Each term is
counted once per document, since repetition within a document adds no evidence about the term.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm.segments import Segments, find_maximal_segments
from tradeloom.llm.texts import TextBatch, WordBatch

UNITS_PER_NAT = 10_000

_STEM_LENGTHS = range(3, 9)
_STEM_MARK = "*"


@dataclass(frozen=True)
class ToxicityPrior:
    """Smoothing strength and thresholds for classifying a term as toxic.

    Attributes:
        strength: Dirichlet pseudo-count per term, split in proportion to class size.
        min_log_odds: Minimum log-odds of the term in toxic versus clean text, in nats.
        min_evidence: Minimum log-likelihood ratio against the null hypothesis of equal rates.
    """

    strength: float = 1.0
    min_log_odds: float = 2.5
    min_evidence: float = 13.0


@dataclass(frozen=True)
class Lexicon:
    """Scores for toxic terms and stems, with a small negative default for all other terms."""

    forms: pa.Array
    scores: np.ndarray
    other: int

    @classmethod
    def estimate(
        cls,
        forms: pa.Array,
        counts: np.ndarray,
        totals: np.ndarray,
        prior: ToxicityPrior,
    ) -> "Lexicon":
        """Estimate a lexicon from each form's clean and toxic counts and per-class term totals."""
        totals = totals + 1.0
        class_fractions = totals / totals.sum()
        rates = (counts + prior.strength * class_fractions) / totals
        log_odds = np.log(rates[:, 1] / rates[:, 0])
        expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_fractions
        evidence = np.sum(counts * np.log(np.maximum(counts, 1) / expected), axis=1)
        toxic_idx = np.flatnonzero(
            (log_odds >= prior.min_log_odds) & (evidence >= prior.min_evidence)
        )
        toxic_idx = toxic_idx[
            _prune_redundant_stems(
                forms.take(toxic_idx).to_pylist(), evidence[toxic_idx]
            )
        ]
        # The probability mass gained by the toxic forms is lost collectively by all other terms.
        default_score = min(
            -np.sum(rates[toxic_idx, 1] - rates[toxic_idx, 0]) * UNITS_PER_NAT, -1
        )
        return cls(
            forms.take(toxic_idx),
            (log_odds[toxic_idx] * UNITS_PER_NAT).astype(int),
            int(default_score),
        )

    def segments(self, terms: WordBatch) -> Segments:
        """Find each text's maximal segments, scoring each term by its longest matching form."""
        scores = np.full(len(terms.vocabulary), self.other)
        for codes, forms in _extract_forms(pc.utf8_lower(terms.vocabulary)):
            form_idx = pc.index_in(forms, self.forms).fill_null(-1).to_numpy()
            scores[codes[form_idx >= 0]] = self.scores[form_idx[form_idx >= 0]]
        return find_maximal_segments(scores[terms.codes], terms.bounds)


def count_forms(texts: TextBatch) -> pa.Table:
    """Return ``form`` and ``count`` rows for a batch. The empty form holds the total term count."""
    terms = TextBatch(pc.utf8_lower(texts.strings)).terms()
    doc_term_keys = np.sort(terms.owners << 32 | terms.codes)
    unique_keys = doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0]
    doc_freqs = np.bincount(unique_keys & 0xFFFFFFFF, minlength=len(terms.vocabulary))
    parts = [
        {"form": forms, "count": doc_freqs[codes]}
        for codes, forms in _extract_forms(terms.vocabulary)
    ]
    parts.append(
        {"form": pa.array([""], pa.large_string()), "count": [len(unique_keys)]}
    )
    return pa.concat_tables(map(pa.table, parts))


def _extract_forms(vocabulary: pa.Array) -> list[tuple[np.ndarray, pa.Array]]:
    """Return (term indices, forms) pairs for stems by ascending length, then for full terms."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    forms = []
    for length in _STEM_LENGTHS:
        codes = np.flatnonzero(lengths > length)
        stems = pc.utf8_replace_slice(vocabulary.take(codes), length, 2**31, _STEM_MARK)
        forms.append((codes, stems))
    return [*forms, (np.arange(len(vocabulary)), vocabulary)]


def _prune_redundant_stems(forms: list[str], evidence: np.ndarray) -> np.ndarray:
    """Return a mask that excludes stems for which a longer form has at least as much evidence."""
    max_evidence_by_stem: dict[str, float] = {}
    for form, form_evidence in zip(forms, evidence, strict=True):
        for length in range(len(form.removesuffix(_STEM_MARK))):
            stem = form[:length] + _STEM_MARK
            max_evidence_by_stem[stem] = max(
                form_evidence, max_evidence_by_stem.get(stem, 0)
            )
    return evidence > np.array([max_evidence_by_stem.get(form, 0) for form in forms])

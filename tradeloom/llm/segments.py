"""Maximal-scoring segment search and significance estimation."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tradeloom.llm import ragged

# Pseudo-counts that keep the fit well defined when there are few or no background segments.
_PRIOR_SEGMENTS = 1.0
_PRIOR_TOKENS = 1000.0


class Segment(NamedTuple):
    """A range ``[start, end)`` with the cumulative score before (``low``) and after (``high``)."""

    start: int
    end: int
    low: float
    high: float


@dataclass(frozen=True)
class Segments:
    """Maximal segments for a batch of sequences, with per-sequence offsets in ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    bounds: np.ndarray

    def where(self, mask: np.ndarray) -> "Segments":
        """Filter the segments by a boolean mask."""
        offsets = ragged.lengths_to_offsets(mask)[self.bounds]
        return Segments(self.starts[mask], self.ends[mask], self.scores[mask], offsets)


def find_maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Find each row's maximal segments: the top-scoring one, then recursively those on each side.

    Scores are integers so that ties are exact. Ties are broken in favour of the shorter segment.
    """
    prefix_sums = ragged.lengths_to_offsets(scores)
    positive_idx = np.flatnonzero(scores > 0)
    columns = (
        positive_idx,
        positive_idx + 1,
        prefix_sums[positive_idx],
        prefix_sums[positive_idx + 1],
    )
    candidates = list(map(Segment, *(column.tolist() for column in columns)))
    candidate_offsets = np.searchsorted(positive_idx, offsets)
    segments = []
    for row in np.flatnonzero(np.diff(candidate_offsets)):
        segments += _ruzzo_tompa_scan(
            candidates[candidate_offsets[row] : candidate_offsets[row + 1]]
        )
    starts, ends, lows, highs = np.array(segments, np.int64).reshape(-1, 4).T
    return Segments(starts, ends, highs - lows, np.searchsorted(starts, offsets))


def _ruzzo_tompa_scan(candidates: Iterable[Segment]) -> list[Segment]:
    """Merge positive-scoring elements into maximal segments with the Ruzzo-Tompa algorithm.

    A new segment is merged back to the nearest segment with a smaller ``low``, provided that
    segment also has a smaller ``high``. Back pointers to that segment keep the scan linear overall.
    """
    segments: list[Segment] = []
    back_pointers: list[int] = []
    for segment in candidates:
        index = len(segments) - 1
        while index >= 0:
            previous = segments[index]
            next_index = back_pointers[index]
            if previous.low < segment.low:
                if previous.high >= segment.high:
                    break
                segment = Segment(
                    previous.start, segment.end, previous.low, segment.high
                )
                del segments[index:], back_pointers[index:]
            index = next_index
        segments.append(segment)
        back_pointers.append(index)
    return segments


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Karlin-Altschul null distribution of segment scores.

    In ``n`` background elements, ``rate * n * exp(-decay * s)`` segments are expected to score
    above ``s``, so the maximum follows a Gumbel distribution whose location grows with ``log(n)``.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, background_scores: np.ndarray, elements: int) -> "ExtremeValueLaw":
        """Fit to segment scores from background sequences of total length ``elements``."""
        count = len(background_scores) + _PRIOR_SEGMENTS
        mean = (background_scores.sum() + _PRIOR_SEGMENTS) / count
        return cls(count / (elements + _PRIOR_TOKENS), float(1 / mean))

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each segment score, given its sequence length."""
        normalised_scores = self.decay * scores - np.log(self.rate * lengths)
        # Clip to avoid underflow. In the far tail, the p-value equals the expected count (E-value).
        clipped = np.minimum(normalised_scores, 30)
        return normalised_scores - clipped - np.log(-np.expm1(-np.exp(-clipped)))

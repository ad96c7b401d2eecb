"""Similarity join within a block of documents, using an inverted index of MinHash signatures."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm import ragged


class DocumentSketch(NamedTuple):
    """The representation of a document used by the similarity join.

    Attributes:
        coordinates: The signature's coordinate-value pairs, with the prefix pairs first.
        prefix_size: Number of leading pairs, at least one of which a candidate must share.
        shingles: The full, sorted shingle set.
        group: ID of a document known to be in the same connected component, possibly this one.
    """

    coordinates: np.ndarray
    prefix_size: int
    shingles: np.ndarray
    group: int


@dataclass(frozen=True)
class MatchCriteria:
    """Minimum signature collisions and shingle Jaccard similarity (in percent) for a match."""

    collisions: int
    percent: int


class BlockIndex:
    """Inverted index from coordinate-value pairs to documents, with their connected components."""

    def __init__(self, sketches: list[DocumentSketch], criteria: MatchCriteria):
        self._residents = sketches
        self._rule = criteria
        self.groups = np.array([sketch.group for sketch in sketches])
        self._sizes = np.array([len(sketch.shingles) for sketch in sketches])
        coordinates = np.array([sketch.coordinates for sketch in sketches])
        self._pairs, list_ids = np.unique(coordinates, return_inverse=True)
        # Store all posting lists in one sorted array, as list ID * document count + document index.
        self._postings = np.sort(
            list_ids * len(sketches) + np.arange(len(sketches))[:, None], None
        )

    def connect_residents(self) -> None:
        """Merge the groups of matching indexed documents, keeping the first member's group ID."""
        for index, sketch in enumerate(self._residents):
            current_group = self.groups[index]
            for group in self._linked_groups(
                sketch, self.groups[:index] != current_group
            ):
                merge_mask = (self.groups == current_group) | (self.groups == group)
                current_group = self.groups[merge_mask] = self.groups[
                    merge_mask.argmax()
                ]

    def links_of(self, probes: Iterable[DocumentSketch]) -> Iterator[tuple[int, int]]:
        """Yield an edge from each probe's group to every other indexed group that it matches."""
        current_group, unmatched = None, None
        for probe in probes:
            if probe.group != current_group:
                current_group = probe.group
                unmatched = self.groups != probe.group
            for group in self._linked_groups(probe, unmatched):
                unmatched &= self.groups != group
                yield current_group, group

    def _linked_groups(self, probe: DocumentSketch, eligible: np.ndarray) -> list[int]:
        """Return the groups with an eligible document that matches the probe.

        One match per group is enough, so the likeliest candidates are verified first, in batches
        of increasing size.
        """
        if not eligible.any():
            return []
        list_ids = np.minimum(
            np.searchsorted(self._pairs, probe.coordinates), len(self._pairs) - 1
        )
        exists = self._pairs[list_ids] == probe.coordinates
        in_prefix = np.arange(len(list_ids)) < probe.prefix_size
        collisions = self._merge(list_ids[exists & in_prefix])[: len(eligible)]
        suffix_list_ids = list_ids[exists & ~in_prefix]

        sizes = self._sizes[: len(eligible)]
        probe_size = len(probe.shingles)
        size_mask = 100 * np.minimum(
            sizes, probe_size
        ) >= self._rule.percent * np.maximum(sizes, probe_size)
        prefix_mask = collisions >= max(1, self._rule.collisions - len(suffix_list_ids))
        candidates = np.flatnonzero(eligible & size_mask & prefix_mask)
        candidates = candidates[np.argsort(-collisions[candidates], kind="stable")]

        matched_groups, batch_size = [], 1
        while len(candidates):
            batch = np.sort(candidates[:batch_size])
            candidates = candidates[batch_size:]
            batch = batch[
                collisions[batch] + self._skip(suffix_list_ids, batch)
                >= self._rule.collisions
            ]
            for group in set(
                self.groups[self._confirmed(probe.shingles, batch)].tolist()
            ):
                matched_groups.append(group)
                candidates = candidates[self.groups[candidates] != group]
            batch_size *= 8
        return matched_groups

    def _merge(self, list_ids: np.ndarray) -> np.ndarray:
        """Count collisions per indexed document by scanning the given posting lists in full."""
        num_docs = len(self._residents)
        starts, ends = np.searchsorted(
            self._postings, [list_ids * num_docs, (list_ids + 1) * num_docs]
        )
        entries = self._postings[ragged.concat_ranges(starts, ends - starts)]
        return np.bincount(entries % num_docs, minlength=num_docs)

    def _skip(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count collisions per candidate by binary search in the given posting lists."""
        entries = list_ids[:, None] * len(self._residents) + candidates
        found = self._postings.take(
            np.searchsorted(self._postings, entries), mode="clip"
        )
        return np.sum(found == entries, axis=0)

    def _confirmed(self, shingles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose exact Jaccard similarity to ``shingles`` meets the threshold."""
        if not len(candidates):
            return candidates
        candidate_shingles = np.concatenate(
            [self._residents[index].shingles for index in candidates]
        )
        is_shared = pc.is_in(candidate_shingles, pa.array(shingles)).to_numpy(False)
        intersection = ragged.sum_rows(
            is_shared, ragged.lengths_to_offsets(self._sizes[candidates])
        )
        union = self._sizes[candidates] + len(shingles) - intersection
        return candidates[100 * intersection >= self._rule.percent * union]

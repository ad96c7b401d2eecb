"""Word shingle hashing and MinHash signatures for arbitrary sets of hashes."""

import math
from collections.abc import Collection
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tradeloom.llm.texts import TextBatch

SHINGLE_DTYPE = np.dtype("<u8")
COORDINATE_DTYPE = np.dtype("<u4")

_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_SIZE = 2048


def hash_all(items: Collection[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each item."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), SHINGLE_DTYPE, len(items))


def compute_shingle_sets(texts: TextBatch, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words has a single shingle containing all of them. A
    text with no words has no shingles.
    """
    words = TextBatch(pc.ascii_lower(texts.strings)).words()
    hashes = hash_all(words.vocabulary.view(pa.large_binary()).to_numpy(False))[
        words.codes
    ]
    # Zero-pad each text so windows do not cross into the next one and short texts fill a window.
    padded = np.zeros(len(hashes) + (len(texts) + 1) * shingle_size, SHINGLE_DTYPE)
    padded[np.arange(len(hashes)) + words.owners * shingle_size] = hashes
    windows = np.zeros(len(padded) - shingle_size, SHINGLE_DTYPE)
    for offset in range(shingle_size):
        windows = (windows ^ windows >> 32) * _STRIDE + padded[
            offset : offset - shingle_size
        ]
    shingle_sets = []
    for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        num_shingles = max(end - start - shingle_size + 1, min(end - start, 1))
        shingle_sets.append(
            _sorted_unique(windows[start + row * shingle_size :][:num_shingles])
        )
    return shingle_sets


def signature(hashes: np.ndarray, coordinates: int) -> np.ndarray:
    """Compute a set's MinHash signature using ``coordinates`` permutations.

    Two signatures match in a coordinate with probability equal to the sets' Jaccard similarity.
    The signature of an empty set has all bits set.
    """
    masks, multipliers = _generate_permutations(coordinates)
    folded = (hashes ^ hashes >> 32).astype(COORDINATE_DTYPE)
    min_hashes = np.full(coordinates, np.iinfo(COORDINATE_DTYPE).max, COORDINATE_DTYPE)
    for start in range(0, len(folded), _CHUNK_SIZE):
        permuted = folded[start : start + _CHUNK_SIZE] ^ masks
        permuted *= multipliers
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes


def match_threshold(coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the number of matching coordinates to require, which is at least 1.

    This is the highest threshold whose false negative rate is at most ``miss_rate`` for pairs with
    the given Jaccard ``similarity``.
    """
    probabilities = (
        math.comb(coordinates, k)
        * similarity**k
        * (1 - similarity) ** (coordinates - k)
        for k in range(coordinates)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(probabilities)))


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


@cache
def _generate_permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = hash_all([b"permutation %d" % index for index in range(coordinates)])[
        :, None
    ]
    return (seeds >> 32).astype(COORDINATE_DTYPE), seeds.astype(COORDINATE_DTYPE) | 1

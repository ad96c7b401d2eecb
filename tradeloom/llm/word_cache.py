"""Word-level token ID cache for tokenizers that encode each word independently."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm import ragged
from tradeloom.llm.minhash import hash_all

TOKEN_ID = np.dtype("<u4")

_LONGEST_CACHED_BYTES = 128
_ENTRY = pa.schema([("word", pa.binary()), ("ids", pa.binary())])

EncodeFn = Callable[[list[str]], Iterable[bytes]]


class WordCache:
    """Cache token IDs in about ``max_bytes`` of memory so frequent words are encoded only once.

    Words and IDs are stored in flat arrays in insertion order, with no per-entry Python object.
    Lookups search by hash and then compare the word, so collisions can cost time but never
    return incorrect IDs.

    When the cache is full, the newer half is evicted, since frequent words tend to appear first.
    The cache holds no reference to its tokenizer, so both are freed as soon as a worker releases
    the tokenizer.
    """

    def __init__(self, max_bytes: int = 24 << 20):
        self._max_bytes = max_bytes
        # The first entry is a sentinel: it matches no word and keeps the index non-empty.
        self._entries = pa.record_batch([[None], [b""]], _ENTRY)
        self._hashes = np.zeros(1, np.uint64)
        self._places = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        """Memory used by the entries and their index, in bytes."""
        return self._entries.nbytes + self._hashes.nbytes + self._places.nbytes

    def token_ids(
        self,
        vocabulary: pa.Array,
        codes: np.ndarray,
        offsets: np.ndarray,
        encode: EncodeFn,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and their offsets for texts given as ``codes`` into ``vocabulary``."""
        packed, word_offsets = ragged.flatten_bytes(
            self._look_up(vocabulary, encode).take(codes)
        )
        return packed.view(TOKEN_ID), word_offsets[offsets] // TOKEN_ID.itemsize

    def _look_up(self, vocabulary: pa.Array, encode: EncodeFn) -> pa.Array:
        words = vocabulary.cast(pa.large_binary())
        hashes = hash_all(words.to_numpy(False))
        positions = self._places.take(
            np.searchsorted(self._hashes, hashes), mode="clip"
        )
        cached = self._entries.take(positions)
        misses = np.flatnonzero(
            pc.not_equal(cached["word"], words).fill_null(True).to_numpy(False)
        )
        encoded = pa.array(
            encode(vocabulary.take(misses).to_numpy(False).tolist()), pa.large_binary()
        )

        cacheable = pc.binary_length(words).to_numpy()[misses] <= _LONGEST_CACHED_BYTES
        entries = pa.record_batch([words.take(misses), encoded], _ENTRY.names).filter(
            cacheable
        )
        self._remember(entries.cast(_ENTRY), hashes[misses[cacheable]])

        indices = np.arange(len(words))
        indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached["ids"].cast(encoded.type), encoded]).take(
            indices
        )

    def _remember(self, entries: pa.RecordBatch, hashes: np.ndarray) -> None:
        if self.nbytes > self._max_bytes:
            self._entries = self._entries[: len(self._entries) // 2 + 1]
            retained = self._places < len(self._entries)
            self._hashes, self._places = self._hashes[retained], self._places[retained]
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._places = np.insert(
            self._places, insert_positions, len(self._entries) + order
        )
        self._entries = pa.concat_batches(
            [self._entries, entries], pa.system_memory_pool()
        )

"""Exact token counting with a deterministic transducer, without materialising the tokens.

Each transducer state lists the candidate partial tokens. Reading a character leads to exactly one
next state, and the transition emits the change in token count, which is zero or negative when
tokens merge. Transitions are compiled lazily, since a corpus uses only a small fraction of those
the vocabulary allows.

A batch is split into fixed-size chunks that are processed in parallel. Each chunk yields a map
from its possible entry states to an exit state and token count. A parallel prefix scan composes
these maps to find each chunk's actual entry state and the number of tokens before it.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from tradeloom.llm import ragged
from tradeloom.llm.execution import Columns, annotate_documents
from tradeloom.llm.piece_vocabulary import PieceVocabulary, normalised
from tradeloom.llm.texts import TextBatch, code_points

START_STATE = 0
END_OF_TEXT = 0x110000

_NO_STATE = -1
_SYMBOL_BITS = 21
_CACHE_INDEX_BITS = 20
_HASH_MULTIPLIER = np.int64(0x1E3779B97F4A7C15)
_FEW_COMPLETIONS = 48
_LOOK_BACK = 32

# A candidate partial token: the prefix read so far, the previous token, and the change in token
# count since the prefix started.
Thread = tuple[str, str, int]
State = tuple[Thread, ...]


def count_tokens(
    documents: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``: each text's UTF-8 size and its SentencePiece token count.

    BOS and EOS tokens are not counted, so both columns are 0 for null or empty texts. Duplicate
    rows get the same counts. Existing columns with the same names are overwritten.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_counter = sc.broadcast(TokenCounter(PieceVocabulary.load(model_path)))

    def count_batch(texts: TextBatch) -> Columns:
        return {
            "n_bytes": np.diff(texts.bounds),
            "n_tokens": broadcast_counter.value.count(texts),
        }

    return annotate_documents(
        documents, text, count_batch, "n_bytes long, n_tokens long"
    )


class Transducer:
    """A lazily compiled finite-state transducer that counts tokens for a vocabulary."""

    def __init__(self, vocabulary: PieceVocabulary, completions: dict[str, list[str]]):
        self._vocabulary = vocabulary
        self._completions = completions
        self._states: list[State] = [(("", "", 0),)]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._threads: dict[Thread, Thread | None] = {}
        self._stand_ins: dict[tuple, Thread] = {}
        self._arcs: dict[int, int] = {}
        self._recent_keys = np.full(1 << _CACHE_INDEX_BITS, -1)
        self._recent_arcs = np.zeros(1 << _CACHE_INDEX_BITS, np.int64)

    def __len__(self) -> int:
        return len(self._arcs)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its entry state. Return exit states and per-symbol count deltas."""
        deltas = np.empty(chunks.shape[::-1], np.int8)
        for step, symbols in enumerate(np.ascontiguousarray(chunks.T)):
            arcs = self._look_up(states << _SYMBOL_BITS | symbols)
            states, deltas[step] = arcs >> 8, arcs.astype(np.int8)
        return states, deltas.T

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's packed next state and delta, trying the direct-mapped cache first."""
        slots = keys * _HASH_MULTIPLIER >> (64 - _CACHE_INDEX_BITS)
        arcs = self._recent_arcs[slots]
        cache_misses = np.flatnonzero(self._recent_keys[slots] != keys)
        keys, slots = keys[cache_misses], slots[cache_misses]
        arcs[cache_misses] = [
            self._arcs.get(key) or self._compile(key) for key in keys.tolist()
        ]
        self._recent_keys[slots], self._recent_arcs[slots] = keys, arcs[cache_misses]
        return arcs

    def _compile(self, key: int) -> int:
        state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        if symbol == END_OF_TEXT:
            return START_STATE << 8
        next_state, delta = self._follow(self._states[state_id], chr(symbol))
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        self._arcs[key] = self._numbers[next_state] << 8 | delta & 0xFF
        return self._arcs[key]

    def _follow(self, state: State, char: str) -> tuple[State, int]:
        """Return the next state and token count delta after reading ``char``.

        Exactly one thread can end at this character; it is the last token of the text so far.
        """
        vocabulary = self._vocabulary
        extended = [
            (prefix + char, prev_token, n_added)
            for prefix, prev_token, n_added in state
        ]
        last_token, delta = next(
            (prefix, len(vocabulary.ids_of(prefix)) - n_added)
            for prefix, prev_token, n_added in extended
            if prefix == char
            or (prefix in vocabulary.ids and vocabulary.compatible(prev_token, prefix))
        )
        threads = [
            self._canonical((prefix, prev_token, n_added + delta))
            for prefix, prev_token, n_added in extended
            if prefix in self._completions
        ]
        return (*filter(None, threads), ("", last_token, 0)), delta

    def _canonical(self, thread: Thread) -> Thread | None:
        """Return the canonical thread with the same viable completions, or None if there are none.

        This merges equivalent states. It is only worthwhile for prefixes with few completions.
        """
        if thread not in self._threads:
            prefix, prev_token, n_added = thread
            canonical = thread
            if len(self._completions[prefix]) <= _FEW_COMPLETIONS:
                compatible = self._vocabulary.compatible
                viable = [
                    piece
                    for piece in self._completions[prefix]
                    if compatible(prev_token, piece)
                ]
                signature = (prefix, n_added, *viable)
                canonical = (
                    self._stand_ins.setdefault(signature, thread) if viable else None
                )
            self._threads[thread] = canonical
        return self._threads[thread]


@dataclass(frozen=True)
class ChunkMaps:
    """Per-chunk transition maps, with one *slot* for each of a chunk's few possible entry states.

    Attributes:
        targets: Entry slot of the next chunk, indexed by chunk and slot.
        emitted: Token count deltas, indexed by chunk, slot and symbol.
    """

    targets: np.ndarray
    emitted: np.ndarray


class TokenCounter:
    """Counts tokens in batches, caching up to about ``max_transitions`` transitions across them."""

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        chunk_size: int = 256,
        max_transitions: int = 600_000,
    ):
        if chunk_size < _LOOK_BACK:
            raise ValueError(
                f"It takes chunks of {_LOOK_BACK} symbols to guess an entry state"
            )
        self._vocabulary = vocabulary
        self._chunk_size = chunk_size
        self._max_transitions = max_transitions

    def count(self, texts: TextBatch) -> np.ndarray:
        """Return the number of tokens in each text."""
        if len(self._transducer) > self._max_transitions:
            del self._transducer
        chunks, ends = self._chunks(texts)
        maps = self._chunk_maps(chunks)
        targets, token_counts = compose_prefixes(
            maps.targets, maps.emitted.sum(axis=2, dtype=np.int64)
        )
        slots = np.append(0, targets[:-1, 0])
        token_offsets = np.append(0, token_counts[:-1, 0])

        end_chunks, end_offsets = np.divmod(ends, self._chunk_size)
        unique_chunks, rows = np.unique(end_chunks, return_inverse=True)
        chunk_cumsums = maps.emitted[unique_chunks, slots[unique_chunks]].cumsum(
            axis=1, dtype=np.int32
        )
        return np.diff(
            token_offsets[end_chunks] + chunk_cumsums[rows, end_offsets], prepend=0
        )

    def _chunks(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated texts as fixed-size symbol chunks, and each text's end offset."""
        normalised_texts = [normalised(text) for text in texts.strings.to_pylist()]
        ends = ragged.lengths_to_offsets(
            np.array([len(text) for text in normalised_texts])
        )[1:]
        stream = np.insert(code_points("".join(normalised_texts)), ends, END_OF_TEXT)
        padding = self._chunk_size - len(stream) % self._chunk_size
        stream = np.pad(stream, (0, padding), constant_values=END_OF_TEXT)
        return stream.reshape(-1, self._chunk_size), ends + np.arange(len(ends))

    def _chunk_maps(self, chunks: np.ndarray) -> ChunkMaps:
        """Expand each chunk's map until it covers every exit state of the previous chunk.

        The transducer converges quickly from any start state, so the tail of the previous chunk
        almost always predicts the entry state. Periodic text is the exception. A missing state is
        tried on all chunks with the same initial guess, resolving a periodic run in a few rounds.
        """
        n_chunks = len(chunks)
        look_back = chunks[:-1, -_LOOK_BACK:]
        guesses = np.append(
            START_STATE,
            self._transducer.run(np.full(n_chunks - 1, START_STATE), look_back)[0],
        )
        entries = exits = np.empty((n_chunks, 0), np.int64)
        slot_deltas = []
        pending = guesses
        while (active := np.flatnonzero(pending != _NO_STATE)).size:
            new_exits = np.full(n_chunks, _NO_STATE)
            deltas = np.zeros(chunks.shape, np.int8)
            new_exits[active], deltas[active] = self._transducer.run(
                pending[active], chunks[active]
            )
            entries = np.column_stack([entries, pending])
            exits = np.column_stack([exits, new_exits])
            slot_deltas.append(deltas)
            matches = exits[:-1, :, None] == entries[1:, None, :]
            chunk, slot = np.nonzero((exits[:-1] != _NO_STATE) & ~matches.any(axis=2))
            missing = dict(zip(guesses[chunk + 1], exits[chunk, slot], strict=True))
            pending = np.array(
                [missing.get(guess, _NO_STATE) for guess in guesses.tolist()]
            )
        return ChunkMaps(
            np.pad(matches.argmax(axis=2), ((0, 1), (0, 0))), np.stack(slot_deltas, 1)
        )

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._vocabulary, self._completions)

    @cached_property
    def _completions(self) -> dict[str, list[str]]:
        """A mapping from each proper prefix to the vocabulary pieces that extend it."""
        completions = defaultdict(list)
        for piece in self._vocabulary.ids:
            for prefix_length in range(1, len(piece)):
                completions[piece[:prefix_length]].append(piece)
        return dict(completions)


def compose_prefixes(
    targets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the chunk maps with an inclusive prefix scan, using recursive doubling."""
    targets, counts = targets.copy(), counts.copy()
    stride = 1
    while stride < len(targets):
        entry_slots = targets[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_slots, axis=1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], entry_slots, axis=1)
        stride *= 2
    return targets, counts

"""SentencePiece encoding by backtracking, and decoding.

The encoder takes the longest piece at each position and falls back to shorter ones until the piece
is compatible with the token before it. Where none is, it marks the position as failed and takes
that token back. No position fails twice, so the time is linear in the length of the text.

Ids travel as binary columns of little-endian unsigned 32-bit integers, ready for a training file.
"""

import codecs
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import ragged
from tradeloom.llm.execution import (
    Columns,
    annotate_documents,
    ship_library,
    slice_by_size,
)
from tradeloom.llm.piece_vocabulary import PieceVocabulary, normalised
from tradeloom.llm.texts import TextBatch
from tradeloom.llm.word_cache import TOKEN_ID, WordCache

# UTF-8 uses neither byte. Control ids are spelled as the first, which ends any unfinished character
# and then vanishes. Byte ids never yield it, since they are given the second in its place.
_CONTROL, _INVALID = b"\xfe", b"\xff"
_DECODE_ERROR_HANDLER = "tradeloom.replace_each_byte"


def _replace_one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    is_control = error.object.startswith(_CONTROL, error.start)
    return "" if is_control else "\N{REPLACEMENT CHARACTER}", error.start + 1


codecs.register_error(_DECODE_ERROR_HANDLER, _replace_one_byte)


def encode_pieces(
    documents: DataFrame, model_path: str, text: str = "text", add_ends: bool = True
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``: the ids that the SentencePiece library gives each text.

    With ``add_ends`` they stand between the begin and end ids, which are all that a null or empty
    text gets. Repeated rows are encoded alike, and the new columns replace any of the same name.
    """
    context = documents.sparkSession.sparkContext
    encoder = context.broadcast(BacktrackingEncoder(PieceVocabulary.load(model_path)))

    def encode(texts: TextBatch) -> Columns:
        ids, bounds = encoder.value.encode(texts, add_ends)
        return {
            "token_ids": ragged.to_binary_array(ids, bounds),
            "n_tokens": np.diff(bounds),
        }

    return annotate_documents(
        documents, text, encode, "token_ids binary, n_tokens long"
    )


def decode_pieces(
    rows: DataFrame, model_path: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``: the text that the SentencePiece library makes of the ids.

    Control ids vanish, each byte that is not valid UTF-8 becomes U+FFFD, and null or empty ids
    give the empty text. An id outside the vocabulary fails the job.
    """
    ship_library(rows.sparkSession)
    decoder = rows.sparkSession.sparkContext.broadcast(
        Decoder(PieceVocabulary.load(model_path))
    )

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        parts = slice_by_size(packed, pc.binary_length(packed))
        return pa.concat_arrays([decoder.value.decode(part) for part in parts])

    return rows.withColumn("decoded", decode(F.coalesce(token_ids, F.lit(b""))))


def round_trip_pieces(
    documents: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """The columns of ``encode_pieces`` and then ``decode_pieces``, in one pass through Python."""
    vocabulary = PieceVocabulary.load(model_path)
    context = documents.sparkSession.sparkContext
    codec = context.broadcast((BacktrackingEncoder(vocabulary), Decoder(vocabulary)))

    def round_trip(texts: TextBatch) -> Columns:
        encoder, decoder = codec.value
        ids, bounds = encoder.encode(texts, add_ends=True)
        packed = ragged.to_binary_array(ids, bounds)
        return {
            "token_ids": packed,
            "n_tokens": np.diff(bounds),
            "decoded": decoder.decode(packed),
        }

    return annotate_documents(
        documents, text, round_trip, "token_ids binary, n_tokens long, decoded string"
    )


class BacktrackingEncoder:
    """Encodes batches of texts. Its search tables are built on first use, in the task."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._vocabulary = vocabulary
        self._cache = WordCache()

    def encode(self, texts: TextBatch, add_ends: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the bounds between the texts."""
        spaced = pa.array(map(normalised, texts.strings.to_pylist()), pa.large_string())
        utf8, bounds = ragged.flatten_bytes(spaced)
        is_edge = np.zeros(len(utf8) + 1, bool)
        is_edge[1:-1] = self._never_joined[utf8[:-1].astype(np.uint16) << 8 | utf8[1:]]
        is_edge[bounds] = True
        edges = np.flatnonzero(is_edge)
        words = ragged.to_string_array(utf8, edges).dictionary_encode()
        codes = words.indices.to_numpy()
        bounds = np.searchsorted(edges, bounds)
        ids, bounds = self._cache.token_ids(
            words.dictionary, codes, bounds, self._encode_words
        )
        if not add_ends:
            return ids, bounds
        ends = np.tile([self._vocabulary.begin_id, self._vocabulary.end_id], len(texts))
        return np.insert(ids, np.repeat(bounds, 2)[1:-1], ends), bounds + 2 * np.arange(
            len(bounds)
        )

    def tokens(self, word: str) -> list[str]:
        """The pieces of a word, with each character that is no piece as a token of its own."""
        longest = list(word)
        # Matches come by rising end, so the last one at each start is the longest.
        for last, piece in self._automaton.iter(word):
            longest[last + 1 - len(piece)] = piece
        compatible = self._vocabulary.compatible
        shorter = self._shorter
        failed = bytearray(len(word) // 8 + 1)
        tokens, position, candidate = [""], 0, longest[0]
        while True:
            end = position + len(candidate)
            if not failed[end >> 3] >> (end & 7) & 1 and compatible(
                tokens[-1], candidate
            ):
                tokens.append(candidate)
                if end == len(word):
                    return tokens[1:]
                position, candidate = end, longest[end]
            elif len(candidate) > 1:
                candidate = shorter[candidate]
            else:
                failed[position >> 3] |= 1 << (position & 7)
                candidate = tokens.pop()
                position -= len(candidate)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids, bounds = [], [0]
        for word in words:
            for token in self.tokens(word):
                ids += self._vocabulary.ids_of(token)
            bounds.append(len(ids))
        return (
            ragged.to_binary_array(np.array(ids, TOKEN_ID), np.array(bounds))
            .to_numpy(False)
            .tolist()
        )

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """The pairs of bytes that no token holds. They divide a text into independent words."""
        apart = np.ones((256, 256), bool)
        apart[:, 0x80:0xC0] = False
        for piece in self._vocabulary.ids:
            for pair in pairwise(piece.encode()):
                apart[pair] = False
        return apart.ravel()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._shorter:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """For each piece of several characters, its longest proper prefix that is a token."""
        pieces = self._vocabulary.ids
        return {
            piece: next(
                (
                    piece[:size]
                    for size in range(len(piece) - 1, 1, -1)
                    if piece[:size] in pieces
                ),
                piece[0],
            )
            for piece in pieces
            if len(piece) > 1
        }


class Decoder:
    """Turns batches of packed ids back into texts."""

    def __init__(self, vocabulary: PieceVocabulary):
        respelled = {b"": _CONTROL, _CONTROL: _INVALID}
        surfaces = [respelled.get(surface, surface) for surface in vocabulary.surfaces]
        opening = list(surfaces)
        for piece, token_id in vocabulary.ids.items():
            opening[token_id] = piece.removeprefix(" ").encode()
        # The second half spells each id as a text's first, without the space that encoding adds.
        self._surfaces = pa.array(surfaces + opening, pa.large_binary())
        self._is_visible = np.array([bool(surface) for surface in vocabulary.surfaces])

    def decode(self, packed: pa.Array) -> pa.Array:
        """One string for each row of ids."""
        raw, bounds = ragged.flatten_bytes(packed)
        ids = raw.view(TOKEN_ID).astype(np.int64)
        bounds = bounds // TOKEN_ID.itemsize
        visible = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        firsts = visible[np.searchsorted(visible, bounds[:-1])]
        ids[firsts[firsts < bounds[1:]]] += len(self._is_visible)
        utf8, piece_bounds = ragged.flatten_bytes(self._surfaces.take(ids))
        texts = ragged.to_binary_array(utf8, piece_bounds[bounds]).to_pylist()
        return pa.array(
            [text.decode(errors=_DECODE_ERROR_HANDLER) for text in texts], pa.string()
        )

"""Batches of text represented as flat arrays of bytes, words and lines."""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeloom.llm import ragged

SYMBOLS = "#*$%&|<>"


class CharClass(IntEnum):
    """Character classes. Terms consist of the classes up to and including ``DIGIT``."""

    LETTER = 0
    CAPITAL = 1
    DIGIT = 2
    SPACE = 3
    FULL_STOP = 4
    EXCLAMATION = 5
    SYMBOL = 6
    OTHER = 7


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a text batch, in order of occurrence.

    Attributes:
        vocabulary: The distinct words.
        codes: Each word's index in the vocabulary.
        bounds: Per-text offsets into ``codes``.
        starts, ends: Each word's byte offsets within the batch.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return ragged.owners(self.bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]


class TextBatch:
    """A batch of non-null strings, with a flat byte buffer (``utf8``) and offsets (``bounds``)."""

    def __init__(self, strings: pa.Array):
        self.strings = strings
        self.utf8, self.bounds = ragged.flatten_bytes(strings)

    def __len__(self) -> int:
        return len(self.strings)

    def words(self, breaks: np.ndarray | None = None) -> WordBatch:
        """Split the texts into words on ASCII whitespace and at the byte offsets in ``breaks``."""
        return self._runs(
            (self.utf8 != 0x20) & ((self.utf8 < 0x09) | (self.utf8 > 0x0D)), breaks
        )

    def terms(self) -> WordBatch:
        """Extract terms: runs of letters, combining marks and digits, in any script."""
        return self._runs(self.kinds <= CharClass.DIGIT.value)

    @cached_property
    def kinds(self) -> np.ndarray:
        """The ``CharClass`` of the character that each byte belongs to."""
        byte_classes = np.frombuffer(
            bytearray(self.utf8).translate(_build_ascii_class_table()), np.uint8
        )
        non_ascii = np.flatnonzero(self.utf8 >= 0x80)
        points = code_points(self.utf8[non_ascii].tobytes().decode())
        distinct, codes = np.unique(points, return_inverse=True)
        char_classes = np.array(
            [_classify_char(chr(point)) for point in distinct], np.uint8
        )[codes]
        byte_classes[non_ascii] = char_classes[
            np.cumsum(self.utf8[non_ascii] >= 0xC0) - 1
        ]
        return byte_classes

    def count_bytes(self, char_class: CharClass) -> np.ndarray:
        """Count the bytes in each text that belong to the given character class."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.kinds == char_class.value), self.bounds)
        )

    def count_lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
        line_lists = pc.split_pattern(self.strings, "\n")
        lines = line_lists.flatten().dictionary_encode()
        codes = lines.indices.to_numpy()
        non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy()[
                codes
            ]
            > 0
        )
        text_indices = ragged.owners(line_lists.offsets.to_numpy())[non_blank]
        distinct_line_texts = np.unique(text_indices << 32 | codes[non_blank]) >> 32
        line_counts = np.bincount(text_indices, minlength=len(self))
        return line_counts, line_counts - np.bincount(
            distinct_line_texts, minlength=len(self)
        )

    def char_offsets(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets within the batch to code point offsets within each text."""
        text_starts = self.bounds[text_indices]
        n_continuation = np.searchsorted(
            self._trailing, byte_offsets
        ) - np.searchsorted(self._trailing, text_starts)
        return byte_offsets - text_starts - n_continuation

    @cached_property
    def _trailing(self) -> np.ndarray:
        return np.flatnonzero(self.utf8 & 0xC0 == 0x80)

    def _runs(
        self, word_mask: np.ndarray, breaks: np.ndarray | None = None
    ) -> WordBatch:
        continues_run = np.zeros(len(word_mask) + 1, bool)
        continues_run[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_run[self.bounds] = False
        if breaks is not None:
            continues_run[breaks] = False
        starts = np.flatnonzero(word_mask & ~continues_run[:-1])
        ends = np.flatnonzero(word_mask & ~continues_run[1:]) + 1
        byte_offsets = np.append(np.column_stack([starts, ends]), len(word_mask))
        runs_and_gaps = ragged.to_string_array(self.utf8, byte_offsets)
        runs = runs_and_gaps.take(
            np.arange(0, len(runs_and_gaps), 2)
        ).dictionary_encode()
        word_offsets = np.searchsorted(starts, self.bounds)
        return WordBatch(
            runs.dictionary, runs.indices.to_numpy(), word_offsets, starts, ends
        )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_ascii_class_table() -> bytes:
    return bytes(_classify_char(chr(byte)) for byte in range(256))


def _classify_char(char: str) -> CharClass:
    unicode_category = category(char)
    if unicode_category[0] in "LM":
        return CharClass.CAPITAL if unicode_category == "Lu" else CharClass.LETTER
    if unicode_category[0] == "N":
        return CharClass.DIGIT
    if char.isspace():
        return CharClass.SPACE
    if char in SYMBOLS:
        return CharClass.SYMBOL
    return {".": CharClass.FULL_STOP, "!": CharClass.EXCLAMATION}.get(
        char, CharClass.OTHER
    )

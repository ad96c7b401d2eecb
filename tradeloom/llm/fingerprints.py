"""Lempel-Ziv phrase fingerprints, which are similar for texts that compress well together.

Each text is parsed with LZ78, where every phrase is the shortest one not yet in the dictionary. The
fingerprint is a MinHash signature of that dictionary, so the fraction of matching coordinates in
two fingerprints estimates the Jaccard similarity of their phrase sets.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradeloom.llm.execution import ship_library, sanitize_text, with_struct_fields
from tradeloom.llm.minhash import COORDINATE_DTYPE, hash_all, signature

_HEX_DIGITS = 2 * COORDINATE_DTYPE.itemsize
_COORDINATE_PATTERN = f".{{{_HEX_DIGITS}}}"
_MIN_RESUME_PREFIX_LENGTH = 200


def add_fingerprints(
    documents: DataFrame, coordinates: int = 128, **sources: str
) -> DataFrame:
    """Add a hex fingerprint column per ``name=text_column`` (default: ``fingerprint="text"``).

    Identical texts have identical fingerprints. Null and empty texts share a sentinel fingerprint.
    All rows are preserved, and the new columns replace any with the same name. Within a batch,
    duplicate texts and the common prefixes of revisions are parsed only once.
    """
    ship_library(documents.sparkSession)
    sources = sources or {"fingerprint": "text"}
    output_cols = list(sources)

    @F.arrow_udf(StructType([StructField(name, StringType()) for name in output_cols]))
    def fingerprint_all(columns: pa.Array) -> pa.Array:
        encoded = pa.chunked_array(columns.flatten()).dictionary_encode()
        unique_texts = encoded.chunks[-1].dictionary
        order = pc.sort_indices(unique_texts).to_numpy()
        ordered_fingerprints = compute_fingerprints(
            (unique_texts[index].as_py() for index in order), coordinates
        )
        fingerprints = pa.array(ordered_fingerprints, pa.string()).take(
            np.argsort(order)
        )
        output_arrays = [fingerprints.take(column.indices) for column in encoded.chunks]
        return pa.StructArray.from_arrays(output_arrays, output_cols)

    texts = F.struct(
        *(sanitize_text(column).alias(name) for name, column in sources.items())
    )
    return with_struct_fields(documents, fingerprint_all(texts), output_cols)


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching coordinates (0 to 1), or null if either input is null."""
    left, right = (
        F.regexp_extract_all(name, F.lit(_COORDINATE_PATTERN), 0)
        for name in (left_col, right_col)
    )
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.array_size(matches) * _HEX_DIGITS / F.octet_length(left_col)


def compute_fingerprints(texts: Iterable[str], coordinates: int) -> Iterator[str]:
    """Yield each text's fingerprint, reusing the parse of a prefix shared by consecutive texts."""
    empty_parse = prefix_parse = Parse.blank(coordinates)
    for text, next_text in pairwise(chain(texts, [""])):
        parse, prefix_parse = prefix_parse, empty_parse
        prefix_length = _common_prefix_length(text, next_text)
        if prefix_length >= max(parse.length, _MIN_RESUME_PREFIX_LENGTH):
            parse = prefix_parse = parse.extended(text[parse.length : prefix_length])
        yield parse.extended(text[parse.length :]).signature.tobytes().hex()


@dataclass(frozen=True)
class Parse:
    """LZ78 parser state after ``length`` characters, with the MinHash signature of its phrases."""

    length: int
    phrases: set[str]
    unfinished: str
    signature: np.ndarray

    @classmethod
    def blank(cls, coordinates: int) -> "Parse":
        """Return the parser state for an empty string."""
        return cls(0, set(), "", signature(hash_all([]), coordinates))

    def extended(self, suffix: str) -> "Parse":
        """Return a new parser state after consuming ``suffix``."""
        phrases = set(self.phrases)
        phrase = self.unfinished
        new_phrases = []
        for char in suffix:
            phrase += char
            if phrase not in phrases:
                phrases.add(phrase)
                new_phrases.append(phrase.encode())
                phrase = ""
        min_hashes = np.minimum(
            self.signature, signature(hash_all(new_phrases), len(self.signature))
        )
        return Parse(self.length + len(suffix), phrases, phrase, min_hashes)


def _common_prefix_length(text: str, other: str) -> int:
    lengths = range(1, len(text) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not other.startswith(text[:length])
    )

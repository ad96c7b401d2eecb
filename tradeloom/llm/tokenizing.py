"""Tokenize documents with a ``tokenizers`` file and split the ids to fit a sequence length."""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeloom.llm import ragged
from tradeloom.llm.execution import Columns, annotate_documents
from tradeloom.llm.texts import TextBatch
from tradeloom.llm.word_cache import TOKEN_ID, WordCache

# Config of a tokenizer that lowercases its input and encodes each word independently.
_WORD_WISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_WISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORDS_PER_CALL = 256


def tokenize(
    documents: DataFrame, tokenizer_path: str, end_id: int, text: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids``: each text's ids followed by ``end_id``, as 32-bit binary.

    No other special tokens are added. A null or empty text yields only ``end_id``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
            BatchTokenizer(file.read())
        )

    def encode_batch(texts: TextBatch) -> Columns:
        ids, offsets = broadcast_tokenizer.value.encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], end_id)
        return {
            "token_ids": ragged.to_binary_array(
                ids_with_eos, offsets + np.arange(len(offsets))
            )
        }

    return annotate_documents(documents, text, encode_batch, "token_ids binary")


def split_into_pieces(
    tokenized_df: DataFrame, max_tokens: int, key: str = "doc_id"
) -> DataFrame:
    """Split each document into pieces of ``max_tokens`` ids, with one row per piece.

    The output has the key column, ``piece``, ``start``, ``length`` and ``token_ids``. Only the last
    piece of a document can be shorter. Null or empty ids produce no rows.
    """
    piece_bytes = max_tokens * TOKEN_ID.itemsize
    offsets = F.sequence(F.lit(0), F.length("token_ids") - 1, F.lit(piece_bytes))
    pieces = F.transform(
        offsets, lambda offset: F.substring("token_ids", offset + 1, piece_bytes)
    )
    pieces = F.when(F.length("token_ids") > 0, pieces)
    return tokenized_df.select(
        key, F.posexplode(pieces).alias("piece", "token_ids")
    ).select(
        key,
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        (F.length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("length"),
        "token_ids",
    )


class BatchTokenizer:
    """Produces the same ids as ``tokenizers``, caching by word when words encode independently."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._cache = WordCache()
        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"]
        self._word_wise = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_WISE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_WISE_PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\|\w+\|>", token["content"]) for token in added_tokens
            )
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the batch and the per-text offsets."""
        if self._word_wise:
            return self._encode_by_word(texts)
        strings = texts.strings.to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.array(
            [token_id for encoding in encodings for token_id in encoding.ids], TOKEN_ID
        )
        return ids, ragged.lengths_to_offsets(
            np.array([len(encoding) for encoding in encodings])
        )

    def _encode_by_word(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts word by word through the cache.

        Lowercasing ASCII and splitting off commas and full stops first halves the cache misses.
        Case affects added tokens and combining mark composition, so such texts are not lowercased.
        """
        case_sensitive = pc.match_substring_regex(texts.strings, r"<\||\pM")
        lowered = TextBatch(
            pc.if_else(case_sensitive, texts.strings, pc.ascii_lower(texts.strings))
        )
        punct_offsets = (
            np.flatnonzero(
                (lowered.utf8[1:] == ord(",")) | (lowered.utf8[1:] == ord("."))
            )
            + 1
        )
        prev_bytes = lowered.utf8[punct_offsets - 1]
        words = lowered.words(
            breaks=punct_offsets[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
        )
        return self._cache.token_ids(
            words.vocabulary, words.codes, words.bounds, self._ask
        )

    def _ask(self, words: list[str]) -> list[bytes]:
        packed_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ids = ragged.to_binary_array(np.array(encoding.ids, TOKEN_ID), offsets)
            packed_ids += ids.to_numpy(False).tolist()
        return packed_ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

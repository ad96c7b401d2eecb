"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradeloom.llm.texts import TextBatch

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "12345 -- 678",
    "  two  leading   spaces and a tail  ",
    "Line\nLine\n\n \nLine \nline\r\nline\r\n",
    "<s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|> x<|startoftext|>.y",
    "▁marked▁▁spaces ▁",
    "no\xa0break em\x85next\x1cunit\x00nul﻿�",
    "İstanbul ΟΔΟΣ Straße J̌ é ́x ﬁ It's DON'T, a.b.,c",
    "日本語のテキスト 🙂👩‍👩‍👧 𝔘𝔫𝔦 \U0010ffff",
    "# * $ % & | < > ##!!",
    "tie tie tie tie tie tie tie",
    " " * 700 + "x" + " " * 333,
    "b" + "a" * 1501,
    "=-" * 800,
]

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing".split(),
    "fr": "eau oi que é è aux ment ier ou ai ç elle".split(),
    "ru": "ов на то ни ст ра ко ел ль ый щи ут".split(),
}


def generate_text(seed: int, num_words: int = 80, language: str = "en") -> str:
    """Generate a text of random pseudo-words with little repetition."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def make_text_batch(texts: list[str | None]) -> TextBatch:
    """Build a ``TextBatch`` as a Spark task receives it, with nulls replaced by empty strings."""
    return TextBatch(pa.array([text or "" for text in texts], pa.string()))


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def collect_sorted_by_doc_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)

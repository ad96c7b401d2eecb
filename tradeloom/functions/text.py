"""Normalization of missing values, whitespace and case in raw string columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null, matching the default NA values of pandas.read_csv.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace exact matches of ``tokens`` with null, leaving other values unchanged."""
    return F.when(~text.isin(*tokens), text) if tokens else text


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; plain ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or whitespace-only."""
    return F.coalesce(strip(text) == "", F.lit(True))


def normalize_word(
    text: Column, common_values: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Trim and lowercase text, mapping ``tokens`` to null. ``common_values`` skip normalization."""
    is_normalized = text.isin([word for word in common_values if word not in tokens])
    return F.when(is_normalized, text).otherwise(
        F.lower(strip(null_if_missing(text, tokens)))
    )


def normalize_code(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Trim and uppercase text, mapping ``tokens`` to null. Values of only A-Z take a fast path."""
    code = F.when(text.rlike(r"\A[A-Z]++\z"), text).otherwise(F.upper(strip(text)))
    return F.when(~text.isin(*tokens), code)

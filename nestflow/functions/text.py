"""Tokenization and text normalization for search."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A token is a maximal run of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Tokenize text, preserving case and token order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def tokens(text: Column) -> Column:
    """Lowercase and tokenize text, preserving accents and token order, without stemming."""
    return words(F.lower(text))


def occurrences(token_array: Column, term: Column) -> Column:
    """Count the occurrences of ``term`` in an array of tokens."""
    return F.array_size(token_array) - F.array_size(F.array_remove(token_array, term))


def has_phrase(text: Column, phrase: str) -> Column:
    """Check whether the tokens of ``phrase`` occur consecutively in text, ignoring separators."""

    def join_tokens(value: Column) -> Column:
        return F.concat(F.lit(" "), F.array_join(tokens(value), " "), F.lit(" "))

    return join_tokens(text).contains(join_tokens(F.lit(phrase)))


@F.pandas_udf(StringType())
def _normalize_nfd(texts: pd.Series) -> pd.Series:
    """Apply Unicode NFD normalization, for which Spark has no built-in function."""
    return texts.astype("string").str.normalize("NFD")


def _strip_marks_and_lowercase(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"\p{M}+", ""))


def normalize_text(text: Column) -> Column:
    """Strip accents and lowercase text. Canonically equivalent inputs give the same result."""
    return _strip_marks_and_lowercase(_normalize_nfd(text))


def normalize_literal(text: str) -> Column:
    """Normalize a string literal the same way as :func:`normalize_text`."""
    return _strip_marks_and_lowercase(F.lit(unicodedata.normalize("NFD", text)))

"""Tokenization of film descriptions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words ignored when comparing descriptions.
STOP_WORDS = ("a", "an", "and", "in", "the", "of", "who")


def extract_keywords(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return distinct lowercase tokens excluding stop words, or null for null or empty text.

    Splits only on the space character and does not trim. Punctuation therefore stays
    attached, and a leading, trailing or double space yields an empty token.
    """
    words = F.split(F.lower(F.nullif(text, F.lit(""))), " ")
    return F.array_except(words, F.lit(list(stop_words)).cast("array<string>"))


def extract_normalized_words(text: Column) -> Column:
    """Return distinct lowercase tokens without punctuation, whitespace or stop words, for use as model features."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_except(words, F.lit(list(STOP_WORDS)))

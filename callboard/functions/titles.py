"""Normalize titles into keys for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"[ \t\n\r\xA0]+"
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def title_key(title: Column | str) -> Column:
    """Lowercase a title and normalize its whitespace, preserving accents and punctuation."""
    return F.trim(F.regexp_replace(F.lower(title), _WHITESPACE_PATTERN, " "))


def title_words(title: Column | str) -> Column:
    """Return a title's lowercase words joined by single spaces, without punctuation or symbols."""
    return F.trim(F.regexp_replace(F.lower(title), _NON_WORD_PATTERN, " "))

"""Normalization functions for codes and names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# Space, tab and non-breaking space.
PADDING_CHARS = " \t\u00a0"


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def plain_code(code: Column | str) -> Column:
    """Normalize a code by trimming ``PADDING_CHARS`` and uppercasing ASCII letters."""
    return translate(btrim(code, lit(PADDING_CHARS)), ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def plain_name(name: Column | str) -> Column:
    """Normalize a name to lowercase, keeping only ASCII letters and digits."""
    return ascii_lower(regexp_replace(name, "[^A-Za-z0-9]+", ""))


def words(name: Column | str) -> Column:
    """Split a name into distinct alphanumeric tokens, lowercasing ASCII letters."""
    return array_distinct(
        regexp_extract_all(ascii_lower(name), lit(r"[\p{L}\p{N}]+"), 0)
    )


def trigrams(text: Column | str) -> Column:
    """Return all overlapping three-character substrings, in order."""
    return regexp_extract_all(text, lit("(?s)(?=(...))"), 1)

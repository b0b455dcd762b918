"""Normalization for case- and accent-insensitive matching of names and free text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented Latin, Greek or Cyrillic letter to its base letter."""
    decomposed = {
        chr(code): unicodedata.normalize("NFD", chr(code)) for code in range(0x2000)
    }
    return {
        letter: chars[0]
        for letter, chars in decomposed.items()
        if len(chars) > 1
        and all(unicodedata.category(mark) == "Mn" for mark in chars[1:])
    }


_BASE_LETTERS = _build_base_letter_map()


def strip_accents(text: Column) -> Column:
    """Remove accents, handling both precomposed characters and combining marks."""
    translated = F.translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(translated, r"\p{M}", "")


def fold_name(name: Column) -> Column:
    """Normalize a name for comparison: strip accents, uppercase and trim spaces."""
    return F.trim(F.upper(strip_accents(name)))


def words(text: Column) -> Column:
    """Split text into words normalized with ``fold_name``. Null input returns an empty array."""
    normalized = fold_name(F.lower(F.coalesce(text, F.lit(""))))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def is_non_empty(column_name: str) -> Column:
    """Check whether the column is neither null nor an empty string."""
    return F.col(column_name).isNotNull() & (F.col(column_name) != "")

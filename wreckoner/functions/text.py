"""Free-text normalization. These functions process the whole string and are locale-independent."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)


def ascii_upper(text: Column) -> Column:
    """Convert a-z to uppercase, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    # upper() is several times faster than translate(), and equivalent on ASCII text.
    return when(is_ascii, upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def ascii_lower(text: Column) -> Column:
    """Convert A-Z to lowercase, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_text(text: Column) -> Column:
    """Normalize case and spacing, and mask numbers: 'rule  12.5 ' becomes 'RULE #.#'."""
    masked_text = regexp_replace(ascii_upper(text), "[0-9]+", "#")
    return trim(regexp_replace(masked_text, " {2,}", " "))


def distinct_terms(text: Column) -> Column:
    """Return the distinct alphabetic tokens in the text, with a-z converted to uppercase."""
    return array_distinct(regexp_extract_all(ascii_upper(text), lit(r"\p{L}+"), 0))

"""Text normalisation, tokenisation, and token truncation and padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

from tablewright.functions.columns import ColumnOrName, column

OUTER_WHITESPACE_PATTERN = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)

# English stemming rules as (pattern, replacement), applied in order: plurals, -ed and -ing (including any doubled
# consonant before them), -ly, and the final -e and -y that vary between inflections of the same word.
SUFFIX_RULES = (
    (r"(?<=ss)es\z", ""),
    (r"(?<=..)ies\z", "y"),
    (r"(?<=..[^siu])s\z", ""),
    (r"\A(?=.*[aeiouy].*(?:ed|ing)\z)(.{2,})([bdgmnprt])\2(?:ed|ing)\z", "$1$2"),
    (r"\A(?=.*[aeiouy].*(?:ed|ing)\z)(.{3,})(?:(?<!e)ed|ing)\z", "$1"),
    (r"(?<=....)(?<!p)ly\z", ""),
    (r"(?<=..[^e])e\z", ""),
    (r"(?<=.[^aeiou])y\z", "i"),
)


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. `trim` would leave tabs and non-breaking spaces."""
    return regexp_replace(column(text), OUTER_WHITESPACE_PATTERN, "")


def normalize_category(text: ColumnOrName) -> Column:
    """Lowercase a manually entered category value and strip surrounding whitespace."""
    return strip_whitespace(lower(column(text)))


def extract_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return all regex matches in order of occurrence."""
    return regexp_extract_all(column(text), lit(pattern), 0)


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z and replace non-ASCII characters with spaces, since some of them would lowercase to ASCII."""
    return lower(regexp_replace(column(text), r"[^\x00-\x7F]", " "))


def tokenize_ascii(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of ASCII letters. Digits and all other characters are delimiters."""
    return extract_matches(lower_ascii(text), "[a-z]+")


def tokenize_unicode(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of two or more Unicode letters, numbers or underscores."""
    return extract_matches(lower(column(text)), r"[\p{L}\p{N}_]{2,}+")


def shorten_stretches(text: ColumnOrName) -> Column:
    """Collapse runs of a repeated character to two, e.g. `verrrry` becomes `verry`."""
    return regexp_replace(column(text), r"(.)\1{2,}+", "$1$1")


def stem_word(word: ColumnOrName) -> Column:
    """Reduce a lowercase English word to the stem shared by its inflected forms."""
    stem = column(word)
    for pattern, replacement in SUFFIX_RULES:
        stem = regexp_replace(stem, pattern, replacement)
    return stem


def truncate_tokens(tokens: ColumnOrName, length: int) -> Column:
    """Keep the last `length` tokens, or all of them if there are fewer."""
    tokens = column(tokens)
    return when(size(tokens) > length, F.slice(tokens, -length, length)).otherwise(
        tokens
    )


def pad_tokens(tokens: ColumnOrName, length: int, padding: Column | int = 0) -> Column:
    """Left-pad or left-truncate to exactly `length` tokens."""
    return F.slice(
        concat(array_repeat(lit(padding), length), truncate_tokens(tokens, length)),
        -length,
        length,
    )

"""String helpers for whitespace stripping, integer parsing and tokenization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    size,
    split,
    when,
    zip_with,
)

# Unicode whitespace, plus the four ASCII separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The same characters, as a Java regex character class.
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def escape_regex(text: str) -> str:
    """Escape text so that a Java regex matches it literally, even inside a character class."""
    return "".join("\\" + c if c in string.punctuation else c for c in text)


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` only removes spaces."""
    return btrim(text, lit(WHITESPACE))


def strip_or_empty(text: Column | str) -> Column:
    """Strip whitespace and replace null with ``''``."""
    return coalesce(strip(text), lit(""))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign; return null on invalid input or overflow."""
    is_integer = text.rlike(rf"\A{SPACE_PATTERN}*+[+-]?[0-9]++{SPACE_PATTERN}*+\z")
    return when(is_integer, strip(text).try_cast(data_type))


def words(text: Column | str) -> Column:
    """Tokenize already stripped text on runs of whitespace."""
    return split(text, f"{SPACE_PATTERN}+")


def word_bigrams(tokens: Column) -> Column:
    """Build space-separated bigrams from a non-empty array of tokens."""
    num_bigrams = size(tokens) - 1
    return zip_with(
        F.slice(tokens, 1, num_bigrams),
        F.slice(tokens, 2, num_bigrams),
        lambda a, b: concat_ws(" ", a, b),
    )

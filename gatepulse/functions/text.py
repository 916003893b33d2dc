"""Splitting, trimming and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, btrim, coalesce, get, lit, rtrim, split, when

# A run of ASCII whitespace and a run of commas each count as a separate delimiter.
TOKEN_SEPARATOR = r"\s+|,+"
_SEPARATOR_CHARACTERS = " \t\n\v\f\r,"
_SPACE_AND_CONTROL_CHARACTERS = "".join(map(chr, range(ord(" ") + 1)))


def tokens(line: Column) -> Column:
    """Split a line into an array of tokens.

    ``"a, b"`` has an empty token between its two separators. Trailing empty tokens are dropped, so
    a line containing only separators yields no tokens, while an empty line yields one empty token.
    """
    stripped = rtrim(line, lit(_SEPARATOR_CHARACTERS))
    return when(line.rlike(r"\A[\s,]++\z"), array()).otherwise(
        split(stripped, TOKEN_SEPARATOR)
    )


def split_comma_fields(line: Column, num_fields: int) -> list[Column]:
    """Return the first ``num_fields`` comma-separated fields, with null for missing ones.

    Quotes are treated as ordinary characters.
    """
    fields = split(line, ",", num_fields + 1)
    return [get(fields, index) for index in range(num_fields)]


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return btrim(text, lit(_SPACE_AND_CONTROL_CHARACTERS))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches a Java regular expression. Returns false for null."""
    return coalesce(text.rlike(rf"\A(?:{pattern})\z"), lit(False))


def parse_strict_integer(text: Column, data_type: str, signs: str = "+-") -> Column:
    """Parse ASCII digits with an optional sign, returning null on invalid input or overflow.

    Unlike a plain cast, this rejects surrounding whitespace.
    """
    return when(text.rlike(rf"\A[{signs}]?[0-9]+\z"), text.try_cast(data_type))

"""Tokenization and stop word removal for free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, lit, lower, regexp_extract_all

# A token is a run of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens. A token's array index is its position."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def is_term(token: Column, stop_words: Sequence[str]) -> Column:
    return ~token.isin(list(stop_words))


def terms(all_tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(all_tokens, lambda token: is_term(token, stop_words))


def distinct_terms(text: Column | str, stop_words: Sequence[str]) -> Column:
    return array_distinct(terms(tokens(text), stop_words))

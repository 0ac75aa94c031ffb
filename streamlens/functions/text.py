"""Column expressions for tokenizing and analyzing post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    encode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftright,
    sort_array,
    split,
    when,
)

# Minimum length, in UTF-16 code units, for a non-hashtag token to count as a long word.
LONG_WORD_MIN_LENGTH = 5
UNDETERMINED_LANGUAGE = "und"


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, where a character above U+FFFF counts as two."""
    char_count = length(text)
    # Such a character takes four UTF-8 bytes, so text with fewer than three extra bytes can skip encoding.
    can_skip_encoding = octet_length(text) - char_count < 3
    return when(can_skip_encoding, char_count).otherwise(
        shiftright(octet_length(encode(text, "UTF-16BE")), 1)
    )


def tokens(text: Column) -> Column:
    """Split on spaces into non-empty tokens, preserving case and punctuation. Tabs and newlines are not delimiters."""
    return array_remove(split(text, " "), "")


def is_hashtag(token: Column) -> Column:
    """Check whether a token starts with ``#``, including a bare ``#``."""
    return token.startswith("#")


def is_long_word(token: Column) -> Column:
    """Check whether a token meets the minimum length for a meaningful word and is not a hashtag."""
    return ~is_hashtag(token) & (
        (length(token) >= LONG_WORD_MIN_LENGTH)
        | (utf16_length(token) >= LONG_WORD_MIN_LENGTH)
    )


def token_kind(token: Column) -> Column:
    """Classify a token as ``hashtag``, ``word`` or ``short``."""
    return (
        when(is_hashtag(token), "hashtag")
        .when(is_long_word(token), "word")
        .otherwise("short")
    )


def distinct_hashtags(text: Column) -> Column:
    """Extract distinct hashtags, sorted by code point."""
    return sort_array(array_distinct(F.filter(tokens(text), is_hashtag)))


def distinct_long_words(text: Column) -> Column:
    """Extract distinct long words."""
    return array_distinct(F.filter(tokens(text), is_long_word))


def normalized_words(text: Column) -> Column:
    """Extract distinct lowercased words, excluding hashtags, mentions, links and punctuation."""
    word_tokens = F.filter(
        tokens(text),
        lambda token: ~(
            is_hashtag(token) | token.startswith("@") | token.contains("://")
        ),
    )
    return array_distinct(
        regexp_extract_all(
            lower(array_join(word_tokens, " ")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
    )


def distinct_links(text: Column) -> Column:
    """Extract distinct tokens that start with ``https://``."""
    return array_distinct(
        F.filter(tokens(text), lambda token: token.startswith("https://"))
    )


def language(lang: Column) -> Column:
    """Return the language code, defaulting to undetermined when null."""
    return coalesce(lang, lit(UNDETERMINED_LANGUAGE))

"""Expressions for treating search text as a SQL LIKE pattern.

Search text is interpreted as ``%text%``: ``%`` matches any sequence of characters, ``_`` matches
any single character, and a backslash escapes the next character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

_WILDCARD_OR_LITERAL = r"(?s)%++|_|(?:\\.|[^%_\\])++"


def is_literal_pattern(search_text: Column) -> Column:
    """Return whether the text has no wildcards or escapes, so a substring match is sufficient."""
    return ~search_text.rlike(r"[%_\\]")


def extract_literals(search_text: Column) -> Column:
    """Return the literal substrings between wildcards. Every match contains all of them."""
    return transform(
        F.filter(_tokenize_pattern(search_text), lambda token: ~token.rlike(r"\A[%_]")),
        _unescape,
    )


def to_regex(search_text: Column) -> Column:
    """Convert the search text to an equivalent regular expression.

    Each ``%`` opens an atomic group to prevent catastrophic backtracking.
    """

    def token_to_regex(token: Column) -> Column:
        escaped = regexp_replace(_unescape(token), r"\p{Punct}", r"\\$0")
        return (
            when(token.startswith("%"), ")(?>.*?")
            .when(token == "_", ".")
            .otherwise(escaped)
        )

    body = array_join(transform(_tokenize_pattern(search_text), token_to_regex), "")
    return concat(lit(r"(?s)\A(?>"), body, lit(r"\z)"))


def _tokenize_pattern(search_text: Column) -> Column:
    pattern = concat(lit("%"), search_text, lit("%"))
    return regexp_extract_all(pattern, lit(_WILDCARD_OR_LITERAL), 0)


def _unescape(token: Column) -> Column:
    return regexp_replace(token, r"(?s)\\(.)", "$1")

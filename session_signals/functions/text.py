"""Text cleaning and word extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    trim,
)

from session_signals.config import MAX_TEXT_CHARS

# Unicode whitespace: the control characters that separate text, plus all separator characters.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_PATTERN = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"

# Match any whitespace run except a single space, which is the common case and needs no replacement.
_COLLAPSIBLE_WHITESPACE_PATTERN = (
    f"{_WHITESPACE_PATTERN}(?:{_WHITESPACE_PATTERN}++|(?<! ))"
)


def collapse_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to a single space and trim. Null becomes an empty string."""
    return trim(
        regexp_replace(coalesce(text, lit("")), _COLLAPSIBLE_WHITESPACE_PATTERN, " ")
    )


def normalize_text(text: Column, max_chars: int = MAX_TEXT_CHARS) -> Column:
    """Collapse whitespace and truncate to ``max_chars`` code points for storage and scoring."""
    return substring(collapse_whitespace(text), 1, max_chars)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def distinct_words(text: Column, min_letters: int = 1) -> Column:
    """Return the distinct lowercased words (maximal ASCII letter runs), or null for null text."""
    words = regexp_extract_all(text, lit(f"[A-Za-z]{{{min_letters},}}"), 0)
    return array_distinct(transform(words, lambda word: lower(word)))

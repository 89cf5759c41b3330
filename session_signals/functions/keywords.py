"""Multi-keyword literal search over lowercased text.

Both functions run on Arrow batches with an automaton that scans each text once. ``rlike`` would
try every keyword at every position, making it the bottleneck of any job that uses it.
Lowercasing is also done in Arrow, which maps each character to exactly one character.
"""

import string
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

_WORD_CHARACTERS = string.ascii_lowercase + string.digits

# Much larger patterns exceed the regex automaton's memory budget and run hundreds of times slower.
_KEYWORDS_PER_PATTERN = 250


def contains_any(
    text: Column, keywords: Sequence[str], at_word_start: bool = False
) -> Column:
    """Return whether the lowercased text contains any keyword, or false for null text.

    With ``at_word_start``, matches directly preceded by an ASCII letter or digit are ignored.
    """
    if not keywords:
        return lit(False)
    escaped_keywords = (
        "".join(rf"\x{{{ord(char):x}}}" for char in keyword) for keyword in keywords
    )
    prefix = f"(?:^|[^{_WORD_CHARACTERS}])" if at_word_start else ""
    groups = batched(escaped_keywords, _KEYWORDS_PER_PATTERN)
    patterns = [f"{prefix}(?:{'|'.join(group)})" for group in groups]

    @arrow_udf("boolean")
    def has_keyword(texts: pa.Array) -> pa.Array:
        lower_texts = pc.utf8_lower(texts)
        matches = (
            pc.match_substring_regex(lower_texts, pattern) for pattern in patterns
        )
        return reduce(pc.or_, matches).fill_null(False)

    return has_keyword(text)


def keywords_in(text: Column, keywords: Sequence[str]) -> Column:
    """Return a map from each matched keyword to whether any of its matches starts a word.

    Overlapping matches are included, so "banking" matches both "bank" and "banking".
    """
    if not keywords:
        return lit(None).cast("map<string,boolean>")

    @arrow_udf("map<string,boolean>")
    def find_keywords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for keyword in keywords:
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()

        def search(lower_text: str) -> list[tuple[str, bool]]:
            matches = {}
            for end_index, keyword in automaton.iter(lower_text):
                prev_index = end_index - len(keyword)
                starts_word = (
                    prev_index < 0 or lower_text[prev_index] not in _WORD_CHARACTERS
                )
                matches[keyword] = starts_word or matches.get(keyword, False)
            return list(matches.items())

        for texts in batches:
            lower_texts = (
                pc.utf8_lower(texts).fill_null("").to_numpy(zero_copy_only=False)
            )
            yield pa.array(
                list(map(search, lower_texts)), pa.map_(pa.string(), pa.bool_())
            )

    return find_keywords(text)

"""Normalisation of free text."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower

from assayer.functions.sql import ColumnOrName, as_column
from assayer.functions.strings import regex_quote, regex_recode

# Letters, combining marks and the underscore. U+20000 is already a letter, but listing it
# explicitly makes Java's lookbehind step by whole code points rather than by surrogate halves.
_WORD_CHARACTER = "[\\p{L}\\p{M}_\U00020000]"


def clean_text(column: ColumnOrName, stop_words: Iterable[str] = ()) -> Column:
    """Lowercase text, remove digits, stop words and punctuation, and collapse whitespace.

    Stop words are removed before punctuation, so those with apostrophes still match. Punctuation
    and symbols are not replaced with spaces, and the result is not trimmed. Null is treated as an
    empty string.
    """
    patterns = [r"\p{Nd}+", r"[\p{P}\p{S}]+"]
    if words := set(stop_words) - {""}:
        patterns.insert(
            1,
            f"(?<!{_WORD_CHARACTER})(?:{_longest_match_pattern(words)})(?!{_WORD_CHARACTER})",
        )
    rules = [*((pattern, "") for pattern in patterns), (r"\p{IsWhite_Space}+", " ")]
    return regex_recode(lower(coalesce(as_column(column), lit(""))), rules)


def _longest_match_pattern(words: set[str]) -> str:
    """Build a longest-first regex alternation, grouped by initial so that mismatches fail fast."""
    sorted_words = sorted(words, key=lambda word: (word[0], -len(word), word))
    return "|".join(
        f"{regex_quote(initial)}(?:{'|'.join(regex_quote(word[1:]) for word in group)})"
        for initial, group in groupby(sorted_words, key=lambda word: word[0])
    )

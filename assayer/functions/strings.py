"""String expressions for parsing names and codes and for building keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_replace,
    split,
    substring,
    substring_index,
    trim,
)

from assayer.functions.sql import ColumnOrName, as_column


def extract_title(full_name: ColumnOrName) -> Column:
    """Extract the title from ``Surname, Title. Given``, between the last ", " and the next "."."""
    return substring_index(substring_index(as_column(full_name), ", ", -1), ".", 1)


def split_token(column: ColumnOrName, pattern: str, index: int) -> Column:
    """Split on ``pattern`` and return the trimmed token at 0-based ``index``, or null if absent."""
    return trim(get(split(as_column(column), pattern, index + 2), index))


def regex_recode(column: ColumnOrName, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply case-sensitive (pattern, replacement) rules in order."""
    text = as_column(column)
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def first_char(column: ColumnOrName, default: str) -> Column:
    """Return the first character, or ``default`` for null and empty strings."""
    return coalesce(nullif(substring(as_column(column), 1, 1), lit("")), lit(default))


def concat_key(columns: Sequence[ColumnOrName], sep: str = "_") -> Column:
    """Concatenate columns into a composite key, writing nulls as NA to preserve positions."""
    parts = [
        coalesce(as_column(column).cast("string"), lit("NA")) for column in columns
    ]
    return concat_ws(sep, *parts)


def regex_quote(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regular expression."""
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)

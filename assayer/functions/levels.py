"""Column expressions for binning values and for recoding or encoding categorical levels."""

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    rint,
    substr,
    try_element_at,
    when,
    year,
)

from assayer.functions.sql import ColumnOrName, as_column, literal_column
from assayer.functions.strings import regex_quote

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
MONTH_NUMBERS = {month: number for number, month in enumerate(MONTHS, start=1)}


def map_values(
    column: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up each value in ``mapping``, returning ``default`` for null and unmapped values."""
    if not mapping:
        return lit(default)
    mapped = try_element_at(literal_column(mapping), as_column(column))
    return mapped if default is None else coalesce(mapped, lit(default))


def recode(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Recode levels with a many-to-one mapping, leaving unmapped values unchanged."""
    value = as_column(column)
    return map_values(value, mapping, default=value)


def recode_prefix(column: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace the longest matching prefix once, keeping the rest of the string."""
    text = as_column(column)
    pattern = "|".join(
        regex_quote(key) for key in sorted(mapping, key=len, reverse=True)
    )
    prefix = regexp_extract(text, f"^(?:{pattern})", 0)
    return concat(map_values(prefix, mapping, ""), substr(text, length(prefix) + 1))


def case_label(rules: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the label of the first matching (condition, label) rule, as in SQL CASE WHEN."""
    (condition, label), *remaining_rules = rules
    case_expr = when(condition, label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr if default is None else case_expr.otherwise(default)


def bin_numeric(
    column: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[Any],
    closed: Literal["left", "right"],
) -> Column:
    """Assign values to labelled bins defined by ascending ``edges``; null and NaN map to null.

    A value on an edge falls in the upper bin if ``closed`` is left, otherwise in the lower bin.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("There must be one more label than there are edges")
    value = as_column(column)
    conditions = [value < edge if closed == "left" else value <= edge for edge in edges]
    # NaN sorts above infinity in Spark, so it fails the last condition, as null does.
    return case_label(
        list(zip([*conditions, value <= float("inf")], labels, strict=True))
    )


def presence_flag(column: ColumnOrName, present: Any, absent: Any) -> Column:
    """Encode a sparse column as ``present`` for non-null values and ``absent`` for nulls."""
    return when(as_column(column).isNull(), absent).otherwise(present)


def year_of(column: ColumnOrName) -> Column:
    """Extract the calendar year from a date or timestamp."""
    return year(as_column(column))


def month_number(column: ColumnOrName) -> Column:
    """Map the month abbreviations jan to dec to 1 to 12, and other values to null."""
    return map_values(column, MONTH_NUMBERS)


def round_half_even(column: ColumnOrName, digits: int = 0) -> Column:
    """Round to ``digits`` decimal places using half-even (banker's) rounding."""
    value = as_column(column)
    return rint(value) if digits == 0 else bround(value, digits)


def score_to_label(
    column: ColumnOrName, labels: Sequence[Any], first_code: int = 1
) -> Column:
    """Map a numeric score to the label with the nearest code; codes start at ``first_code``."""
    index = round_half_even(column) - first_code
    clamped = least(greatest(index, lit(0)), lit(len(labels) - 1))
    return when(index.isNotNull(), get(literal_column(labels), clamped.cast("int")))

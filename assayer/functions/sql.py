"""Identifier quoting and literal escaping for SQL expressions generated per column or level."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from numbers import Integral, Real
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType, FloatType

ColumnOrName = Column | str

# The dollar sign is escaped because Spark substitutes ${variables} in SQL text.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier; it may contain spaces, dots or hyphens."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Apply :func:`quoted` to each name."""
    return [quoted(name) for name in names]


def as_column(column: ColumnOrName) -> Column:
    """Return a Column unchanged, or convert a string to the column with that exact name."""
    return column if isinstance(column, Column) else col(quoted(column))


def sql_literal(value: Any) -> str:
    """Render a Python scalar, list or dictionary as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case Integral():
            return str(int(value))
        case Decimal():
            return f"{value}BD"
        case Real():
            return (
                f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"
            )
        case datetime():
            return f"TIMESTAMP_NTZ'{value}'"
        case date():
            return f"DATE'{value}'"
        case Mapping():
            return f"map({', '.join(sql_literal(x) for item in value.items() for x in item)})"
        case _:
            return f"array({sql_list(value)})"


def sql_list(values: Iterable[Any]) -> str:
    """Render values as comma-separated SQL literals, e.g. for an ``IN (...)`` clause."""
    return ", ".join(sql_literal(value) for value in values)


def literal_column(value: Any) -> Column:
    """Like ``lit``, but support dictionaries and build a list of any length in a single call."""
    return expr(sql_literal(value))


def nan_to_null_sql(df: DataFrame, name: str) -> str:
    """Build SQL that converts NaN to null, so that missing values have a single representation."""
    is_float = isinstance(df.schema[name].dataType, DoubleType | FloatType)
    return f"nanvl({quoted(name)}, NULL)" if is_float else quoted(name)


def stack_sql(rows: Iterable[Iterable[str]], *names: str) -> str:
    """Build a ``stack`` call that unpivots each input row into one row per list of expressions."""
    rendered = [", ".join(row) for row in rows]
    return f"stack({len(rendered)}, {', '.join(rendered)}) AS ({', '.join(quote_identifiers(names))})"

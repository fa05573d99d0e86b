"""Projections, filters and unions that need more care than the plain DataFrame methods take."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from assayer.functions.sql import (
    as_column,
    nan_to_null_sql,
    quoted,
    quote_identifiers,
    sql_literal,
    stack_sql,
)

_TYPE_FAMILIES = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (StringType | VarcharType | CharType, "text"),
    (BooleanType, "boolean"),
    (DateType, "date"),
    (TimestampType | TimestampNTZType, "timestamp"),
)


class ValidationResult(NamedTuple):
    """Rows that passed a check, and those set aside with a ``reason``. Together they are all."""

    valid: DataFrame
    quarantined: DataFrame


def type_family(data_type: DataType) -> str:
    """integer, float, text, boolean, date, timestamp or other."""
    return next(
        (name for kind, name in _TYPE_FAMILIES if isinstance(data_type, kind)), "other"
    )


def select_columns(
    df: DataFrame, columns: Sequence[str | int] | Mapping[str | int, str]
) -> DataFrame:
    """Keep columns by exact name or by position from 0; a mapping also renames them."""
    names = [
        df.columns[column] if isinstance(column, int) else column for column in columns
    ]
    kept = df.selectExpr(*quote_identifiers(names))
    return kept.toDF(*columns.values()) if isinstance(columns, Mapping) else kept


def drop_columns(
    df: DataFrame, columns: Sequence[str], missing_ok: bool = False
) -> DataFrame:
    """Remove columns. Unlike ``DataFrame.drop``, a misspelt name is an error by default."""
    if not missing_ok and (absent := sorted(set(columns) - set(df.columns))):
        raise KeyError(f"No such columns: {absent}")
    return df.drop(*columns)


def select_by_type(
    df: DataFrame, kind: Literal["numeric", "categorical"], exclude: Sequence[str] = ()
) -> DataFrame:
    """Keep the numeric columns, or the text and boolean ones."""
    families = {"numeric": ("integer", "float"), "categorical": ("text", "boolean")}[
        kind
    ]
    names = [
        field.name for field in df.schema if type_family(field.dataType) in families
    ]
    return select_columns(df, [name for name in names if name not in exclude])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert several columns at once. NaN becomes null; fractions truncate to integers."""
    return derive_columns(
        df,
        **{
            name: f"CAST({nan_to_null_sql(df, name)} AS {kind})"
            for name, kind in types.items()
        },
    )


def derive_columns(df: DataFrame, /, **expressions: Column | str) -> DataFrame:
    """Add or replace columns, each given as a column or as SQL text."""
    return df.withColumns(
        {name: _to_column(value) for name, value in expressions.items()}
    )


def aggregate(df: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """One row per group, or one in all without ``by``, with a column for each SQL aggregate."""
    columns = [expr(f"{sql} AS {quoted(name)}") for name, sql in measures.items()]
    return df.groupBy(*quote_identifiers(by)).agg(*columns)


def update_where(
    df: DataFrame, column: str, condition: Column | str, value: Any
) -> DataFrame:
    """Assign ``value`` on matching rows; the others keep theirs, or are null in a new column."""
    before = as_column(column) if column in df.columns else None
    return df.withColumn(column, when(_to_column(condition), value).otherwise(before))


def drop_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Delete matching rows. Unlike with ``where(~condition)``, rows where it is null stay."""
    return df.filter(~_to_column(condition).eqNullSafe(True))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the rows without null or NaN in ``columns`` (default: all of them)."""
    # Testing the plain column as well lets the scan skip nulls.
    values = (
        sql
        for name in columns or df.columns
        for sql in (quoted(name), nan_to_null_sql(df, name))
    )
    return df.filter(
        " AND ".join(f"{value} IS NOT NULL" for value in dict.fromkeys(values))
    )


def require_complete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The same rows, but reading a null or NaN from one of ``columns`` fails the job."""
    guarded = {
        name: f"coalesce({nan_to_null_sql(df, name)}, raise_error({sql_literal(f'{name} is missing')}))"
        for name in columns or df.columns
    }
    return derive_columns(df, **guarded)


def validate_rows(df: DataFrame, faults: Mapping[str, str]) -> ValidationResult:
    """Set aside rows that meet a SQL condition of ``faults``; its key becomes their ``reason``."""
    cases = " ".join(
        f"WHEN {test} THEN {sql_literal(reason)}" for reason, test in faults.items()
    )
    reason = f"CASE {cases} END" if faults else "CAST(NULL AS STRING)"
    return ValidationResult(
        valid=df.filter(f"{reason} IS NULL"),
        quarantined=df.selectExpr("*", f"{reason} AS reason").filter(
            "reason IS NOT NULL"
        ),
    )


def melt(
    df: DataFrame, columns: Sequence[str], as_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Long form: ``keep``, ``column_name`` and ``value`` for each cell, with NaN as null."""
    cells = [
        (sql_literal(name), f"CAST({nan_to_null_sql(df, name)} AS {as_type})")
        for name in columns
    ]
    return df.selectExpr(
        *quote_identifiers(keep), stack_sql(cells, "column_name", "value")
    )


def add_placeholder_rows(
    df: DataFrame, column: str, values: Sequence[Any]
) -> DataFrame:
    """Add an otherwise null row for each value, so that grouping by ``column`` omits none."""
    one_row = df.sparkSession.range(1, numPartitions=1)
    return union_by_name(
        df, one_row.selectExpr(f"explode({sql_literal(values)}) AS {quoted(column)}")
    )


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Append rows by column name. Absent columns are null and repeated rows stay."""
    return reduce(
        lambda above, below: above.unionByName(below, allowMissingColumns=True), parts
    )


def union_with_tag(parts: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """:func:`union_by_name`, with each row's origin in column ``tag``."""
    return union_by_name(
        *(part.withColumn(tag, lit(origin)) for origin, part in parts.items())
    )


def split_by_tag(
    df: DataFrame, tag: str, origins: Sequence[str]
) -> dict[str, DataFrame]:
    """The inverse of :func:`stack_tagged`."""
    return {origin: df.filter(as_column(tag) == origin).drop(tag) for origin in origins}


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value

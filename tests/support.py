"""Shared test helpers."""

import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.sources.tables import SCHEMAS

NAN = float("nan")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def create_duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in `tables_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if (path := Path(tables_dir, f"{name}.parquet")).exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).to_view(name)
    return connection


def write_tables(
    folder: Path, tables: Mapping[str, Sequence[Sequence]], added_to: str | None = None
) -> str:
    """Write Parquet input tables to `folder`, prepending any `added_to` rows; return its path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        existing = (
            [pq.read_table(f"{added_to}/{name}.parquet").cast(schema)]
            if added_to
            else []
        )
        combined = pa.concat_tables([*existing, pa.Table.from_pylist(records, schema)])
        pq.write_table(combined, folder / f"{name}.parquet")
    return str(folder)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema}\ndiffers from\n{expected.schema}"
    assert_same_rows(
        *(zip(*t.to_pydict().values(), strict=True) for t in (actual, expected))
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and rounding error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: Sequence) -> list:
    def value_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, round(value, 6) if isinstance(value, float) else value)

    return [value_key(value) for value in row]

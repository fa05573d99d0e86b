"""Build small DataFrames from Python values, embedded in the plan so reads trigger no Spark job."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from rows of Python or NumPy scalars."""
    fields = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(fields)), fields
    )


def from_mapping(
    spark: SparkSession, data: Mapping[Any, Any], schema: str
) -> DataFrame:
    """Create a DataFrame from lists keyed by column name, or from nested or tuple-keyed dicts.

    In the second form, each leaf value becomes one row: its keys followed by the value.
    """
    names = StructType.fromDDL(schema).names
    if set(data) == set(names):
        return from_rows(
            spark, zip(*(data[name] for name in names), strict=True), schema
        )
    return from_rows(spark, _flatten_mapping(data), schema)


def _flatten_mapping(data: Any, keys: tuple = ()) -> Iterator[tuple]:
    if not isinstance(data, Mapping):
        yield (*keys, data)
        return
    for key, value in data.items():
        yield from _flatten_mapping(
            value, keys + (key if isinstance(key, tuple) else (key,))
        )

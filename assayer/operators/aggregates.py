"""Grouped sums, means and proportions. Null keys form groups; null and NaN values are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from assayer.functions.levels import year_of
from assayer.functions.sql import (
    nan_to_null_sql,
    quoted,
    quote_identifiers,
    sql_literal,
    stack_sql,
)
from assayer.operators.columns import aggregate, melt

_Z_95 = 1.96


def group_sum(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return ``line_count`` and the sum of ``value`` per group. Supports streaming DataFrames."""
    return aggregate(
        df, by, line_count="count(*)", **{value: f"sum({nan_to_null_sql(df, value)})"}
    )


def sums_by_dimension(
    df: DataFrame, dimensions: Sequence[str], value: str
) -> DataFrame:
    """Compute :func:`group_sum` per dimension in one scan, keyed by ``dimension``, ``member``."""
    members = [(sql_literal(name), f"STRING({quoted(name)})") for name in dimensions]
    unpivoted_df = df.selectExpr(
        stack_sql(members, "dimension", "member"), quoted(value)
    )
    return group_sum(unpivoted_df, ["dimension", "member"], value)


def yearly_trend(
    df: DataFrame, by: Sequence[str], date: str, value: str, year: str = "year"
) -> DataFrame:
    """Compute :func:`group_sum` per group and calendar year of ``date``."""
    return group_sum(df.withColumn(year, year_of(date)), [*by, year], value)


def group_mean(
    df: DataFrame, by: Sequence[str], value: str, **measures: str
) -> DataFrame:
    """Return row count ``n``, ``missing`` count, ``mean`` and extra SQL aggregates per group."""
    value_sql = nan_to_null_sql(df, value)
    missing_sql = f"count(*) - count({value_sql})"
    return aggregate(
        df, by, n="count(*)", missing=missing_sql, mean=f"avg({value_sql})", **measures
    )


def class_proportions(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Return each class's ``row_count`` and ``share`` per group, with the total ``group_rows``."""
    counts = df.groupBy(*quote_identifiers([*by, label])).agg(
        expr("count(*) AS row_count")
    )
    group_rows = F.sum("row_count").over(Window.partitionBy(*quote_identifiers(by)))
    return counts.withColumn("group_rows", group_rows).selectExpr(
        "*", "row_count / group_rows AS share"
    )


def target_rate(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return a numeric label's mean per feature and level, with a normal-approximation 95% CI."""
    labelled_df = df.filter(f"{quoted(label)} IS NOT NULL")
    grouped = melt(labelled_df, features, "STRING", keep=[label]).groupBy(
        "column_name", "value"
    )
    rates = grouped.agg(
        expr("count(*) AS n"),
        expr(f"avg({quoted(label)}) AS rate"),
        expr(f"{_Z_95}D * stddev_samp({quoted(label)}) / sqrt(count(*)) AS margin"),
    )
    return rates.selectExpr(
        "column_name AS feature",
        "value AS level_name",
        "n",
        "rate",
        "rate - margin AS ci_low",
        "rate + margin AS ci_high",
    )

"""Categorical encoding and numeric feature scaling.

Encoders and scalers are fitted on ``fit_on``, which defaults to the input, so that statistics
from the training data can be applied to other data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from assayer.execution import broadcast_if_small
from assayer.functions.sql import (
    nan_to_null_sql,
    quoted,
    sql_list,
    sql_literal,
    stack_sql,
)
from assayer.operators.columns import (
    aggregate,
    derive_columns,
    melt,
    add_placeholder_rows,
)
from assayer.operators.joins import join_summary
from assayer.operators.ranking import MAP_SIDE_RANK_LIMIT, top_k, with_row_number

INLINE_LEVELS = 500


def most_frequent_levels(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, list]:
    """Return up to ``limit`` of each column's most frequent non-null values, sorted by value."""
    if not columns:
        return {}
    # Unpivot each column into a separate value column to preserve its type and sort order.
    value_cols = [f"v{i}" for i in range(len(columns))]
    stack_rows = [
        [
            str(slot),
            *(
                nan_to_null_sql(df, name) if i == slot else "NULL"
                for i in range(len(columns))
            ),
        ]
        for slot, name in enumerate(columns)
    ]
    non_null_df = df.selectExpr(stack_sql(stack_rows, "slot", *value_cols)).dropna(
        how="all", subset=value_cols
    )
    counts = non_null_df.groupBy("slot", *value_cols).count()
    # Top-k is expensive for large k, so skip it if the combined cardinality is within the limit.
    top_rows = (
        counts.limit(limit + 1).collect() if limit > MAP_SIDE_RANK_LIMIT else None
    )
    if top_rows is None or len(top_rows) > limit:
        top_rows = top_k(counts, "count", limit, value_cols, by=["slot"]).collect()
    levels = {name: [] for name in columns}
    for row in top_rows:
        levels[columns[row.slot]].append(row[value_cols[row.slot]])
    return {name: sorted(values) for name, values in levels.items()}


@dataclass(frozen=True)
class LevelCodes:
    """A fitted label encoder.

    Holds each column's sorted levels as a list, or as a lookup table above ``INLINE_LEVELS``.
    """

    levels: Mapping[str, list | DataFrame]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "LevelCodes":
        """Learn each column's levels, sorting strings in binary order and numbers by value."""
        levels = most_frequent_levels(df, columns, INLINE_LEVELS + 1)
        for name in columns:
            if len(levels[name]) > INLINE_LEVELS:
                distinct_df = df.select(quoted(name)).dropna().distinct()
                levels[name] = broadcast_if_small(
                    with_row_number(distinct_df, [name], name="_code")
                )
        return cls(levels)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace values with their 1-based index. Null and unseen values are encoded as null."""
        code_exprs = {}
        for name, levels in self.levels.items():
            if isinstance(levels, DataFrame):
                df = derive_columns(
                    join_summary(df, levels, [name]), **{name: "INT(_code)"}
                ).drop("_code")
            else:
                levels_sql = (
                    f"CAST({sql_literal(levels)} AS ARRAY<{dict(df.dtypes)[name]}>)"
                )
                code_exprs[name] = (
                    f"nullif(INT(array_position({levels_sql}, {quoted(name)})), 0)"
                )
        return derive_columns(df, **code_exprs)


def encode_labels(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Replace values with their 1-based index in sorted order (binary order for strings).

    Null and unseen values are encoded as null. Columns with up to ``INLINE_LEVELS`` levels use an
    inline array lookup; higher-cardinality columns are joined to a lookup table built in Spark.
    """
    return LevelCodes.fit(df if fit_on is None else fit_on, columns).transform(df)


def encode_ordinal(
    df: DataFrame,
    mappings: Mapping[str, Mapping[Any, int]],
    unlisted: int | None = None,
) -> DataFrame:
    """Replace levels with the codes given in ``mappings``.

    Null and unmapped levels get the code ``unlisted``. If it is not set, nulls stay null and an
    unmapped level fails the job.
    """
    code_exprs = {}
    for name, mapping in mappings.items():
        error_message_sql = (
            f"concat({sql_literal(f'{name} has no code for ')}, {quoted(name)})"
        )
        fallback_sql = (
            f"IF({quoted(name)} IS NULL, NULL, raise_error({error_message_sql}))"
            if unlisted is None
            else sql_literal(unlisted)
        )
        lookup_sql = f"try_element_at({sql_literal(mapping)}, {quoted(name)})"
        code_exprs[name] = f"coalesce({lookup_sql}, {fallback_sql})"
    return derive_columns(df, **code_exprs)


def lump_rare_levels(
    df: DataFrame,
    column: str,
    other: Any,
    levels: Sequence[Any] = (),
    min_count: int = 0,
) -> DataFrame:
    """Replace the given ``levels``, and any with fewer than ``min_count`` rows, with ``other``."""
    column_sql = quoted(column)
    is_rare = f"{column_sql} IN ({sql_list(levels)})" if levels else "FALSE"
    if min_count > 1:
        counts = aggregate(df, [column], _rows="count(*)")
        df = join_summary(
            df, broadcast_if_small(counts.filter(f"_rows >= {min_count}")), [column]
        )
        is_rare += f" OR (_rows IS NULL AND {column_sql} IS NOT NULL)"
    return derive_columns(
        df, **{column: f"IF({is_rare}, {sql_literal(other)}, {column_sql})"}
    ).drop("_rows")


def compute_moments(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Return each column's mean and sample standard deviation (None unless its values vary)."""
    stats_df = aggregate(
        add_placeholder_rows(melt(df, columns, "DOUBLE"), "column_name", columns),
        ["column_name"],
        mean="avg(value)",
        deviation="IF(min(value) < max(value), stddev_samp(value), NULL)",
    )
    return {name: (mean, stddev) for name, mean, stddev in stats_df.collect()}


def zscore(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Standardise by the mean and sample standard deviation. A constant column becomes null."""
    return _rescale(df, compute_moments(df if fit_on is None else fit_on, columns))


def minmax(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Scale the minimum to 0 and maximum to 1, without clipping. A constant column becomes null."""
    fit_df = df if fit_on is None else fit_on
    value_exprs = [f"DOUBLE({nan_to_null_sql(fit_df, name)})" for name in columns]
    stats = fit_df.selectExpr(
        *(f"array(min({v}), nullif(max({v}) - min({v}), 0D))" for v in value_exprs)
    ).first()
    return _rescale(df, dict(zip(columns, stats, strict=True)))


def _rescale(
    df: DataFrame, scaling_params: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    scaled_exprs = {
        name: f"(DOUBLE({nan_to_null_sql(df, name)}) - {sql_literal(offset)}) / {sql_literal(scale)}"
        for name, (offset, scale) in scaling_params.items()
    }
    return derive_columns(df, **scaled_exprs)

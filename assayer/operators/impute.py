"""Impute missing values (null and NaN) with constants or statistics of the observed values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from assayer.execution import inline_if_small, run_concurrently
from assayer.functions.sql import (
    nan_to_null_sql,
    quoted,
    quote_identifiers,
    sql_literal,
    stack_sql,
)
from assayer.operators.columns import derive_columns
from assayer.operators.joins import join_summary
from assayer.operators.quantiles import exact_quantiles


@dataclass(frozen=True)
class Mean:
    """Impute with the column's mean."""

    column: str


@dataclass(frozen=True)
class Median:
    """Impute with the exact group median, computed over rows matching a SQL condition."""

    column: str
    by: tuple[str, ...] = ()
    where: str = "TRUE"


@dataclass(frozen=True)
class Mode:
    """Replace missing values and ``token`` with the mode of the rest; ties go to the smallest."""

    column: str
    token: Any = None


ImputeRule = Mean | Median | Mode


@dataclass(frozen=True)
class Fills:
    """Fitted imputation rules, each with a scalar fill value or a per-group lookup table."""

    rules: Sequence[ImputeRule]
    values: Mapping[ImputeRule, Any]
    group_values: Mapping[ImputeRule, DataFrame]

    @classmethod
    def fit(cls, df: DataFrame, *rules: ImputeRule) -> "Fills":
        """Compute fill values from the non-missing data. Rules of the same type share scans."""
        mean_rules, mode_rules, median_rules = (
            [rule for rule in rules if isinstance(rule, rule_type)]
            for rule_type in (Mean, Mode, Median)
        )
        mean_values, mode_values, (median_values, group_medians) = run_concurrently(
            df.sparkSession,
            lambda: _compute_means(df, mean_rules),
            lambda: _compute_modes(df, mode_rules),
            lambda: _compute_medians(df, median_rules),
        )
        return cls(rules, mean_values | mode_values | median_values, group_medians)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the rules in order, so later rules act as fallbacks for earlier ones."""
        for rule in self.rules:
            value_sql = nan_to_null_sql(df, rule.column)
            if rule in self.group_values:
                joined_df = join_summary(df, self.group_values[rule], rule.by)
                df = derive_columns(
                    joined_df, **{rule.column: f"coalesce({value_sql}, _fill)"}
                ).drop("_fill")
            else:
                fill_sql = sql_literal(self.values.get(rule))
                df = derive_columns(
                    df,
                    **{
                        rule.column: f"coalesce({_usable_rows_sql(df, rule)}, {fill_sql}, {value_sql})"
                    },
                )
        return df


def fill_constant(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace missing values in each column with the given constant."""
    fill_exprs = {
        name: f"coalesce({nan_to_null_sql(df, name)}, {sql_literal(value)})"
        for name, value in values.items()
    }
    return derive_columns(df, **fill_exprs)


def impute(
    df: DataFrame, *rules: ImputeRule, fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute missing values, applying rules in order so that later ones act as fallbacks.

    All statistics are computed from the non-missing values of ``fit_on`` (default: ``df``) before
    any imputation, and rules of the same type share scans. Values no rule can fill stay missing.
    """
    return Fills.fit(df if fit_on is None else fit_on, *rules).transform(df)


def _usable_rows_sql(df: DataFrame, rule: ImputeRule) -> str:
    value_sql = nan_to_null_sql(df, rule.column)
    if isinstance(rule, Mode) and rule.token is not None:
        return f"nullif({value_sql}, {sql_literal(rule.token)})"
    return value_sql


def _compute_means(df: DataFrame, rules: Sequence[Mean]) -> dict[ImputeRule, Any]:
    if not rules:
        return {}
    means = df.selectExpr(
        *(f"avg({_usable_rows_sql(df, rule)})" for rule in rules)
    ).first()
    return dict(zip(rules, means, strict=True))


def _compute_modes(df: DataFrame, rules: Sequence[Mode]) -> dict[ImputeRule, Any]:
    if not rules:
        return {}
    # Use a separate value column per rule to preserve each column's type and sort order.
    value_cols = [f"v{i}" for i in range(len(rules))]
    stack_rows = [
        [
            _usable_rows_sql(df, rule) if col == rule_col else "NULL"
            for col in value_cols
        ]
        for rule_col, rule in zip(value_cols, rules, strict=True)
    ]
    counts = (
        df.selectExpr(stack_sql(stack_rows, *value_cols))
        .groupBy(*value_cols)
        .agg(expr("count(*) AS n"))
    )
    modes = counts.selectExpr(
        *(
            f"(min(struct(-n, {v})) FILTER (WHERE {v} IS NOT NULL)).{v}"
            for v in value_cols
        )
    ).first()
    return dict(zip(rules, modes, strict=True))


def _compute_medians(
    df: DataFrame, rules: Sequence[Median]
) -> tuple[dict[ImputeRule, Any], dict[ImputeRule, DataFrame]]:
    """Return scalar medians for ungrouped rules and lookup tables for grouped rules."""
    if not rules:
        return {}, {}
    keys = list(dict.fromkeys(name for rule in rules for name in rule.by))
    stack_rows = [
        [
            str(i),
            *(quoted(name) if name in rule.by else "NULL" for name in keys),
            f"IF({rule.where}, DOUBLE({_usable_rows_sql(df, rule)}), NULL)",
        ]
        for i, rule in enumerate(rules)
    ]
    non_null_df = df.selectExpr(stack_sql(stack_rows, "_rule", *keys, "_value")).filter(
        "_value IS NOT NULL"
    )
    medians = inline_if_small(
        exact_quantiles(non_null_df, "_value", {"_fill": 0.5}, ["_rule", *keys])
    )
    is_ungrouped = f"{sql_literal([not rule.by for rule in rules])}[_rule]"
    global_medians = {
        rules[row[0]]: row[-1] for row in medians.filter(is_ungrouped).collect()
    }
    group_medians = {
        rule: medians.filter(f"_rule = {i}").select(
            *quote_identifiers(rule.by), "_fill"
        )
        for i, rule in enumerate(rules)
        if rule.by
    }
    return global_medians, group_medians

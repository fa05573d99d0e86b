"""Pearson correlations with pairwise deletion: each pair uses the rows where both are present."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from assayer.functions.levels import round_half_even
from assayer.functions.sql import nan_to_null_sql, sql_literal, stack_sql
from assayer.operators.columns import add_placeholder_rows
from assayer.operators.ranking import top_k


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``n`` and ``r`` per (``column_a``, ``column_b``), with null ``r`` for a constant."""
    stack_rows = [
        (
            str(i),
            f"DOUBLE({nan_to_null_sql(df, a)})",
            f"DOUBLE({nan_to_null_sql(df, b)})",
        )
        for i, (a, b) in enumerate(pairs)
    ]
    non_null_df = df.selectExpr(stack_sql(stack_rows, "pair", "x", "y")).dropna()
    corr_sql = """IF(min(x) < max(x) AND min(y) < max(y),
              greatest(least(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), 1), -1),
              NULL)"""
    corr_df = (
        add_placeholder_rows(non_null_df, "pair", range(len(pairs)))
        .groupBy("pair")
        .agg(expr("count(x) AS n"), expr(f"{corr_sql} AS r"))
    )
    pair_sql = f"{sql_literal(pairs)}[pair]"
    return corr_df.selectExpr(
        f"{pair_sql}[0] AS column_a", f"{pair_sql}[1] AS column_b", "n", "r"
    )


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix in long format, computing only the upper triangle."""
    upper_triangle = correlations(df, list(combinations_with_replacement(columns, 2)))
    return upper_triangle.selectExpr(
        """inline(array_distinct(array(
            struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))))""",
        "n",
        "IF(column_a = column_b, sign(r), r) AS r",
    )


def correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.5, digits: int = 2
) -> DataFrame:
    """Return each pair's rounded ``abs_r``, flagged ``is_strong`` if it exceeds ``threshold``."""
    corr_df = correlations(df, list(combinations(sorted(columns), 2)))
    return corr_df.withColumn("abs_r", round_half_even(F.abs("r"), digits)).selectExpr(
        "column_a AS feature_a",
        "column_b AS feature_b",
        "abs_r",
        f"coalesce(abs_r > {sql_literal(threshold)}, FALSE) AS is_strong",
    )


def top_correlated(
    df: DataFrame, target: str, candidates: Sequence[str], k: int = 5, digits: int = 2
) -> DataFrame:
    """Return the ``k`` features with the largest rounded absolute correlation with ``target``."""
    corr_df = correlations(
        df, [(name, target) for name in candidates if name != target]
    )
    abs_corr_df = corr_df.select(
        expr("column_a AS feature"), round_half_even(F.abs("r"), digits).alias("abs_r")
    )
    return top_k(abs_corr_df, "abs_r", k, ties=["feature"]).select(
        "place", "feature", "abs_r"
    )

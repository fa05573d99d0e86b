"""Contingency tables and chi-square tests of independence."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from assayer.execution import SizeLimitExceededError, pinned, checkpoint_with_metrics
from assayer.functions.sql import quoted, quote_identifiers, sql_list, sql_literal
from assayer.functions.tails import chi_square_tail
from assayer.operators.columns import melt, add_placeholder_rows
from assayer.operators.joins import join_summary, with_group_totals

MAX_ROW_LEVELS = 10_000

Correction = Literal["yates", "clamped", "none"]

# Continuity corrections applied to |observed - expected| in tests with one degree of freedom.
_CORRECTION_SQL = {
    "yates": "({} - 0.5D)",
    "clamped": "greatest({} - 0.5D, 0D)",
    "none": "{}",
}


def crosstab(
    df: DataFrame, row: str, column: str, by: Sequence[str] = (), square: bool = False
) -> DataFrame:
    """Return the count ``n`` for every combination of two columns' values, including zero counts.

    The result includes the marginal totals (``row_total``, ``column_total``, ``grand_total``) and
    the cell's share of each. Rows with a null in either column are excluded. With ``square``, both
    axes use the union of the two columns' values. ``column`` may have any cardinality, while
    ``row`` is limited to approximately ``MAX_ROW_LEVELS`` distinct values.
    """
    keys = quote_identifiers(by)
    pairs = df.selectExpr(*keys, f"{quoted(row)} AS r", f"{quoted(column)} AS c")
    counts = (
        pairs.dropna(subset=["r", "c"])
        .groupBy(*keys, "r", "c")
        .agg(expr("count(*) AS n"))
    )
    if square:
        mirrored = counts.selectExpr(*keys, "stack(2, r, c, n, c, r, 0L) AS (r, c, n)")
        counts = mirrored.groupBy(*keys, "r", "c").agg(expr("sum(n) AS n"))
    counts, metrics = checkpoint_with_metrics(
        counts, row_levels="approx_count_distinct(r)"
    )
    if metrics["row_levels"] > MAX_ROW_LEVELS:
        raise SizeLimitExceededError(
            f"{row} has over {MAX_ROW_LEVELS:,} values; pass it as the column"
        )

    row_margins = (
        counts.groupBy(*keys, "r")
        .agg(expr("sum(n) AS row_total"))
        .groupBy(*keys)
        .agg(
            expr("collect_list(struct(r, row_total)) AS margins"),
            expr("sum(row_total) AS grand_total"),
        )
    )
    column_counts = counts.groupBy(*keys, "c").agg(
        expr("map_from_entries(collect_list(struct(r, n))) AS cells"),
        expr("sum(n) AS column_total"),
    )
    cells = join_summary(column_counts, row_margins, by).selectExpr(
        "*", "inline(margins)"
    )
    return cells.withColumn(
        "n", expr("coalesce(try_element_at(cells, r), 0)")
    ).selectExpr(
        *keys,
        f"r AS {quoted(row)}",
        f"c AS {quoted(column)}",
        "n",
        "row_total",
        "column_total",
        "grand_total",
        "n / nullif(row_total, 0) AS row_share",
        "n / nullif(column_total, 0) AS column_share",
        "n / grand_total AS grand_share",
    )


def cell_residuals(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return each cell's ``expected`` count, Pearson ``residual`` and chi-square ``contribution``.

    The uncorrected test result (``chi_square``, ``dof``, ``p_value``) is repeated on every row.
    """
    cells = pinned(_expected_counts(df, row, column))
    residuals = cells.selectExpr(
        "*",
        "(n - expected) / sqrt(expected) AS residual",
        "pow(n - expected, 2) / expected AS contribution",
    )
    stats_df = with_group_totals(
        residuals, (), chi_square="sum(contribution)", dof=_dof_sql(row, column)
    )
    return stats_df.withColumn("p_value", chi_square_tail("chi_square", "dof"))


def chi_square(
    df: DataFrame, row: str, column: str, correction: Correction = "yates"
) -> DataFrame:
    """Test two columns for independence, returning one row of ``chi_square``, ``dof``, ``p_value``.

    With one degree of freedom, ``yates`` subtracts 0.5 from each cell's absolute deviation from
    its expected count, and ``clamped`` does the same with a lower bound of 0.
    """
    corrected_sql = _CORRECTION_SQL[correction].format("abs(n - expected)")
    sums = _expected_counts(df, row, column).selectExpr(
        "sum(pow(n - expected, 2) / expected) AS plain",
        f"sum(pow({corrected_sql}, 2) / expected) AS corrected",
        f"IF(count(*) > 0, {_dof_sql(row, column)}, 0) AS dof",
    )
    stats_df = sums.selectExpr("IF(dof = 1, corrected, plain) AS chi_square", "dof")
    return stats_df.withColumn("p_value", chi_square_tail("chi_square", "dof"))


def missingness_test(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    token: str,
    classes: tuple[str, str] = ("yes", "no"),
    alpha: float = 0.05,
) -> DataFrame:
    """Test, per column, whether the missing-value ``token`` is associated with a binary label.

    If it is, dropping those rows would bias the label, so ``advice`` is impute; otherwise drop.
    Uses a chi-square test with Yates' correction, which is null if any marginal total is zero.
    """
    is_positive, is_negative = (
        f"{quoted(label)} = {sql_literal(value)}" for value in classes
    )
    is_missing = f"value = {sql_literal(token)}"
    labelled_df = df.filter(f"{quoted(label)} IN ({sql_list(classes)})")
    counts = (
        add_placeholder_rows(
            melt(labelled_df, columns, "STRING", keep=[label]), "column_name", columns
        )
        .groupBy("column_name")
        .agg(
            expr(f"count_if(NOT {is_missing} AND {is_positive}) AS known_yes"),
            expr(f"count_if(NOT {is_missing} AND {is_negative}) AS known_no"),
            expr(f"count_if({is_missing} AND {is_positive}) AS unknown_yes"),
            expr(f"count_if({is_missing} AND {is_negative}) AS unknown_no"),
        )
    )
    a, b, c, d = (f"DOUBLE({name})" for name in counts.columns[1:])
    total = f"({a} + {b} + {c} + {d})"
    statistic = f"""try_divide({total} * pow(abs({a} * {d} - {b} * {c}) - {total} / 2, 2),
                               ({a} + {b}) * ({c} + {d}) * ({a} + {c}) * ({b} + {d}))"""
    return (
        counts.selectExpr("*", f"{statistic} AS chi_square", "1 AS dof")
        .withColumn("p_value", chi_square_tail("chi_square", "dof"))
        .selectExpr(
            "* EXCEPT (dof)",
            f"CASE p_value < {sql_literal(alpha)} WHEN TRUE THEN 'impute' WHEN FALSE THEN 'drop'"
            " END AS advice",
        )
    )


def _expected_counts(df: DataFrame, row: str, column: str) -> DataFrame:
    expected_sql = "DOUBLE(row_total) * column_total / grand_total AS expected"
    return crosstab(df, row, column).selectExpr(
        quoted(row), quoted(column), "n", expected_sql
    )


def _dof_sql(row: str, column: str) -> str:
    return f"INT((count(DISTINCT {quoted(row)}) - 1) * (count(DISTINCT {quoted(column)}) - 1))"

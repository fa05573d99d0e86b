"""Classification metrics. Rows with a null label or prediction are excluded."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from assayer.functions.sql import quoted, quote_identifiers, sql_literal
from assayer.operators.contingency import crosstab


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` and ``share`` per class pair, including zero cells and marginal totals."""
    table = crosstab(
        _valid_prediction_pairs(df, actual, predicted, by),
        "actual",
        "predicted",
        by,
        square=True,
    )
    return table.selectExpr(
        *quote_identifiers(by),
        "actual",
        "predicted",
        "n",
        "row_total AS actual_total",
        "column_total AS predicted_total",
        "grand_share AS share",
    )


def confusion_counts(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each observed pair of ``actual`` and ``predicted`` classes."""
    grouped = _valid_prediction_pairs(df, actual, predicted, by).groupBy(
        *quote_identifiers(by), "actual", "predicted"
    )
    return grouped.agg(expr("count(*) AS n"))


def accuracy(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n``, the number of ``correct`` predictions and the ``accuracy``."""
    counts = (
        _valid_prediction_pairs(df, actual, predicted, by)
        .groupBy(*quote_identifiers(by))
        .agg(expr("count(*) AS n"), expr("count_if(actual = predicted) AS correct"))
    )
    return counts.selectExpr("*", "try_divide(correct, n) AS accuracy")


def binary_metrics(
    df: DataFrame,
    actual: str,
    predicted: str,
    positive_label: Any,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one-vs-rest confusion counts and the derived metrics for ``positive_label``.

    ``baseline`` is the accuracy of always predicting the majority class. A ratio with a zero
    denominator is null, except for ``mcc`` (the Matthews correlation coefficient), which is 0.
    """
    keys = quote_identifiers(by)
    actual_positive, predicted_positive = (
        f"({column} = {sql_literal(positive_label)})"
        for column in ("actual", "predicted")
    )
    counts = (
        _valid_prediction_pairs(df, actual, predicted, by)
        .groupBy(*keys)
        .agg(
            expr(f"count_if({actual_positive} AND {predicted_positive}) AS tp"),
            expr(f"count_if({actual_positive} AND NOT {predicted_positive}) AS fn"),
            expr(f"count_if(NOT {actual_positive} AND {predicted_positive}) AS fp"),
            expr(f"count_if(NOT {actual_positive} AND NOT {predicted_positive}) AS tn"),
        )
    )
    # Cast to double because products of counts overflow 64-bit integers on large tables.
    determinant = "(DOUBLE(tp) * tn - DOUBLE(fp) * fn)"
    marginal_product = "DOUBLE(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)"
    kappa_denominator = "DOUBLE(tp + fp) * (fp + tn) + DOUBLE(tp + fn) * (fn + tn)"
    return counts.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fn + fp + tn) AS accuracy",
        "try_divide(greatest(tp + fn, fp + tn), tp + fn + fp + tn) AS baseline",
        "try_divide(tp, tp + fn) AS sensitivity",
        "try_divide(tn, tn + fp) AS specificity",
        "try_divide(tp, tp + fp) AS ppv",
        "try_divide(tn, tn + fn) AS npv",
        f"try_divide(2 * {determinant}, {kappa_denominator}) AS kappa",
        f"coalesce(try_divide({determinant}, sqrt({marginal_product})), 0D) AS mcc",
    )


def matthews_corr(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the multiclass Matthews correlation coefficient ``mcc`` (Gorodkin, 2004)."""
    total = "DOUBLE(sum(support))"
    mcc = f"""coalesce(try_divide(
        sum(hits) * {total} - sum(DOUBLE(support) * calls),
        sqrt(pow({total}, 2) - sum(pow(calls, 2))) * sqrt(pow({total}, 2) - sum(pow(support, 2)))
    ), 0D) AS mcc"""
    return (
        _class_counts(df, actual, predicted, by)
        .groupBy(*quote_identifiers(by))
        .agg(expr(mcc))
    )


def classification_report(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages.

    A ratio with a zero denominator is 0.
    """
    keys = quote_identifiers(by)
    score_columns = ("precision_score", "recall_score", "f1_score")
    # Each class contributes to three report rows (its own, macro and weighted), with a weight for each.
    class_scores = _class_counts(df, actual, predicted, by).selectExpr(
        *keys,
        "coalesce(try_divide(hits, calls), 0D) AS precision_score",
        "coalesce(try_divide(hits, support), 0D) AS recall_score",
        "2 * hits / (calls + support) AS f1_score",
        "support",
        "stack(3, 0, STRING(label), 1L, 1, 'macro', 1L, 2, 'weighted', support)"
        " AS (line_kind, class_name, weight)",
    )
    averages = [
        expr(f"sum(weight * {score}) / sum(weight) AS {score}")
        for score in score_columns
    ]
    grouped = class_scores.groupBy(*keys, "line_kind", "class_name")
    return grouped.agg(*averages, expr("sum(support) AS support")).drop("line_kind")


def _valid_prediction_pairs(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    pairs = df.selectExpr(
        *quote_identifiers(by),
        f"{quoted(actual)} AS actual",
        f"{quoted(predicted)} AS predicted",
    )
    return pairs.filter("actual IS NOT NULL AND predicted IS NOT NULL")


def _class_counts(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    """Count rows (``support``), predictions (``calls``) and true positives (``hits``) per class."""
    keys = quote_identifiers(by)
    unpivoted = _valid_prediction_pairs(df, actual, predicted, by).selectExpr(
        *keys,
        "actual = predicted AS is_right",
        "stack(2, actual, TRUE, predicted, FALSE) AS (label, is_actual)",
    )
    return unpivoted.groupBy(*keys, "label").agg(
        expr("count_if(is_actual) AS support"),
        expr("count_if(NOT is_actual) AS calls"),
        expr("count_if(is_actual AND is_right) AS hits"),
    )

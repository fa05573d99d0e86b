"""Regression models of the effect of product and city on order line profit."""

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import run_concurrently
from assayer.functions.sql import sql_literal
from assayer.models.features import Features
from assayer.models.sparse import COEFFICIENTS_SCHEMA, SparseModel, SparseDesignMatrix
from assayer.operators.columns import derive_columns, union_with_tag
from assayer.sources.literals import from_rows
from assayer.sources.tables import read_table

FEATURES = Features(
    categorical=("product_id", "city"), numeric=("sales", "quantity", "discount")
)


def store_profit_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a linear regression of ``profit`` and a ridge logistic regression of ``is_loss``.

    Returns all coefficients of both models. Every product and city gets its own term, however
    rare. ``objective`` is the value of the objective function that the fit minimised.
    """
    orders_df = derive_columns(
        read_table(spark, tables_dir, "store_orders"), is_loss="INT(profit < 0)"
    )
    design_matrix = SparseDesignMatrix(orders_df, FEATURES, ["profit", "is_loss"])

    def summarize_fit(model: SparseModel | None, target: str) -> DataFrame:
        if model is None:
            return from_rows(spark, [], f"{COEFFICIENTS_SCHEMA}, objective DOUBLE")
        coefficients_df = design_matrix.coefficients(model)
        objective = design_matrix.loss(model, target)
        if model.is_logistic:
            penalised_df = coefficients_df.filter("term <> 'intercept'")
            objective += penalised_df.selectExpr(
                "sum(coefficient * coefficient) / 2"
            ).first()[0]
        return derive_columns(coefficients_df, objective=sql_literal(objective))

    linear_df, logistic_df = run_concurrently(
        spark,
        lambda: summarize_fit(design_matrix.linear_regression("profit"), "profit"),
        lambda: summarize_fit(design_matrix.logistic_regression("is_loss"), "is_loss"),
    )
    combined_df = union_with_tag(
        {"linear": linear_df, "logistic": logistic_df}, "model"
    )
    return combined_df.select("model", *linear_df.columns)

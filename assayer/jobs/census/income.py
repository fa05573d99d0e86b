"""Income prediction using categorical naive Bayes, with and without Laplace smoothing."""

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import pinned
from assayer.jobs.census.preparation import (
    FEATURES,
    TRAIN_FRACTION,
    load_categorised_census,
    parse_census,
)
from assayer.models.bayes import NaiveBayes, fit_naive_bayes
from assayer.models.selection import permutation_importance
from assayer.models.tuning import FoldScores
from assayer.operators.aggregates import class_proportions
from assayer.operators.metrics import binary_metrics, confusion_counts, confusion_matrix
from assayer.operators.sampling import contiguous_folds, ordered_split
from assayer.outputs import JobOutput

LAPLACE_VALUES = (0, 1)
NUM_FOLDS = 5


def census_income_bayes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict income on the test set with both models, end to end from the raw lines."""
    df, model = _fit_income_model(spark, tables_dir)
    predictions = pinned(_predict_test_split(df, model))
    with JobOutput(spark, "census_income_bayes", output_dir) as output:
        output.report(
            quarantine=parse_census(spark, tables_dir).quarantined,
            class_shares=class_proportions(df, "income", ["split"]),
            confusion=confusion_counts(predictions, "actual", "predicted", ["laplace"]),
        )
    return predictions


def census_bayes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the class priors and conditional probabilities of both fitted models."""
    _, model = _fit_income_model(spark, tables_dir)
    return model.table(LAPLACE_VALUES).withColumnRenamed("label", "income")


def census_income_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute both models' test confusion matrices, with zero counts, totals and proportions."""
    predictions = _predict_test_split(*_fit_income_model(spark, tables_dir))
    return confusion_matrix(predictions, "actual", "predicted", ["laplace"])


def census_income_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute binary classification metrics for both models, with >50K as the positive class."""
    predictions = _predict_test_split(*_fit_income_model(spark, tables_dir))
    return binary_metrics(predictions, "actual", "predicted", ">50K", ["laplace"])


def census_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank features by permutation importance, using the smoothed model's test accuracy."""
    df, model = _fit_income_model(spark, tables_dir)
    test_df = df.filter("split = 'test'")
    return permutation_importance(model, test_df, "income", FEATURES.names, "line_no")


def census_bayes_cross_validation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the smoothing on five contiguous folds and refit the best on all rows."""
    df = contiguous_folds(
        load_categorised_census(spark, tables_dir), "line_no", NUM_FOLDS
    )
    cv_model = fit_naive_bayes(df, "income", FEATURES, folds=("fold", NUM_FOLDS))
    param_grid = [{"laplace": laplace} for laplace in LAPLACE_VALUES]
    scores = FoldScores.of(
        cv_model.transform_each(df, LAPLACE_VALUES), "income", param_grid, NUM_FOLDS
    )
    if not scores.fold_rows.all():
        return scores.per_fold(spark).limit(0)
    best_model = fit_naive_bayes(df, "income", FEATURES, **scores.best)
    with JobOutput(spark, "census_bayes_cross_validation", output_dir) as output:
        output.report(best_model=best_model.table([best_model.laplace]))
    return scores.per_fold(spark)


def _fit_income_model(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, NaiveBayes]:
    df = ordered_split(
        load_categorised_census(spark, tables_dir), "line_no", TRAIN_FRACTION
    )
    return df, fit_naive_bayes(
        df, "income", FEATURES, laplace=1, train="split = 'train'"
    )


def _predict_test_split(df: DataFrame, model: NaiveBayes) -> DataFrame:
    return model.transform_each(df.filter("split = 'test'"), LAPLACE_VALUES).selectExpr(
        "laplace", "line_no", "income AS actual", "predicted", "probability"
    )

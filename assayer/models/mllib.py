"""Adapters that let MLlib classifiers work with this library's tuning and metrics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from assayer.functions.sql import quoted, quote_identifiers
from assayer.models.features import (
    Design,
    Features,
    binary_label_sql,
    warn_if_not_converged,
    with_prediction,
)
from assayer.operators.columns import drop_missing


@dataclass(frozen=True)
class MllibClassifier:
    """A fitted MLlib model for a 0/1 label, with the design used to encode its features."""

    design: Design
    fitted: Transformer

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and, if the model provides it, the ``probability`` of label 1."""
        input_df = df.drop("probability", "predicted")
        scored_df = self.fitted.transform(
            input_df.withColumn("features", _feature_vector(self.design))
        )
        input_cols = quote_identifiers(input_df.columns)
        if "probability" not in scored_df.columns:
            return scored_df.selectExpr(*input_cols, "INT(prediction) AS predicted")
        probability = vector_to_array("probability")[1].alias("probability")
        return with_prediction(scored_df.select(*input_cols, probability))


def fit_mllib_classifier(
    df: DataFrame,
    label: str,
    features: Features,
    key: str,
    build_estimator: Callable[[int], Estimator],
) -> MllibClassifier:
    """Fit an MLlib estimator on standardised numeric and dummy-encoded categorical features.

    ``build_estimator`` receives the number of design terms. Rows are repartitioned and sorted by
    their unique ``key``, so the fit does not depend on input order.
    """
    features.check_label(label)
    complete_df = drop_missing(df, [label, *features.names])
    design = Design.fit(complete_df, features, standardise=True)
    sorted_df = complete_df.repartition(quoted(key)).sortWithinPartitions(quoted(key))
    return MllibClassifier(
        design,
        build_estimator(len(design.terms)).fit(
            to_training_examples(sorted_df, label, design)
        ),
    )


def fit_mlp_classifier(
    df: DataFrame,
    label: str,
    features: Features,
    key: str,
    hidden: Sequence[int],
    max_iter: int = 100,
    seed: int = 0,
    tolerance: float = 1e-6,
) -> MllibClassifier:
    """Fit a multilayer perceptron with the given ``hidden`` layers of logistic units using L-BFGS.

    Training stops when the gradient, or the improvement over recent iterations, falls below
    ``tolerance`` relative to the loss.
    """

    def build_estimator(n_inputs: int) -> Estimator:
        return MultilayerPerceptronClassifier(
            layers=[n_inputs, *hidden, 2], maxIter=max_iter, tol=tolerance, seed=seed
        )

    model = fit_mllib_classifier(df, label, features, key, build_estimator)
    warn_if_not_converged(
        model.fitted.summary().totalIterations < max_iter, "The network"
    )
    return model


def to_training_examples(df: DataFrame, label: str, design: Design) -> DataFrame:
    """Build the ``features`` and ``label`` columns that MLlib classifiers expect."""
    target = expr(binary_label_sql(label))
    return df.select(_feature_vector(design).alias("features"), target.alias("label"))


def _feature_vector(design: Design) -> Column:
    """Assemble the feature vector.

    Missing numeric values are imputed with the mean, and unseen levels map to the first level.
    """
    terms = ", ".join(design.with_gaps_as_zero().terms.values())
    return array_to_vector(expr(f"array({terms})"))

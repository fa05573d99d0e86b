"""Survival prediction jobs, one per model type. Holdout labels are never used for training."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from assayer.execution import pinned, repartition_if_small
from assayer.functions.levels import score_to_label
from assayer.functions.sql import sql_literal
from assayer.jobs.passengers.features import (
    ENCODED_FEATURES,
    IS_LABELLED,
    KEY,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    encode_features,
    load_feature_rows,
    load_numeric_rows,
    scaled,
)
from assayer.jobs.passengers.splits import (
    NUM_FOLDS,
    NUM_REPEATS,
    report_and_write_predictions,
    split_at_random,
    split_stratified,
    split_in_order,
    with_repeated_folds,
)
from assayer.models.bayes import fit_naive_bayes
from assayer.models.forests import large_forest, random_forest
from assayer.models.full_batch import fit_full_batch_regressor
from assayer.models.groves import Growth
from assayer.models.kernel import tune_svm
from assayer.models.knn import knn_classifier
from assayer.models.linear import (
    hinge_classifier,
    logistic_regression,
    perceptron,
    tune_logistic,
)
from assayer.models.mllib import fit_mlp_classifier
from assayer.models.networks import neural_regressor
from assayer.models.trees import decision_tree, tune_tree
from assayer.models.tuning import compare_models, grid
from assayer.operators.aggregates import class_proportions
from assayer.operators.columns import derive_columns, update_where
from assayer.operators.correlation import correlations
from assayer.operators.metrics import accuracy, confusion_counts
from assayer.outputs import JobOutput

TREE_PARAMS = Growth(max_depth=30, min_leaf=7, min_gain=0.0005)
FOREST_PARAMS = Growth(max_depth=7)
# Minimum-gain thresholds for early stopping, in descending order so ties favour the smaller tree.
TREE_MIN_GAINS = np.geomspace(0.05, 0.0001, 30).tolist()
# Grid search values for both the penalty C and the kernel parameter gamma.
SVM_PARAM_VALUES = (0.05, 0.1, 0.3, 0.7, 1.0, 1.5, 2.0, 3.0)
SVM_GRID = grid(c=SVM_PARAM_VALUES, gamma=SVM_PARAM_VALUES)
# A network has converged once every component of its loss gradient is below this per training row.
GRADIENT_TOLERANCE_PER_ROW = 0.01 / 599

_IS_TRAIN = "split = 'train'"


def score_with_naive_bayes(df: DataFrame) -> DataFrame:
    """Fit naive Bayes with Laplace smoothing on the train split, and score all rows."""
    return fit_naive_bayes(
        df, LABEL, MODEL_FEATURES, laplace=1, train=_IS_TRAIN
    ).transform(df)


def score_with_network(df: DataFrame) -> DataFrame:
    """Fit a neural regressor on the encoded train split, and score all rows.

    The label is encoded as 1 or 2, and each score is rounded back to a label.
    """
    encoded = encode_features(df)
    train = derive_columns(encoded.filter(_IS_TRAIN), label_code=f"{LABEL} + 1")
    network = neural_regressor(train, "label_code", ENCODED_FEATURES, KEY, hidden=5)
    return derive_columns(
        network.transform(encoded), predicted=score_to_label("score", [0, 1])
    )


def passenger_bayes_predictions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival with naive Bayes on seven categorical features and the fare per head."""
    scored = pinned(
        score_with_naive_bayes(split_in_order(load_feature_rows(spark, tables_dir)))
    )
    with JobOutput(spark, "passenger_bayes_predictions", output_dir) as output:
        output.report(
            class_shares=class_proportions(scored.filter(IS_LABELLED), LABEL, ["split"])
        )
        report_and_write_predictions(output, scored)
    return scored.select(KEY, "split", "predicted", "probability")


def passenger_tree_predictions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival with a decision tree whose size is tuned by repeated cross-validation."""
    df = split_in_order(load_feature_rows(spark, tables_dir))
    train = with_repeated_folds(df.filter(_IS_TRAIN))
    cv_scores, tree = tune_tree(
        train,
        LABEL,
        MODEL_FEATURES,
        TREE_PARAMS,
        TREE_MIN_GAINS,
        NUM_FOLDS,
        NUM_REPEATS,
    )
    scored = pinned(tree.transform(df))
    with JobOutput(spark, "passenger_tree_predictions", output_dir) as output:
        output.report(
            cross_validation=cv_scores.per_setting(spark), rules=tree.rules(spark)
        )
        report_and_write_predictions(output, scored)
    return scored.select(KEY, "split", "leaf_id", "probability", "predicted")


def passenger_forest_predictions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival with a random forest of 2,000 trees, trained on all labelled passengers."""
    df = derive_columns(
        load_feature_rows(spark, tables_dir),
        split=f"IF({IS_LABELLED}, 'train', 'unlabelled')",
    )
    forest = large_forest(df, LABEL, MODEL_FEATURES, trees=2000, growth=FOREST_PARAMS)
    scored = pinned(forest.transform(repartition_if_small(df)))
    with JobOutput(spark, "passenger_forest_predictions", output_dir) as output:
        output.report(importance=forest.importance(spark))
        report_and_write_predictions(output, scored)
    return scored.selectExpr(
        KEY, f"{IS_LABELLED} AS labelled", "probability", "predicted"
    )


def passenger_logit_predictions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival with unregularised logistic regression.

    The model is evaluated by cross-validation and on a holdout split.
    """
    df = split_stratified(encode_features(load_feature_rows(spark, tables_dir)))
    train = with_repeated_folds(df.filter(_IS_TRAIN))
    cv_scores, logit = tune_logistic(
        train, LABEL, ENCODED_FEATURES, ["none"], NUM_FOLDS, NUM_REPEATS
    )
    scored = pinned(logit.transform(df))
    with JobOutput(spark, "passenger_logit_predictions", output_dir) as output:
        output.report(
            cross_validation=cv_scores.per_fold(spark),
            accuracy=accuracy(scored, LABEL, "predicted", ["split"]),
        )
        report_and_write_predictions(output, scored)
    return scored.select(KEY, "split", "log_odds", "probability", "predicted")


def passenger_knn_predictions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival of unlabelled passengers with k-nearest neighbours (k=4, including ties)."""
    df = scaled(load_feature_rows(spark, tables_dir))
    unlabelled = derive_columns(df.filter(f"NOT ({IS_LABELLED})"), split="'unlabelled'")
    model = knn_classifier(df, LABEL, MODEL_FEATURES.names, k=4)
    scored = model.transform(unlabelled).filter("voters > 0")
    with JobOutput(spark, "passenger_knn_predictions", output_dir) as output:
        report_and_write_predictions(output, scored)
    return scored.select(KEY, "radius", "voters", "yes_votes", "predicted")


def passenger_network_predictions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival with a neural regressor with five hidden units."""
    scored = pinned(
        score_with_network(split_in_order(load_feature_rows(spark, tables_dir)))
    )
    with JobOutput(spark, "passenger_network_predictions", output_dir) as output:
        output.report(
            correlation=correlations(
                scored.filter("split = 'holdout'"), [("score", LABEL)]
            )
        )
        report_and_write_predictions(output, scored)
    return scored.select(KEY, "split", "score", "predicted")


def passenger_network_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the neural regressor to convergence on the scaled features, and return its weights."""
    df = split_in_order(scaled(load_feature_rows(spark, tables_dir)))
    train = derive_columns(df.filter(_IS_TRAIN), label_code=f"{LABEL} + 1")
    network = fit_full_batch_regressor(
        train, "label_code", ENCODED_FEATURES, 5, GRADIENT_TOLERANCE_PER_ROW
    )
    return network.weight_table(spark)


def passenger_two_layer_network(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_iter: int = 10_000,
) -> DataFrame:
    """Predict survival with an MLP (hidden layers of 10 and 5 units) trained to convergence."""
    df = split_in_order(scaled(load_feature_rows(spark, tables_dir)))
    network = fit_mlp_classifier(
        df.filter(_IS_TRAIN),
        LABEL,
        ENCODED_FEATURES,
        KEY,
        (10, 5),
        max_iter,
        tolerance=1e-3,
    )
    scored = network.transform(df)
    with JobOutput(spark, "passenger_two_layer_network", output_dir) as output:
        output.report(confusion=confusion_counts(scored, LABEL, "predicted", ["split"]))
    return scored.select(KEY, "split", "probability", "predicted")


def passenger_best_model_predictions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare seven classifiers on a validation split, and predict with the best (first if tied)."""
    df = split_at_random(load_numeric_rows(spark, tables_dir))
    common_kwargs = {"label": LABEL, "features": NUMERIC_FEATURES}
    trainers = {
        "logistic": partial(logistic_regression, **common_kwargs),
        "knn": partial(
            knn_classifier, label=LABEL, features=NUMERIC_FEATURES.names, k=3
        ),
        "svm": lambda _train: tune_svm(df, settings=SVM_GRID, **common_kwargs).model,
        "perceptron": partial(perceptron, key=KEY, **common_kwargs),
        "tree": partial(decision_tree, growth=TREE_PARAMS, **common_kwargs),
        "forest": partial(
            random_forest, trees=100, growth=FOREST_PARAMS, **common_kwargs
        ),
        "hinge": partial(hinge_classifier, **common_kwargs),
    }
    predictions, (scores, _) = compare_models(trainers, df, LABEL)
    best_model = scores.best["model"]
    scored = update_where(
        derive_columns(predictions, predicted=best_model), "predicted", _IS_TRAIN, None
    )
    with JobOutput(spark, "passenger_best_model_predictions", output_dir) as output:
        output.report(leaderboard=scores.per_setting(spark))
        report_and_write_predictions(output, scored)
    validation_exprs = [
        f"IF(split = 'valid', {name}, NULL) AS {name}" for name in trainers
    ]
    return scored.selectExpr(
        KEY,
        "split",
        *validation_exprs,
        f"{sql_literal(best_model)} AS best_model",
        "predicted",
    )

"""Model inspection, hyperparameter tuning and feature importance for the survival models."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import pinned, checkpoint_with_metrics, run_concurrently
from assayer.functions.sql import sql_literal
from assayer.jobs.passengers.features import (
    CANDIDATE_FEATURES,
    IS_LABELLED,
    KEY,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    encode_features,
    derive_features,
    load_feature_rows,
    load_numeric_rows,
    read_passengers,
)
from assayer.jobs.passengers.predictions import FOREST_PARAMS, SVM_GRID, TREE_PARAMS
from assayer.jobs.passengers.splits import SEED, split_at_random
from assayer.models.bins import Bins
from assayer.models.blocks import Blocks
from assayer.models.features import Design, Features
from assayer.models.forests import (
    FoldErrors,
    OutOfBag,
    out_of_bag,
    tune_tried_features,
    vote_out_of_bag,
)
from assayer.models.groves import Growth
from assayer.models.kernel import tune_svm
from assayer.models.knn import cross_validate_knn
from assayer.models.linear import hinge_classifier, logistic_regression, perceptron
from assayer.models.selection import ShadowRuns, shadow_runs
from assayer.models.trees import binned_blocks, decision_tree
from assayer.operators.columns import derive_columns, union_with_tag
from assayer.operators.metrics import accuracy, binary_metrics
from assayer.operators.ranking import with_row_number
from assayer.operators.sampling import random_folds
from assayer.outputs import JobOutput

LOGIT_FEATURES = Features(
    ("pclass", "sex", "age_group", "family_size"), ("fare_per_head",)
)
ASSESSMENT_NUM_TREES = 500
KNN_FOLDS = 5
TUNED_FEATURES = Features(
    categorical=("pclass", "sex", "title", "social_class"),
    numeric=("age", "fare_per_head", "pay_no_fare", "total_family"),
)
TUNED_TREE_PARAMS = Growth(max_depth=6, min_leaf=5, min_gain=0.001)
TUNING_FOLDS = 5


class CandidateFeatureSet(NamedTuple):
    """The ten candidate features of labelled passengers, binned into blocks once for reuse."""

    bins: Bins
    blocks: Blocks

    def votes(self) -> OutOfBag:
        """Compute a random forest's out-of-bag votes, with and without permuting each feature."""
        return vote_out_of_bag(
            *self, ASSESSMENT_NUM_TREES, FOREST_PARAMS, shuffle_features=True
        )

    def shadow_runs(self, max_runs: int = 300) -> ShadowRuns:
        """Compare feature importance with permuted shadow features, one small forest per run."""
        return shadow_runs(
            *self, trees=40, growth=Growth(max_depth=5), max_runs=max_runs
        )


@contextmanager
def packed_candidates(features: DataFrame) -> Iterator[CandidateFeatureSet]:
    """Yield the binned candidate features, cached for the duration of the ``with`` block."""
    bins, blocks = binned_blocks(
        features, LABEL, CANDIDATE_FEATURES, FOREST_PARAMS, key=KEY
    )
    with blocks:
        yield CandidateFeatureSet(bins, blocks)


def passenger_forest_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the ten candidate features by Gini importance and by permutation importance."""
    with packed_candidates(load_feature_rows(spark, tables_dir)) as candidates:
        return candidates.votes().importance(spark)


def passenger_forest_tuning(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    growth: Growth = TUNED_TREE_PARAMS,
) -> DataFrame:
    """Tune a random forest's features per split (mtry) with five-fold cross-validation.

    The candidates are two, about half, or all of the ``p`` inputs: four numeric features plus the
    indicator columns of four categorical features. The best setting is refitted on all ``n``
    labelled passengers, and its feature importances are reported. The result is empty if there
    are fewer passengers than folds.
    """
    features = derive_features(read_passengers(spark, tables_dir)).filter(IS_LABELLED)
    df, metrics = checkpoint_with_metrics(
        features.select(KEY, LABEL, *TUNED_FEATURES.names), n="count(*)"
    )
    terms = Design.fit(df, TUNED_FEATURES).with_gaps_as_zero().terms
    cv_errors = FoldErrors({})
    if metrics["n"] >= TUNING_FOLDS:
        folds_df = derive_columns(
            random_folds(df, KEY, TUNING_FOLDS, SEED), folds="array(fold)", **terms
        )
        encoded_features = Features(numeric=tuple(terms))
        mtry_grid = [2, (2 + len(terms)) // 2, len(terms)]
        cv_errors, forest = tune_tried_features(
            folds_df,
            LABEL,
            encoded_features,
            mtry_grid,
            ASSESSMENT_NUM_TREES,
            growth,
            TUNING_FOLDS,
        )
        with JobOutput(spark, "passenger_forest_tuning", output_dir) as output:
            output.report(importance=forest.importance(spark))
    return cv_errors.per_setting(spark).selectExpr(
        "tried", f"{metrics['n']}L AS n", f"{len(terms)} AS p", "* EXCEPT (tried)"
    )


def passenger_shadow_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirm or reject each of the ten features using Boruta-style shadow feature selection."""
    with packed_candidates(load_feature_rows(spark, tables_dir)) as candidates:
        return candidates.shadow_runs().decisions(spark)


def passenger_shadow_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each feature's importance in up to 500 shadow feature runs, with summary statistics.

    The result is empty unless the labelled passengers include both survivors and non-survivors.
    """
    with packed_candidates(load_feature_rows(spark, tables_dir)) as candidates:
        has_both_classes = candidates.blocks.class_rows().all()
        runs = (
            candidates.shadow_runs(max_runs=500)
            if has_both_classes
            else ShadowRuns({}, [], {})
        )
    return runs.statistics(spark)


def passenger_oob_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a forest's out-of-bag confusion matrix and class errors, without a holdout set."""
    df = load_feature_rows(spark, tables_dir)
    votes = out_of_bag(
        df, LABEL, MODEL_FEATURES, KEY, ASSESSMENT_NUM_TREES, FOREST_PARAMS
    )
    return votes.confusion(spark)


def passenger_tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a decision tree on all labelled passengers and return its leaves as SQL conditions."""
    tree = decision_tree(
        load_feature_rows(spark, tables_dir), LABEL, MODEL_FEATURES, TREE_PARAMS
    )
    return tree.rules(spark).withColumnRenamed("positives", "survivors")


def passenger_logit_coefficients(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return ranked coefficients, deviances and AIC of an unregularised logistic regression.

    The result is empty unless a unique, finite fit of survival exists for all labelled passengers.
    """
    df = load_feature_rows(spark, tables_dir).filter(IS_LABELLED)
    model = logistic_regression(df, LABEL, LOGIT_FEATURES, penalty="none")
    with JobOutput(spark, "passenger_logit_coefficients", output_dir) as output:
        output.report(
            training_metrics=binary_metrics(model.transform(df), LABEL, "predicted", 1)
        )
    summary_df = model.summary(spark)
    return summary_df if model.class_rows.sum() == df.count() else summary_df.limit(0)


def passenger_linear_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the weights and training accuracy of a hinge-loss classifier and a perceptron."""
    df = load_numeric_rows(spark, tables_dir).filter(IS_LABELLED)
    trainers = {"hinge": hinge_classifier, "perceptron": partial(perceptron, key=KEY)}
    fit_tasks = [
        partial(trainer, df, LABEL, NUMERIC_FEATURES) for trainer in trainers.values()
    ]
    results_by_model = {
        name: accuracy(model.transform(df), LABEL, "predicted").selectExpr(
            f"explode({sql_literal(model.named_weights())}) AS (term, weight)",
            "n",
            "accuracy",
        )
        for name, model in zip(
            trainers, run_concurrently(spark, *fit_tasks), strict=True
        )
    }
    return union_with_tag(results_by_model, "model").select(
        "model", "term", "weight", "n", "accuracy"
    )


def passenger_knn_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validate k-NN for k from 1 to 24, using five stratified round-robin folds."""
    labelled_df = encode_features(load_feature_rows(spark, tables_dir)).filter(
        IS_LABELLED
    )
    numbered_df = with_row_number(
        labelled_df.select(KEY, LABEL, *MODEL_FEATURES.names), [KEY], [LABEL]
    )
    folds_df = pinned(
        derive_columns(numbered_df, fold=f"INT((row_no - 1) % {KNN_FOLDS}) + 1")
    )
    scores = cross_validate_knn(
        folds_df, LABEL, MODEL_FEATURES.names, range(1, 25), KNN_FOLDS
    )
    return scores.per_setting(spark)


def passenger_svm_grid_search(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search 64 RBF-kernel SVM settings on a validation split and report the best model."""
    df = split_at_random(load_numeric_rows(spark, tables_dir))
    scores, best_model = tune_svm(df, LABEL, NUMERIC_FEATURES, SVM_GRID)
    with JobOutput(spark, "passenger_svm_grid_search", output_dir) as output:
        output.report(best_model=best_model.to_table(spark))
    return scores.per_setting(spark)

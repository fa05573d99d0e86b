"""The end-to-end survival study, from raw passenger data to both prediction files."""

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import pinned, run_concurrently
from assayer.jobs.passengers.assessment import packed_candidates
from assayer.jobs.passengers.features import IS_LABELLED, KEY, LABEL, read_passengers
from assayer.jobs.passengers.pipeline import (
    SurvivalSpec,
    fit_features,
    fit_models,
    fit_survival_study,
)
from assayer.jobs.passengers.reports import compute_feature_correlations
from assayer.jobs.passengers.splits import report_and_write_predictions
from assayer.models.storage import check_scores, reloaded
from assayer.operators.aggregates import class_proportions
from assayer.operators.columns import drop_missing
from assayer.operators.impute import fill_constant
from assayer.operators.joins import join_columns
from assayer.operators.profile import missing_profile
from assayer.outputs import JobOutput

_PREDICTION_COLUMNS = ("bayes_predicted", "network_predicted")
_SCORE_COLUMNS = (
    "embarked",
    "fare_per_head",
    "age",
    "bayes_predicted",
    "probability",
    "network_predicted",
)


def passenger_survival_study(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    spec: SurvivalSpec = SurvivalSpec(),
) -> DataFrame:
    """Build and assess features, and predict survival with naive Bayes and a neural network.

    Missing ages are imputed from donors. The feature assessments use all labels, so to avoid
    leakage they are only reported; the models are trained on the train split alone.
    """
    passengers = read_passengers(spark, tables_dir)
    features, _ = fit_features(passengers, spec)
    (scored, _), (decisions, importance), correlations = run_concurrently(
        spark,
        lambda: fit_models(features, spec),
        lambda: _assess_features(features),
        lambda: compute_feature_correlations(features),
    )
    scored = fill_constant(scored, dict.fromkeys(_PREDICTION_COLUMNS, 0))
    with JobOutput(spark, "passenger_survival_study", output_dir) as output:
        output.report(
            missing_before=missing_profile(passengers),
            missing_after=missing_profile(features),
            shadow_decisions=decisions,
            importance=importance,
            correlations=correlations,
            class_shares=class_proportions(
                scored.filter(IS_LABELLED), LABEL, ["split"]
            ),
        )
        report_and_write_predictions(output, scored, "bayes")
        report_and_write_predictions(output, scored, "network")
    return scored.select(KEY, "split", "age", "age_group", *_PREDICTION_COLUMNS)


def passenger_stored_model_scoring(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    spec: SurvivalSpec = SurvivalSpec(),
) -> DataFrame:
    """Fit the pipeline on labelled passengers, save and reload it, and score all passengers.

    The pipeline is saved in the ``model`` output directory, for ``PipelineModel.load``. The job
    fails unless the reloaded pipeline reproduces the labelled passengers' ages and predictions.
    """
    passengers = read_passengers(spark, tables_dir)
    label = spec.columns.survived
    study = fit_survival_study(drop_missing(passengers, [label]), spec)
    with JobOutput(spark, "passenger_stored_model_scoring", output_dir) as output:
        scores = reloaded(study.pipeline, output.path("model")).transform(
            passengers.drop(label)
        )
        with_split = join_columns(
            scores.select(KEY, *_SCORE_COLUMNS), study.scored, [KEY], ["split", LABEL]
        )
        scored = pinned(fill_constant(with_split, {"split": "unlabelled"}))
        check_scores(study.scored.select(KEY, *_SCORE_COLUMNS), scored)
        report_and_write_predictions(output, scored, "bayes")
        report_and_write_predictions(output, scored, "network")
    return scored.select(KEY, "split", *_SCORE_COLUMNS)


def _assess_features(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    spark = features.sparkSession
    with packed_candidates(features) as candidates:
        shadow_runs, votes = run_concurrently(
            spark, candidates.shadow_runs, candidates.votes
        )
    return shadow_runs.decisions(spark), votes.importance(spark)

"""Training and evaluation splits for labelled passengers, and prediction output."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from assayer.jobs.passengers.features import IS_LABELLED, KEY, LABEL, read_passengers
from assayer.operators.impute import fill_constant
from assayer.operators.metrics import confusion_counts
from assayer.operators.sampling import (
    Proportion,
    ordered_split,
    random_split,
    stratified_folds,
    stratified_split,
)
from assayer.outputs import JobOutput

# Fractions of labelled passengers used for training in the id-ordered and random splits.
ORDERED_TRAIN_FRACTION = Fraction(599, 891)
RANDOM_TRAIN_FRACTION = Fraction(7, 10)
NUM_FOLDS = 10
NUM_REPEATS = 10
SEED = 1234


def split_in_order(
    df: DataFrame, train_fraction: Proportion = ORDERED_TRAIN_FRACTION
) -> DataFrame:
    """Add ``split``: train and then holdout in id order, or unlabelled."""
    return _fill_unlabelled_split(
        ordered_split(df, KEY, train_fraction, ("train", "holdout"), IS_LABELLED)
    )


def split_at_random(df: DataFrame) -> DataFrame:
    """Add ``split``: train or valid at random, or unlabelled."""
    split_df = random_split(
        df, KEY, 1 - RANDOM_TRAIN_FRACTION, SEED, ("train", "valid"), IS_LABELLED
    )
    return _fill_unlabelled_split(split_df.drop("test_rows"))


def split_stratified(df: DataFrame) -> DataFrame:
    """Add ``split``: train or holdout at random, stratified by label, or unlabelled."""
    return _fill_unlabelled_split(
        stratified_split(df, LABEL, KEY, RANDOM_TRAIN_FRACTION, SEED)
    )


def with_repeated_folds(df: DataFrame) -> DataFrame:
    """Return the labelled rows with ``folds``: one stratified fold assignment per repeat."""
    return stratified_folds(df, LABEL, KEY, NUM_FOLDS, SEED, NUM_REPEATS)


def report_and_write_predictions(
    output: JobOutput, scored: DataFrame, model_name: str | None = None
) -> None:
    """Report confusion counts per split, and write the predictions for unlabelled passengers.

    Jobs with several models pass ``model_name`` to select the ``<model_name>_predicted`` column.
    """
    prefix = f"{model_name}_" if model_name else ""
    confusion = confusion_counts(scored, LABEL, f"{prefix}predicted", ["split"])
    output.report(**{f"{prefix}confusion": confusion})
    predictions = scored.filter("split = 'unlabelled'").selectExpr(
        f"{KEY} AS PassengerId", f"{prefix}predicted AS Survived"
    )
    output.predictions(f"{prefix}predictions", predictions, "PassengerId", "Survived")


def passenger_stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the labelled passengers 70/30 at random, stratified by label."""
    labelled = read_passengers(spark, tables_dir).filter(IS_LABELLED)
    return split_stratified(labelled.select(KEY, LABEL))


def passenger_repeated_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign labelled passengers to ten stratified folds in each of ten independent repeats."""
    with_folds = with_repeated_folds(
        read_passengers(spark, tables_dir).select(KEY, LABEL)
    )
    return with_folds.selectExpr("*", "posexplode(folds) AS (place, fold)").selectExpr(
        KEY, "place + 1 AS repeat_no", LABEL, "fold"
    )


def _fill_unlabelled_split(df: DataFrame) -> DataFrame:
    return fill_constant(df, {"split": "unlabelled"})

"""Fit the survival study on any passenger dataset, and build a pipeline to score unseen rows.

All fitted state lives in the pipeline stages: imputation values, age donors, levels, encodings and
models. Each stage transforms rows independently, so results do not depend on the rest of the batch.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from assayer.execution import pinned, run_concurrently
from assayer.functions.levels import score_to_label
from assayer.jobs.passengers.ages import DONOR_PREDICTORS, checked_ages
from assayer.jobs.passengers.features import (
    CANDIDATE_FEATURES,
    KEY,
    LABEL,
    MODEL_FEATURES,
    TOTAL_FAMILY_SQL,
    LevelConfig,
    derive_base_features,
    build_fare_and_port_imputation_rules,
    with_age_group,
    with_fare_per_head,
)
from assayer.jobs.passengers.splits import ORDERED_TRAIN_FRACTION, split_in_order
from assayer.models.bayes import NaiveBayes, fit_naive_bayes
from assayer.models.features import Features, Model
from assayer.models.imputation import Donors
from assayer.models.networks import Network, neural_regressor
from assayer.models.storage import as_pipeline
from assayer.operators.columns import derive_columns, select_columns
from assayer.operators.encode import LevelCodes
from assayer.operators.impute import Fills, fill_constant
from assayer.operators.sampling import Proportion

_IS_TRAIN = "split = 'train'"


class ColumnMapping(NamedTuple):
    """Maps canonical column names (the fields) to source names. Output uses the canonical names."""

    passenger_id: str = "passenger_id"
    survived: str = "survived"
    pclass: str = "pclass"
    full_name: str = "full_name"
    sex: str = "sex"
    age: str = "age"
    sibsp: str = "sibsp"
    parch: str = "parch"
    fare: str = "fare"
    cabin: str = "cabin"
    embarked: str = "embarked"


class SurvivalSpec(NamedTuple):
    """Column and level mappings for a passenger dataset, and hyperparameters for both models."""

    columns: ColumnMapping = ColumnMapping()
    levels: LevelConfig = LevelConfig()
    age_predictors: Features = DONOR_PREDICTORS
    features: Features = MODEL_FEATURES
    train_share: Proportion = ORDERED_TRAIN_FRACTION
    laplace: float = 1
    hidden_units: int = 5
    seed: int = 0


@dataclass(frozen=True)
class BaseFeatureTransformer:
    """Derives the features that need no fitting from raw passenger rows."""

    columns: ColumnMapping
    levels: LevelConfig

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply canonical column names and derive base features, keeping the label if present."""
        renames = {
            source: canonical for canonical, source in self.columns._asdict().items()
        }
        if self.columns.survived not in df.columns:
            del renames[self.columns.survived]
        return derive_base_features(
            derive_columns(select_columns(df, renames), total_family=TOTAL_FAMILY_SQL),
            self.levels,
        )


@dataclass(frozen=True)
class FareAndPortImputer:
    """Imputes missing fares and ports with fitted values."""

    fills: Fills

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute fare and port, and derive the fare per head."""
        return with_fare_per_head(self.fills.transform(df))


@dataclass(frozen=True)
class AgeImputer:
    """Imputes missing ages from similar donor passengers."""

    donors: Donors
    levels: LevelConfig

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing ages, and derive the age group."""
        return with_age_group(
            self.donors.transform(df).select(*df.columns), self.levels
        )


@dataclass(frozen=True)
class SurvivalModels:
    """A naive Bayes model, and a neural network with its label encodings.

    ``network`` is None if there were no training rows.
    """

    bayes: NaiveBayes
    codes: LevelCodes
    network: Network | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``bayes_predicted`` with its ``probability``, and ``network_predicted``."""
        bayes_scored = self.bayes.transform(df).withColumnRenamed(
            "predicted", "bayes_predicted"
        )
        if self.network is None:
            return derive_columns(bayes_scored, network_predicted="INT(NULL)")
        # Encoding overwrites the feature columns, so save the original row in a struct first.
        encoded = _encode_and_fill(
            derive_columns(bayes_scored, _row="struct(*)"),
            self.codes,
            self.bayes.features,
        )
        prediction = score_to_label("score", [0, 1]).alias("network_predicted")
        return self.network.transform(encoded).select("_row.*", prediction)


class SurvivalStudy(NamedTuple):
    """The passengers with their features, split and predictions, and the fitted pipeline."""

    scored: DataFrame
    pipeline: PipelineModel


def fit_features(
    passengers: DataFrame, spec: SurvivalSpec
) -> tuple[DataFrame, list[Model]]:
    """Return the passenger features and the fitted stages that derive them from raw rows."""
    base_transformer = BaseFeatureTransformer(spec.columns, spec.levels)
    base_df = base_transformer.transform(passengers)
    fare_port_imputer = FareAndPortImputer(
        Fills.fit(base_df, *build_fare_and_port_imputation_rules(spec.levels))
    )
    df = pinned(
        fare_port_imputer.transform(base_df).select(
            KEY, LABEL, "age", *DONOR_PREDICTORS.names
        )
    )
    age_imputer = AgeImputer(
        Donors.fit(df, KEY, "age", spec.age_predictors, seed=spec.seed), spec.levels
    )
    features = checked_ages(age_imputer.transform(df)).select(
        KEY, LABEL, "age", *CANDIDATE_FEATURES.names
    )
    return features, [base_transformer, fare_port_imputer, age_imputer]


def fit_models(
    features: DataFrame, spec: SurvivalSpec
) -> tuple[DataFrame, SurvivalModels]:
    """Fit both models on the id-ordered train split, and return all scored rows and the models."""
    df = split_in_order(features, spec.train_share)

    def fit_network() -> tuple[LevelCodes, Network | None]:
        encoder = LevelCodes.fit(df, spec.features.categorical)
        train = derive_columns(
            _encode_and_fill(df.filter(_IS_TRAIN), encoder, spec.features),
            code=f"{LABEL} + 1",
        )
        if train.isEmpty():
            return encoder, None
        inputs = Features(numeric=spec.features.names)
        hidden_units = spec.hidden_units
        return encoder, neural_regressor(
            train, "code", inputs, KEY, hidden_units, seed=spec.seed
        )

    bayes, encoder_and_network = run_concurrently(
        features.sparkSession,
        lambda: fit_naive_bayes(
            df, LABEL, spec.features, spec.laplace, train=_IS_TRAIN
        ),
        fit_network,
    )
    models = SurvivalModels(bayes, *encoder_and_network)
    return pinned(models.transform(df)), models


def fit_survival_study(
    passengers: DataFrame, spec: SurvivalSpec = SurvivalSpec()
) -> SurvivalStudy:
    """Fit all stages on the given passengers. The ``pipeline`` can score raw, unlabelled rows."""
    features, stages = fit_features(passengers, spec)
    scored, models = fit_models(features, spec)
    return SurvivalStudy(scored, as_pipeline(*stages, models))


def _encode_and_fill(
    df: DataFrame, encoder: LevelCodes, features: Features
) -> DataFrame:
    return fill_constant(encoder.transform(df), dict.fromkeys(features.names, 0))

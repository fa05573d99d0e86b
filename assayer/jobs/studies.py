"""Fit a response or survival study on user files from a TOML specification, and score new files.

A saved study includes its input format and schema. New files are read with that schema, so a code
such as ``007`` stays a string even in a file where every code looks numeric.
"""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from assayer.execution import materialize
from assayer.functions.sql import quoted
from assayer.jobs.campaign.pipeline import MODELS, Cleaning, Search, fit_response_study
from assayer.jobs.passengers.features import KEY, LABEL
from assayer.jobs.passengers.pipeline import SurvivalSpec, fit_survival_study
from assayer.models.storage import as_pipeline
from assayer.operators.columns import drop_missing, union_with_tag
from assayer.operators.metrics import accuracy
from assayer.outputs import JobOutput
from assayer.settings import SettingsError, parse_setting
from assayer.sources.delimited import read_csv

_MODEL_DIR = "model"


class InputFormat(NamedTuple):
    """Input file format and the options passed to ``read_csv``."""

    format: Literal["csv", "parquet"] = "csv"
    sep: str = ","
    na_values: Sequence[str] = ("", "NA")
    multiline: bool = False

    def read(
        self, spark: SparkSession, path: str, types: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read the files at ``path``. CSV column types are inferred unless ``types`` is given."""
        if self.format == "parquet":
            return spark.read.parquet(path)
        schema = None
        if types:
            header = spark.read.csv(path, sep=self.sep, escape='"', header=True).columns
            schema = ", ".join(
                f"{quoted(name)} {types.get(name, 'STRING')}" for name in header
            )
        return read_csv(spark, path, self.sep, self.na_values, schema, self.multiline)


class Specification(NamedTuple):
    """Study configuration: input format plus ``response`` (with ``search``) or ``survival``."""

    files: InputFormat = InputFormat()
    response: Cleaning | None = None
    search: Search = Search()
    survival: SurvivalSpec | None = None

    @classmethod
    def parse(cls, text: str) -> "Specification":
        """Parse TOML whose tables and keys match the field names. Raise on invalid settings."""
        config = tomllib.loads(text)
        specification = parse_setting(cls, config, "specification")
        if config.keys() - {"files"} not in (
            {"response"},
            {"response", "search"},
            {"survival"},
        ):
            raise SettingsError(
                "Give either [response], perhaps with [search], or [survival]"
            )
        return specification


@dataclass(frozen=True)
class InputSchema:
    """First stage of a saved pipeline, with the ``types`` of the raw columns later stages read."""

    files: InputFormat
    types: Mapping[str, str]
    result_key: str

    def transform(self, df: DataFrame) -> DataFrame:
        """Select the required columns by name and drop the rest. Raise if any are missing."""
        if missing_columns := [name for name in self.types if name not in df.columns]:
            raise ValueError(
                f"The rows to score lack the columns {', '.join(missing_columns)}"
            )
        return df.select(*map(quoted, self.types))


class StoredStudy(NamedTuple):
    """A study saved by :func:`fit_study`, possibly from another Spark application."""

    spark: SparkSession
    pipeline: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, study_dir: str) -> "StoredStudy":
        """Load the study from ``study_dir``."""
        return cls(
            spark, PipelineModel.read().session(spark).load(f"{study_dir}/{_MODEL_DIR}")
        )

    @property
    def layout(self) -> InputSchema:
        """The file format and schema of the training data."""
        return self.pipeline.stages[0].model

    def score(self, path: str) -> DataFrame:
        """Return features and predictions for each row at ``path``, without refitting."""
        return self.pipeline.transform(
            self.layout.files.read(self.spark, path, self.layout.types)
        )


class _FitResult(NamedTuple):
    pipeline: PipelineModel
    inputs: Sequence[str]
    result_key: str
    reports: Mapping[str, DataFrame]


def fit_study(
    spark: SparkSession, specification: Specification, path: str, study_dir: str
) -> StoredStudy:
    """Fit the study on the labelled rows at ``path`` and save it to a new ``study_dir``.

    The output contains the ``model`` and each classifier's held-out ``accuracy``. A response study
    also writes a ``quarantine`` of invalid rows and the scores of every hyperparameter setting.
    """
    input_df = materialize(specification.files.read(spark, path))
    if specification.response:
        result = _fit_response(input_df, specification.response, specification.search)
    else:
        result = _fit_survival(input_df, specification.survival)
    types = dict(input_df.dtypes)
    input_schema = InputSchema(
        specification.files, {x: types[x] for x in result.inputs}, result.result_key
    )
    with JobOutput(spark, "fit_study", study_dir) as output:
        as_pipeline(input_schema, *result.pipeline.stages).save(output.path(_MODEL_DIR))
        output.report(**result.reports)
    return StoredStudy.load(spark, study_dir)


def _fit_response(df: DataFrame, cleaning: Cleaning, search: Search) -> _FitResult:
    study = fit_response_study(df, cleaning, search)
    reports = {
        "accuracy": _compute_accuracies(study.tested, cleaning.label, MODELS),
        "quarantine": study.quarantined,
    }
    for name, (scores, _) in study.tuned.items():
        reports[f"{name}_settings"] = scores.per_setting(df.sparkSession)
    return _FitResult(study.pipeline, cleaning.inputs, cleaning.key, reports)


def _fit_survival(df: DataFrame, spec: SurvivalSpec) -> _FitResult:
    label = spec.columns.survived
    study = fit_survival_study(drop_missing(df, [label]), spec)
    held_out_df = study.scored.filter("split <> 'train'")
    accuracy_df = _compute_accuracies(
        held_out_df, LABEL, ["bayes_predicted", "network_predicted"]
    )
    input_cols = [name for name in spec.columns if name != label]
    return _FitResult(study.pipeline, input_cols, KEY, {"accuracy": accuracy_df})


def _compute_accuracies(
    scored_df: DataFrame, label: str, prediction_cols: Sequence[str]
) -> DataFrame:
    return union_with_tag(
        {name: accuracy(scored_df, label, name) for name in prediction_cols}, "model"
    )

"""Feature definitions and their encoding as numeric model inputs."""

import warnings
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from assayer.execution import SizeLimitExceededError
from assayer.functions.sql import quoted, sql_list, sql_literal
from assayer.operators.encode import most_frequent_levels, compute_moments

MAX_INDICATORS = 500


class ConvergenceWarning(UserWarning):
    """Training stopped before convergence; the returned model is the best found so far."""


def warn_if_not_converged(converged: bool, model_name: str) -> bool:
    """Return ``converged``, emitting a warning that mentions ``model_name`` if it is false."""
    if not converged:
        warnings.warn(
            f"{model_name} did not converge", ConvergenceWarning, stacklevel=3
        )
    return bool(converged)


class Model(Protocol):
    """Interface for a fitted model that can score a DataFrame."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``predicted`` column added."""


@dataclass(frozen=True)
class Features:
    """The names of a model's categorical and numeric feature columns."""

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, categorical first."""
        return (*self.categorical, *self.numeric)

    def without(self, excluded: Container[str]) -> "Features":
        """Return a copy without the ``excluded`` features."""
        return Features(
            tuple(name for name in self.categorical if name not in excluded),
            tuple(name for name in self.numeric if name not in excluded),
        )

    def check_label(self, label: str) -> None:
        """Raise ``ValueError`` if the label is also a feature, which would leak the target."""
        if label in self.names:
            raise ValueError(f"The label {label} cannot also be a feature")


def binary_label_sql(label: str) -> str:
    """Return SQL that casts the label to double and fails the job unless it is 0, 1 or null."""
    value = f"DOUBLE({quoted(label)})"
    error_message = sql_literal(f"{label} must be 0 or 1")
    return f"IF({value} NOT IN (0, 1), raise_error({error_message}), {value})"


def with_prediction(scored_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Set ``predicted`` to 1 where ``probability`` is at least ``threshold``, otherwise 0."""
    return scored_df.withColumn(
        "predicted", expr(f"INT(probability >= {sql_literal(threshold)})")
    )


def get_indicator_levels(
    df: DataFrame, categorical_cols: Sequence[str]
) -> dict[str, list]:
    """Return each column's levels in indicator order; raise if any exceeds ``MAX_INDICATORS``."""
    levels_by_col = most_frequent_levels(df, categorical_cols, MAX_INDICATORS + 1)
    for name, levels in levels_by_col.items():
        if len(levels) > MAX_INDICATORS:
            raise SizeLimitExceededError(
                f"{name} has over {MAX_INDICATORS} levels; lump the rare ones"
            )
    return levels_by_col


@dataclass(frozen=True)
class Design:
    """The named terms of a design matrix, each a numeric SQL expression over the features."""

    terms: Mapping[str, str]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Features, standardise: bool = False
    ) -> "Design":
        """Build one term per numeric feature and dummy-encode the categorical features.

        Every level except the first gets an indicator such as ``title=Mr``. Indicators are null
        for levels not seen in ``df``. With ``standardise``, numeric features are centred and
        scaled by their mean and standard deviation in ``df``.
        """
        terms = {
            name: f"nanvl(DOUBLE({quoted(name)}), NULL)" for name in features.numeric
        }
        if standardise and terms:
            for name, (mean, stddev) in compute_moments(df, features.numeric).items():
                centre = sql_literal(mean or 0.0)
                scale = sql_literal(stddev or 1.0)
                terms[name] = f"(({terms[name]} - {centre}) / {scale})"
        for name, levels in get_indicator_levels(df, features.categorical).items():
            position_sql = (
                f"nullif(array_position(array({sql_list(levels)}), {quoted(name)}), 0)"
            )
            for position, level in enumerate(levels[1:], start=2):
                terms[f"{name}={level}"] = f"DOUBLE({position_sql} = {position})"
        return cls(terms)

    @property
    def names(self) -> list[str]:
        """The coefficient names of a linear model: the intercept, then the terms."""
        return ["intercept", *self.terms]

    def with_gaps_as_zero(self) -> "Design":
        """Return a copy that fills null terms with 0, so unseen levels map to the first level."""
        return Design(
            {name: f"coalesce({term}, 0D)" for name, term in self.terms.items()}
        )

    def linear_sql(self, weights: Iterable[float]) -> str:
        """Return SQL for the linear predictor: the intercept plus the weighted terms."""
        return self.weighted_sql(map(sql_literal, weights))

    def weighted_sql(self, weights: Iterable[str]) -> str:
        """Like :meth:`linear_sql`, but with weights given as SQL expressions."""
        products = [
            f"{weight} * {term}"
            for weight, term in zip(weights, ["1D", *self.terms.values()], strict=True)
        ]
        # Sum pairwise: chaining hundreds of additions would make the expression tree too deep.
        while len(products) > 1:
            products = [
                f"({' + '.join(products[i : i + 2])})"
                for i in range(0, len(products), 2)
            ]
        return products[0]

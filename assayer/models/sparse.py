"""Linear and logistic regression on categorical features with thousands or millions of levels.

Levels are indexed in lookup tables and joined to the rows. Each row becomes a sparse vector with
one entry per feature, regardless of cardinality, and MLlib fits those vectors. The coefficients
are joined back to the lookup tables, so scoring uses the same joins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from assayer.execution import (
    make_unique_path,
    pinned,
    checkpoint_with_metrics,
    run_concurrently,
)
from assayer.functions.sql import (
    nan_to_null_sql,
    quoted,
    quote_identifiers,
    sql_literal,
)
from assayer.models.features import (
    Design,
    Features,
    binary_label_sql,
    warn_if_not_converged,
    with_prediction,
)
from assayer.operators.columns import (
    aggregate,
    derive_columns,
    drop_missing,
    union_by_name,
)
from assayer.operators.joins import broadcast_or_salted_join
from assayer.operators.ranking import with_row_number
from assayer.sources.literals import from_rows

COEFFICIENTS_SCHEMA = "term STRING, term_rows BIGINT, coefficient DOUBLE"


@dataclass(frozen=True)
class SparseModel:
    """An intercept, numeric slopes, and a table of ``level`` effects per categorical feature."""

    is_logistic: bool
    intercept: float
    slopes: Mapping[str, float]
    effects: Mapping[str, DataFrame]
    converged: bool

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, preceded by ``log_odds`` and ``probability`` for a logistic model.

        The outputs are null if a feature is missing or has a level not seen during training.
        """
        joined_df = df
        terms = {name: nan_to_null_sql(df, name) for name in self.slopes}
        for i, (name, effects_df) in enumerate(self.effects.items()):
            terms[name] = f"_effect{i}"
            lookup_df = effects_df.select("level", "coefficient").toDF(
                name, terms[name]
            )
            joined_df = broadcast_or_salted_join(
                joined_df, lookup_df, [name], *self.slopes, *self.effects
            )
        weights = [self.intercept, *self.slopes.values(), *[1.0] * len(self.effects)]
        output_col = "log_odds" if self.is_logistic else "predicted"
        passthrough_cols = quote_identifiers(
            name for name in df.columns if name != output_col
        )
        scored_df = joined_df.selectExpr(
            *passthrough_cols, f"{Design(terms).linear_sql(weights)} AS {output_col}"
        )
        if not self.is_logistic:
            return scored_df
        return with_prediction(
            derive_columns(scored_df, probability="1 / (1 + exp(-log_odds))")
        )


class SparseDesignMatrix:
    """Rows with no missing features or ``targets``, encoded once and reused across fits.

    Numeric features are unscaled. Categorical features are one-hot encoded, dropping the first
    level in sort order. Duplicate rows are collapsed into one row weighted by their count.
    """

    def __init__(self, df: DataFrame, features: Features, targets: Sequence[str]):
        for target in targets:
            features.check_label(target)
        self._features = features
        input_cols = [*features.names, *targets]
        nonzero_counts = [
            f"sum(IF({name} <> 0, _copies, 0))"
            for name in quote_identifiers(features.numeric)
        ]
        self._rows, metrics = checkpoint_with_metrics(
            aggregate(drop_missing(df, input_cols), input_cols, _copies="count(*)"),
            counts=f"array({', '.join(['sum(_copies)', *nonzero_counts])})",
        )
        self._term_rows = metrics["counts"]
        self.n = metrics["counts"][0] or 0
        indexed_levels = run_concurrently(
            df.sparkSession,
            *(partial(_levels, self._rows, name) for name in features.categorical),
        )
        widths = (max(count - 1, 0) for _, count in indexed_levels)
        *offsets, self.width = accumulate(widths, initial=len(features.numeric))
        self._levels = {
            name: derive_columns(
                levels_df, slot=f"INT(IF(place > 1, {offset} + place - 2, NULL))"
            )
            for name, (levels_df, _), offset in zip(
                features.categorical, indexed_levels, offsets, strict=True
            )
        }
        self._examples = self._vectors(targets)

    def linear_regression(
        self, target: str, tolerance: float = 1e-9, max_iter: int = 10_000
    ) -> SparseModel | None:
        """Fit by minimising the sum of squared errors. Return None if there are no rows."""
        if not self.n:
            return None
        estimator = LinearRegression(solver="l-bfgs", tol=tolerance, maxIter=max_iter)
        return self._fit(estimator, f"DOUBLE(targets.{quoted(target)})")

    def logistic_regression(
        self,
        label: str,
        c: float = 1.0,
        tolerance: float = 1e-6,
        max_iter: int = 10_000,
    ) -> SparseModel | None:
        """Fit by minimising the total log loss plus the L2 penalty ``||w||^2 / (2 * c)``.

        The intercept is not penalised. Return None unless the 0/1 label takes both values.
        """
        if (
            self._rows.selectExpr(f"count(DISTINCT {binary_label_sql(label)})").first()[
                0
            ]
            < 2
        ):
            return None
        estimator = LogisticRegression(
            regParam=1 / (c * self.n),
            standardization=False,
            tol=tolerance,
            maxIter=max_iter,
        )
        return self._fit(estimator, f"DOUBLE(targets.{quoted(label)})")

    def coefficients(self, model: SparseModel) -> DataFrame:
        """Return each ``term`` (e.g. ``city=Ulm``) with its nonzero row count and coefficient."""
        names = ["intercept", *model.slopes]
        weights = [model.intercept, *model.slopes.values()]
        numeric_terms = zip(names, self._term_rows, weights, strict=True)
        indicator_dfs = (
            effects_df.filter("slot IS NOT NULL").selectExpr(
                f"concat({sql_literal(f'{name}=')}, STRING(level)) term",
                "term_rows",
                "coefficient",
            )
            for name, effects_df in model.effects.items()
        )
        return union_by_name(
            from_rows(self._rows.sparkSession, numeric_terms, COEFFICIENTS_SCHEMA),
            *indicator_dfs,
        )

    def loss(self, model: SparseModel, target: str) -> float:
        """Return the total squared error or log loss, scoring the rows with ``model.transform``."""
        loss_sql = f"pow({quoted(target)} - predicted, 2)"
        if model.is_logistic:
            margin_sql = f"(2 * {binary_label_sql(target)} - 1) * log_odds"
            loss_sql = f"log1p(exp(-abs(log_odds))) - least({margin_sql}, 0)"
        return (
            model.transform(self._rows)
            .selectExpr(f"sum(_copies * ({loss_sql}))")
            .first()[0]
        )

    def _vectors(self, targets: Sequence[str]) -> DataFrame:
        """Build sparse vectors in SQL, in MLlib's storage layout, so no rows go through Python."""
        joined_df = self._rows
        numeric_cols = self._features.numeric
        index_exprs = [str(i) for i in range(len(numeric_cols))]
        for i, (name, levels_df) in enumerate(self._levels.items()):
            index_exprs.append(f"_slot{i}")
            lookup_df = levels_df.select("level", "slot").toDF(name, index_exprs[-1])
            joined_df = broadcast_or_salted_join(
                joined_df, lookup_df, [name], *self._rows.columns
            )
        indices_sql = (
            f"CAST(array_compact(array({', '.join(index_exprs)})) AS ARRAY<INT>)"
        )
        numeric_sql = f"CAST(array({', '.join(quote_identifiers(numeric_cols))}) AS ARRAY<DOUBLE>)"
        values_sql = f"{numeric_sql} || array_repeat(1D, size({indices_sql}) - {len(numeric_cols)})"
        vector_sql = f"0Y AS type, {max(self.width, 1)} AS size, {indices_sql} indices, {values_sql} AS values"
        vectors_df = joined_df.selectExpr(
            f"struct({', '.join(quote_identifiers(targets))}) AS targets",
            "DOUBLE(_copies) AS weight",
            f"struct({vector_sql}) AS features",
        )
        vectors_df.write.parquet(
            path := make_unique_path(joined_df.sparkSession, "vectors")
        )
        schema = StructType(vectors_df.schema.fields[:-1]).add("features", VectorUDT())
        return joined_df.sparkSession.read.schema(schema).parquet(path)

    def _fit(self, estimator: Estimator, label: str) -> SparseModel:
        fitted = estimator.setWeightCol("weight").fit(
            derive_columns(self._examples, label=label)
        )
        has_converged = fitted.summary.totalIterations < estimator.getMaxIter()
        weights = fitted.coefficients.toArray()
        coefficients_df = self._rows.sparkSession.createDataFrame(
            pa.table(
                {
                    "slot": np.arange(len(weights), dtype=np.int32),
                    "coefficient": weights,
                }
            )
        )
        return SparseModel(
            is_logistic=isinstance(estimator, LogisticRegression),
            intercept=fitted.intercept,
            slopes=dict(zip(self._features.numeric, map(float, weights), strict=False)),
            effects={
                name: pinned(
                    levels_df.join(coefficients_df, "slot", "left").fillna(
                        0.0, "coefficient"
                    )
                )
                for name, levels_df in self._levels.items()
            },
            converged=warn_if_not_converged(has_converged, "The sparse regression"),
        )


def _levels(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Return each ``level`` with its ``term_rows`` and sort rank ``place``, and the level count."""
    counts_df = aggregate(rows, [name], term_rows="sum(_copies)").toDF(
        "level", "term_rows"
    )
    levels_df, metrics = checkpoint_with_metrics(
        with_row_number(counts_df, ["level"], name="place"), n="count(*)"
    )
    return levels_df, metrics["n"]

"""Naive Bayes for categorical and numeric features.

Fitting takes one grouped count, regardless of the number of smoothing values and folds. The counts
stay in a DataFrame that is joined to the input at scoring time, so features may have any
cardinality. Scores are arrays indexed by class, so the query plan is the same for two classes as
for thousands.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, product
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from assayer.execution import (
    collect_bounded,
    broadcast_if_small_with_metrics,
    materialize,
)
from assayer.functions.sql import (
    nan_to_null_sql,
    quoted,
    quote_identifiers,
    sql_literal,
    stack_sql,
)
from assayer.models.features import Features
from assayer.operators.columns import aggregate
from assayer.operators.joins import salted_join

# Every row is scored for every class; a label with higher cardinality is probably an ID column.
MAX_CLASSES = 100_000
# Replaces zero probabilities, so that a single unseen level cannot rule out a class.
ZERO_PROBABILITY_FLOOR = 0.001
_TIE_TOLERANCE = 1e-9


def predict_from_scores(
    scored_df: DataFrame,
    classes: Sequence[Any],
    label_type: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Derive ``predicted`` and its ``probability`` from the log scores in the ``_scores`` array.

    Ties resolve to the first class. Both columns are null if there are no classes.
    """
    # Compute the maximum outside the lambda, where it would be re-evaluated for every class.
    max_scores = f"array_repeat(array_max(_scores), {len(classes)})"
    score_gaps = (
        f"zip_with(_scores, {max_scores}, (score, best) -> best - score) AS _behind"
    )
    argmax = f"array_position(transform(_behind, gap -> gap < {_TIE_TOLERANCE}), TRUE)"
    normalizer = (
        "aggregate(_behind, 0D, (total, gap) -> total + coalesce(exp(-gap), 0D))"
    )
    return scored_df.selectExpr("*", score_gaps).selectExpr(
        *quote_identifiers(passthrough_cols),
        f"get({_array_sql(classes, label_type)}, INT({argmax}) - 1) AS predicted",
        f"try_divide(1D, {normalizer}) AS probability",
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted Naive Bayes model: class counts, level counts and Gaussian parameters.

    Per-class statistics have one slot per (fold, class) pair, ordered by fold and then by class.
    """

    features: Features
    classes: list
    label_type: str
    class_rows: list[int]
    level_counts: DataFrame | None
    levels: list[int]
    gaussians: dict[str, list[tuple[float | None, float | None]]]
    laplace: float
    fold: str | None
    is_broadcast: bool = True

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and its ``probability``, ignoring null and unseen feature values."""
        return self.transform_each(df, [self.laplace]).drop("laplace")

    def transform_each(
        self, df: DataFrame, laplace_values: Sequence[float]
    ) -> DataFrame:
        """Like :meth:`transform`, once per smoothing value, recorded in the ``laplace`` column."""
        input_df = (
            self._with_log_factors(df, laplace_values)
            if self.features.categorical
            else df
        )
        if self.fold:
            fold_offset = f"INT({quoted(self.fold)} - 1) * {len(self.classes)}"
            input_df = input_df.selectExpr("*", f"{fold_offset} AS _slot")
        score_exprs = [
            (sql_literal(value), self._log_scores(df, i))
            for i, value in enumerate(laplace_values)
        ]
        scored_df = input_df.selectExpr(
            *quote_identifiers(df.columns), stack_sql(score_exprs, "laplace", "_scores")
        )
        return predict_from_scores(
            scored_df, self.classes, self.label_type, [*df.columns, "laplace"]
        )

    def table(self, laplace_values: Sequence[float]) -> DataFrame:
        """Return ``n``, ``prior`` and ``probability`` per smoothing value, class, feature and level."""
        class_count = f"{_array_sql(self.class_rows, 'BIGINT')}[place]"
        counts_df = self.level_counts.selectExpr(
            "*", "posexplode(counts) AS (place, n)"
        )
        return counts_df.selectExpr(
            "*", f"explode({sql_literal(laplace_values)}) AS laplace"
        ).selectExpr(
            "laplace",
            f"CAST({sql_literal(self.classes)}[place] AS {self.label_type}) AS label",
            f"{sql_literal(self.features.categorical)}[feature] AS feature",
            "level_name",
            "n",
            f"try_divide({class_count}, {sum(self.class_rows)}) AS prior",
            f"(n + laplace) / ({class_count} + laplace * {sql_literal(self.levels)}[feature])"
            " AS probability",
        )

    def _with_log_factors(
        self, df: DataFrame, laplace_values: Sequence[float]
    ) -> DataFrame:
        """Add an array per categorical feature of log likelihoods by smoothing value and slot."""
        cardinality = f"{sql_literal(self.levels)}[feature]"
        likelihood = f"try_divide(n + laplace, size + laplace * {cardinality})"
        log_factors = f"""flatten(transform({_array_sql(laplace_values, "DOUBLE")}, laplace ->
            zip_with(counts, {_array_sql(self.class_rows, "BIGINT")}, (n, size) ->
                coalesce(ln({likelihood}), ln({ZERO_PROBABILITY_FLOOR}D)))))"""
        log_factors_df = self.level_counts.selectExpr(
            "cell", f"{log_factors} AS factors"
        )
        for i, name in enumerate(self.features.categorical):
            key = f"_cell{i}"
            key_expr = f"concat('{i}:', STRING({quoted(name)}))"
            lookup_df = log_factors_df.toDF(key, f"_logs{i}")
            if self.is_broadcast:
                # Every feature joins the same lookup table, so it is broadcast only once.
                df = df.join(lookup_df, expr(f"{key} = {key_expr}"), "left")
            else:
                feature_lookup_df = lookup_df.filter(f"startswith({key}, '{i}:')")
                df = _join_levels(
                    df.selectExpr("*", f"{key_expr} AS {key}"), feature_lookup_df, key
                )
        return df

    def _log_scores(self, df: DataFrame, laplace_index: int) -> str:
        """Build the SQL expression for the array of per-class log scores."""
        slot = "_slot + _place" if self.fold else "_place"
        class_counts = self.class_rows
        counts_by_fold = batched(class_counts, len(self.classes) or 1)
        priors = [
            prior
            for counts in counts_by_fold
            for prior in np.divide(counts, sum(counts) or 1)
        ]
        terms = [f"ln({_array_sql(priors, 'DOUBLE')}[{slot}])"]
        for i in range(len(self.levels)):
            terms.append(
                f"coalesce(get(_logs{i}, {laplace_index * len(class_counts)} + {slot}), 0D)"
            )
        for name, params in self.gaussians.items():
            mean, stddev = (
                f"{_array_sql(params, 'ARRAY<DOUBLE>')}[{slot}][{j}]" for j in (0, 1)
            )
            z_score = f"({nan_to_null_sql(df, name)} - {mean}) / {stddev}"
            log_density = (
                f"-pow({z_score}, 2) / 2 - ln({stddev} * {math.sqrt(math.tau)}D)"
            )
            terms.append(f"coalesce({log_density}, 0D)")
        placeholder_array = f"array_repeat(0, {len(self.classes)})"
        return (
            f"transform({placeholder_array}, (_class, _place) -> {' + '.join(terms)})"
        )


def fit_naive_bayes(
    df: DataFrame,
    label: str,
    features: Features,
    laplace: float = 0,
    train: str = "TRUE",
    folds: tuple[str, int] | None = None,
) -> NaiveBayes:
    """Fit a Naive Bayes model on the labeled rows that match the SQL predicate ``train``.

    A level's probability is (its count in the class + laplace) / (class rows + laplace * levels),
    with levels counted over all of ``df``; priors are not smoothed. Numeric features are modeled
    as Gaussian within each class, and are ignored if any class has zero or undefined variance.

    ``folds`` is the name of a column of 1-based fold numbers and the number of folds. Each row is
    then scored with out-of-fold counts, which gives cross-validated predictions from a single fit.
    """
    features.check_label(label)
    fold_col, fold_count = folds or (None, 1)
    input_df = df.selectExpr(
        f"IF({train}, {quoted(label)}, NULL) AS _label",
        f"{quoted(fold_col) if fold_col else 0} AS _fold",
        *(f"{nan_to_null_sql(df, name)} AS {quoted(name)}" for name in features.names),
    )
    stats = _class_stats(input_df, features.numeric, fold_count)
    classes = sorted({value for _, value in stats})
    slots = list(product(range(1, fold_count + 1), classes))

    gaussians = {}
    for i, name in enumerate(features.numeric):
        zero_variance_folds = {
            fold for (fold, _), row in stats.items() if row.gaussians[i][1] is None
        }
        gaussians[name] = [
            (
                stats[slot].gaussians[i]
                if slot in stats and slot[0] not in zero_variance_folds
                else (None, None)
            )
            for slot in slots
        ]
    counts_df, cardinalities, is_broadcast = _level_counts(
        input_df, features.categorical, classes, fold_count
    )
    class_counts = [stats[slot].n if slot in stats else 0 for slot in slots]
    label_type = df.schema[label].dataType.simpleString()
    fitted_params = (
        classes,
        label_type,
        class_counts,
        counts_df,
        cardinalities,
        gaussians,
    )
    return NaiveBayes(features, *fitted_params, laplace, fold_col, is_broadcast)


def _join_levels(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join one feature's lookup table when the full model is too large to broadcast.

    A low-cardinality feature is still broadcast. Otherwise, rows with frequent or null levels are
    salted by a generated row ID, since the input may have no unique key and may contain duplicates.
    """
    lookup_df, metrics = broadcast_if_small_with_metrics(lookup_df)
    if metrics["is_broadcast"]:
        return df.join(lookup_df, key, "left")
    indexed_df = materialize(df.withColumn("_row_place", monotonically_increasing_id()))
    return salted_join(indexed_df, lookup_df, [key], "_row_place").drop("_row_place")


def _class_stats(
    df: DataFrame, numeric_cols: Sequence[str], fold_count: int
) -> dict[tuple, Any]:
    """Compute out-of-fold row counts, means and standard deviations, keyed by (fold, class)."""
    gaussian_exprs = ", ".join(
        f"array(DOUBLE(avg({col})), IF(min({col}) < max({col}), stddev_samp({col}), NULL))"
        for col in quote_identifiers(numeric_cols)
    )
    stats_df = (
        df.selectExpr("*", f"explode(sequence(1, {fold_count})) AS _held")
        .filter("_label IS NOT NULL AND _fold <> _held")
        .groupBy("_held", "_label")
        .agg(expr("count(*) AS n"), expr(f"array({gaussian_exprs}) AS gaussians"))
    )
    rows = collect_bounded(stats_df, MAX_CLASSES * fold_count, "classes over all folds")
    return {(row[0], row[1]): row for row in rows}


def _level_counts(
    df: DataFrame,
    categorical_cols: Sequence[str],
    classes: Sequence[Any],
    fold_count: int,
) -> tuple[DataFrame | None, list[int], bool]:
    """Return per-slot level counts, feature cardinalities, and whether the counts are broadcast."""
    if not categorical_cols:
        return None, [], True
    feature_exprs = [
        (str(i), f"STRING({quoted(name)})") for i, name in enumerate(categorical_cols)
    ]
    unpivoted_df = df.selectExpr(
        "_label", "_fold", stack_sql(feature_exprs, "feature", "level_name")
    )
    out_of_fold_counts = ", ".join(
        f"count_if(_fold <> {fold})" for fold in range(1, fold_count + 1)
    )
    level_cols = ["feature", "level_name"]
    by_class_df = aggregate(
        unpivoted_df.dropna(subset=level_cols),
        [*level_cols, "_label"],
        n=f"array({out_of_fold_counts})",
    )
    map_entries = "collect_list(struct(_label, n)) FILTER (WHERE _label IS NOT NULL)"
    class_array = _array_sql(classes, df.schema["_label"].dataType.simpleString())
    counts_expr = f"""flatten(transform(sequence(0, {fold_count - 1}), held ->
        transform({class_array}, class -> coalesce(try_element_at(found, class)[held], 0L))))"""
    counts_df, metrics = broadcast_if_small_with_metrics(
        aggregate(
            by_class_df, level_cols, found=f"map_from_entries({map_entries})"
        ).selectExpr(
            *level_cols,
            f"{counts_expr} AS counts",
            "concat(feature, ':', level_name) AS cell",
        ),
        **{
            f"levels{i}": f"count_if(feature = {i})"
            for i in range(len(categorical_cols))
        },
    )
    return (
        counts_df,
        [metrics[f"levels{i}"] for i in range(len(categorical_cols))],
        metrics["is_broadcast"],
    )


def _array_sql(values: Sequence[Any], element_type: str) -> str:
    return f"CAST({sql_literal(values)} AS ARRAY<{element_type}>)"

"""Multiclass Gini decision trees and random forests for labels of any type."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, lit

from assayer.execution import collect_bounded, run_concurrently
from assayer.functions.sql import quoted, sql_literal
from assayer.models.bins import MAX_LEVELS, Bins
from assayer.models.blocks import Blocks
from assayer.models.features import Features
from assayer.models.forests import bags_of, distinct_codes, grow_bags
from assayer.models.groves import Grove, Growth, all_rows, grow
from assayer.models.trees import leaf_sql
from assayer.operators.columns import derive_columns, drop_missing


@dataclass(frozen=True)
class LabelClasses:
    """The sorted distinct label values (strings in byte order) and their SQL type."""

    values: list
    sql_type: str

    @property
    def sql(self) -> str:
        """The class values as a SQL array literal."""
        return f"CAST({sql_literal(self.values)} AS ARRAY<{self.sql_type}>)"

    def value_sql(self, index_sql: str) -> str:
        """Return SQL for the class at a zero-based index, or for null if there are no classes."""
        return (
            f"{self.sql}[{index_sql}]"
            if self.values
            else f"CAST(NULL AS {self.sql_type})"
        )


@dataclass(frozen=True)
class MulticlassTree:
    """A fitted decision tree and the bins that its splits refer to."""

    classes: LabelClasses
    bins: Bins
    grove: Grove

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_id`` and ``predicted``, the leaf's majority class (the smallest on ties).

        Both are null if the training data was empty.
        """
        leaf_id_sql = (
            leaf_sql(self.bins, self.grove) if self.classes.values else "BIGINT(NULL)"
        )
        class_index_sql = (
            f"{sql_literal(self.grove.counts.argmax(axis=1))}[INT(leaf_id)]"
        )
        return derive_columns(
            derive_columns(df, leaf_id=leaf_id_sql),
            predicted=self.classes.value_sql(class_index_sql),
        )


@dataclass(frozen=True)
class MulticlassForest:
    """A fitted random forest and the bins that its splits refer to."""

    classes: LabelClasses
    bins: Bins
    groves: Sequence[Grove]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``support``, the class probabilities averaged over all trees, and ``predicted``.

        ``predicted`` is the most probable class (the first on ties). Both columns are null if the
        training data was empty.
        """
        groves = self.groves
        support = lit(None).cast("array<double>")
        if self.classes.values:
            support_udf = arrow_udf(
                lambda codes: _class_support(groves, codes), "array<double>"
            )
            support = support_udf.asNondeterministic()(
                array(*map(expr, self.bins.codes_sql()))
            )
        class_index_sql = "INT(array_position(support, array_max(support))) - 1"
        return derive_columns(
            derive_columns(df, support=support),
            predicted=self.classes.value_sql(class_index_sql),
        )


class ClassTrainer:
    """Context manager that bins and packs the labelled rows once for reuse across fits."""

    def __init__(
        self,
        df: DataFrame,
        label: str,
        features: Features,
        number_bins: int = Growth.number_bins,
    ):
        features.check_label(label)
        labelled_df = drop_missing(df, [label])
        labels_df = labelled_df.select(quoted(label)).distinct()
        class_rows, self._bins = run_concurrently(
            df.sparkSession,
            lambda: collect_bounded(labels_df, MAX_LEVELS, "classes"),
            lambda: Bins.fit(labelled_df, features, number_bins),
        )
        self.classes = LabelClasses(
            sorted(value for (value,) in class_rows), dict(df.dtypes)[label]
        )
        self._count = max(len(class_rows), 1)
        class_index_sql = f"array_position({self.classes.sql}, {quoted(label)}) - 1"
        self._blocks = Blocks(labelled_df, [*self._bins.codes_sql(), class_index_sql])

    def __enter__(self) -> "ClassTrainer":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._blocks.__exit__(exc_type, exc_value, traceback)

    def tree(self, growth: Growth) -> MulticlassTree:
        """Fit a single decision tree on all rows."""
        bins = self._bins
        full_sample = [(1, partial(all_rows, features=len(bins.names)))]
        (grove,) = grow(
            self._blocks,
            full_sample,
            bins.is_ordered,
            bins.widths,
            growth,
            0,
            self._count,
        )
        return MulticlassTree(self.classes, bins, grove)

    def forest(self, trees: int, growth: Growth, seed: int = 0) -> MulticlassForest:
        """Fit a random forest; by default each node considers sqrt(feature count) features."""
        bags = bags_of(trees, self._bins, (seed,))
        groves = grow_bags(self._blocks, self._bins, bags, growth, seed, self._count)
        return MulticlassForest(self.classes, self._bins, groves)


def _class_support(groves: Sequence[Grove], codes: pa.Array) -> pa.Array:
    unique_codes, inverse_idx = distinct_codes(
        codes.flatten().to_numpy().reshape(len(codes), -1)
    )
    total = np.zeros((len(unique_codes), groves[0].counts.shape[1]))
    for grove in groves:
        class_probs = grove.counts / np.maximum(
            grove.counts.sum(axis=1, keepdims=True), 1e-300
        )
        for leaves in grove.all_leaves(unique_codes):
            total += class_probs[leaves]
    support = (total / np.maximum(total.sum(axis=1, keepdims=True), 1e-300))[
        inverse_idx
    ]
    offsets = support.shape[1] * np.arange(len(support) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, support.ravel())

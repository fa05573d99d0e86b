"""Exact scores for every candidate split of a classification tree.

Supports any number of classes, categorical levels and numeric values. Categorical features are
counted with DataFrame aggregations. Numeric features are counted on NumPy arrays, falling back to
DataFrame aggregations when there are too many classes to collect to the driver.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, StructType

from assayer.execution import run_concurrently
from assayer.functions.sql import quoted, quote_identifiers, sql_list
from assayer.models.features import Features
from assayer.models.thresholds import (
    RANGE_COUNTS_SCHEMA,
    Coded,
    iter_blocks,
    range_counts,
    compute_range_boundaries,
    range_scores,
)
from assayer.operators.columns import (
    aggregate,
    derive_columns,
    drop_missing,
    melt,
    union_by_name,
)
from assayer.operators.ranking import with_prefix_suffix_totals

MAX_COLLECTED_CLASSES = 256


def split_scores(
    df: DataFrame, label: str, features: Features, by: Sequence[str] = ()
) -> DataFrame:
    """Return the weighted Gini impurity and misclassification rate of each candidate split.

    Rows with a missing label or feature are dropped. A categorical feature yields one multiway
    split with a branch per level. A numeric feature yields a binary split (``<= threshold`` versus
    ``> threshold``) for each distinct value except the maximum. With ``by``, each group of rows,
    such as a tree node, is scored separately.
    """
    features.check_label(label)
    complete_df = drop_missing(df, [label, *features.names])
    keys = [*by, "feature"]

    def count_classes(columns: Sequence[str], as_type: str) -> DataFrame:
        melted_df = melt(complete_df, columns, as_type, keep=[*by, label])
        melted_df = melted_df.toDF(*by, "_class", "feature", "value")
        return aggregate(melted_df, [*keys, "value", "_class"], n="count(*)")

    score_dfs = []
    if features.categorical:
        score_dfs.append(
            multiway_scores(count_classes(features.categorical, "STRING"), keys)
        )
    if features.numeric:
        if (
            counts_df := _counts_by_range(complete_df, label, features.numeric, by)
        ) is not None:
            score_dfs.append(range_scores(counts_df, by))
        else:
            score_dfs.append(
                _threshold_scores(count_classes(features.numeric, "DOUBLE"), keys)
            )
    score_cols = ("threshold", "branches", "gini", "error_rate")
    return union_by_name(*score_dfs).select(*quote_identifiers(keys), *score_cols)


def multiway_scores(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score each key's multiway split from the row count ``n`` per ``value`` and class."""
    branches_df = aggregate(
        counts_df,
        [*keys, "value"],
        size="sum(n)",
        squares="sum(pow(n, 2))",
        most="max(n)",
    )
    scores_df = aggregate(
        branches_df,
        keys,
        branches="count(*)",
        gini="sum(size - squares / size) / sum(size)",
        error_rate="sum(size - most) / sum(size)",
    )
    return derive_columns(scores_df, threshold="DOUBLE(NULL)")


def _counts_by_range(
    df: DataFrame, label: str, numeric_cols: Sequence[str], by: Sequence[str]
) -> DataFrame | None:
    """Compute :func:`range_counts` for each block.

    Return None unless the ``by`` columns have atomic types and the classes can be collected and
    inlined as SQL literals.
    """
    if not all(
        isinstance(key.dataType, AtomicType)
        for key in df.select(*quote_identifiers(by)).schema
    ):
        return None
    # Hash collisions are harmless: the colliding groups only share range boundaries.
    group_sql = f"xxhash64({', '.join(['0', *quote_identifiers(by)])})"
    labels_df = df.select(quoted(label)).distinct().limit(MAX_COLLECTED_CLASSES + 1)
    label_rows, boundaries = run_concurrently(
        df.sparkSession,
        labels_df.collect,
        lambda: compute_range_boundaries(df, numeric_cols, group_sql),
    )
    classes = [value for (value,) in label_rows]
    if not 0 < len(classes) <= MAX_COLLECTED_CLASSES or not isinstance(
        classes[0], str | int | float
    ):
        return None
    encoded_df = df.selectExpr(
        *quote_identifiers(by),
        f"{group_sql} AS _group",
        f"array_position(array({sql_list(classes)}), {quoted(label)}) AS _class",
        *(
            f"DOUBLE({quoted(name)}) AS _number{i}"
            for i, name in enumerate(numeric_cols)
        ),
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            group_ids, first_indices = np.zeros(len(block), np.int64), [0]
            for name in by:
                codes = (
                    block[name]
                    .combine_chunks()
                    .dictionary_encode("encode")
                    .indices.to_numpy()
                )
                _, first_indices, group_ids = np.unique(
                    group_ids * len(block) + codes,
                    return_index=True,
                    return_inverse=True,
                )
            keys = block.select(by).take(first_indices)
            labels = Coded.of(block["_class"])
            group_boundaries = [
                boundaries.get(key, {})
                for key in block["_group"].take(first_indices).to_pylist()
            ]
            for i, name in enumerate(numeric_cols):
                feature_boundaries = [
                    by_feature.get(name, ()) for by_feature in group_boundaries
                ]
                column = Coded.of(block[f"_number{i}"])
                yield range_counts(
                    keys, group_ids, name, column, labels, feature_boundaries
                )

    fields = [
        *encoded_df.schema.fields[: len(by)],
        *StructType.fromDDL(RANGE_COUNTS_SCHEMA),
    ]
    return encoded_df.mapInArrow(count_partition, StructType(fields))


def _threshold_scores(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score every binary split using prefix and suffix totals.

    Adding a value to one side increases that side's sum of squared class counts by a known
    amount, so the sum can be computed as a running total.
    """
    per_class_df = with_prefix_suffix_totals(
        counts_df,
        "value",
        [*keys, "_class"],
        upto={"low": ("sum", "n")},
        after={"high": ("sum", "n")},
    )
    increments_df = aggregate(
        per_class_df,
        [*keys, "value"],
        size="sum(n)",
        low_growth="sum(n * (2D * low - n))",
        low_class="max(low)",
        high_growth="sum(n * (2D * high + n))",
        high_class="max(high + n)",
    )

    def build_side_aggs(side: str) -> dict[str, tuple[str, str]]:
        return {
            f"{side}_size": ("sum", "size"),
            f"{side}_squares": ("sum", f"{side}_growth"),
            f"{side}_most": ("max", f"{side}_class"),
        }

    sides_df = with_prefix_suffix_totals(
        increments_df,
        "value",
        keys,
        upto=build_side_aggs("low"),
        after=build_side_aggs("high"),
    )
    impurity_sql = (
        "(low_size - low_squares / low_size) + (high_size - high_squares / high_size)"
    )
    return derive_columns(
        sides_df.filter("high_size > 0"),
        threshold="value",
        branches="2L",
        gini=f"({impurity_sql}) / (low_size + high_size)",
        error_rate="(low_size + high_size - low_most - high_most) / (low_size + high_size)",
    )

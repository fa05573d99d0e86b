"""Train individual forests with MLlib on this library's exact feature bins."""

import math
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from assayer.execution import checkpoint_with_metrics
from assayer.models.bins import MAX_LEVELS, Bins
from assayer.models.blocks import MIN_BLOCKS
from assayer.models.features import binary_label_sql
from assayer.models.groves import Growth

_ROWS_PER_PARTITION = 500_000
_ROWS_PER_RUN = 1000


def bin_vector(bins: Bins) -> Column:
    """Return the features' bin indices as an MLlib vector."""
    return array_to_vector(expr(f"array({', '.join(bins.codes_sql())})"))


def fit_on_bins(
    estimator_cls: type[Estimator],
    labelled_df: DataFrame,
    label: str,
    bins: Bins,
    growth: Growth,
    balanced: bool = False,
    **options: Any,
) -> Transformer | None:
    """Fit an MLlib tree classifier on binned features, or return ``None`` if the input is empty.

    MLlib's bootstrap sampling depends on row position. To get the same layout for any input order,
    duplicate rows are counted, hash-partitioned in short runs and then expanded again.
    """
    codes_sql = f"array({', '.join(bins.codes_sql())}) AS codes"
    binned_df = labelled_df.selectExpr(codes_sql, f"{binary_label_sql(label)} AS label")
    counts_df, metrics = checkpoint_with_metrics(
        binned_df.groupBy("codes", "label").count(),
        n="sum(count)",
        positives="sum(count * label)",
    )
    if not (n := metrics["n"]):
        return None
    runs_df = counts_df.selectExpr(
        "*", f"explode(sequence(count, 1, -{_ROWS_PER_RUN})) AS rest"
    )
    partitioned_df = runs_df.repartition(
        max(MIN_BLOCKS, math.ceil(n / _ROWS_PER_PARTITION)), *runs_df.columns
    )
    expanded_df = partitioned_df.sortWithinPartitions(*runs_df.columns).selectExpr(
        "*", f"explode(sequence(1, least(rest, {_ROWS_PER_RUN})))"
    )
    class_count = when(col("label") == 1, metrics["positives"]).otherwise(
        n - metrics["positives"]
    )
    train_df = expanded_df.select(
        array_to_vector("codes").alias("features", metadata=_vector_metadata(bins)),
        col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        ),
        (n / (2 * class_count) if balanced else lit(1.0)).alias("weight"),
    )
    estimator = estimator_cls(
        weightCol="weight",
        maxDepth=growth.max_depth,
        minInfoGain=growth.min_gain,
        # A split with a smaller child cannot reduce the whole tree's impurity by min_gain.
        minInstancesPerNode=math.ceil(max(1, growth.min_leaf, growth.min_gain * n / 2)),
        # With this many bins, MLlib samples over a billion rows to find split thresholds.
        maxBins=MAX_LEVELS + 1,
        **options,
    )
    return estimator.fit(train_df)


def _vector_metadata(bins: Bins) -> dict:
    """Build the MLlib attribute metadata that marks which vector entries are categorical."""
    cardinalities = [max(2, len(levels) + 1) for levels in bins.levels.values()]
    attrs_by_type = {
        "nominal": [
            {"idx": i, "num_vals": cardinality}
            for i, cardinality in enumerate(cardinalities)
        ],
        "numeric": [{"idx": i} for i in range(len(cardinalities), len(bins.names))],
    }
    attributes = {
        attr_type: entries for attr_type, entries in attrs_by_type.items() if entries
    }
    return {"ml_attr": {"attrs": attributes, "num_attrs": len(bins.names)}}

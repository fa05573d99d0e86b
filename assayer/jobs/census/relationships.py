"""Multiclass prediction of household relationship from the other categorical census features."""

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import pinned, run_concurrently
from assayer.jobs.census.preparation import (
    FEATURES,
    TRAIN_FRACTION,
    load_categorised_census,
)
from assayer.models.features import Features
from assayer.models.groves import Growth
from assayer.models.multiclass import ClassTrainer
from assayer.operators.columns import melt
from assayer.operators.metrics import confusion_matrix
from assayer.operators.sampling import ordered_split
from assayer.outputs import JobOutput

PREDICTORS = Features(categorical=(*FEATURES.without({"relationship"}).names, "income"))
TREE_PARAMS = Growth(max_depth=30, min_leaf=7, min_gain=0.001)
FOREST_PARAMS = Growth(max_depth=30, min_leaf=5, min_gain=0.001)
FOREST_NUM_TREES = 500


def census_relationship_predictions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict household relationship, a string label, with a decision tree and a 500-tree forest.

    Both are fitted on the training split only. ``forest_support`` lists its classes in byte order.
    """
    features_df = load_categorised_census(spark, tables_dir).withColumnRenamed(
        "relationship", "actual"
    )
    df = ordered_split(features_df, "line_no", TRAIN_FRACTION)
    with ClassTrainer(df.filter("split = 'train'"), "actual", PREDICTORS) as trainer:
        tree, forest = run_concurrently(
            spark,
            lambda: trainer.tree(TREE_PARAMS),
            lambda: trainer.forest(FOREST_NUM_TREES, FOREST_PARAMS),
        )
    tree_scored_df = tree.transform(df).withColumnRenamed("predicted", "tree")
    scored_df = pinned(
        forest.transform(tree_scored_df).withColumnRenamed("predicted", "forest")
    )
    long_df = melt(
        scored_df.filter("split = 'test'"),
        ["tree", "forest"],
        "STRING",
        keep=["actual"],
    )
    with JobOutput(spark, "census_relationship_predictions", output_dir) as output:
        predictions = long_df.withColumnRenamed("column_name", "model")
        output.report(
            confusion=confusion_matrix(predictions, "actual", "value", ["model"])
        )
    return scored_df.selectExpr(
        "line_no",
        "split",
        "actual",
        "leaf_id",
        "tree AS tree_predicted",
        "support AS forest_support",
        "forest AS forest_predicted",
    )

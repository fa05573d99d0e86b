"""Test multiclass trees and forests with string labels, and tuning of the feature subset size."""

import numpy as np
import pandas as pd
import pytest

from assayer.jobs.census.relationships import census_relationship_predictions
from assayer.jobs.passengers.assessment import passenger_forest_tuning
from assayer.jobs.statements import load_statements
from tests.support import create_duckdb_views

FRUITS = ["Pear", "apple", "fig", "fig ", "éclair"]


def test_relationship_predictions_match_leaf_majority_and_forest_support(
    spark, medium_tables, tmp_path
):
    result = census_relationship_predictions(
        spark, medium_tables, str(tmp_path)
    ).toPandas()
    features = (
        create_duckdb_views(medium_tables)
        .sql(load_statements()["census_features"])
        .df()
    )
    expected = features[["line_no", "split", "relationship"]].to_numpy().tolist()
    assert sorted(result.iloc[:, :3].to_numpy().tolist()) == sorted(expected)
    train, test = (result[result.split == name] for name in ("train", "test"))
    leaf_counts = pd.crosstab(train.leaf_id, train.actual)
    assert leaf_counts.sum(axis=1).min() >= 7
    assert (
        result.leaf_id.map(leaf_counts.idxmax(axis=1)) == result.tree_predicted
    ).all()
    support = np.stack(result.forest_support)
    assert support.sum(axis=1) == pytest.approx(1)
    assert (
        leaf_counts.columns[support.argmax(axis=1)] == result.forest_predicted
    ).all()
    correct_counts = (
        pd.read_parquet(tmp_path / "confusion")
        .query("actual == predicted")
        .groupby("model")
        .n
    )
    for model in ("tree", "forest"):
        assert (
            correct_counts.sum()[model]
            == (test[f"{model}_predicted"] == test.actual).sum()
        )
        assert correct_counts.sum()[model] > 0.66 * len(test)


def test_passenger_forest_tuning_evaluates_three_feature_subset_sizes(
    spark, medium_tables, tmp_path
):
    result = passenger_forest_tuning(spark, medium_tables, str(tmp_path)).toPandas()
    assert result.tried.tolist() == [2, 7, 13] and set(result.p) == {13}
    assert result.mean_rmse.tolist() == pytest.approx(
        np.stack(result.fold_rmse).mean(axis=1)
    )
    assert result.mean_rmse.between(0.34, 0.45).all() and result.mean_rmse.is_unique
    assert result.is_best.equals(result.mean_rmse == result.mean_rmse.min())
    assert len(pd.read_parquet(tmp_path / "importance")) == 13

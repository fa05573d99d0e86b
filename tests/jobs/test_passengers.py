"""Tests for passenger jobs that involve randomness or model fitting."""

import math
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pytest

from assayer.jobs.passengers import assessment, predictions, reports, splits, study
from assayer.jobs.passengers.features import MODEL_FEATURES, NUMERIC_FEATURES
from assayer.jobs.statements import load_statements
from assayer.sources.tables import read_table
from tests.support import create_duckdb_views


def load_expected_passengers(tables_dir, query_name):
    expected = create_duckdb_views(tables_dir).sql(load_statements()[query_name]).df()
    return expected.set_index("passenger_id").sort_index()


def index_by_passenger_id(df):
    return df.toPandas().set_index("passenger_id").sort_index()


@pytest.fixture(scope="module")
def people(medium_tables):
    return load_expected_passengers(medium_tables, "passenger_known_values").astype(
        {"survived": float}
    )


@pytest.fixture(scope="module")
def features(medium_tables):
    return load_expected_passengers(medium_tables, "passenger_features").astype(
        {"survived": float}
    )


def gain_over_majority(predicted, people):
    labels = people.survived[predicted.index]
    return (predicted == labels).mean() - max(labels.mean(), 1 - labels.mean())


def assert_written_predictions(folder, predicted, people):
    written = pd.concat(pd.read_csv(path) for path in folder.glob("*.csv"))
    assert list(written.columns) == ["PassengerId", "Survived"]
    assert dict(written.to_numpy()) == predicted[people.survived.isna()].to_dict()


def one_hot_encode(df, categorical_cols):
    return pd.get_dummies(
        df[categorical_cols].astype(str), prefix_sep="=", drop_first=True, dtype=float
    )


def fit_logistic_regression(design_matrix, labels):
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        fisher_information = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
        )
        weights += np.linalg.solve(
            fisher_information, design_matrix.T @ (labels - probabilities)
        )
    return weights, np.sqrt(np.linalg.inv(fisher_information).diagonal())


def test_family_residuals_match_chi_square_statistic(spark, small_tables):
    cells = reports.passenger_family_residuals(spark, small_tables).toPandas()
    expected = cells.groupby("family_size").n.transform("sum") / cells.n.sum()
    expected *= cells.groupby("survived").n.transform("sum")
    statistic = ((cells.n - expected) ** 2 / expected).sum()
    assert (len(cells), set(cells.dof)) == (6, {2})
    assert cells.residual.to_numpy() == pytest.approx(
        (cells.n - expected) / expected**0.5
    )
    assert cells.chi_square.to_numpy() == pytest.approx(statistic)
    assert cells.p_value.to_numpy() == pytest.approx(math.exp(-statistic / 2))


def test_rare_titles_are_grouped_before_chi_square_test(spark, medium_tables, people):
    labelled = people.dropna(subset="survived")
    is_common = labelled.groupby("raw_title").raw_title.transform("size") >= 10
    observed = pd.crosstab(
        labelled.raw_title.where(is_common, "rare"), labelled.survived
    ).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    result = reports.passenger_title_survival_test(spark, medium_tables).first()
    assert result == pytest.approx(
        (((observed - expected) ** 2 / expected).sum(), len(observed) - 1, 0)
    )


def test_shadow_statistics_match_importance_history(spark, medium_tables):
    feature_stats = assessment.passenger_shadow_statistics(
        spark, medium_tables
    ).collect()
    for row in feature_stats:
        importances = np.array(row.importances)
        hits = (importances > row.best_copies[: len(importances)]).cumsum()
        decisions = [
            (decision, runs)
            for runs, count in enumerate(hits.tolist(), start=1)
            for decision, tail in (("confirmed", runs - count), ("rejected", count))
            if sum(math.comb(runs, k) for k in range(tail + 1)) < 2**runs / 1000
        ]
        decision, runs = decisions[0] if decisions else ("tentative", 500)
        assert row.decision == decision
        assert len(importances) == (
            len(row.best_copies) if decision == "confirmed" else runs
        )
        summary = (
            importances.mean(),
            np.median(importances),
            importances.min(),
            importances.max(),
            hits[-1] / len(row.best_copies),
        )
        assert row[4:] == pytest.approx(summary)
    sex_stats, no_fare_stats = (
        {row.feature: row for row in feature_stats}[name]
        for name in ("sex", "pay_no_fare")
    )
    assert (
        sex_stats.decision == "confirmed"
        and sex_stats.max_importance > sex_stats.min_importance
    )
    assert (
        len(feature_stats) == 10
        and sex_stats.mean_importance > no_fare_stats.mean_importance
    )


def test_stratified_split_and_repeated_folds_preserve_class_proportions(
    spark, medium_tables
):
    split = splits.passenger_stratified_split(spark, medium_tables).toPandas()
    for _, class_rows in split.groupby("survived"):
        assert (
            {(class_rows.split == "train").sum()}
            == set(class_rows.class_train_rows)
            == {(7 * len(class_rows) + 5) // 10}
        )
    folds = splits.passenger_repeated_folds(spark, medium_tables).toPandas()
    fold_sizes = pd.crosstab([folds.repeat_no, folds.survived], folds.fold)
    assert fold_sizes.shape == (20, 10)
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    folds_by_repeat = folds.pivot(index="passenger_id", columns="repeat_no").fold
    for a, b in combinations(folds_by_repeat, 2):
        assert (
            pd.crosstab(folds_by_repeat[a], folds_by_repeat[b], normalize="index").max(
                axis=None
            )
            < 0.2
        )


def test_logit_coefficients_match_maximum_likelihood(spark, medium_tables, features):
    labelled = features.dropna(subset="survived")
    design_matrix = one_hot_encode(
        labelled, ["pclass", "sex", "age_group", "family_size"]
    )
    design_matrix = design_matrix.assign(
        intercept=1.0, fare_per_head=labelled.fare_per_head
    )
    weights, std_errors = fit_logistic_regression(
        design_matrix.to_numpy(), labelled.survived.to_numpy()
    )
    coefficients = assessment.passenger_logit_coefficients(
        spark, medium_tables
    ).toPandas()
    coefficients = coefficients.set_index("term").loc[design_matrix.columns]
    deviance = (
        2
        * (
            np.logaddexp(0, design_matrix @ weights)
            - labelled.survived * (design_matrix @ weights)
        ).sum()
    )
    assert coefficients.estimate.to_numpy() == pytest.approx(weights)
    assert coefficients.std_error.to_numpy() == pytest.approx(std_errors)
    assert coefficients.p_value.to_numpy() == pytest.approx(
        [math.erfc(abs(z) / 2**0.5) for z in coefficients.z_value]
    )
    assert coefficients.aic.to_numpy() == pytest.approx(deviance + 2 * len(weights))
    assert (
        coefficients.dropna().sort_values("place").z_value.abs().is_monotonic_decreasing
    )


def test_logit_model_is_fitted_on_training_split(
    spark, medium_tables, people, tmp_path
):
    scored = index_by_passenger_id(
        predictions.passenger_logit_predictions(spark, medium_tables, str(tmp_path))
    )
    encoded = (
        load_expected_passengers(medium_tables, "passenger_coded_features")
        .pivot(columns="feature")
        .code
    )
    design_matrix = encoded.assign(intercept=1)
    is_train = scored.split == "train"
    weights, _ = fit_logistic_regression(
        design_matrix[is_train].to_numpy(), people.survived[is_train].to_numpy()
    )
    assert scored.log_odds.to_numpy() == pytest.approx(
        design_matrix @ weights, abs=1e-7
    )
    assert len(pd.read_parquet(tmp_path / "cross_validation")) == 100
    assert_written_predictions(tmp_path / "predictions", scored.predicted, people)


def test_tuned_tree_probabilities_match_leaf_survival_rates(
    spark, medium_tables, people, tmp_path
):
    scored = index_by_passenger_id(
        predictions.passenger_tree_predictions(spark, medium_tables, str(tmp_path))
    )
    survival_rates = (
        people.survived[scored.split == "train"].groupby(scored.leaf_id).mean()
    )
    assert scored.probability.to_numpy() == pytest.approx(
        survival_rates[scored.leaf_id].to_numpy()
    )
    assert gain_over_majority(scored.predicted[scored.split == "holdout"], people) > 0.1
    assert len(pd.read_parquet(tmp_path / "cross_validation")) == 30
    assert_written_predictions(tmp_path / "predictions", scored.predicted, people)


def test_every_passenger_matches_exactly_one_tree_rule(spark, awkward_tables):
    labelled = duckdb.from_df(
        load_expected_passengers(awkward_tables, "passenger_features").dropna(
            subset="survived"
        )
    )
    leaves = assessment.passenger_tree_rules(spark, awkward_tables).collect()
    for leaf in leaves:
        counts = (
            labelled.filter(leaf.leaf_rule)
            .aggregate("count(*), sum(survived)")
            .fetchall()
        )
        assert counts == [(leaf.n, leaf.survivors)]
        assert leaf.n >= 7
    match_count_expr = " + ".join(f"({leaf.leaf_rule})::INT" for leaf in leaves)
    assert labelled.select(match_count_expr).distinct().fetchall() == [(1,)]


def test_forest_gives_same_probability_for_identical_features(
    spark, medium_tables, people, features, tmp_path
):
    scored = index_by_passenger_id(
        predictions.passenger_forest_predictions(spark, medium_tables, str(tmp_path))
    )
    probabilities_by_features = scored.probability.groupby(
        [features[name] for name in MODEL_FEATURES.names]
    )
    assert probabilities_by_features.nunique().max() == 1
    assert gain_over_majority(scored.predicted[scored.labelled], people) > 0.15
    assert np.ptp(scored.groupby("labelled").probability.mean()) < 0.05
    assert_written_predictions(tmp_path / "predictions", scored.predicted, people)


def test_out_of_bag_votes_cover_every_passenger(spark, medium_tables, people):
    confusion = assessment.passenger_oob_confusion(spark, medium_tables).toPandas()
    assert (
        confusion.groupby("actual").n.sum().to_dict()
        == people.survived.value_counts().to_dict()
    )
    assert (
        0.14
        < confusion.n[confusion.actual != confusion.predicted].sum() / confusion.n.sum()
        < 0.28
    )


def test_feature_importance_is_high_for_sex_or_title_and_low_for_no_fare(
    spark, medium_tables
):
    importances = assessment.passenger_forest_importance(
        spark, medium_tables
    ).toPandas()
    importances = importances.set_index("feature")
    assert importances.gini_share.sum() == pytest.approx(1)
    assert (
        importances.loc[["sex", "title"], ["gini_place", "drop_place"]].min().max() <= 2
    )
    assert importances.gini_share["pay_no_fare"] < 0.02
    assert abs(importances.accuracy_drop["pay_no_fare"]) < 0.01
    selection = assessment.passenger_shadow_selection(spark, medium_tables).toPandas()
    selection = selection.set_index("feature")
    assert selection.loc["sex", ["runs", "hits", "decision"]].tolist() == [
        10,
        10,
        "confirmed",
    ]
    assert selection.decision["pay_no_fare"] == "rejected"


@pytest.mark.filterwarnings("error::assayer.models.features.ConvergenceWarning")
def test_networks_beat_majority_baseline_on_holdout(
    spark, medium_tables, people, features
):
    scored = index_by_passenger_id(
        predictions.passenger_network_predictions(spark, medium_tables)
    )
    holdout = scored[scored.split == "holdout"]
    assert (scored.predicted == scored.score.round().clip(1, 2) - 1).all()
    assert (
        scored.score.groupby([features[name] for name in MODEL_FEATURES.names])
        .nunique()
        .max()
        == 1
    )
    assert ((holdout.score - 1 - people.survived) ** 2).mean() < 0.19
    assert gain_over_majority(holdout.predicted, people) > 0.1
    two_layer_scored = index_by_passenger_id(
        predictions.passenger_two_layer_network(spark, medium_tables)
    )
    assert (
        gain_over_majority(
            two_layer_scored.predicted[two_layer_scored.split == "holdout"], people
        )
        > 0.1
    )


def test_hinge_weights_achieve_near_minimum_loss(spark, medium_tables, people):
    results = assessment.passenger_linear_classifiers(spark, medium_tables).toPandas()
    labels = people.survived.dropna()
    design_matrix = load_expected_passengers(
        medium_tables, "passenger_numeric_features"
    ).loc[labels.index]
    design_matrix = design_matrix[list(NUMERIC_FEATURES.names)].assign(intercept=1.0)
    weights = results.pivot(index="term", columns="model").weight.loc[
        design_matrix.columns
    ]
    for model, model_rows in results.groupby("model"):
        predicted = design_matrix @ weights[model] > 0
        assert model_rows.accuracy.to_numpy() == pytest.approx(
            (predicted == labels).mean()
        )
        assert gain_over_majority(predicted, people) > 0.08

    signed_features = design_matrix.mul(2 * labels - 1, axis=0).to_numpy()

    def hinge_loss(w):
        return (
            np.maximum(1 - signed_features @ w, 0).mean() + 0.0001 / 2 * w[:-1] @ w[:-1]
        )

    w, min_loss = np.zeros(signed_features.shape[1]), np.inf
    for step in range(1, 20_000):
        w -= (
            0.0001 * np.append(w[:-1], 0)
            - (signed_features @ w < 1) @ signed_features / len(signed_features)
        ) / step**0.5
        min_loss = min(min_loss, hinge_loss(w))
    assert hinge_loss(weights["hinge"].to_numpy()) < 1.01 * min_loss


def test_svm_grid_search_selects_last_best_params(spark, medium_tables, tmp_path):
    grid = assessment.passenger_svm_grid_search(
        spark, medium_tables, str(tmp_path)
    ).toPandas()
    best = (
        grid[grid.valid_pct == grid.valid_pct.max()]
        .sort_values(["c", "gamma"])
        .iloc[-1]
    )
    assert (len(grid), grid.is_best.sum(), best.is_best) == (64, 1, True)
    assert best.train_rows == (best.train_rows + best.valid_rows) * 7 // 10
    assert 72 < best.valid_pct < 88
    assert pd.read_parquet(tmp_path / "best_model").gamma.tolist() == [best.gamma]


def test_predictions_use_best_validation_model(spark, medium_tables, people, tmp_path):
    scored = index_by_passenger_id(
        predictions.passenger_best_model_predictions(
            spark, medium_tables, str(tmp_path)
        )
    )
    models = ["logistic", "knn", "svm", "perceptron", "tree", "forest", "hinge"]
    validation = scored[scored.split == "valid"]
    gains = validation[models].apply(gain_over_majority, people=people)
    assert set(scored.best_model) == {gains.idxmax()}
    assert gains.max() > 0.1 and gains.min() > 0.05
    assert (validation.predicted == validation[gains.idxmax()]).all()
    assert scored.predicted.isna().equals(scored.split == "train")
    assert_written_predictions(tmp_path / "predictions", scored.predicted, people)


def test_survival_study_imputes_evaluates_and_predicts(
    spark, medium_tables, people, tmp_path
):
    scored = index_by_passenger_id(
        study.passenger_survival_study(spark, medium_tables, str(tmp_path))
    )
    assert scored.age[people.age.notna()].equals(people.age.dropna())
    assert scored.age.isin(people.age.dropna()).all()
    assert (scored.age_group == "YoungChildren").equals(scored.age < 12)
    for model in ("bayes", "network"):
        predicted = scored[f"{model}_predicted"]
        assert gain_over_majority(predicted[scored.split == "holdout"], people) > 0.1
        assert_written_predictions(tmp_path / f"{model}_predictions", predicted, people)
    missing_counts = pd.read_parquet(tmp_path / "missing_after").query("missing > 0")
    assert missing_counts.column_name.tolist() == ["survived"]
    assert len(pd.read_parquet(tmp_path / "shadow_decisions")) == 10

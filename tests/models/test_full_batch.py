"""Test full-batch neural network training against NumPy reference calculations."""

import numpy as np
import pytest

from assayer.jobs.passengers.predictions import passenger_network_weights
from assayer.jobs.statements import load_statements
from assayer.models import blocks
from assayer.models.features import ConvergenceWarning, Features
from assayer.models.full_batch import fit_full_batch_regressor
from tests.support import create_duckdb_views


def numerical_gradient(func, point):
    return (
        np.array([func(point + h) - func(point - h) for h in 1e-6 * np.eye(len(point))])
        / 2e-6
    )


@pytest.mark.parametrize("method", ["rprop", "newton"])
def test_weights_are_independent_of_block_count(table, monkeypatch, method):
    points = np.random.default_rng(0).uniform(-1, 1, (600, 2))
    df = table(
        "a DOUBLE, b DOUBLE, y DOUBLE", [(a, b, 2 + a + abs(b)) for a, b in points]
    )
    models = []
    for num_blocks in (8, 64):
        monkeypatch.setattr(blocks, "MIN_BLOCKS", num_blocks)
        with pytest.warns(ConvergenceWarning):
            models.append(
                fit_full_batch_regressor(
                    df, "y", Features((), ("a", "b")), 3, 1e-9, 12, method
                )
            )
    assert models[0].weights == pytest.approx(models[1].weights, abs=1e-6)
    assert models[0].updates == 12 and models[0].error < 0.1 * 600


def test_reported_loss_and_gradient_match_reported_weights(spark, medium_tables):
    conn = create_duckdb_views(medium_tables)
    labels = conn.sql(
        "FROM passengers WHERE survived IS NOT NULL ORDER BY passenger_id"
    ).df()
    train = labels.iloc[: 599 * len(labels) // 891]
    encoded = conn.sql(load_statements()["passenger_coded_features"]).df()
    features = encoded.pivot(
        index="passenger_id", columns="feature", values="scaled"
    ).fillna(0)
    result = passenger_network_weights(spark, medium_tables).toPandas()
    result = result.sort_values(["to_unit", "from_unit"])
    x = features.assign(bias=1).loc[train.passenger_id, result.from_unit[:9]].to_numpy()

    def compute_loss(weights):
        activations = (1 + np.tanh(x @ weights[:45].reshape(5, 9).T / 2)) / 2
        return (
            (weights[45] + activations @ weights[46:] - train.survived.to_numpy() - 1)
            ** 2
        ).sum() / 2

    weights = result.weight.to_numpy()
    summary = result.iloc[0]
    assert len(result) == 51 and summary.converged and summary.n == len(train)
    assert (
        summary.error == pytest.approx(compute_loss(weights))
        and summary.error < 0.08 * summary.n
    )
    assert summary.max_gradient == pytest.approx(
        abs(numerical_gradient(compute_loss, weights)).max(), abs=1e-5
    )
    assert summary.max_gradient < 0.01 * summary.n / 599

"""Test that each classifier learns a synthetic signal, even when rows span many blocks."""

from functools import partial

import numpy as np
import pytest
from assayer.models.features import ConvergenceWarning, Features
from assayer.models.kernel import KernelClassifier, svm_rbf
from assayer.models.splits import split_scores
from assayer.operators.metrics import accuracy

FEATURES = Features(categorical=("kind",), numeric=("x", "noise"))
NUMERIC_FEATURES = Features(numeric=("x", "z"))


def validation_accuracy(model, df, label):
    scored_df = model.transform(df.filter("split = 'valid'"))
    return accuracy(scored_df, label, "predicted").first().accuracy


def test_rbf_svm_learns_circular_boundary_and_round_trips_through_table(spark, planted):
    model = svm_rbf(
        planted.filter("split = 'train'"), "ring", NUMERIC_FEATURES, c=1.0, gamma=2.0
    )
    assert (
        validation_accuracy(
            KernelClassifier.from_table(model.to_table(spark)), planted, "ring"
        )
        > 0.96
    )


@pytest.mark.parametrize(
    "fit",
    [
        partial(svm_rbf, c=1.0, gamma=1.0, landmark_count=5, max_passes=1),
    ],
)
def test_warns_when_fit_does_not_converge(planted, fit):
    with pytest.warns(ConvergenceWarning):
        fit(planted, "y", FEATURES)

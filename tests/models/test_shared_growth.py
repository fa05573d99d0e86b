"""Forests and shadow-feature runs trained in shared passes must match sequential training."""

import numpy as np
import pytest
from assayer.models.features import Features
from assayer.models.selection import ShadowRuns, shadow_runs

FEATURES = Features(("kind",), ("x", "noise"))


@pytest.mark.parametrize(
    ("hits", "done", "last"), [(0, 0, 10), (1, 10, 14), (2, 14, 18), (9, 14, 30)]
)
def test_runs_are_batched_until_first_possible_rejection(hits, done, last):
    # The probability of at most one hit is 14 / 2^13 in 13 runs and 15 / 2^14 in 14 runs.
    importances = {"open": [1.0] * hits + [0.0] * (done - hits), "gone": [0.0] * done}
    runs = ShadowRuns(importances, [0.5] * done, {"gone": ("rejected", done)})
    assert runs.sure_runs(16, 0.001) == range(done, last)

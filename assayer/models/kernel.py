"""Support vector classifiers with a radial basis function (RBF) kernel.

An exact kernel SVM compares all pairs of rows. This module uses the Nystroem approximation
(Williams and Seeger, 2001): the decision function is spanned by a fixed number of random landmark
rows, while the loss still covers every row. Training is therefore linear in the row count, and all
settings in a hyperparameter grid share the same passes. Only the first pass aggregates a Gram
matrix, one per ``gamma``; later passes aggregate gradients.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from assayer.models.blocks import Block, Blocks, MeasureFn, score_rows
from assayer.models.features import (
    Design,
    Features,
    binary_label_sql,
    warn_if_not_converged,
)
from assayer.models.lbfgs import Lbfgs
from assayer.models.newton import inverse_root
from assayer.models.tuning import HoldoutScores, Setting, Tuned, grid
from assayer.operators.columns import drop_missing
from assayer.sources.literals import from_rows

# Smooths the hinge loss so that it is twice differentiable.
_HINGE_SMOOTHING = 0.02
# Stop once the mean relative improvement over the last _PATIENCE passes is within _TOLERANCE for
# every setting.
_PATIENCE, _TOLERANCE = 3, 1e-3


@dataclass(frozen=True)
class KernelClassifier:
    """An SVM with an intercept, one weight per landmark and the kernel exp(-gamma * distance^2)."""

    design: Design
    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the decision ``score`` and ``predicted`` (1 if the score is positive, else 0)."""
        landmarks = self.landmarks
        gamma = self.gamma
        weights = self.weights
        score = score_rows(
            lambda points: _kernel_features(points, landmarks, gamma) @ weights,
            list(self.design.terms.values()),
        )
        return df.withColumn("score", score).withColumn(
            "predicted", expr("INT(score > 0)")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame that can be saved as a table."""
        terms = self.design.terms
        row = (
            list(terms),
            list(terms.values()),
            self.landmarks.tolist(),
            self.gamma,
            self.weights,
        )
        schema = """names ARRAY<STRING>, terms ARRAY<STRING>, landmarks ARRAY<ARRAY<DOUBLE>>,
                    gamma DOUBLE, weights ARRAY<DOUBLE>"""
        return from_rows(spark, [row], schema)

    @classmethod
    def from_table(cls, table: DataFrame) -> "KernelClassifier":
        """Load a model serialised by :meth:`to_table`."""
        names, terms, landmarks, gamma, weights = table.first()
        design = Design(dict(zip(names, terms, strict=True)))
        return cls(
            design, np.reshape(landmarks, (-1, len(terms))), gamma, np.array(weights)
        )


def svm_rbf(
    df: DataFrame,
    label: str,
    features: Features,
    c: float,
    gamma: float,
    **options: int,
) -> KernelClassifier:
    """Fit one classifier for a 0/1 label on all rows, passing ``options`` to :func:`tune_svm`."""
    train_df = df.withColumn("split", lit("train"))
    return tune_svm(
        train_df, label, features, grid(c=[c], gamma=[gamma]), **options
    ).model


def tune_svm(
    df: DataFrame,
    label: str,
    features: Features,
    settings: Sequence[Setting],
    seed: int = 0,
    landmark_count: int = 128,
    max_passes: int = 60,
) -> Tuned:
    """Fit each ``c`` and ``gamma`` setting and select the one with the best validation accuracy.

    The ``split`` column marks rows as ``train`` or ``valid``. Ties go to the last setting. ``c``
    weights the hinge loss, and more landmarks approximate the exact kernel SVM more closely. Warns
    if the optimizer has not converged after ``max_passes``.
    """
    features.check_label(label)
    complete_df = drop_missing(
        df.filter("split IN ('train', 'valid')"), [label, *features.names]
    )
    train_df = complete_df.filter("split = 'train'")
    design = Design.fit(train_df, features)
    terms = list(design.terms.values())
    points_df = train_df.selectExpr(f"array({', '.join(terms)}) AS point").distinct()
    sampled_rows = (
        points_df.orderBy(expr(f"xxhash64({seed}L, point)"))
        .limit(landmark_count)
        .collect()
    )
    landmarks = np.array([row.point for row in sampled_rows]).reshape(-1, len(terms))

    with Blocks(
        complete_df, [*terms, "split = 'train'", binary_label_sql(label)]
    ) as blocks:
        weights = _fit_all_settings(blocks, landmarks, settings, max_passes)
        counts = _sum_per_setting(
            blocks, partial(_hits, landmarks=landmarks), settings, weights
        )
    scores = HoldoutScores(settings, counts[:, :2], counts[0, 2:], last_wins=True)
    best_model = KernelClassifier(
        design, landmarks, scores.best["gamma"], weights[scores.best_index]
    )
    return Tuned(scores, best_model)


def _sum_per_setting(
    blocks: Blocks,
    measure_fn: MeasureFn,
    settings: Sequence[Setting],
    weights: np.ndarray,
) -> np.ndarray:
    """Compute one row of sums per setting in a single pass, sharing one kernel per ``gamma``."""
    gammas, gamma_idx = np.unique(
        [setting["gamma"] for setting in settings], return_inverse=True
    )
    tasks = [(gamma, weights[gamma_idx == i]) for i, gamma in enumerate(gammas)]
    return np.vstack(blocks.total(measure_fn, tasks))[
        gamma_idx.argsort(stable=True).argsort()
    ]


def _fit_all_settings(
    blocks: Blocks, landmarks: np.ndarray, settings: Sequence[Setting], max_passes: int
) -> np.ndarray:
    """Fit the weights for every setting with preconditioned L-BFGS."""
    gammas, gamma_idx = np.unique(
        [setting["gamma"] for setting in settings], return_inverse=True
    )
    kernels = np.array(
        [_kernel_features(landmarks, landmarks, gamma)[:, 1:] for gamma in gammas]
    )
    costs = np.array([setting["c"] for setting in settings])[:, None, None]
    penalties = np.pad(kernels, ((0, 0), (1, 0), (1, 0)))[gamma_idx] / costs
    gram_matrices = np.array(
        blocks.total(partial(_gram_matrix, landmarks=landmarks), gammas)
    )
    preconditioners = np.array(
        [inverse_root(matrix) for matrix in gram_matrices[gamma_idx] / 2 + penalties]
    )

    trials = np.zeros(preconditioners.shape[:2])
    history = []
    converged = False
    optimizer = Lbfgs(trials)
    while not converged and len(history) < max_passes:
        weights = np.matvec(preconditioners, trials)
        sums = _sum_per_setting(
            blocks, partial(_hinge_loss, landmarks=landmarks), settings, weights
        )
        penalty_gradient = np.matvec(penalties, weights)
        objective = sums[:, 0] + np.vecdot(weights, penalty_gradient) / 2
        gradient = np.vecmat(sums[:, 1:] + penalty_gradient, preconditioners)
        trials = optimizer.next_trial(
            np.arange(len(trials)), trials, objective, gradient
        )
        history.append(optimizer.objective.copy())
        if len(history) > 2 * _PATIENCE:
            improvement = history[-1 - _PATIENCE] - history[-1]
            converged = (
                improvement <= _PATIENCE * _TOLERANCE * np.maximum(history[-1], 1)
            ).all()
    warn_if_not_converged(converged, "The kernel classifier")
    return np.matvec(preconditioners, optimizer.point)


def _gram_matrix(block: Block, gamma: float, landmarks: np.ndarray) -> np.ndarray:
    design_matrix, _, counts = _get_training_data(block, landmarks, gamma)
    return design_matrix.T * counts @ design_matrix


def _hinge_loss(
    block: Block, task: tuple[float, np.ndarray], landmarks: np.ndarray
) -> np.ndarray:
    """Return the total smoothed hinge loss and its gradient for each weight vector in ``task``."""
    gamma, weights = task
    design_matrix, labels, counts = _get_training_data(block, landmarks, gamma)
    signs = 2 * labels - 1
    slack = 1 - signs * (weights @ design_matrix.T)
    smooth_abs = np.hypot(slack, _HINGE_SMOOTHING)
    score_gradients = -signs * counts * (1 + slack / smooth_abs) / 2
    return np.column_stack(
        [(slack + smooth_abs) @ counts / 2, score_gradients @ design_matrix]
    )


def _kernel_features(
    points: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    """Return an intercept column followed by the kernel matrix between points and landmarks."""
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = np.column_stack(
        [-2 * landmarks, np.ones(len(landmarks)), (landmarks**2).sum(axis=1)]
    )
    exponents = left @ np.pad(-gamma * right, ((1, 0), (0, 0))).T
    return np.exp(exponents, out=exponents)


def _get_training_data(
    block: Block, landmarks: np.ndarray, gamma: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_train = block.values[:, -2] == 1
    values = block.values[is_train]
    return (
        _kernel_features(values[:, :-2], landmarks, gamma),
        values[:, -1],
        block.weights[is_train],
    )


def _hits(
    block: Block, task: tuple[float, np.ndarray], landmarks: np.ndarray
) -> np.ndarray:
    """Count correct train and valid predictions per weight vector, then each split's total rows."""
    gamma, weights = task
    points = block.values[:, :-2]
    is_train = block.values[:, -2]
    labels = block.values[:, -1]
    is_correct = (weights @ _kernel_features(points, landmarks, gamma).T > 0) == labels
    counts = np.column_stack([is_train, 1 - is_train]) * block.weights[:, None]
    return np.hstack(
        [is_correct @ counts, np.tile(counts.sum(axis=0), (len(weights), 1))]
    )

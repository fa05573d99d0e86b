"""Neural network regressors trained on the full batch until the gradient converges to zero.

Every update uses exact sums from one Spark pass, so there is no training schedule that depends on
table size, and the partitioning of rows into blocks only affects rounding. Resilient
backpropagation (Rprop; Riedmiller and Braun, 1993) needs only the gradient, but takes thousands of
passes. For small networks it is worth aggregating the Hessian too: damped Newton steps then
converge in a few dozen passes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from assayer.functions.sql import nan_to_null_sql
from assayer.models.blocks import Block, Blocks
from assayer.models.features import Design, Features, warn_if_not_converged
from assayer.models.networks import Network, Shape
from assayer.sources.literals import from_rows

Method = Literal["newton", "rprop"]

# Each pass evaluates Newton steps at these multiples of the previous best damping value.
_DAMPING_FACTORS = np.array([1 / 30, 1 / 4, 1, 4, 30])
_WEIGHT_DECAY = 0.5
# Rprop's initial and maximum step sizes, and its step increase and decrease factors.
_FIRST_STEP = 0.1
_LONGEST_STEP = 50.0
_LONGER = 1.2
_SHORTER = 0.5
_WEIGHTS_SCHEMA = """to_unit STRING, from_unit STRING, weight DOUBLE, n BIGINT, error DOUBLE,
              max_gradient DOUBLE, updates INT, converged BOOLEAN"""


class _Evaluation(NamedTuple):
    weights: np.ndarray
    n: int
    error: float
    gradient: np.ndarray
    curvature: np.ndarray


_EvaluateFn = Callable[[Sequence[np.ndarray]], list[_Evaluation]]


@dataclass(frozen=True)
class FullBatchNetwork(Network):
    """A fitted network and its convergence statistics.

    ``error`` is half the sum of squared residuals over the ``n`` training rows.
    """

    n: int
    error: float
    max_gradient: float
    updates: int
    converged: bool

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per weight with the fit statistics; empty if trained on no rows."""
        hidden_units = [f"h{i + 1}" for i in range(self.shape.hidden)]
        edges = [
            *product(hidden_units, ["bias", *self.design.terms]),
            *product(["output"], [*hidden_units, "bias"]),
        ]
        fit_stats = self.n, self.error, self.max_gradient, self.updates, self.converged
        rows = [
            (*edge, weight, *fit_stats)
            for edge, weight in zip(edges, self.weights, strict=True)
        ]
        return from_rows(spark, rows if self.n else [], _WEIGHTS_SCHEMA)


def fit_full_batch_regressor(
    df: DataFrame,
    target: str,
    features: Features,
    hidden: int,
    tolerance: float,
    max_updates: int = 1_000_000,
    method: Method = "newton",
    seed: int = 0,
) -> FullBatchNetwork:
    """Fit a randomly initialised network with logistic hidden units and a linear output.

    Training stops when every partial derivative of the error is smaller in magnitude than
    ``tolerance`` times the row count, or with a warning after ``max_updates``. Features are not
    standardised, so scale them beforehand.
    """
    features.check_label(target)
    design = Design.fit(df, features)
    shape = Shape(len(design.terms), hidden, "logistic", is_classifier=False)
    optimizers = {
        "newton": partial(_newton_steps, tolerance=tolerance),
        "rprop": _rprop_steps,
    }
    with Blocks(
        df, ["1", *design.terms.values(), nan_to_null_sql(df, target)]
    ) as blocks:
        measure = partial(_evaluate_weights, blocks, shape, method == "newton")
        for updates, current in enumerate(
            optimizers[method](measure, shape.start(seed))
        ):
            max_gradient = float(np.abs(current.gradient).max())
            converged = max_gradient < tolerance * max(current.n, 1)
            if converged or updates == max_updates:
                break
    fit_stats = (
        current.n,
        current.error,
        max_gradient,
        updates,
        warn_if_not_converged(converged, "The network"),
    )
    return FullBatchNetwork(design, shape, current.weights, *fit_stats)


def error_hessian(shape: Shape, weights: np.ndarray, block: Block) -> np.ndarray:
    """Compute the Hessian of half the sum of squared residuals, for logistic hidden units."""
    inputs = block.values[:, : shape.inputs + 1]
    output_weights = weights[-shape.hidden - 1 : -1]
    (activations,), (outputs,) = shape.forward(weights[None], block.values)
    residuals = block.weights * (outputs - block.values[:, -1])
    slopes = activations * (1 - activations)
    hidden_jacobians = [
        inputs.T * slope * weight
        for slope, weight in zip(slopes, output_weights, strict=True)
    ]
    jacobian = np.vstack([*hidden_jacobians, activations, np.ones(len(inputs))])
    hessian = jacobian * block.weights @ jacobian.T
    for unit, delta in enumerate(residuals * slopes):
        in_idx = slice(unit * (shape.inputs + 1), (unit + 1) * (shape.inputs + 1))
        out_idx = unit - shape.hidden - 1
        hessian[in_idx, in_idx] += (
            output_weights[unit]
            * (inputs.T * delta * (1 - 2 * activations[unit]))
            @ inputs
        )
        hessian[in_idx, out_idx] = hessian[out_idx, in_idx] = (
            hessian[in_idx, out_idx] + delta @ inputs
        )
    return hessian


def _evaluate_weights(
    blocks: Blocks, shape: Shape, with_curvature: bool, trials: Sequence[np.ndarray]
) -> list[_Evaluation]:
    def aggregate_block(block: Block, weights: np.ndarray) -> np.ndarray:
        (losses,), gradient = shape.objective(
            weights[None], block.values, block.weights
        )
        totals = np.zeros_like(weights)
        totals[:2] = block.weights.sum(), block.weights @ losses
        hessian = (
            error_hessian(shape, weights, block) if with_curvature else gradient[:0]
        )
        return np.vstack([totals, gradient, hessian])

    results = zip(trials, blocks.total(aggregate_block, trials), strict=True)
    return [
        _Evaluation(trial, int(sums[0, 0]), sums[0, 1], sums[1], sums[2:])
        for trial, sums in results
    ]


def _newton_steps(
    measure: _EvaluateFn, start: np.ndarray, tolerance: float
) -> Iterator[_Evaluation]:
    """Yield the iterates of a damped saddle-free Newton method (Dauphin et al., 2014).

    Using the absolute eigenvalues of the Hessian makes steps move away from saddle points. Weight
    decay stops the weights from diverging for diminishing gains. The penalty's gradient stays below
    the tolerance, so any stationary point of the penalised loss meets the convergence criterion.
    """
    (current,) = measure([start])
    yield current
    damping = 1e-3 * current.n
    decay = _WEIGHT_DECAY * tolerance * current.n

    def penalised_loss(evaluation: _Evaluation) -> float:
        return evaluation.error + decay * np.hypot(1, evaluation.weights).sum()

    while damping < 1e20 * current.n:
        smooth_abs = np.hypot(1, current.weights)
        gradient = current.gradient + decay * current.weights / smooth_abs
        eigenvalues, eigenvectors = np.linalg.eigh(
            current.curvature + np.diag(decay / smooth_abs**3)
        )
        scales = np.abs(eigenvalues) + damping * _DAMPING_FACTORS[:, None]
        trials = measure(
            list(current.weights - (gradient @ eigenvectors / scales) @ eigenvectors.T)
        )
        best_idx = int(np.argmin([penalised_loss(trial) for trial in trials]))
        if penalised_loss(trials[best_idx]) < penalised_loss(current):
            current = trials[best_idx]
            damping = damping * _DAMPING_FACTORS[best_idx]
            yield current
        else:
            damping *= _DAMPING_FACTORS[-1] / _DAMPING_FACTORS[0]


def _rprop_steps(measure: _EvaluateFn, weights: np.ndarray) -> Iterator[_Evaluation]:
    """Yield the iterates of Rprop.

    Each weight's step size grows while its gradient keeps the same sign and shrinks when it flips.
    """
    step_sizes = np.full_like(weights, _FIRST_STEP)
    signs = np.zeros_like(weights)
    while True:
        (current,) = measure([weights])
        yield current
        sign_agreement = np.sign(current.gradient) * signs
        factors = np.select(
            [sign_agreement > 0, sign_agreement < 0], [_LONGER, _SHORTER], 1
        )
        step_sizes = np.minimum(step_sizes * factors, _LONGEST_STEP)
        signs = np.sign(current.gradient) * (sign_agreement >= 0)
        weights = weights - signs * step_sizes

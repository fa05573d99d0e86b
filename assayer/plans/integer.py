"""Distributed branch and bound that finds all optimal integer plans of each model.

The unit of work is a box: a subproblem defined by lower and upper bounds on the variables. A task
enumerates all plans in a small box, and splits a large one in two unless its LP relaxation prunes
it. After a fixed amount of work, the task returns its pending boxes to Spark, which redistributes
them along with each model's best objective so far.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.execution import (
    checkpoint_with_metrics,
    broadcast_if_small,
    materialize,
    get_task_count,
)
from assayer.plans import TOLERANCE, zero_if_negligible_sql
from assayer.plans.dual_simplex import DualSimplex

MAX_PLANS_PER_BOX = 32_768
MAX_BOXES_PER_SEARCH = 256

# Plan rows have an objective and store their values in low. Pending box rows have low and high.
_SEARCH_RESULT_SCHEMA = (
    "model_id BIGINT, objective DOUBLE, low ARRAY<BIGINT>, high ARRAY<BIGINT>"
)


def solve_integer_programs(dense_models: DataFrame) -> DataFrame:
    """Return every feasible ``plan`` within the variable bounds that has the best ``objective``."""
    models = dense_models.select("model_id", "matrix", "rhs", "profits")
    schema = StructType.fromDDL(_SEARCH_RESULT_SCHEMA)
    search_fn = partial(_search_boxes, schema=to_arrow_schema(schema))
    boxes = dense_models.selectExpr(
        *models.columns,
        "array_repeat(0, size(profits)) AS low",
        "int_limits AS high",
        "DOUBLE(NULL) AS best",
    )
    plans = None
    while True:
        results, metrics = checkpoint_with_metrics(
            boxes.mapInArrow(search_fn, schema), boxes="count(high)"
        )
        new_plans = results.where("high IS NULL")
        plans = new_plans if plans is None else materialize(plans.union(new_plans))
        best_objectives = broadcast_if_small(
            plans.groupBy("model_id").agg(expr("max(objective) AS best"))
        )
        plans = (
            plans.join(best_objectives, "model_id")
            .where(f"best - objective < {TOLERANCE}D")
            .drop("best")
        )
        if not metrics["boxes"]:
            return plans.selectExpr(
                "model_id",
                "low AS plan",
                f"{zero_if_negligible_sql('objective')} AS objective",
            )
        pending_boxes = materialize(
            results.where("high IS NOT NULL").join(best_objectives, "model_id", "left")
        )
        boxes = pending_boxes.join(models, "model_id").repartition(
            get_task_count(dense_models.sparkSession)
        )


def _search_boxes(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for box in batch.to_pylist():
            rows += (
                {"model_id": box["model_id"], **result}
                for result in _branch_and_bound(box)
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _branch_and_bound(box: dict) -> list[dict]:
    matrix, rhs, profits = (
        np.array(box[name]) for name in ("matrix", "rhs", "profits")
    )
    best_objective = -np.inf if box["best"] is None else box["best"]
    pending, plans = [(np.array(box["low"]), np.array(box["high"]))], []
    for _ in range(MAX_BOXES_PER_SEARCH):
        if not pending:
            break
        low, high = pending.pop()
        slack = rhs - matrix @ low
        domain_sizes = high - low + 1
        if domain_sizes.prod(dtype=float) <= MAX_PLANS_PER_BOX:
            objectives = profits @ low + _enumerate_profits(
                matrix, slack, profits, domain_sizes
            )
            best_objective = max(best_objective, objectives.max())
            best_indices = np.flatnonzero(objectives > best_objective - TOLERANCE)
            points = (
                low
                + best_indices[:, None]
                // (domain_sizes.cumprod() // domain_sizes)
                % domain_sizes
            )
            plans += (
                {"objective": objectives[i], "low": point}
                for i, point in zip(best_indices, points, strict=True)
            )
            continue
        lp_solution = _solve_relaxation(matrix, slack, profits, high - low)
        if (
            lp_solution is not None
            and profits @ (low + lp_solution) > best_objective - 2 * TOLERANCE
        ):
            pending += _split_box(low, high, lp_solution)
    best_plans = [
        plan for plan in plans if plan["objective"] > best_objective - TOLERANCE
    ]
    return best_plans + [{"low": low, "high": high} for low, high in pending]


def _enumerate_profits(
    matrix: np.ndarray, slack: np.ndarray, profits: np.ndarray, domain_sizes: np.ndarray
) -> np.ndarray:
    """Return the profit of each plan in a zero-based box, with the first variable varying fastest.

    Infeasible plans get ``-inf``.
    """
    sums = np.append(-slack, 0)[:, None]
    for coefs, size in zip(np.vstack([matrix, profits]).T, domain_sizes, strict=True):
        contributions = coefs[:, None] * np.arange(size)
        sums = (contributions[:, :, None] + sums[:, None, :]).reshape(len(sums), -1)
    return np.where(sums[:-1].max(axis=0) < TOLERANCE, sums[-1], -np.inf)


def _solve_relaxation(
    matrix: np.ndarray, slack: np.ndarray, profits: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray | None:
    solver = DualSimplex(-profits, upper_bounds)
    rows, columns = matrix.nonzero()
    solver.add_rows(
        rows, columns, matrix[rows, columns], slack - np.inf, slack + TOLERANCE
    )
    return solver.values if solver.solve() else None


def _split_box(
    low: np.ndarray, high: np.ndarray, lp_solution: np.ndarray
) -> list[tuple]:
    """Branch on the most fractional variable, or bisect the widest range if none is fractional.

    The more promising branch is returned last, so it is searched first.
    """
    fractionality = np.abs(lp_solution - lp_solution.round())
    if fractionality.max() > 0.01:
        branch_var = fractionality.argmax()
        split_offset = int(lp_solution[branch_var])
    else:
        branch_var = (high - low).argmax()
        split_offset = (high[branch_var] - low[branch_var]) // 2
    left_high, right_low = high.copy(), low.copy()
    left_high[branch_var], right_low[branch_var] = (
        low[branch_var] + split_offset,
        low[branch_var] + split_offset + 1,
    )
    branches = [(low, left_high), (right_low, high)]
    return branches if lp_solution[branch_var] > split_offset + 0.5 else branches[::-1]

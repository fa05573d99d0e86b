"""Cache training data as numeric blocks, so that many models can share each pass over it.

Single fits use MLlib. A search, however, fits hundreds of models to the same rows, one per fold,
hyperparameter setting or tree, and fitting them sequentially would scan the data thousands of
times. Here each pass is one ``mapInArrow`` that computes per-block statistics for all models
(gradients, Hessians or split counts), followed by one ``groupBy().sum()`` to aggregate them.
"""

import math
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from assayer.execution import pinned, checkpoint_with_metrics, get_task_count
from assayer.functions.sql import quoted

BLOCK_ROWS = 32_768
MIN_BLOCKS = 8

# Statistics are flattened and split into rows with these columns; all-zero rows are omitted.
_VALUE_COLUMNS = [f"cell{i}" for i in range(16)]
_SUMS_SCHEMA = ", ".join(
    ["task INT", "line BIGINT", *(f"{name} DOUBLE" for name in _VALUE_COLUMNS)]
)


@dataclass
class Block:
    """A hash bucket of rows in deterministic order; ``weights`` holds each row's frequency."""

    number: int
    values: np.ndarray
    weights: np.ndarray
    _derived: dict = field(default_factory=dict)

    def once(self, fn: Callable[..., Any], *args: Hashable) -> Any:
        """Return ``fn(self, *args)``, memoized across all tasks in a pass."""
        if (fn, args) not in self._derived:
            self._derived[fn, args] = fn(self, *args)
        return self._derived[fn, args]


MeasureFn = Callable[[Block, Any], np.ndarray]
ReduceFn = Callable[[np.ndarray, Any], pa.Table]


class Blocks:
    """A context manager that caches the rows of ``df`` as numeric blocks.

    Rows where any SQL expression in ``columns`` is null or NaN are dropped. Duplicate rows are
    collapsed into one weighted row unless a unique ``key`` is given. Rows are assigned to blocks by
    hash, so blocks do not depend on input order or cluster size. Even a small table is split into
    several blocks.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], key: str | None = None):
        self._width = len(columns)
        weighted_df, self.rows = _weighted_rows(df, columns, key)
        num_blocks = max(MIN_BLOCKS, math.ceil(self.rows / BLOCK_ROWS))
        blocks_df = (
            weighted_df.withColumn("block", F.expr(f"INT(pmod(draw, {num_blocks}))"))
            .repartitionById(min(num_blocks, get_task_count(df.sparkSession)), "block")
            .groupBy("block")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(draw, cells))).cells) AS cells"
                )
            )
        )
        self._table = pinned(blocks_df).persist()

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._table.unpersist()

    def class_rows(self) -> np.ndarray:
        """Return the row counts for labels 0 and 1. The label must be the last column."""

        def count_labels(block: Block, _task: None) -> np.ndarray:
            return np.bincount(
                block.values[:, -1].astype(int), block.weights, minlength=2
            )

        return self.total(count_labels, [None])[0]

    def total(self, measure: MeasureFn, tasks: Sequence[Any]) -> list[np.ndarray]:
        """Sum ``measure(block, task)`` over all blocks for each task, in a single pass."""
        sums = (
            self._measured(measure, tasks)
            .groupBy("task", "line")
            .sum(*_VALUE_COLUMNS)
            .toArrow()
        )
        sums_by_task = zip(tasks, _split_by_task(sums, len(tasks)), strict=True)
        return [
            _densify_sum(sparse_sum, measure, task, self._width)
            for task, sparse_sum in sums_by_task
        ]

    def reduced(
        self, measure: MeasureFn, reduce_fn: ReduceFn, tasks: Sequence[Any], schema: str
    ) -> list[pa.Table]:
        """Like :meth:`total`, but return ``reduce_fn(sum, task)``, for sums too large to collect.

        ``reduce_fn`` runs on the executors and must return at least one row matching ``schema``.
        """
        width = self._width

        def reduce_task(task_index: int, sparse_sum: pa.Table) -> pa.Table:
            return reduce_fn(
                _densify_sum(sparse_sum, measure, tasks[task_index], width),
                tasks[task_index],
            )

        def reduce_group(group: pa.Table) -> pa.Table:
            result = reduce_task(
                task_index := group["task"][0].as_py(), group.drop_columns("task")
            )
            return result.append_column(
                "task", [np.full(len(result), task_index, np.int32)]
            )

        num_partitions = min(len(tasks), get_task_count(self._table.sparkSession))
        grouped = (
            self._measured(measure, tasks)
            .repartitionById(num_partitions, "task")
            .groupBy("task", "line")
        )
        reduced_df = (
            grouped.sum(*_VALUE_COLUMNS)
            .groupBy("task")
            .applyInArrow(reduce_group, f"{schema}, task INT")
        )
        results_by_task = enumerate(_split_by_task(reduced_df.toArrow(), len(tasks)))
        return [
            rows if len(rows) else reduce_task(task_index, rows)
            for task_index, rows in results_by_task
        ]

    def _measured(self, measure: MeasureFn, tasks: Sequence[Any]) -> DataFrame:
        return self._table.mapInArrow(
            partial(_measured, measure, tasks, self._width), _SUMS_SCHEMA
        )


def score_rows(
    score: Callable[[np.ndarray], np.ndarray], columns: Sequence[str]
) -> Column:
    """Apply ``score`` to each batch of the SQL ``columns`` as a matrix; NaN scores become null."""

    @arrow_udf("double")
    def score_batch(features: pa.Array) -> pa.Array:
        matrix = (
            features.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(features), len(columns))
        )
        return pa.array(score(matrix), pa.float64(), from_pandas=True)

    return score_batch(F.expr(f"CAST(array({', '.join(columns)}) AS ARRAY<DOUBLE>)"))


def _weighted_rows(
    df: DataFrame, columns: Sequence[str], key: str | None
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``draw`` (row hash) and ``cells`` (values, then weight), and its count."""
    aliases = [f"c{i}" for i in range(len(columns))]
    value_exprs = [
        f"DOUBLE({expr}) AS {alias}"
        for expr, alias in zip(columns, aliases, strict=True)
    ]
    columns_sql = ", ".join(aliases)
    if key:
        hashed_df = df.selectExpr(
            f"xxhash64('block', {quoted(key)}) AS draw", *value_exprs
        ).dropna()
        return (
            hashed_df.selectExpr("draw", f"array({columns_sql}, 1D) AS cells"),
            hashed_df.count(),
        )
    distinct_df = df.selectExpr(*value_exprs).groupBy(*aliases).count().dropna()
    hashed_df, metrics = checkpoint_with_metrics(
        distinct_df.selectExpr(
            f"xxhash64({columns_sql}) AS draw", f"array({columns_sql}, count) AS cells"
        ),
        n="count(*)",
    )
    return hashed_df, metrics["n"]


def _split_by_task(table: pa.Table, tasks: int) -> list[pa.Table]:
    sorted_table = table.sort_by("task")
    bounds = np.searchsorted(sorted_table["task"].to_numpy(), range(tasks + 1))
    return [
        sorted_table.drop_columns("task")[start:end] for start, end in pairwise(bounds)
    ]


def _densify_sum(
    sparse_sum: pa.Table, measure: MeasureFn, task: Any, width: int
) -> np.ndarray:
    """Convert a sparse sum to a dense array shaped like the output of ``measure``."""
    template = measure(Block(0, np.empty((0, width)), np.empty(0)), task)
    dense_sum = np.zeros(
        (math.ceil(template.size / len(_VALUE_COLUMNS)), len(_VALUE_COLUMNS))
    )
    if len(sparse_sum):
        row_indices, *values = (column.to_numpy() for column in sparse_sum.columns)
        dense_sum[row_indices] = np.column_stack(values)
    return dense_sum.ravel()[: template.size].reshape(template.shape)


def _measured(
    measure: MeasureFn,
    tasks: Sequence[Any],
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = []
        for block_id, values in zip(*batch.columns, strict=True):
            matrix = values.values.to_numpy().reshape(-1, width + 1)
            blocks.append(Block(block_id.as_py(), matrix[:, :-1], matrix[:, -1]))
        for task_index, task in enumerate(tasks):
            partial_sum = np.ravel(sum(measure(block, task) for block in blocks))
            values = np.append(
                partial_sum, np.zeros(-len(partial_sum) % len(_VALUE_COLUMNS))
            ).reshape(-1, len(_VALUE_COLUMNS))
            nonzero_rows = np.flatnonzero(values.any(axis=1))
            columns = [
                np.full(len(nonzero_rows), task_index, np.int32),
                nonzero_rows,
                *values[nonzero_rows].T.copy(),
            ]
            yield pa.record_batch(columns, ["task", "line", *_VALUE_COLUMNS])

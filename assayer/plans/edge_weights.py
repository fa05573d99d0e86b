"""Minimum-cost edge weights for many graphs, subject to bounds on each node's total weight.

Tour lower bounds are LPs of this form. A problem with few edges is solved in a single task. Larger
ones use sifting: the task sees only a working set of a few edges per node, which for a complete
graph is about the square root of its row count. Spark then prices the remaining edges against each
of the task's intermediate solutions and checks the remaining subset constraints. Improving edges
and violated subsets are added to the working set. Once there are none, all of those solutions are
optimal over the full edge set (Bixby et al., 1992), so problem size affects the execution plan but
not the semantics of the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.execution import (
    pinned,
    broadcast_if_small,
    broadcast_if_small_with_metrics,
    materialize,
    get_task_count,
)
from assayer.operators.columns import aggregate, derive_columns, union_by_name
from assayer.operators.components import label_components
from assayer.operators.joins import drop_keys, keep_keys
from assayer.operators.ranking import top_k
from assayer.plans.dual_simplex import DualSimplex

TASK_EDGES = 20_000
TASK_SUBSETS = 200
EDGES_PER_NODE = 8

_EPSILON = 1e-6
_PROBLEM_KEY = ["problem"]


@dataclass(frozen=True)
class EdgeProblems:
    """A batch of edge-weight LPs, stored as DataFrames keyed by ``problem``.

    The total weight at each ``node`` must lie between ``least`` and ``most``. An edge connects
    ``a`` and ``b`` and has a ``cost`` per unit of weight. The total weight of the edges leaving a
    subset's ``members`` must be at least 2.
    """

    nodes: DataFrame
    edges: DataFrame
    subsets: DataFrame

    @classmethod
    def of(
        cls, nodes: DataFrame, edges: DataFrame, subsets: DataFrame | None = None
    ) -> Self:
        """Build an instance from the required columns of each input; ``subsets`` is optional."""
        if subsets is None:
            subsets = nodes.selectExpr("problem", "array(node) AS members").limit(0)
        return cls(
            nodes.selectExpr(
                "problem", "node", "DOUBLE(least) AS least", "DOUBLE(most) AS most"
            ),
            edges.selectExpr("problem", "a", "b", "DOUBLE(cost) AS cost"),
            subsets.select("problem", "members"),
        )

    def solve(self, capacity: float = np.inf, connect: bool = False) -> DataFrame:
        """Return each problem's minimum ``cost`` and its ``edges`` (a, b, weight) with weight > 0.

        Weights are capped at ``capacity``. With ``connect``, a solution's connected components are
        added as subsets until it is connected. They are listed in ``added``, and ``first_cost`` is
        the cost before they were added. An infeasible problem fails the job.
        """
        problem_stats = aggregate(
            union_by_name(self.edges, self.subsets),
            _PROBLEM_KEY,
            dearest="max(abs(cost))",
            is_large=f"count(cost) > {TASK_EDGES} OR count(members) > {TASK_SUBSETS}",
        )
        large_problems, metrics = broadcast_if_small_with_metrics(
            problem_stats.where("is_large"), problems="count(*)"
        )
        if not metrics["problems"]:
            return pinned(self._solved(capacity, connect).drop("prices", "is_met"))
        small_solutions = self._filtered(drop_keys, large_problems)._solved(
            capacity, connect
        )
        large_solutions = self._filtered(keep_keys, large_problems)._sifted(
            large_problems, capacity, connect
        )
        return pinned(
            union_by_name(small_solutions, *large_solutions).drop("prices", "is_met")
        )

    def _filtered(self, filter_fn: Callable, problems: DataFrame) -> "EdgeProblems":
        tables = (self.nodes, self.edges, self.subsets)
        return EdgeProblems(
            *(filter_fn(table, problems, _PROBLEM_KEY) for table in tables)
        )

    def _solved(
        self, capacity: float, connect: bool, large_problems: DataFrame | None = None
    ) -> DataFrame:
        """Collect each problem into one row and solve it in a task; callers must bound its size."""
        inputs = [
            self.nodes.selectExpr("problem", "struct(node, least, most) AS node"),
            self.edges.selectExpr(
                "problem", "struct(a, b, cost) AS edge", "DOUBLE(NULL) AS dearest"
            ),
            self.subsets,
            *([] if large_problems is None else [large_problems]),
        ]
        collected = (
            union_by_name(*inputs)
            .repartition(get_task_count(self.nodes.sparkSession), "problem")
            .groupBy("problem")
            .agg(
                expr("sort_array(collect_list(node)) AS nodes"),
                expr("sort_array(collect_list(edge)) AS edges"),
                expr("sort_array(collect_list(members)) AS subsets"),
                expr("max(dearest) AS dearest"),
            )
        )
        problem_type, node_type = (
            dict(self.nodes.dtypes)[name] for name in ("problem", "node")
        )
        schema = StructType.fromDDL(f"""
            problem {problem_type}, first_cost DOUBLE, cost DOUBLE, added ARRAY<ARRAY<{node_type}>>,
            edges ARRAY<STRUCT<a: {node_type}, b: {node_type}, weight: DOUBLE>>, is_met BOOLEAN,
            prices ARRAY<STRUCT<node: {node_type}, stages: ARRAY<STRUCT<
                reach: DOUBLE, tolls: ARRAY<STRUCT<subset: INT, toll: DOUBLE>>>>>>""")
        solve_fn = partial(
            _solve_batches,
            capacity=capacity,
            connect=connect,
            schema=to_arrow_schema(schema),
        )
        return collected.mapInArrow(solve_fn, schema)

    def _sifted(
        self, large_problems: DataFrame, capacity: float, connect: bool
    ) -> Iterator[DataFrame]:
        """Solve large problems by sifting, yielding solutions as they are proved optimal."""
        new_edges = _best_edges_per_node(self.edges.withColumn("gain", -col("cost")))
        full_set = self
        working_set = EdgeProblems(self.nodes, pinned(new_edges), self.subsets.limit(0))
        while True:
            solutions = pinned(working_set._solved(capacity, connect, large_problems))
            new_edges = pinned(
                _best_edges_per_node(full_set._improving_edges(working_set, solutions))
            )
            new_subsets = pinned(full_set._broken_subsets(solutions))
            unconverged = new_edges.select("problem").union(
                new_subsets.select("problem")
            )
            large_problems, metrics = broadcast_if_small_with_metrics(
                keep_keys(large_problems, unconverged, _PROBLEM_KEY),
                problems="count(*)",
            )
            error_sql = (
                "raise_error(concat('Problem ', STRING(problem), ' has no solution'))"
            )
            yield derive_columns(
                drop_keys(solutions, large_problems, _PROBLEM_KEY),
                cost=f"IF(is_met, cost, {error_sql})",
            )
            if not metrics["problems"]:
                return
            full_set = self._filtered(keep_keys, large_problems)
            expanded = EdgeProblems(
                self.nodes,
                working_set.edges.union(new_edges),
                working_set.subsets.union(new_subsets),
            )
            expanded = expanded._filtered(keep_keys, large_problems)
            working_set = EdgeProblems(
                full_set.nodes,
                materialize(expanded.edges),
                materialize(expanded.subsets),
            )

    def _improving_edges(
        self, working_set: "EdgeProblems", solutions: DataFrame
    ) -> DataFrame:
        """Return the edges outside the working set with a negative reduced cost in any stage.

        A node's ``reach`` is its dual value plus the duals (``tolls``) of the subsets containing
        it. A subset that contains both endpoints of an edge does not affect its reduced cost.
        """
        node_duals = broadcast_if_small(
            solutions.selectExpr("problem", "inline(prices)")
        )
        priced_edges = self.edges
        for endpoint in ("a", "b"):
            priced_edges = priced_edges.join(
                node_duals.toDF("problem", endpoint, f"at_{endpoint}"),
                ["problem", endpoint],
            )
        shared_duals_sql = (
            "aggregate(array_intersect(x.tolls, y.tolls), 0D, (sum, s) -> sum + s.toll)"
        )
        dual_sum_sql = f"x.reach + y.reach - IF(x.reach + y.reach > cost, 2 * {shared_duals_sql}, 0)"
        max_dual_sum_sql = f"array_max(zip_with(at_a, at_b, (x, y) -> {dual_sum_sql}))"
        gains = priced_edges.selectExpr(
            *self.edges.columns, f"{max_dual_sum_sql} - cost AS gain"
        )
        return drop_keys(
            gains.where(f"gain > {_EPSILON}D"), working_set.edges, ["problem", "a", "b"]
        )

    def _broken_subsets(self, solutions: DataFrame) -> DataFrame:
        crosses_cut_sql = "array_contains(members, e.a) <> array_contains(members, e.b)"
        shortfall_sql = f"2 - aggregate(edges, 0D, (sum, e) -> sum + IF({crosses_cut_sql}, e.weight, 0))"
        joined = self.subsets.join(
            broadcast_if_small(solutions.select("problem", "edges")), "problem"
        )
        violated = joined.selectExpr(
            "problem", "members", f"{shortfall_sql} AS shortfall"
        )
        violated = violated.where(f"shortfall > {_EPSILON}D")
        most_violated = top_k(
            violated, "shortfall", TASK_SUBSETS, ["members"], _PROBLEM_KEY
        )
        return most_violated.select("problem", "members")


def _best_edges_per_node(edges: DataFrame) -> DataFrame:
    """Return each node's top edges by ``gain``; a hash spreads ties across all neighbours."""
    incident_edges = edges.selectExpr(
        "*", "explode(array(a, b)) AS node", "xxhash64(a, b) AS draw"
    )
    top_edges = top_k(
        incident_edges, "gain", EDGES_PER_NODE, ["draw"], ["problem", "node"]
    )
    return top_edges.select("problem", "a", "b", "cost").distinct()


def _solve_batches(
    batches: Iterator[pa.RecordBatch], capacity: float, connect: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _solve_problem(*problem, capacity, connect)
            for problem in zip(*batch.columns, strict=True)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _solve_problem(
    problem: pa.Scalar,
    nodes: pa.ListScalar,
    edges: pa.ListScalar,
    subsets: pa.ListScalar,
    dearest: pa.Scalar,
    capacity: float,
    connect: bool,
) -> dict:
    node_ids, min_degree, max_degree = (
        field.to_numpy(zero_copy_only=False) for field in nodes.values.flatten()
    )
    *endpoints, cost = (
        field.to_numpy(zero_copy_only=False) for field in edges.values.flatten()
    )
    (a, b), num_edges, edge_indices = (
        np.searchsorted(node_ids, endpoints),
        len(cost),
        np.arange(len(cost)),
    )

    # A working set may be too sparse to be feasible. Big-M artificial variables, one per node and
    # one shared by all subsets, cover the shortfall, and the resulting duals price real edges in.
    artificials = np.arange(len(node_ids) + 1 if dearest.is_valid else 0)
    penalty = np.full(len(artificials), 4 * len(node_ids) * (dearest.as_py() or 0) + 1)
    upper = np.where(cost < 0, np.minimum(max_degree[a], capacity), capacity)
    solver = DualSimplex(
        np.concatenate([cost, penalty]), np.concatenate([upper, penalty + np.inf])
    )
    rows = np.concatenate([a, b, artificials[:-1]])
    columns = np.concatenate([edge_indices, edge_indices, num_edges + artificials[:-1]])
    solver.add_rows(rows, columns, np.ones(len(rows)), min_degree, max_degree)

    all_subsets, stage_duals = [], []

    def add_subsets_and_solve(new_subsets: list[np.ndarray]) -> np.ndarray:
        """Add a cut constraint per subset, solve, record the duals and return the edge weights."""
        if new_subsets:
            cuts = [
                np.flatnonzero(np.isin(a, subset) != np.isin(b, subset))
                for subset in new_subsets
            ]
            cuts = [np.append(cut, num_edges + artificials[-1:]) for cut in cuts]
            rows = np.arange(len(new_subsets)).repeat([len(cut) for cut in cuts])
            lower = np.full(len(new_subsets), 2.0)
            solver.add_rows(
                rows, np.concatenate(cuts), np.ones(len(rows)), lower, lower + np.inf
            )
        if not solver.solve():
            raise ValueError(f"Problem {problem} has no solution")
        all_subsets.extend(new_subsets)
        if dearest.is_valid:
            stage_duals.append(_node_prices(solver.prices, all_subsets))
        return solver.values[:num_edges].round(12)

    weights = add_subsets_and_solve(
        [np.searchsorted(node_ids, members) for members in subsets.as_py()]
    )
    first_cost = cost @ weights
    while connect and solver.values[num_edges:].sum() < _EPSILON:
        component_labels = label_components(
            len(node_ids), a[weights > _EPSILON], b[weights > _EPSILON]
        )
        if not component_labels.any():
            break
        weights = add_subsets_and_solve(
            [
                np.flatnonzero(component_labels == label)
                for label in np.unique(component_labels)
            ]
        )

    is_used = weights > _EPSILON
    return {
        "problem": problem.as_py(),
        "first_cost": first_cost,
        "cost": cost @ weights,
        "added": [node_ids[members] for members in all_subsets[len(subsets) :]],
        "edges": list(
            zip(
                node_ids[a[is_used]],
                node_ids[b[is_used]],
                weights[is_used],
                strict=True,
            )
        ),
        "is_met": bool(solver.values[num_edges:].sum() < _EPSILON),
        "prices": [
            (node_id, duals)
            for node_id, *duals in zip(node_ids, *stage_duals, strict=True)
            if stage_duals
        ],
    }


def _node_prices(
    prices: np.ndarray, subsets: list[np.ndarray]
) -> list[tuple[float, list]]:
    """Return each node's ``reach`` and the (index, dual) of its subsets with a positive dual."""
    node_duals, subset_duals = np.split(prices, [len(prices) - len(subsets)])
    subsets_by_node = [[] for _ in node_duals]
    for subset_index in np.flatnonzero(subset_duals > 0).tolist():
        node_duals[subsets[subset_index]] += subset_duals[subset_index]
        for node in subsets[subset_index]:
            subsets_by_node[node].append((subset_index, subset_duals[subset_index]))
    return list(zip(node_duals, subsets_by_node, strict=True))

"""Dual simplex solver for the bounded-size LPs that tasks solve in graph and integer problems."""

import numpy as np

_EPSILON = 1e-7


class DualSimplex:
    """Minimise ``cost @ x`` for ``0 <= x <= upper``, subject to incrementally added sparse rows.

    The basis stays dual feasible, so re-solving after adding rows takes few pivots. Ties are broken
    by a random secondary cost, which prevents cycling without changing the optimum. A variable with
    negative cost needs a finite upper bound. The basis inverse is stored as sparse rows.
    """

    def __init__(self, cost: np.ndarray, upper: np.ndarray):
        self._count = len(cost)
        self._low = np.zeros(len(cost))
        self._high = upper.astype(float)
        self._values = np.where(cost < 0, upper, 0.0)
        # Direction each variable can move in: 1 at its lower bound, -1 at its upper, 0 if basic.
        self._way = np.where(cost < 0, -1.0, 1.0)
        self._reduced = np.stack(
            [cost, self._way * np.random.default_rng(0).uniform(1, 2, len(cost))]
        )
        self._rows = self._columns = self._basis = np.empty(0, dtype=int)
        self._coefs = np.empty(0)
        self._inverse: list[dict[int, float]] = []

    @property
    def values(self) -> np.ndarray:
        """The current values of the decision variables."""
        return self._values[: self._count].copy()

    @property
    def prices(self) -> np.ndarray:
        """The dual value of each row."""
        return self._reduced[0, self._count :].copy()

    def add_rows(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        coefs: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
    ) -> None:
        """Add constraints ``lower <= A @ x <= upper``, with A in COO format and rows from 0."""
        offset = len(self._basis)
        new_rows = np.arange(len(lower))
        slack_vars = len(self._values) + new_rows
        basis_pos = np.full(len(self._values), -1)
        basis_pos[self._basis] = np.arange(offset)
        self._inverse += [{offset + row: -1.0} for row in range(len(new_rows))]
        for i in np.flatnonzero(basis_pos[columns] >= 0):
            _add_scaled_row(
                self._inverse[offset + rows[i]],
                self._inverse[basis_pos[columns[i]]],
                float(coefs[i]),
            )

        self._basis = np.concatenate([self._basis, slack_vars])
        row_sums = np.bincount(rows, coefs * self._values[columns], len(new_rows))
        self._values = np.concatenate([self._values, row_sums])
        self._low, self._high = np.concatenate([self._low, lower]), np.concatenate(
            [self._high, upper]
        )
        self._way = np.concatenate([self._way, np.zeros(len(new_rows))])
        self._reduced = np.hstack([self._reduced, np.zeros((2, len(new_rows)))])
        self._rows = np.concatenate([self._rows, offset + rows, offset + new_rows])
        self._columns = np.concatenate([self._columns, columns, slack_vars])
        self._coefs = np.concatenate([self._coefs, coefs, -np.ones(len(new_rows))])

    def solve(self) -> bool:
        """Pivot until all bounds are satisfied; return False if the problem is infeasible."""
        while True:
            basic_values = self._values[self._basis]
            violations = basic_values - np.minimum(
                np.maximum(basic_values, self._low[self._basis]),
                self._high[self._basis],
            )
            row = np.abs(violations).argmax()
            if abs(violations[row]) <= _EPSILON:
                return True
            inverse_row = np.zeros(len(basic_values))
            inverse_row[list(self._inverse[row])] = list(self._inverse[row].values())
            pivot_row = np.bincount(
                self._columns,
                inverse_row.take(self._rows) * self._coefs,
                len(self._values),
            )
            candidates = (
                pivot_row * self._way * np.sign(violations[row]) > _EPSILON
            ).nonzero()[0]
            if not len(candidates):
                return False
            ratios, tiebreakers = self._reduced[:, candidates] * (
                np.sign(violations[row]) / pivot_row[candidates]
            )
            is_min_ratio = ratios <= max(ratios.min(), 0) * (1 + 1e-13) + 1e-9
            self._pivot(
                row,
                candidates[is_min_ratio][tiebreakers[is_min_ratio].argmin()],
                violations[row],
                pivot_row,
            )

    def _pivot(
        self, row: int, entering: int, violation: float, pivot_row: np.ndarray
    ) -> None:
        entry_indices = (self._columns == entering).nonzero()[0]
        inverse_columns = [
            [sparse_row.get(i, 0.0) for sparse_row in self._inverse]
            for i in self._rows[entry_indices].tolist()
        ]
        pivot_column = self._coefs[entry_indices] @ np.array(inverse_columns)
        step = violation / pivot_column[row]
        leaving = self._basis[row]
        self._values[self._basis] -= step * pivot_column
        self._values[entering] += step
        self._reduced -= (
            self._reduced[:, entering, None] / pivot_row[entering] * pivot_row
        )
        self._way[leaving] = -np.sign(violation) * (
            self._low[leaving] < self._high[leaving]
        )
        self._way[entering], self._basis[row] = 0, entering
        inverse_row = {
            i: value / pivot_column.item(row) for i, value in self._inverse[row].items()
        }
        for other_row in np.flatnonzero(np.abs(pivot_column) > 1e-12).tolist():
            _add_scaled_row(
                self._inverse[other_row], inverse_row, -pivot_column.item(other_row)
            )
        self._inverse[row] = inverse_row


def _add_scaled_row(
    target: dict[int, float], source: dict[int, float], scale: float
) -> None:
    """Add ``scale * source`` to the sparse row ``target`` in place, dropping cancelled entries."""
    for i, value in source.items():
        delta = scale * value
        if abs(total := target.pop(i, 0.0) + delta) > 1e-12 * abs(delta):
            target[i] = total

"""Slow, simple reference implementations used to verify the production solvers."""

from fractions import Fraction
from itertools import combinations, pairwise, permutations


def to_dense_form(model):
    """Return names, constraint rows (variables, slacks, RHS) and profits, using exact fractions."""
    variables = model["vars"]
    constraints = model["cons"]
    rows = [
        [
            sum(
                Fraction(str(t["coef"]))
                for t in c["terms"]
                if t["var_name"] == v["var_name"]
            )
            for v in variables
        ]
        + [int(c is other) for other in constraints]
        + [Fraction(str(c["rhs"]))]
        for c in constraints
    ]
    names = [v["var_name"] for v in variables] + [c["con_name"] for c in constraints]
    profits = [Fraction(str(v["profit"])) for v in variables] + [0] * (
        len(constraints) + 1
    )
    return names, rows, profits


def build_tableau(rows, profits, basis):
    """Return the simplex tableau with the objective row last, or None if the basis is singular."""
    rows = [[Fraction(x) for x in row] for row in [*rows, [-p for p in profits]]]
    for i, column in enumerate(basis):
        pivot = next((k for k in range(i, len(basis)) if rows[k][column]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        pivot_row = [x / rows[i][column] for x in rows[i]]
        rows = [
            [x - row[column] * y for x, y in zip(row, pivot_row, strict=True)]
            for row in rows
        ]
        rows[i] = pivot_row
    return rows


def brute_force_max_profit(model):
    """Return the solution status and maximum profit by enumerating every basis."""
    names, rows, profits = to_dense_form(model)
    status = "infeasible"
    for basis in combinations(range(len(names)), len(rows)):
        tableau = build_tableau(rows, profits, basis)
        if tableau and all(row[-1] >= 0 for row in tableau[:-1]):
            if min(tableau[-1][:-1]) >= 0:
                return "optimal", float(tableau[-1][-1])
            status = "unbounded"
    return status, None


def has_negative_cycle(lanes, supply):
    """Return whether the residual graph of (src, dst, cost, flow) lanes has a negative cycle."""
    arcs = [(src, dst, cost) for src, dst, cost, _ in lanes]
    arcs += [(dst, src, -cost) for src, dst, cost, flow in lanes if flow]
    for site, quantity in supply.items():
        outflow = sum(flow for src, _, _, flow in lanes if src == site)
        arcs += [(None, site, 0)] * (outflow < quantity) + [(site, None, 0)] * (
            outflow > 0
        )
    dist = dict.fromkeys([None, *(node for arc in arcs for node in arc[:2])], 0)
    for _ in range(len(dist)):
        for a, b, cost in arcs:
            dist[b] = min(dist[b], dist[a] + cost)
    return any(dist[a] + cost < dist[b] for a, b, cost in arcs)


def shortest_tour_length(dist):
    """Return the length of the shortest tour, given a {(a, b): distance} mapping."""
    first, *others = sorted({a for a, _ in dist})
    return min(
        sum(map(dist.get, pairwise([first, *rest, first])))
        for rest in permutations(others)
    )

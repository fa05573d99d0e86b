"""Network simplex solver for the minimum-cost integer flow over one group of lanes (arcs).

Flows, costs and node potentials are Python integers, so all arithmetic is exact. The basis is a
spanning tree stored as parent pointers, so memory use is linear in the number of arcs.
"""

from collections.abc import Sequence

import numpy as np


def min_cost_flow(
    tails: Sequence[int],
    heads: Sequence[int],
    costs: Sequence[int],
    supplies: Sequence[int],
) -> tuple[list[int], list[int]]:
    """Return the optimal flow on each arc, and node potentials that certify optimality.

    Arcs run from supply nodes to demand nodes, which have negative supply. Supplies must sum to 0
    and a feasible flow must exist. Each arc's cost is at least its tail's potential minus its
    head's, with equality on arcs that carry flow.
    """
    tree = _SpanningTree(tails, heads, costs, supplies)
    dtype = np.int64 if 8 * tree.dear < 2**63 else object
    tail = np.array(tree.tail)
    head = np.array(tree.head)
    cost = np.array(tree.cost, dtype)
    while True:
        potentials = np.array(tree.prices(), dtype)
        savings = potentials[tail] - potentials[head] - cost
        if not len(improving_arcs := np.flatnonzero(savings > 0)):
            return tree.units()[: len(costs)], potentials[:-1].tolist()
        ranked_arcs = improving_arcs[
            np.argsort(-savings[improving_arcs], kind="stable")
        ]
        for arc in ranked_arcs[: 4 * len(supplies)].tolist():
            tree.bring_in(arc)


class _SpanningTree:
    """A spanning tree basis that carries all flow, initially on artificial arcs via an extra root.

    Supplies are scaled up and perturbed by one extra unit per node, which the root absorbs. No tree
    arc then has zero flow, so every pivot reduces the cost and cycling is impossible.
    """

    def __init__(
        self,
        tails: Sequence[int],
        heads: Sequence[int],
        costs: Sequence[int],
        supply: Sequence[int],
    ):
        self._root = root = len(supply)
        self.dear = 2 * root * max(map(abs, costs), default=0) + 1
        self.tail = [
            *tails,
            *(root if units < 0 else node for node, units in enumerate(supply)),
        ]
        self.head = [
            *heads,
            *(node if units < 0 else root for node, units in enumerate(supply)),
        ]
        self.cost = [*costs, *(self.dear if units < 0 else 0 for units in supply)]
        self._flow = [0] * len(costs) + [
            abs((2 * root + 1) * units + 1) for units in supply
        ]
        self._parent = [root] * root
        self._link = list(range(len(costs), len(costs) + root))

    def units(self) -> list[int]:
        """Return the flows at their original scale, with the perturbation rounded off."""
        return [(flow + self._root) // (2 * self._root + 1) for flow in self._flow]

    def prices(self) -> list[int]:
        """Return node potentials that give tree arcs zero reduced cost; the root's (0) is last."""
        potentials = [None] * self._root + [0]
        for start in range(self._root):
            node, stack = start, []
            while potentials[node] is None:
                stack.append(node)
                node = self._parent[node]
            for node in reversed(stack):
                arc = self._link[node]
                cost_to_parent = (
                    self.cost[arc] if self.tail[arc] == node else -self.cost[arc]
                )
                potentials[node] = potentials[self._parent[node]] + cost_to_parent
        return potentials

    def bring_in(self, arc: int) -> None:
        """Pivot ``arc`` into the tree if the cycle it closes has negative cost.

        Flow is pushed around the cycle until another arc reaches zero and leaves the tree.
        """
        head_path = self._path(self.head[arc])
        tail_path = self._path(self.tail[arc])
        while head_path and tail_path and head_path[-1] == tail_path[-1]:
            del head_path[-1], tail_path[-1]
        parent_arc, flow = self._link, self._flow
        signs = {
            node: 1 if self.tail[parent_arc[node]] == node else -1 for node in head_path
        }
        signs |= {
            node: 1 if self.head[parent_arc[node]] == node else -1 for node in tail_path
        }
        if (
            self.cost[arc]
            + sum(sign * self.cost[parent_arc[node]] for node, sign in signs.items())
            >= 0
        ):
            return
        flow[arc], leaving_node = min(
            (flow[parent_arc[node]], node) for node, sign in signs.items() if sign < 0
        )
        for node, sign in signs.items():
            flow[parent_arc[node]] += sign * flow[arc]

        path, parent = (
            (head_path, self.tail[arc])
            if leaving_node in head_path
            else (tail_path, self.head[arc])
        )
        for node in path[: path.index(leaving_node) + 1]:
            self._parent[node], parent = parent, node
            parent_arc[node], arc = arc, parent_arc[node]

    def _path(self, node: int) -> list[int]:
        path = []
        while node != self._root:
            path.append(node)
            node = self._parent[node]
        return path

"""Check shipping plans and tour bounds against known results, optimality proofs and brute force."""

import math
import random
from itertools import pairwise, product

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from assayer.jobs.routes import bounds
from assayer.jobs.statements import load_statements
from assayer.jobs.transport import shipping
from assayer.operators import components
from assayer.plans import edge_weights, shipments
from assayer.plans.network_flow import min_cost_flow
from tests.awkward_rows import complete_graph, model, stops
from tests.plans import exact
from tests.support import (
    assert_same_rows,
    create_duckdb_views,
    collect_sorted_rows,
    write_tables,
)


def network(network_id, supply, demand, costs):
    sinks = [
        (network_id, f"d{j}", "sink", quantity, None)
        for j, quantity in enumerate(demand)
    ]
    return sinks + [
        (
            network_id,
            f"s{i}",
            "source",
            quantity,
            [(f"d{j}", c, None) for j, c in enumerate(costs[i])],
        )
        for i, quantity in enumerate(supply)
    ]


def random_network(network_id, num_sources, num_sinks):
    rng = random.Random(network_id)
    demand = [rng.randint(0, 50) for _ in range(num_sinks)]
    supply = [
        sum(demand) // num_sources + rng.randint(1, 9) for _ in range(num_sources)
    ]
    costs = [[rng.randint(0, 9) + 3 * i for _ in demand] for i in range(num_sources)]
    return network(network_id, supply, demand, costs)


def random_euclidean_graph(graph_id, num_cities):
    rng = random.Random(graph_id)
    coords = [
        (rng.uniform(0, 99) + 300 * (i % 3), rng.uniform(0, 99))
        for i in range(num_cities)
    ]
    return complete_graph(
        graph_id, range(num_cities), lambda a, b: int(math.dist(coords[a], coords[b]))
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task limits so that modest problems use distributed edge pricing."""
    monkeypatch.setattr(edge_weights, "TASK_EDGES", 40)
    monkeypatch.setattr(edge_weights, "TASK_SUBSETS", 2)
    monkeypatch.setattr(edge_weights, "EDGES_PER_NODE", 3)
    monkeypatch.setattr(shipments, "TASK_LANES", 40)
    monkeypatch.setattr(shipments, "LANES_PER_SITE", 3)
    monkeypatch.setattr(shipments, "GROUP_CLIENTS", 50)


def assert_min_cost_plan(plan, tables_dir):
    sites = pd.read_parquet(f"{tables_dir}/transport_sites.parquet").set_index("site")
    balance = (
        create_duckdb_views(tables_dir)
        .sql(load_statements()["transport_network_balance"])
        .df()
    )
    assert set(plan.network_id) == set(
        balance.query("status in ('balanced', 'surplus')").network_id
    )
    for network_id, lanes in plan.groupby("network_id"):
        network_sites = sites[sites.network_id == network_id]
        supply, demand = (
            network_sites[network_sites.site_kind == kind].quantity.to_dict()
            for kind in ("source", "sink")
        )
        assert len(lanes) == len(supply) * len(demand) and lanes.shipped.min() >= 0
        assert lanes.groupby("dst").shipped.sum().to_dict() == demand
        assert all(
            outflow <= supply[src]
            for src, outflow in lanes.groupby("src").shipped.sum().items()
        )
        assert set(lanes.total_cost) == {(lanes.shipped * lanes.unit_cost).sum()}
        assert not exact.has_negative_cycle(
            lanes[["src", "dst", "unit_cost", "shipped"]].to_numpy(), supply
        )


def assert_connected_relaxation(row, dist):
    degrees, reachable = {}, {row.edges[0].a}
    for a, b, weight in row.edges:
        assert a < b and 0 < weight <= 1
        degrees |= {a: degrees.get(a, 0) + weight, b: degrees.get(b, 0) + weight}
    for _ in degrees:
        reachable |= {
            node for a, b, _ in row.edges if reachable & {a, b} for node in (a, b)
        }
    assert reachable == {a for a, _ in dist}
    assert degrees == pytest.approx(dict.fromkeys(reachable, 2))
    for subset in row.subsets:
        assert (
            sum(w for a, b, w in row.edges if (a in subset) != (b in subset)) > 2 - 1e-6
        )
    assert sum(dist[a, b] * weight for a, b, weight in row.edges) == pytest.approx(
        row.final_cost
    )
    assert row.first_cost <= row.final_cost + 1e-6


def test_solves_textbook_transportation_problems(spark, tmp_path):
    costs = [(14, 2, 25, 37, 16, 14), (22, 21, 29, 37, 23, 20), (28, 37, 19, 1, 30, 26)]
    sites = network(1, (40, 40, 40), (39, 31, 10, 1, 5, 13), costs)
    sites += network(
        2, (1000, 4000), (500, 900, 1800, 200, 700), [(2, 4, 5, 2, 1), (3, 1, 3, 2, 3)]
    )
    leftovers_df = shipping.transport_balanced_leftovers(
        spark, write_tables(tmp_path, {"transport_sites": sites})
    )
    assert collect_sorted_rows(leftovers_df, "total_cost", "site", "leftover") == [
        (1462, "s0", 0),
        (1462, "s1", 0),
        (1462, "s2", 21),
        (8600, "s0", 0),
        (8600, "s1", 900),
    ]


def test_balanced_and_unbalanced_formulations_have_min_cost(
    spark, awkward_tables, tmp_path
):
    plan = shipping.transport_least_cost_plan(
        spark, awkward_tables, str(tmp_path)
    ).toPandas()
    assert_min_cost_plan(plan, awkward_tables)
    assert {"no source", "null or negative quantity"} <= set(
        pd.read_parquet(tmp_path / "unsolvable").reason
    )
    leftovers_df = shipping.transport_balanced_leftovers(spark, awkward_tables)
    sources = leftovers_df.toPandas().groupby("network_id")
    assert sources.site_cost.sum().equals(plan.groupby("network_id").lane_cost.sum())
    assert sources.leftover.sum().equals(
        sources.supply.sum() - plan.groupby("network_id").shipped.sum()
    )


def test_networks_exceeding_task_limit_are_solved_exactly(spark, tmp_path, small_tasks):
    sites = (
        random_network(1, 12, 30) + random_network(2, 2, 90) + random_network(3, 3, 4)
    )
    tables_dir = write_tables(tmp_path, {"transport_sites": sites})
    assert_min_cost_plan(
        shipping.transport_least_cost_plan(spark, tables_dir).toPandas(), tables_dir
    )


def test_wide_networks_are_solved_exactly_in_groups(spark, tmp_path, small_tasks):
    sites = (
        random_network(1, 4, 400) + random_network(2, 150, 3) + random_network(3, 3, 4)
    )
    tables_dir = write_tables(tmp_path, {"transport_sites": sites})
    assert_min_cost_plan(
        shipping.transport_least_cost_plan(spark, tables_dir).toPandas(), tables_dir
    )


def test_quantities_and_costs_beyond_double_precision_are_exact(spark, tmp_path):
    large_quantity = 2**53 + 1
    sites = network(1, (2, large_quantity), (large_quantity,), [(1,), (2,)])
    sites += network(2, (1, 1), (1,), [(2**62 + 1,), (2**62,)])
    tables_dir = write_tables(tmp_path, {"transport_sites": sites})
    plan_df = shipping.transport_least_cost_plan(spark, tables_dir)
    assert collect_sorted_rows(
        plan_df, "network_id", "src", "shipped", "total_cost"
    ) == [
        (1, "s0", 2, 2 * large_quantity - 2),
        (1, "s1", large_quantity - 2, 2 * large_quantity - 2),
        (2, "s0", 0, 2**62),
        (2, "s1", 1, 2**62),
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(-4, 4)), min_size=12, max_size=12)
)
def test_min_cost_flow_satisfies_complementary_slackness(lanes):
    tails, heads = zip(*product(range(3), range(3, 7)), strict=True)
    amounts, costs = zip(*lanes, strict=True)

    def compute_supplies(arc_flows):
        arcs = list(zip(tails, heads, arc_flows, strict=True))
        return [
            sum(n * ((a == node) - (b == node)) for a, b, n in arcs)
            for node in range(7)
        ]

    flows, potentials = min_cost_flow(tails, heads, costs, compute_supplies(amounts))
    assert compute_supplies(flows) == compute_supplies(amounts) and min(flows) >= 0
    for a, b, cost, flow in zip(tails, heads, costs, flows, strict=True):
        assert (
            cost == potentials[a] - potentials[b]
            if flow
            else cost >= potentials[a] - potentials[b]
        )


def test_tour_faults_are_reported_and_raise_in_strict_mode(spark, tmp_path):
    tours = stops(1, 1, "tour", [3, 1, 2]) + stops(2, 1, "tour", [9, 1, 9, 1, 2])
    tables = {
        "route_arcs": complete_graph(1, (1, 2, 3), lambda a, b: 1),
        "route_stops": tours,
    }
    tables_dir = write_tables(tmp_path, tables)
    assert collect_sorted_rows(bounds.route_tour_faults(spark, tables_dir)) == [
        (2, 1, "missing_leg", 1, 9, 1),
        (2, 1, "missing_leg", 2, 9, 1),
        (2, 1, "missing_leg", 9, 1, 2),
        (2, 1, "repeated_city", 1, None, 2),
        (2, 1, "repeated_city", 9, None, 2),
        (2, 1, "skipped_city", 3, None, 0),
        (2, 1, "unknown_city", 9, None, 2),
    ]
    with pytest.raises(Exception, match="No entry for"):
        bounds.route_tour_faults(spark, tables_dir, strict=True).collect()


def test_distributed_subtour_elimination_finds_same_subsets(spark, tmp_path, request):
    # Break distance ties so that each optimal solution, and hence its components, is unique.
    pairs = product(range(30), repeat=2)
    noise = {pair: random.Random(str(pair)).randrange(10**4) for pair in pairs}
    arcs = [
        (graph_id, a, b, 10**4 * dist + noise[min(a, b), max(a, b)], draft)
        for graph_id, a, b, dist, draft in random_euclidean_graph(3, 30)
    ]
    tables_dir = write_tables(tmp_path, {"route_arcs": arcs})
    (single_task,) = bounds.route_subtour_elimination(spark, tables_dir).collect()
    request.getfixturevalue("small_tasks")
    (distributed,) = bounds.route_subtour_elimination(spark, tables_dir).collect()
    assert distributed.subsets == single_task.subsets and len(single_task.subsets) > 3
    assert distributed.final_cost == pytest.approx(single_task.final_cost)


def test_large_infeasible_problem_raises_with_its_key(spark, small_tasks):
    spokes_df = spark.range(1, 51).selectExpr(
        "struct(7 AS network, 1 AS part) AS problem", "id"
    )
    edges_df = spokes_df.selectExpr("problem", "0L AS a", "id AS b", "id AS cost")

    def build_problems(supply):
        hub_df = spokes_df.limit(1).selectExpr(
            "problem", "0L AS node", "0 AS least", f"{supply} AS most"
        )
        return edge_weights.EdgeProblems.of(
            hub_df.union(spokes_df.selectExpr("*", "1", "1")), edges_df
        )

    assert collect_sorted_rows(
        build_problems(50).solve(), "problem.network", "cost"
    ) == [(7, 1275)]
    with pytest.raises(Exception, match=r"Problem \{7, 1\} has no solution"):
        build_problems(49).solve()


def test_lower_bound_proves_textbook_tour_optimal(spark, tmp_path):
    dist = {(1, 2): 5, (1, 3): 6, (1, 4): 10, (1, 5): 8, (2, 3): 5}
    dist |= {(2, 4): 12, (2, 5): 12, (3, 4): 8, (3, 5): 10, (4, 5): 6}
    tables = {
        "route_arcs": complete_graph(
            1, range(1, 6), lambda a, b: dist[min(a, b), max(a, b)]
        ),
        "route_stops": stops(1, 1, "subset", [4, 5])
        + stops(2, 1, "tour", [1, 3, 2, 4, 5])
        + stops(3, 1, "tour", [1, 2, 3, 4, 5])
        + stops(4, 1, "tour", [1, 2, 3]),
    }
    tables_dir = write_tables(tmp_path, tables)
    assert collect_sorted_rows(bounds.route_lower_bounds(spark, tables_dir)) == [
        (1, 5, True, 30, 32)
    ]
    assert collect_sorted_rows(bounds.route_gap_report(spark, tables_dir)) == [
        (1, 2, 3, 32, 32, 1, 5)
    ]


def test_lower_bounds_do_not_exceed_shortest_tour(spark, awkward_tables):
    arcs = pd.read_parquet(f"{awkward_tables}/route_arcs.parquet").set_index(
        ["src", "dst"]
    )
    relaxations = {
        row.graph_id: row
        for row in bounds.route_subtour_elimination(spark, awkward_tables).collect()
    }
    for row in bounds.route_lower_bounds(spark, awkward_tables).collect():
        dist = arcs[arcs.graph_id == row.graph_id].dist.to_dict()
        assert row.is_complete == (row.graph_id in relaxations)
        if not row.is_complete:
            assert row.lower_bound == row.two_edge_bound
            continue
        relaxation = relaxations[row.graph_id]
        assert_connected_relaxation(relaxation, dist)
        assert row.two_edge_bound <= relaxation.first_cost <= row.lower_bound
        if row.cities <= 8:
            assert (
                max(row.lower_bound, relaxation.final_cost)
                <= exact.shortest_tour_length(dist) + 1e-6
            )


def test_distributed_bounds_match_single_task_bounds(spark, tmp_path, request):
    arcs = random_euclidean_graph(1, 24) + random_euclidean_graph(2, 7)
    subsets = [
        row
        for i in range(6)
        for row in stops(i, 1 + i // 3, "subset", range(i % 3, 24, 3))
    ]
    tables_dir = write_tables(tmp_path, {"route_arcs": arcs, "route_stops": subsets})
    single_task_bounds = collect_sorted_rows(
        bounds.route_lower_bounds(spark, tables_dir)
    )
    first_costs = collect_sorted_rows(
        bounds.route_subtour_elimination(spark, tables_dir), "graph_id", "first_cost"
    )
    request.getfixturevalue("small_tasks")
    assert (
        collect_sorted_rows(bounds.route_lower_bounds(spark, tables_dir))
        == single_task_bounds
    )
    distributed_rows = bounds.route_subtour_elimination(spark, tables_dir).collect()
    assert_same_rows([row[:2] for row in distributed_rows], first_costs)
    for row in distributed_rows:
        assert_connected_relaxation(
            row, {arc[1:3]: arc[3] for arc in arcs if arc[0] == row.graph_id}
        )


@pytest.mark.parametrize("task_links", [400, components.TASK_LINKS])
def test_long_cycles_and_stars_are_single_connected_components(
    spark, tmp_path, monkeypatch, task_links
):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    cities = random.Random(1).sample(range(10**6), 3002)
    groups = cities[:2000], cities[2000:3000], cities[3000:3001], cities[3001:]
    edges = [
        *pairwise([*groups[0], groups[0][0]]),
        *((groups[1][0], leaf) for leaf in groups[1][1:]),
    ]
    arcs = [(1, a, b, 1, 1.0) for a, b in edges] + [
        (1, *cities[3000:], 1, 0.0),
        (2, 5, 4, 1, 0.5),
    ]
    expected = [
        (1, city, min(group), len(group), 4) for group in groups for city in group
    ]
    components_df = bounds.route_islands(
        spark, write_tables(tmp_path, {"route_arcs": arcs})
    )
    assert collect_sorted_rows(components_df) == [
        *sorted(expected),
        (2, 4, 4, 2, 1),
        (2, 5, 4, 2, 1),
    ]

"""Minimum-cost shipments for many balanced networks, any of which may be too large for one task.

The sites on a network's larger side are *clients*, and the others are *hubs*. A plan can be
improved independently for any group of clients by reallocating what the hubs currently ship for
that group. A small network is solved as a single group. A large one starts from an arbitrary
feasible plan and repeats three steps:

1. Activate the top few candidate lanes of each client and each hub. Clients selected by a hub form
   the *core* group, and the rest are repartitioned into new random groups.
2. Solve all groups in parallel, using only their active lanes.
3. Price every lane in Spark using the core group's hub prices (dual values). If no lane has a
   positive gain for its client, those prices prove the plan optimal.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from assayer.execution import (
    LoopState,
    pinned,
    broadcast_if_small,
    broadcast_if_small_with_metrics,
    materialize,
    get_task_count,
)
from assayer.operators.columns import derive_columns, union_by_name
from assayer.operators.joins import drop_keys, keep_keys
from assayer.operators.ranking import MAP_SIDE_RANK_LIMIT, top_k, with_running_totals
from assayer.plans.network_flow import min_cost_flow

TASK_LANES = 100_000
GROUP_CLIENTS = 4000
LANES_PER_SITE = 8

_NETWORK_KEY = ["network_id"]
_CLIENT_KEY = [*_NETWORK_KEY, "client"]
_LANE_KEY = [*_CLIENT_KEY, "hub"]
_SOLUTION_SCHEMA = (
    "network_id BIGINT, group_no BIGINT, client STRING, hub STRING, units BIGINT"
)


def min_cost_shipments(
    sites: DataFrame, lanes: DataFrame, network_sizes: DataFrame
) -> DataFrame:
    """Return the optimal ``units`` for each used lane (``src``, ``dst``).

    The result is exact for any 64-bit amounts and costs. Every source must have a lane to every
    sink. ``network_sizes`` holds the number of ``sources`` and ``sinks`` in each network.
    """
    large_networks, large_shipments = (
        network_sizes.filter(f"sources * sinks > {TASK_LANES}"),
        [],
    )
    if not large_networks.isEmpty():
        large_networks = broadcast_if_small(large_networks)
        plan = _initial_plan(
            keep_keys(sites, large_networks, _NETWORK_KEY), lanes, large_networks
        )
        large_shipments += _iterate_until_optimal(plan)
        sites, lanes = (
            drop_keys(df, large_networks, _NETWORK_KEY) for df in (sites, lanes)
        )
    sites_and_lanes = union_by_name(
        sites.selectExpr(
            "network_id",
            "IF(site_kind = 'source', site, NULL) AS hub",
            "IF(site_kind = 'sink', site, NULL) AS client",
            "quantity AS units",
        ),
        lanes.selectExpr(
            "network_id", "src AS hub", "dst AS client", "unit_cost AS cost"
        ),
    )
    solutions = _solved(derive_columns(sites_and_lanes, group_no="0L")).filter(
        "units > 0"
    )
    small_shipments = solutions.selectExpr(
        "network_id", "hub AS src", "client AS dst", "units"
    )
    return union_by_name(small_shipments, *large_shipments)


def _initial_plan(
    sites: DataFrame, lanes: DataFrame, network_sizes: DataFrame
) -> DataFrame:
    """Build a feasible plan by applying the northwest corner rule to randomly ordered sites.

    Each lane ships the overlap of its source's and its sink's cumulative quantity intervals.
    """
    hashed_sites = sites.selectExpr("*", "xxhash64(site) AS draw")
    running_totals = with_running_totals(
        hashed_sites, ["draw", "site"], ["network_id", "site_kind"], upto="quantity"
    )
    for endpoint, kind in (("src", "source"), ("dst", "sink")):
        intervals = running_totals.filter(f"site_kind = '{kind}'").selectExpr(
            "network_id",
            f"site AS {endpoint}",
            f"upto - quantity AS {endpoint}_from",
            f"upto AS {endpoint}_upto",
        )
        lanes = lanes.join(broadcast_if_small(intervals), ["network_id", endpoint])
    return lanes.join(network_sizes, _NETWORK_KEY).selectExpr(
        "network_id",
        "src",
        "dst",
        "IF(sources < sinks, src, dst) AS hub",
        "IF(sources < sinks, dst, src) AS client",
        "least(sources, sinks) AS hubs",
        f"ceil(greatest(sources, sinks) / greatest({GROUP_CLIENTS}, 4 * hubs)) AS group_count",
        "unit_cost AS cost",
        "greatest(least(src_upto, dst_upto) - greatest(src_from, dst_from), 0) AS units",
        "FALSE AS is_active",
        "group_count = 1 AS in_core",
        # There are no prices yet, so give every lane a positive gain, higher for cheaper lanes.
        f"{2**63}BD - unit_cost AS gain",
    )


def _iterate_until_optimal(plan: DataFrame) -> Iterator[DataFrame]:
    """Improve the plan iteratively, yielding each network's shipments once proved optimal."""
    state = LoopState()
    plan = state.store(plan)
    for iteration in count():
        plan = state.store(_activate_candidate_lanes(plan))
        group_sql = (
            f"IF(in_core, 0, 1 + pmod(xxhash64({iteration}, client), group_count))"
        )
        solutions = pinned(
            _solved(derive_columns(plan.filter("is_active"), group_no=group_sql))
        )
        plan = state.store(_price_lanes(plan, solutions))
        unconverged = plan.filter("gain > 0").select(*_NETWORK_KEY).distinct()
        unconverged, metrics = broadcast_if_small_with_metrics(
            unconverged, networks="count(*)"
        )
        optimal_shipments = drop_keys(
            plan.filter("units > 0"), unconverged, _NETWORK_KEY
        )
        yield materialize(optimal_shipments.select("network_id", "src", "dst", "units"))
        if not metrics["networks"]:
            return
        plan = keep_keys(plan, unconverged, _NETWORK_KEY)


def _activate_candidate_lanes(plan: DataFrame) -> DataFrame:
    """Activate the top lanes per hub and per client, and add hub-selected clients to the core.

    The sets of active lanes and core clients only grow, which guarantees termination.
    """
    hashed_lanes = derive_columns(plan, draw="xxhash64(hub, client)")
    ranked_by_hub = top_k(
        hashed_lanes.filter("gain > 0"),
        "gain",
        MAP_SIDE_RANK_LIMIT,
        ["draw"],
        [*_NETWORK_KEY, "hub"],
    )
    hub_candidates = ranked_by_hub.filter(
        f"place <= greatest({LANES_PER_SITE}, {GROUP_CLIENTS} / hubs)"
    )
    client_window = "PARTITION BY network_id, client"
    is_top_lane_sql = f"row_number() OVER ({client_window} ORDER BY gain DESC, draw) <= {LANES_PER_SITE}"
    return derive_columns(
        hashed_lanes.join(
            hub_candidates.select(*_LANE_KEY, "place"), _LANE_KEY, "left"
        ),
        is_active=f"is_active OR units > 0 OR place IS NOT NULL OR (gain > 0 AND {is_top_lane_sql})",
        in_core=f"in_core OR count(place) OVER ({client_window}) > 0",
    ).drop("draw", "place")


def _price_lanes(plan: DataFrame, solutions: DataFrame) -> DataFrame:
    """Update each lane's ``units`` and its ``gain`` over its client's most expensive used lane.

    Lanes are compared by their cost net of the hub price.
    """
    hub_prices = (
        solutions.filter("group_no = 0")
        .select(*_NETWORK_KEY, "hub", "price")
        .distinct()
    )
    updated_plan = plan.drop("units").join(
        solutions.select(*_LANE_KEY, "units"), _LANE_KEY, "left"
    )
    max_net_cost_sql = (
        "max(IF(units > 0, cost - price, NULL)) OVER (PARTITION BY network_id, client)"
    )
    return derive_columns(
        updated_plan.join(broadcast_if_small(hub_prices), [*_NETWORK_KEY, "hub"]),
        units="coalesce(units, 0)",
        gain=f"coalesce({max_net_cost_sql} - (cost - price), 0)",
    ).drop("price")


def _solved(df: DataFrame) -> DataFrame:
    """Solve each group and return its lanes with their optimal ``units`` and hub ``price``.

    Each site's total ``units``, summed over the rows that reference it, is preserved. Rows with a
    non-null ``cost`` are lanes.
    """
    group_key = [*_NETWORK_KEY, "group_no"]
    solver_input = df.select(*group_key, "client", "hub", "cost", "units")
    grouped = solver_input.repartition(
        get_task_count(df.sparkSession), *group_key
    ).groupBy(*group_key)
    return grouped.applyInArrow(
        _solve_group, f"{_SOLUTION_SCHEMA}, price DECIMAL(34, 0)"
    )


def _solve_group(table: pa.Table) -> pa.Table:
    table = table.sort_by([("hub", "ascending"), ("client", "ascending")])
    lanes = table.filter(table["cost"].is_valid())
    amounts = table["units"].fill_null(0).to_numpy().tolist()
    supplies = {}
    for endpoint, sign in (("hub", 1), ("client", -1)):
        for site, units in zip(table[endpoint].to_numpy(), amounts, strict=True):
            supplies[site] = supplies.get(site, 0) + sign * units
    supplies.pop(None, None)
    site_index = {site: i for i, site in enumerate(supplies)}
    tails, heads = (
        [site_index[site] for site in lanes[endpoint].to_numpy()]
        for endpoint in ("hub", "client")
    )
    costs = lanes["cost"].to_numpy().tolist()
    flows, prices = min_cost_flow(tails, heads, costs, list(supplies.values()))
    return (
        lanes.drop_columns(["cost", "units"])
        .append_column("units", pa.array(flows, pa.int64()))
        .append_column("price", pa.array(prices, pa.decimal128(34)).take(tails))
    )

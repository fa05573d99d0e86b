"""Upper and lower bounds on the optimal travelling salesman tour of each graph.

Arcs have ``graph_id``, ``src``, ``dst`` and a symmetric ``dist``. Stops list the cities of
candidate tours and of selected subsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from assayer.execution import pinned, broadcast_if_small
from assayer.functions.levels import bin_numeric
from assayer.operators.columns import aggregate, derive_columns, union_with_tag
from assayer.operators.joins import (
    join_columns,
    drop_keys,
    keep_keys,
    lookup,
    set_difference,
    salt_hot_keys,
)
from assayer.operators.ranking import top_k
from assayer.plans.edge_weights import EdgeProblems

GRAPH_KEY = ["graph_id"]
# Inclusive bin edges for the ratio of upper to lower bound, and the grade of each bin.
GRADE_SCALE = (1.01, 1.05, 1.1, 1.5), (5, 4, 3, 2, 0)
# Stop numbers are 32 bits, so a tour has at most 2^16 segments of at most 2^16 stops.
SEGMENT_BITS = 16
CITIES_PER_SHARD = 1000


def graph_cities(arcs: DataFrame) -> DataFrame:
    """Return each graph's cities, i.e. the distinct endpoints of its arcs."""
    return arcs.selectExpr("graph_id", "explode(array(src, dst)) AS city").distinct()


def proper_subsets(stops: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the distinct known cities of each non-empty proper subset of a graph's cities."""
    subset_cities = (
        stops.filter("list_kind = 'subset'")
        .select("graph_id", "list_id", "city")
        .distinct()
    )
    members = pinned(keep_keys(subset_cities, cities, [*GRAPH_KEY, "city"]))
    subset_sizes = (
        members.groupBy(*GRAPH_KEY, "list_id")
        .count()
        .join(_city_counts(cities), GRAPH_KEY)
    )
    return keep_keys(
        members, broadcast_if_small(subset_sizes.filter("count < cities")), ["list_id"]
    )


def tour_lengths(stops: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each tour's length, and whether all its legs exist and it visits every city once."""
    legs = join_columns(_tour_legs(stops), arcs, [*GRAPH_KEY, "src", "dst"], ["dist"])
    cities = pinned(graph_cities(arcs))
    known_cities = cities.selectExpr("graph_id", "city AS src", "city AS known_city")
    tour_stats = (
        legs.join(known_cities, [*GRAPH_KEY, "src"], "left")
        .groupBy("list_id", *GRAPH_KEY)
        .agg(
            expr("count(*) AS stops"),
            expr("count_if(dist IS NULL) AS missing_legs"),
            expr("sum(dist) AS length"),
            expr("count(DISTINCT known_city) AS visited"),
        )
    )
    lengths = tour_stats.join(_city_counts(cities), GRAPH_KEY, "left").selectExpr(
        "list_id",
        "graph_id",
        "stops",
        "missing_legs",
        "IF(missing_legs = 0, length, NULL) AS tour_length",
        "visited = stops AND visited <=> cities AS visits_each_once",
    )
    return derive_columns(lengths, is_valid="visits_each_once AND missing_legs = 0")


def find_tour_violations(
    stops: DataFrame, arcs: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one row per violation in each candidate tour; valid tours produce no rows.

    For the ``fault`` values ``skipped_city``, ``unknown_city`` and ``repeated_city``, ``n`` counts
    the stops at ``city``. For ``missing_leg``, it counts how often the tour goes from ``city`` to
    ``next_city`` without a matching arc. If ``strict``, a missing leg fails the job instead.
    """
    tour_key = ["list_id", *GRAPH_KEY]
    arc_key = [*GRAPH_KEY, "src", "dst"]
    cities = pinned(graph_cities(arcs))
    legs = pinned(aggregate(_tour_legs(stops), ["list_id", *arc_key], n="count(*)"))
    visits = aggregate(
        legs.withColumnRenamed("src", "city"), [*tour_key, "city"], n="sum(n)"
    )
    tours = legs.select(*tour_key).distinct()
    salted_cities, replicated_tours = salt_hot_keys(
        cities, tours, GRAPH_KEY, "city", CITIES_PER_SHARD
    )
    expected_visits = replicated_tours.join(
        salted_cities, [*GRAPH_KEY, "shard"]
    ).select(*tour_key, "city")
    legs_with_dist = lookup(
        legs, keep_keys(arcs.select(*arc_key, "dist"), legs, arc_key), arc_key, strict
    )
    missing_legs = legs_with_dist.filter("dist IS NULL").withColumnsRenamed(
        {"src": "city", "dst": "next_city"}
    )
    violations = {
        "skipped_city": derive_columns(set_difference(expected_visits, visits), n="0L"),
        "unknown_city": drop_keys(visits, cities, [*GRAPH_KEY, "city"]),
        "repeated_city": visits.filter("n > 1"),
        "missing_leg": missing_legs,
    }
    return union_with_tag(violations, "fault").select(
        *tour_key, "fault", "city", "next_city", "n"
    )


def lower_bounds(arcs: DataFrame, stops: DataFrame) -> DataFrame:
    """Return a lower bound on the tour length for each graph.

    ``two_edge_bound`` is half the sum of every city's two shortest edges. For a complete graph,
    ``lower_bound`` is the optimum of the LP relaxation with its subset constraints, rounded up
    because distances are integers.
    """
    edges = _undirected_edges(arcs)
    incident_edges = edges.selectExpr(
        "*", "explode(array(a, b)) AS city", "-dist AS shortness"
    )
    shortest_edges = top_k(
        incident_edges, "shortness", 2, ["a", "b"], [*GRAPH_KEY, "city"]
    )
    cities = pinned(
        aggregate(
            shortest_edges,
            [*GRAPH_KEY, "city"],
            two="IF(count(*) = 2, sum(dist), NULL)",
        )
    )
    graphs = _summarize_graphs(
        edges, cities, two_edge_bound="IF(count(two) = count(*), sum(two) / 2, NULL)"
    )

    complete_graphs = graphs.filter("is_complete")
    cities = keep_keys(cities.drop("two"), complete_graphs, GRAPH_KEY)
    # Safe to collect: a complete graph's subset has fewer cities than the square root of its arcs.
    members = proper_subsets(stops, cities).withColumnRenamed("graph_id", "problem")
    subsets = aggregate(
        members, ["problem", "list_id"], members="sort_array(collect_list(city))"
    )
    lp_solutions = _build_relaxation(
        cities, keep_keys(edges, complete_graphs, GRAPH_KEY), subsets
    ).solve(capacity=1)
    lp_bounds = lp_solutions.selectExpr(
        "problem AS graph_id", "ceil(cost * (1 - 1e-9) - 1e-6) AS relaxed"
    )
    return graphs.join(lp_bounds, GRAPH_KEY, "left").selectExpr(
        "graph_id",
        "cities",
        "is_complete",
        "two_edge_bound",
        "greatest(two_edge_bound, DOUBLE(relaxed)) AS lower_bound",
    )


def eliminate_subtours(arcs: DataFrame) -> DataFrame:
    """Solve each complete graph's LP relaxation, adding subtour cuts until it is connected."""
    edges = _undirected_edges(arcs)
    cities = pinned(
        edges.selectExpr("graph_id", "explode(array(a, b)) AS city").distinct()
    )
    complete_graphs = _summarize_graphs(edges, cities).filter("is_complete")
    problems = _build_relaxation(
        keep_keys(cities, complete_graphs, GRAPH_KEY),
        keep_keys(edges, complete_graphs, GRAPH_KEY),
    )
    return problems.solve(capacity=1, connect=True).selectExpr(
        "problem AS graph_id",
        "first_cost",
        "cost AS final_cost",
        "added AS subsets",
        "edges",
    )


def optimality_gaps(lengths: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compare each graph's best valid tour with its lower bound, as a ``ratio`` and a ``grade``."""
    best_tours = (
        lengths.filter("is_valid")
        .groupBy(*GRAPH_KEY)
        .agg(
            expr("count(*) AS tours"), expr("min(struct(tour_length, list_id)) AS best")
        )
    )
    gaps = bounds.join(best_tours, GRAPH_KEY, "left").selectExpr(
        "graph_id",
        "coalesce(tours, 0) AS valid_tours",
        "best.list_id AS best_list_id",
        "best.tour_length AS best_length",
        "lower_bound",
        "try_divide(best.tour_length, lower_bound) AS ratio",
    )
    return derive_columns(
        gaps, grade=bin_numeric("ratio", *GRADE_SCALE, closed="right")
    )


def _tour_legs(stops: DataFrame) -> DataFrame:
    """Pair each stop (``src``) with the next (``dst``), wrapping around at the end of the tour.

    Tours are split into segments so that no window partition holds an entire long tour.
    """
    segmented_stops = stops.filter("list_kind = 'tour'").selectExpr(
        "*", f"shiftright(stop_no, {SEGMENT_BITS}) AS stretch"
    )
    inner_legs = segmented_stops.selectExpr(
        "list_id",
        "graph_id",
        "city AS src",
        "lead(city) OVER (PARTITION BY list_id, stretch ORDER BY stop_no) AS dst",
    )
    segments = segmented_stops.groupBy("list_id", *GRAPH_KEY, "stretch").agg(
        expr("min_by(city, stop_no) AS entry"), expr("max_by(city, stop_no) AS src")
    )
    segment_window = "OVER (PARTITION BY list_id ORDER BY stretch)"
    boundary_legs = segments.selectExpr(
        "list_id",
        "graph_id",
        "src",
        f"coalesce(lead(entry) {segment_window}, first(entry) {segment_window}) AS dst",
    )
    return inner_legs.filter("dst IS NOT NULL").union(boundary_legs)


def _undirected_edges(arcs: DataFrame) -> DataFrame:
    """Merge arcs into undirected edges with ``a <= b``; ``ways`` counts the directions present."""
    grouped = arcs.groupBy(
        *GRAPH_KEY, expr("least(src, dst) AS a"), expr("greatest(src, dst) AS b")
    )
    return pinned(grouped.agg(expr("min(dist) AS dist"), expr("count(*) AS ways")))


def _city_counts(cities: DataFrame) -> DataFrame:
    return broadcast_if_small(aggregate(cities, GRAPH_KEY, cities="count(*)"))


def _summarize_graphs(
    edges: DataFrame, cities: DataFrame, **agg_exprs: str
) -> DataFrame:
    """Return each graph's city count, extra SQL aggregates over its cities, and ``is_complete``."""
    city_stats = aggregate(cities, GRAPH_KEY, cities="count(*)", **agg_exprs)
    graphs = city_stats.join(aggregate(edges, GRAPH_KEY, arcs="sum(ways)"), GRAPH_KEY)
    return broadcast_if_small(
        derive_columns(
            graphs, is_complete="cities >= 3 AND arcs = cities * DOUBLE(cities - 1)"
        )
    )


def _build_relaxation(
    cities: DataFrame, edges: DataFrame, subsets: DataFrame | None = None
) -> EdgeProblems:
    return EdgeProblems.of(
        cities.selectExpr(
            "graph_id AS problem", "city AS node", "2 AS least", "2 AS most"
        ),
        edges.selectExpr("graph_id AS problem", "a", "b", "dist AS cost"),
        subsets,
    )

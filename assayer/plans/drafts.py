"""Diagnostics for draft tour solutions, which assign each arc of a graph a weight from 0 to 1."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from assayer.execution import pinned
from assayer.operators.columns import aggregate, union_with_tag
from assayer.operators.components import connected_components
from assayer.operators.joins import drop_keys, with_group_totals
from assayer.plans import TOLERANCE
from assayer.plans.tours import GRAPH_KEY, graph_cities, proper_subsets

_IS_USED = f"draft >= {TOLERANCE}D AND NOT isnan(draft)"


def used_arcs(arcs: DataFrame) -> DataFrame:
    """Return the used arcs, marked full or fractional, with weighted lengths per arc and graph."""
    used = arcs.filter(_IS_USED).selectExpr(
        "graph_id",
        "src",
        "dst",
        f"IF(abs(draft - 1) < {TOLERANCE}D, 'full', 'fractional') AS arc_kind",
        "dist * draft AS weighted_length",
    )
    return with_group_totals(used, GRAPH_KEY, draft_length="sum(weighted_length)")


def find_subtours(arcs: DataFrame) -> DataFrame:
    """Assign each city to its connected component over the used arcs.

    ``island`` is the smallest city ID in the component, ``island_size`` is the component's size,
    and ``island_count`` is the number of components in the graph.
    """
    nodes = graph_cities(arcs).toDF("graph", "node")
    edges = arcs.filter(_IS_USED).selectExpr(
        "graph_id AS graph", "src AS a", "dst AS b"
    )
    components = connected_components(nodes, edges).selectExpr(
        "graph AS graph_id",
        "node AS city",
        "component AS island",
        "component_size AS island_size",
    )
    return with_group_totals(
        components, GRAPH_KEY, island_count="count_if(city = island)"
    )


def find_cut_violations(arcs: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the tour constraints that a draft violates, each with its ``total`` weight.

    The weights must sum to 2 at each city (degree), at most 1 between two cities (pair), and at
    least 2 across the cut defined by each given subset (subset).
    """
    endpoints = arcs.selectExpr("*", "explode(array(src, dst)) AS city")
    degrees = pinned(
        aggregate(
            endpoints, [*GRAPH_KEY, "city"], total=f"sum(IF({_IS_USED}, draft, 0))"
        )
    )
    symmetric_arcs = arcs.filter(_IS_USED).selectExpr(
        "graph_id", "draft", "stack(2, src, dst, dst, src) AS (city, other)"
    )
    undirected_edges = symmetric_arcs.filter("city < other").toDF(
        "graph_id", "draft", "first_id", "second_id"
    )
    pair_weights = aggregate(
        undirected_edges, [*GRAPH_KEY, "first_id", "second_id"], total="sum(draft)"
    )

    subset_members = proper_subsets(stops, degrees.drop("total"))
    cut_arcs = drop_keys(
        subset_members.join(symmetric_arcs, [*GRAPH_KEY, "city"]),
        subset_members.selectExpr("list_id", "city AS other"),
        ["list_id", "other"],
    )
    cut_weights = (
        cut_arcs.unionByName(subset_members, allowMissingColumns=True)
        .groupBy(*GRAPH_KEY, expr("list_id AS first_id"))
        .agg(expr("coalesce(sum(draft), 0D) AS total"))
    )
    city_degrees = degrees.withColumnRenamed("city", "first_id")
    violations_by_rule = {
        "degree": city_degrees.filter(f"abs(total - 2) > {TOLERANCE}D"),
        "pair": pair_weights.filter(f"total - 1 > {TOLERANCE}D"),
        "subset": cut_weights.filter(f"2 - total > {TOLERANCE}D"),
    }
    violations = union_with_tag(violations_by_rule, "rule_name")
    return violations.select(*GRAPH_KEY, "rule_name", "first_id", "second_id", "total")

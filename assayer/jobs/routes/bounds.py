"""Validation, lower bounds and optimality gaps for draft TSP solutions and candidate tours."""

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import pinned, run_concurrently
from assayer.outputs import JobOutput
from assayer.plans.drafts import find_cut_violations, find_subtours, used_arcs
from assayer.plans.tours import (
    eliminate_subtours,
    lower_bounds,
    find_tour_violations,
    optimality_gaps,
    tour_lengths,
)
from assayer.sources.tables import read_table


def route_used_arcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each draft solution's arcs, marked full or fractional, with their weighted length."""
    return used_arcs(_read_arcs(spark, tables_dir))


def route_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the connected components of each draft solution; more than one indicates subtours."""
    return find_subtours(_read_arcs(spark, tables_dir))


def route_cut_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find violations of the degree, city-pair and subset cut constraints in draft solutions."""
    return find_cut_violations(
        _read_arcs(spark, tables_dir), _read_stops(spark, tables_dir)
    )


def route_tour_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each candidate tour's length, and whether it visits every city exactly once."""
    return tour_lengths(_read_stops(spark, tables_dir), _read_arcs(spark, tables_dir))


def route_tour_faults(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Find missing, duplicate and unknown cities, and legs with no distance, in candidate tours.

    If ``strict``, a leg with no distance fails the job.
    """
    return find_tour_violations(
        _read_stops(spark, tables_dir), _read_arcs(spark, tables_dir), strict
    )


def route_lower_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a lower bound on each graph's tour length, tightened by its selected subsets."""
    return lower_bounds(_read_arcs(spark, tables_dir), _read_stops(spark, tables_dir))


def route_subtour_elimination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each complete graph's relaxation bound before and after subtour elimination."""
    return eliminate_subtours(_read_arcs(spark, tables_dir))


def route_gap_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade the optimality gap between each graph's best candidate tour and its lower bound."""
    lengths, bounds = run_concurrently(
        spark,
        lambda: pinned(route_tour_lengths(spark, tables_dir)),
        lambda: route_lower_bounds(spark, tables_dir),
    )
    with JobOutput(spark, "route_gap_report", output_dir) as output:
        output.report(invalid_tours=lengths.filter("NOT is_valid"))
    return optimality_gaps(lengths, bounds)


def _read_arcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "route_arcs")


def _read_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "route_stops")

"""Validation, costing and least-cost shipping plans for multiple transport networks."""

from pyspark.sql import DataFrame, SparkSession

from assayer.execution import pinned, broadcast_if_small
from assayer.operators.joins import with_group_totals
from assayer.outputs import JobOutput
from assayer.plans.transport import NETWORK_KEY, Networks, unused_supply
from assayer.sources.tables import read_table


def transport_network_balance(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each network as invalid, short of supply, balanced or in surplus.

    Also reports flat supply, demand and lane tables, with a zero-cost dummy sink for each surplus.
    """
    networks = _load_networks(spark, tables_dir)
    balance_df = broadcast_if_small(networks.balance())
    balanced_networks = networks.with_dummy_sinks(balance_df)
    with JobOutput(spark, "transport_network_balance", output_dir) as output:
        output.report(
            supply=balanced_networks.sites.filter("site_kind = 'source'"),
            demand=balanced_networks.sites.filter("site_kind = 'sink'"),
            lanes=balanced_networks.lanes,
        )
    return balance_df.drop("dummy", "reason")


def transport_least_cost_plan(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the least-cost shipments that meet demand within supply. Report unsolvable networks."""
    networks = _load_networks(spark, tables_dir)
    balance_df = broadcast_if_small(networks.balance())
    with JobOutput(spark, "transport_least_cost_plan", output_dir) as output:
        output.report(unsolvable=balance_df.filter("reason IS NOT NULL").drop("dummy"))
    flows_df = pinned(
        networks.least_cost_flows(balance_df).filter("NOT is_dummy").drop("is_dummy")
    )
    return with_group_totals(flows_df, NETWORK_KEY, total_cost="sum(lane_cost)")


def transport_balanced_leftovers(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each factory's unused supply by solving each network with a dummy sink."""
    networks = _load_networks(spark, tables_dir)
    balance_df = broadcast_if_small(networks.balance())
    flows_df = pinned(networks.least_cost_flows(balance_df))
    with JobOutput(spark, "transport_balanced_leftovers", output_dir) as output:
        output.report(lanes=flows_df)
    return unused_supply(flows_df)


def transport_flow_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report manual plans' cost, unused supply per factory and unmet demand per destination."""
    networks = _load_networks(spark, tables_dir)
    flows_df = networks.planned_flows()
    with JobOutput(spark, "transport_flow_report", output_dir) as output:
        output.report(lanes=flows_df)
    return networks.flow_report(flows_df)


def _load_networks(spark: SparkSession, tables_dir: str) -> Networks:
    return Networks.flatten(read_table(spark, tables_dir, "transport_sites"))

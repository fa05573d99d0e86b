"""Transportation problems: sources with supply, sinks with demand, and lanes with unit costs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from assayer.execution import pinned, broadcast_if_small, repartition_if_small
from assayer.operators.columns import union_by_name
from assayer.operators.joins import keep_keys, with_group_totals
from assayer.plans.shipments import min_cost_shipments

NETWORK_KEY = ["network_id"]
IS_SOLVABLE = "status IN ('balanced', 'surplus')"


@dataclass(frozen=True)
class Networks:
    """``sites`` (site, site_kind, quantity) and ``lanes`` (src, dst, unit_cost), by network."""

    sites: DataFrame
    lanes: DataFrame

    @classmethod
    def flatten(cls, nested_sites: DataFrame) -> "Networks":
        """Explode each source's ``lanes``, keeping those that end at a sink in the same network."""
        sinks = nested_sites.filter("site_kind = 'sink'").selectExpr(
            "network_id", "site AS dst"
        )
        lanes = repartition_if_small(
            nested_sites.filter("site_kind = 'source'")
        ).selectExpr("network_id", "site AS src", "inline(lanes)")
        return cls(
            nested_sites.drop("lanes"),
            pinned(keep_keys(lanes, sinks, [*NETWORK_KEY, "dst"])),
        )

    def balance(self) -> DataFrame:
        """Return each network's totals, ``status`` and, if it is unsolvable, the ``reason``."""
        totals = union_by_name(self.sites, self.lanes).groupBy("network_id")
        totals = totals.agg(
            expr("count_if(site_kind = 'source') AS sources"),
            expr("count_if(site_kind = 'sink') AS sinks"),
            expr("sum(IF(site_kind = 'source', coalesce(quantity, 0), 0)) AS supply"),
            expr("sum(IF(site_kind = 'sink', coalesce(quantity, 0), 0)) AS demand"),
            expr("count(unit_cost) AS costed"),
            expr("count(site) - count_if(quantity >= 0) AS bad_quantities"),
            # Pick a dummy sink name that cannot collide with any site in the network.
            expr(
                "coalesce(max(IF(site LIKE 'DUMMY%', site || '_', NULL)), 'DUMMY') AS dummy"
            ),
        )
        validated = totals.selectExpr(
            "*",
            "sources * sinks - costed AS missing_costs",
            """CASE WHEN sources = 0 THEN 'no source'
                    WHEN sinks = 0 THEN 'no sink'
                    WHEN bad_quantities > 0 THEN 'null or negative quantity'
                    WHEN costed < sources * sinks THEN 'missing cost' END AS fault""",
        )
        return validated.selectExpr(
            "* EXCEPT (costed, bad_quantities, fault)",
            """CASE WHEN fault IS NOT NULL THEN 'invalid'
                    WHEN demand > supply THEN 'short'
                    WHEN demand = supply THEN 'balanced'
                    ELSE 'surplus' END AS status""",
            "IF(fault IS NULL, greatest(supply - demand, 0), NULL) AS dummy_demand",
            "IF(fault IS NULL, greatest(demand - supply, 0), NULL) AS shortfall",
            "coalesce(fault, IF(demand > supply, 'demand exceeds supply', NULL)) AS reason",
        )

    def only(self, networks: DataFrame) -> "Networks":
        """Filter sites and lanes to the network IDs present in ``networks``."""
        return Networks(
            *(keep_keys(df, networks, NETWORK_KEY) for df in (self.sites, self.lanes))
        )

    def with_dummy_sinks(self, balance: DataFrame) -> "Networks":
        """Add a dummy sink for each network's surplus, with a zero-cost lane from every source."""
        dummies = balance.filter("status = 'surplus'").select(
            "network_id", "dummy", "dummy_demand"
        )
        dummy_sinks = dummies.selectExpr(
            "network_id",
            "dummy AS site",
            "'sink' AS site_kind",
            "dummy_demand AS quantity",
        )
        sources = self.sites.filter("site_kind = 'source'").join(dummies, "network_id")
        dummy_lanes = sources.selectExpr(
            "network_id",
            "site AS src",
            "dummy AS dst",
            "0L AS unit_cost",
            "TRUE AS is_dummy",
        )
        real_lanes = self.lanes.withColumn("is_dummy", lit(False))
        return Networks(
            union_by_name(self.sites, dummy_sinks),
            union_by_name(real_lanes, dummy_lanes),
        )

    def least_cost_flows(self, balance: DataFrame) -> DataFrame:
        """Return the solvable networks' lanes with minimum-cost ``shipped`` and ``lane_cost``.

        Each sink's demand is met in integer units. A source's unused supply is routed over its
        lane to the dummy sink, which is flagged ``is_dummy``.
        """
        solvable = balance.filter(IS_SOLVABLE)
        balanced = self.only(solvable).with_dummy_sinks(balance)
        shipments = min_cost_shipments(balanced.sites, balanced.lanes, solvable)
        flows = balanced.lanes.join(shipments, [*NETWORK_KEY, "src", "dst"], "left")
        return flows.selectExpr(
            "* EXCEPT (planned, units)",
            "coalesce(units, 0) AS shipped",
            "coalesce(units, 0) * unit_cost AS lane_cost",
        )

    def planned_flows(self) -> DataFrame:
        """Return every lane with its ``shipped`` units and ``lane_cost`` under the manual plan."""
        return self.lanes.selectExpr(
            "* EXCEPT (planned)",
            "coalesce(planned, 0) AS shipped",
            "coalesce(planned * unit_cost, 0) AS lane_cost",
        )

    def flow_report(self, flows: DataFrame) -> DataFrame:
        """Return each site's units ``moved``, their cost, and its ``remaining`` quantity."""
        endpoints = flows.selectExpr("*", "explode(array(src, dst)) AS site")
        site_totals = endpoints.groupBy(*NETWORK_KEY, "site").agg(
            expr("sum(shipped) AS moved"),
            expr("sum(lane_cost) AS site_cost"),
            expr("count_if(shipped <> 0 AND unit_cost IS NULL) AS uncosted_lanes"),
        )
        network_totals = broadcast_if_small(
            flows.groupBy(*NETWORK_KEY).agg(expr("sum(lane_cost) AS total_cost"))
        )
        report = self.sites.join(site_totals, [*NETWORK_KEY, "site"], "left").join(
            network_totals, NETWORK_KEY, "left"
        )
        return report.fillna(
            0, ["moved", "site_cost", "uncosted_lanes", "total_cost"]
        ).selectExpr(
            "* EXCEPT (quantity, total_cost)",
            "quantity - moved AS remaining",
            "total_cost",
        )


def unused_supply(balanced_flows: DataFrame) -> DataFrame:
    """Return each source's ``supply``, units sent to the dummy sink and cost in a balanced plan."""
    sources = balanced_flows.groupBy("network_id", expr("src AS site")).agg(
        expr("sum(shipped) AS supply"),
        expr("sum(IF(is_dummy, shipped, 0)) AS leftover"),
        expr("sum(lane_cost) AS site_cost"),
    )
    return with_group_totals(
        sources,
        NETWORK_KEY,
        total_leftover="sum(leftover)",
        total_cost="sum(site_cost)",
    )

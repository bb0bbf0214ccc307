"""Bipartite graph of customers and merchants connected by sales.

Edges only connect opposite sides, so the algorithms alternate between passing messages from
customers and from merchants. This processes each edge once per step instead of once per direction.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from tillwatch.operators.columns import union_labelled
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.plans.transactions import get_confirmed_frauds
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Sources

CUSTOMER = "customer_id"
MERCHANT = "merchant_id"
OTHER_SIDE = {CUSTOMER: MERCHANT, MERCHANT: CUSTOMER}


def union_nodes(customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Union customers and merchants into one DataFrame keyed by ``node_type`` and ``node_id``."""
    nodes_by_type = {
        "customer": customers.withColumnRenamed(CUSTOMER, "node_id"),
        "merchant": merchants.withColumnRenamed(MERCHANT, "node_id"),
    }
    return union_labelled(nodes_by_type, "node_type")


class Network:
    """An edge list of distinct customer-merchant pairs, materialized for reuse."""

    def __init__(self, links: DataFrame):
        self.links = materialize(links)
        self._hubs = HotKeys(self.links, spread_by=struct(CUSTOMER, MERCHANT))

    @classmethod
    def of_sales(cls, sales: DataFrame) -> "Network":
        return cls(sales.select(CUSTOMER, MERCHANT).dropna().distinct())

    @classmethod
    def of_frauds(cls, sources: Sources) -> "Network":
        return cls.of_sales(
            get_confirmed_frauds(sources, sources.records, sources.metadata)
        )

    def degrees(self, side: str) -> DataFrame:
        return self.links.groupBy(side).agg(count("*").alias("degree"))

    def nodes(self) -> DataFrame:
        """Return every node in the edge list with its ``degree``."""
        return union_nodes(self.degrees(CUSTOMER), self.degrees(MERCHANT))

    def carrying(self, *node_attrs: DataFrame) -> DataFrame:
        """Join node attributes onto the edges; each DataFrame is keyed by customer or merchant ID."""
        edges = self.links
        for attrs in node_attrs:
            join_key = CUSTOMER if CUSTOMER in attrs.columns else MERCHANT
            edges = lookup_join(edges, attrs, join_key, hot=self._hubs)
        return edges
